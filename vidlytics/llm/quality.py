"""Quality rules for documents, with verdicts on their hosts.

Each document is measured and held against hard rules and soft rules. Failures
of the soft rules are counted by host; a host's failure rate is shrunk towards
the rate of all hosts with a beta prior fitted to the hosts themselves, so that
a host with few documents is not judged by chance. A document that fails a soft
rule is scored by its host's rate and by how far it is beyond the limits: on a
bad host any failure is enough, elsewhere only a clear one. Documents that pass
all rules stay wherever they come from. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.common import WORD, stored, text_or_empty

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
BAD_HOST_RATE = 0.5
EXCESS_WEIGHT = 0.5  # twice a soft limit counts as much as a bad host
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: str, windows: str) -> Column:
    """Words inside three-word windows whose hash occurs twice or more among ``windows``."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    # The sorted windows are bound to a name, as an expression would be computed again for each element.
    found = F.transform(F.array(placed), covered)[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def measure(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """row (the columns ``keep``, all by default, as a struct), source and the measures of each text."""
    kept = F.struct(*(keep or docs.columns)).alias("row")
    split = docs.select(kept, "source", text_or_empty("text").alias("text")).select(
        "*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    last = F.size("words") - 3
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    hashed = split.withColumn("windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words("words", "windows"),
    }
    return hashed.select("row", "source", *(c.cast("long").alias(k) for k, c in measures.items()))


def hard_failure() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def soft_failure() -> Column:
    """Signs of poor text that do not decide alone: many symbols, odd word lengths, repeated lines or phrases."""
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (
        (10 * F.col("n_symbols") > F.col("n_words"))
        | (length < 2.5) | (length > 15)
        | (F.col("n_dup_lines") >= 3)
        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )


def soft_excess() -> Column:
    """How far a text is beyond the soft limits, as a share of each limit, summed up.

    Repeated lines add nothing of their own, as any long text has a few; the
    repeated words tell how much of the text they are.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.greatest(F.col("word_chars") / words, F.lit(1.0))
    parts = (10 * F.col("n_symbols") / words, 2.5 / length, length / 15, 100 * F.col("n_repeat_words") / (30 * words))
    return sum((F.greatest(x - 1, F.lit(0.0)) for x in parts), F.lit(0.0))


def host_verdicts(measured: DataFrame, bad_rate: float = BAD_HOST_RATE) -> DataFrame:
    """One row per host: name, unnamed (the NULL host), n_docs, n_failed, rate (shrunk) and bad_host."""
    failed = F.when(F.col("base_failed") | F.col("soft_failed"), 1).otherwise(0)
    hosts = measured.groupBy("name", "unnamed").agg(F.count("*").alias("n_docs"), F.sum(failed).alias("n_failed"))
    raw = F.col("n_failed") / F.col("n_docs")
    # Beta prior with the hosts' mean and variance; equal or single hosts give a strong prior.
    prior = hosts.agg(F.avg(raw).alias("mean"), F.greatest(F.var_pop(raw), F.lit(1e-4)).alias("variance"))
    strength = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(1.0))
    joined = hosts.join(prior.select("mean", strength.alias("strength")))  # one row
    rate = (F.col("n_failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return joined.select("name", "unnamed", "n_docs", "n_failed", rate.alias("rate"), (rate > bad_rate).alias("bad_host"))


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Measures and verdict of each row of ``docs`` (doc_id, text, source): row, measures, base_failed, bad_host, kept.

    A NULL or empty text has no words and fails. A NULL source is a host of its
    own. Repeated rows are judged alike and each keeps its row; an empty table
    gives no rows.
    """
    name, unnamed = F.coalesce(F.col("source").cast("string"), F.lit("")), F.isnull("source")
    measured = stored(measure(docs, keep).select("*", name.alias("name"), unnamed.alias("unnamed"), hard_failure().alias("base_failed"), soft_failure().alias("soft_failed")), "quality")
    # Stored, so that its size is known: few hosts are broadcast and the rows stay where they are.
    hosts = stored(host_verdicts(measured).select("name", "unnamed", "rate", "bad_host"), "hosts")
    poor = F.col("soft_failed") & (F.col("rate") + EXCESS_WEIGHT * soft_excess() > BAD_HOST_RATE)
    kept = ~F.col("base_failed") & ~poor
    return measured.join(hosts, ["name", "unnamed"]).select("row", *MEASURES, "base_failed", "bad_host", kept.alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the same columns."""
    return judge(docs).where("kept").select("row.*")
