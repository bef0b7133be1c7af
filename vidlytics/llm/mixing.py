"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words. A document's expected number of copies
is its source's target over its source's size. The expected copies are summed
up along the source, one random offset is added, and a copy is taken for each
integer that the running sum crosses: every document gets its expected number
of copies rounded down or up, and each source comes near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.common import WORD, stored, text_or_empty

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Parts that the rows of a source and about one size are dealt into, so that a large source is many window groups.
PARTS = 64


def word_count(text: str | Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code point order, NULL last, take ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``most`` times the source's size; what
    is above goes to the others by weight. With the sources ordered by
    size over weight, those up to some point are full and the rest share what
    remains, so running sums give the result in one step.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * F.lit(float(most)))
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The level at the first source that stays below its limit holds for all after it.
    levels = weighed.withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), F.col("level")))).over(everything)
    target = F.coalesce(F.least("most", first["level"] * F.col("weight")), F.col("most"))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def _named_source() -> tuple[Column, Column]:
    """Keys for ``source`` without NULL, which join as equals."""
    return F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("unnamed")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17, keep: list[str] | None = None) -> DataFrame:
    """The copies that the mix takes of each row: row (the columns ``keep``, all by default, as a struct), size, source_size, target, copies.

    ``docs`` needs doc_id, text and source, and ``keep`` doc_id; sizes are words. Rows without words
    have size 0 and are taken as often as other rows of their source, which adds
    no words; a source without words takes none. A NULL source is a source of
    its own. Repeated rows are separate rows. Reruns give the same copies.
    """
    sized = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col("source"), word_count("text").alias("size"))
    # Neighbouring parts hold rows of nearly the same size, so that the taken words come near the target.
    rank = F.floor(4 * F.log2(F.col("size") + 1))
    part = rank * PARTS + F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.lit(PARTS))
    dealt = sized.select("*", *_named_source(), part.alias("part"))
    parts = stored(dealt.groupBy("source", "name", "unnamed", "part").agg(F.sum("size").alias("words"), F.count("*").alias("n")), "source-parts")
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    return _copies(dealt, parts, source_targets(sizes, weights, most), seed)


def _copies(dealt: DataFrame, parts: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each source is dealt into parts by size and hash, and the running sum goes through one part after the other."""
    part = ["name", "unnamed", "part"]
    earlier = Window.partitionBy("name", "unnamed").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rates = targets.select("source_size", "target", rate.alias("rate"), offset.alias("offset"), *_named_source())
    plan = parts.select(*part, before.alias("before")).join(rates, ["name", "unnamed"])
    numbered = dealt.withColumn("number", F.row_number().over(Window.partitionBy(*part).orderBy("size", "row.doc_id")))

    def crossed(n: Column) -> Column:
        return F.floor((F.col("before") + n) * F.col("rate") + F.col("offset"))

    copies = crossed(F.col("number")) - crossed(F.col("number") - 1)
    return numbered.join(plan, part).select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the same columns."""
    taken = mix(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
