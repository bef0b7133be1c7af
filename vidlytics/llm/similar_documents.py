"""Documents whose shingle sets have a Jaccard similarity of at least 0.8, and the groups they form.

The search goes through groups, not through pairs of documents:

1. Equal sets become one class, represented by its smallest doc_id.
2. Min-hash buckets propose similar classes; each is compared with the first of
   its bucket, and what is confirmed forms a group.
3. The token-group matrix holds, for each token, the groups whose union has it.
   A class can only be similar to a member of another group if a few of its
   first tokens (rarest first) are in that group's union, at places that leave
   room for enough common tokens. Only groups that meet this bound are opened,
   and their members compared exactly.

Step 2 only saves work: step 3 finds every link that is left between groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.common import pieces, stored, tidy
from vidlytics.llm.components import connected_components
from vidlytics.llm.shingles import mixed, shingle_sets

PERCENT = 80
# Min-hash bands and values in each: a pair at 0.9 shares a bucket in nearly all cases.
BANDS, ROWS = 10, 4
# Tokens that two similar classes share at least among those they are matched by. One more than needed spares most comparisons of
# classes that only have a passage in common.
SHARED = 2
# Tokens kept as frequent; only their order depends on it, never the links.
FREQUENT = 250_000
# Tokens among which a task looks for frequent ones at a time. In small blocks, tokens of a few dozen documents would not stand out.
BLOCK = 2_000_000
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _set_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in pieces(batches, most_bytes=2_000_000):
        yield batch.column("doc_id"), shingle_sets(batch.column("text"))


def _survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with the key of its set, and one for each token that stands out within a block of different sets."""
    types = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.binary(), "token": pa.int64(), "n": pa.int64()}

    def rows(**columns: Iterable) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in types.items()], names=list(types))

    def standing_out(block: dict[bytes, np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate([*block.values()]), return_counts=True)
        often = counts >= 3 if len(block) > 20 else np.zeros(len(counts), bool)
        return rows(token=tokens[often].view(np.int64), n=counts[often].astype(np.int64))

    block, held = {}, 0
    for ids, sets in _set_batches(batches):
        keys = [np.array([x.sum(dtype=np.uint64), mixed(x * _SEEDS[0]).sum(dtype=np.uint64)]).tobytes() for x in sets]
        yield rows(doc_id=ids.to_pylist(), n_shingles=[*map(len, sets)], set_key=keys)
        block |= zip(keys, sets, strict=True)  # equal sets count once
        held += sum(map(len, sets))
        if held > BLOCK:
            yield standing_out(block)
            block, held = {}, 0
    if block:
        yield standing_out(block)


def survey(docs: DataFrame) -> DataFrame:
    return stored(docs.mapInArrow(tidy(_survey), "doc_id long, n_shingles long, set_key binary, token long, n long"), "survey")


def frequent_tokens(surveyed: DataFrame) -> np.ndarray:
    """The most frequent tokens, rarest first; at most ``FREQUENT``."""
    counts = surveyed.where("token IS NOT NULL").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas()
    return top["token"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """The band keys of each of the non-empty ``sets``, all sets at once; tokens are random bits, so a product orders them anew."""
    tokens, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(tokens * s, starts) for s in _SEEDS], axis=1).reshape(-1, BANDS, ROWS)
    return mixed((mixed(least) * _SEEDS.reshape(BANDS, ROWS)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def describe(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """doc_id, n (size of the set), bands and the first tokens (rarest first) of each document with words."""
    by_value = np.argsort(frequent)
    values = frequent[by_value]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _set_batches(batches):
            ids, sets = ids.filter(pa.array([len(x) > 0 for x in sets])), [x for x in sets if len(x)]
            bands, firsts = list(_bands(sets).view(np.int64)) if sets else [], []
            for tokens in sets:
                n = len(tokens)
                if len(values):
                    at = np.minimum(np.searchsorted(values, tokens), len(values) - 1)
                    common = values[at] == tokens
                    tokens = np.concatenate([tokens[~common], frequent[np.sort(by_value[at[common]])]])
                firsts.append(tokens[: n - -(-PERCENT * n // 100) + SHARED].view(np.int64))
            yield pa.record_batch(
                [ids, pa.array(map(len, sets), pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "bands", "firsts"],
            )

    return docs.mapInArrow(tidy(run), "doc_id long, n long, bands array<long>, firsts array<long>")


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _set_batches(batches):
        yield pa.record_batch([ids, pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], names=["doc_id", "tokens"])


def _room(a: Column, b: Column) -> Column:
    """Common tokens that two sets of these sizes need: 0.8 / 1.8 of their sum, rounded up."""
    return F.ceil(PERCENT * (a + b) / (100 + PERCENT) - 1e-9)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose whole shingle sets are similar."""
    pairs = stored(pairs, "pairs")
    # Stored, so that its size is known: few ids are broadcast, many are joined by a shuffle.
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().sortWithinPartitions("doc_id"), "needed")
    sets = stored(docs.join(needed, "doc_id", "left_semi").mapInArrow(tidy(_full_sets), "doc_id long, tokens array<long>"), "shingle-sets")
    left, right = (sets.select(F.col("doc_id").alias(k), F.col("tokens").alias(f"{k}_tokens")) for k in ("a", "b"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    either = F.size("a_tokens") + F.size("b_tokens") - common
    return stored(pairs.join(right, "b").join(left, "a").where(100 * common >= PERCENT * either).select("a", "b"), "links")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable by links) for each document of ``docs`` (doc_id, text).

    A NULL, empty or blank text has no shingles and no links; fewer than five
    words are one shingle. Rows that repeat a doc_id are one document, of which
    the longest text counts; rows without a doc_id are left out. Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    surveyed = survey(docs)
    if surveyed.where("set_key IS NOT NULL").groupBy("doc_id").count().where("count > 1").limit(1).count():
        docs = stored(docs.groupBy("doc_id").agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text")), "single-texts")
        surveyed = survey(docs)
    sets = surveyed.where("set_key IS NOT NULL")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    members = stored(sets.join(classes, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "members")
    copies = stored(members.where("doc_id <> first").select("doc_id").sortWithinPartitions("doc_id"), "copies")
    single = stored(describe(docs.join(copies, "doc_id", "left_anti"), frequent_tokens(surveyed)), "classes")

    buckets = single.select("doc_id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    near = buckets.join(leaders, "band").where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    links = confirmed(near, docs)
    groups = stored(connected_components(links), "groups")

    grouped = single.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    matrix = grouped.select("doc_id", "n", F.coalesce("component", "doc_id").alias("grp"), F.posexplode("firsts").alias("at", "token"))
    # A token in the union of one group alone opens nothing.
    holders = Window.partitionBy("token")
    matrix = matrix.select("*", F.min("grp").over(holders).alias("low"), F.max("grp").over(holders).alias("high")).where("low < high")
    x, y = (matrix.select("token", *(F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "n", "grp", "at"))) for k in ("x", "y"))
    # Sizes fit, and the tokens after this one suffice for what the pair needs besides those before it.
    fits = (
        (F.col("grp_x") != F.col("grp_y"))
        & ((F.col("n_x") > F.col("n_y")) | ((F.col("n_x") == F.col("n_y")) & (F.col("doc_id_x") > F.col("doc_id_y"))))
        & (100 * F.col("n_y") >= PERCENT * F.col("n_x"))
        & (F.least(F.col("n_x") - F.col("at_x"), F.col("n_y") - F.col("at_y")) + SHARED - 1 >= _room(F.col("n_x"), F.col("n_y")))
    )
    shared = x.join(y, "token").where(fits).groupBy("doc_id_x", "doc_id_y", "n_x", "n_y").count()
    enough = F.col("count") >= F.least(F.lit(SHARED), _room(F.col("n_x"), F.col("n_y")))
    rest = shared.where(enough).select(F.col("doc_id_x").alias("a"), F.col("doc_id_y").alias("b"))
    links = links.union(confirmed(rest, docs))

    found = connected_components(links).withColumnRenamed("node", "first")
    return members.join(found, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of similar documents, with the same columns.

    The document with the smallest doc_id stays, and of rows that repeat its
    doc_id the one with the longest text. Rows without a doc_id stay.
    """
    gone = stored(similar_documents(docs).where("doc_id <> component_id").select("doc_id").sortWithinPartitions("doc_id"), "similar")
    rows = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("doc_id"), "left_anti")
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").limit(1).count():
        return rows.select("row.*")
    longest = Window.partitionBy("row.doc_id").orderBy(F.length("row.text").desc_nulls_last(), F.desc("row.text"))
    placed = rows.withColumn("place", F.row_number().over(longest))
    return placed.where("place = 1 OR row.doc_id IS NULL").select("row.*")
