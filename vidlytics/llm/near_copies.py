"""Documents whose three-word shingles agree by at least 85%, grouped, with one document of each group kept.

1. SuperMinHash signatures. Each shingle ranks all registers in a random order
   of its own, and a register keeps the smallest rank it got. A text stops as
   soon as every register holds a rank that later ones cannot beat.
2. Bands of the signature put documents in buckets. Each is compared exactly
   with the first of its buckets; links are joined by union-find.
3. What is left are links between groups that no first document showed. They
   are searched among the documents of buckets that hold several groups: similar
   ones share one of their rarest shingles, and hardly any others do. A group is
   thus never compared pair by pair, and no link in a bucket is lost.

Similar documents share a bucket in all but about one of 80,000 cases at 85%,
and more surely above it. Every document in a bucket takes part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.common import pieces, stored, tidy
from vidlytics.llm.components import connected_components
from vidlytics.llm.shingles import mixed, shingle_sets

WORDS = 3
PERCENT = 85
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
_SEEDS = np.random.default_rng(31).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_HALF = np.uint64(32)


def draws(tokens: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the place of its next register among those left at this rank, and the rank with a random fraction (32 bits)."""
    bits = mixed(tokens * _SEEDS[rank])
    left = np.uint64(REGISTERS - rank)
    return ((bits >> _HALF) * left >> _HALF).astype(np.int64) + rank, (np.uint64(rank) << _HALF) | (bits & np.uint64(0xFFFFFFFF))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash values of each of the non-empty ``sets``: all sets take one rank at a time."""
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    least = np.full((len(sets), REGISTERS), np.iinfo(np.uint64).max)
    order = None  # the registers of each token, shuffled as far as the ranks got
    for rank in range(REGISTERS):
        place, value = draws(tokens, rank)
        if rank:
            rows = np.arange(len(tokens))
            register = order[rows, place]
            order[rows, place] = order[:, rank]
        else:
            register = place
        np.minimum.at(least.reshape(-1), owner * REGISTERS + register, value)
        open_sets = (least >= np.uint64(rank + 1) << _HALF).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if not rank:
            tokens, owner, place = tokens[going], owner[going], place[going]
            order = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(tokens), 1))
            order[np.arange(len(tokens)), place] = 0
        elif 2 * going.sum() < len(going):
            tokens, owner, order = tokens[going], owner[going], order[going]
    return least


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and bands of each document's shingle set."""
    for batch in pieces(batches, most_bytes=1_000_000):
        sets = shingle_sets(batch.column("text"), WORDS)
        keys = [np.array([x.sum(dtype=np.uint64), mixed(x * _SEEDS[0]).sum(dtype=np.uint64)]).tobytes() for x in sets]
        bands = [None] * len(sets)
        if filled := [i for i, x in enumerate(sets) if len(x)]:
            values = mixed(signatures([sets[i] for i in filled])).reshape(-1, BANDS, ROWS) * _SEEDS.reshape(BANDS, ROWS)
            for i, hashes in zip(filled, mixed(values.sum(axis=2, dtype=np.uint64) + _SEEDS[:BANDS]).view(np.int64), strict=True):
                bands[i] = hashes
        columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_key", "bands"])


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, most_bytes=1_000_000):
        sets = pa.array([x.view(np.int64) for x in shingle_sets(batch.column("text"), WORDS)], pa.list_(pa.int64()))
        yield pa.record_batch([batch.column("doc_id"), sets], names=["doc_id", "tokens"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar."""
    left, right = (sets.select(F.col("doc_id").alias(k), F.col("tokens").alias(f"{k}_tokens")) for k in ("a", "b"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    either = F.size("a_tokens") + F.size("b_tokens") - common
    return stored(pairs.join(right, "b").join(left, "a").where(100 * common >= PERCENT * either).select("a", "b"), "links")


def _between_groups(buckets: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that lie in mixed buckets and share one of their rarest shingles.

    Two sets of n shingles in one order can only be similar if they meet within
    the first 15% and one more, with enough shingles left after that place.
    """
    groups = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    placed = stored(buckets.join(groups, "doc_id", "left").select("doc_id", "band", F.coalesce("component", "doc_id").alias("grp")), "placed")
    several = placed.groupBy("band").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("band")
    mixed_up = stored(placed.join(several, "band").select("doc_id", "grp").distinct(), "mixed-buckets")

    tokens = sets.join(mixed_up, "doc_id").select("doc_id", "grp", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    held = tokens.groupBy("token").count().where("count > 1")  # the others come first in the order and match nothing
    shared = tokens.join(held, "token").groupBy("doc_id", "grp", "n").agg(F.array_sort(F.collect_list(F.struct("count", "token"))).alias("order"))
    alone = F.col("n") - F.size("order")
    firsts = F.slice("order", 1, F.greatest(F.lit(0), F.col("n") - F.ceil(PERCENT * F.col("n") / 100 - 1e-9) + 1 - alone).cast("int"))
    matrix = stored(shared.select("doc_id", "grp", "n", alone.alias("alone"), F.posexplode(firsts).alias("at", "entry")), "rarest-shingles")
    x, y = (matrix.select(F.col("entry.token").alias("token"), *(F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "grp", "n")), (F.col("n") - F.col("alone") - F.col("at")).alias(f"left_{k}")) for k in "xy")
    fits = (
        (F.col("doc_id_x") < F.col("doc_id_y"))
        & (F.col("grp_x") != F.col("grp_y"))
        & (F.least("left_x", "left_y") * (100 + PERCENT) >= PERCENT * (F.col("n_x") + F.col("n_y")))
    )
    return x.join(y, "token").where(fits).select(F.col("doc_id_x").alias("a"), F.col("doc_id_y").alias("b")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept for each document of ``docs`` (doc_id, text).

    A NULL, empty or blank text has no shingles and no links, and is kept; fewer
    than three words are one shingle. Rows that repeat a doc_id are one document,
    of which the longest text counts; rows without a doc_id are left out. Texts
    of any length count in full. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").limit(1).count():
        docs = stored(docs.groupBy("doc_id").agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text")), "single-texts")
    described = stored(docs.mapInArrow(tidy(_describe), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")

    # Equal sets are one class, represented by its first document.
    equal = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = described.join(equal, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"), "bands")
    banded = members.where("doc_id = first").select("doc_id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a")
    buckets = stored(banded.join(first, "band"), "buckets")
    needed = stored(buckets.select("doc_id").distinct().sortWithinPartitions("doc_id"), "needed")
    sets = stored(docs.join(needed, "doc_id", "left_semi").mapInArrow(tidy(_full_sets), "doc_id long, tokens array<long>"), "shingle-sets")

    links = _confirmed(buckets.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct(), sets)
    links = links.union(_confirmed(_between_groups(buckets, links, sets), sets))
    found = connected_components(links).select(F.col("node").alias("first"), "component")
    component: Column = F.coalesce("component", "first")
    return members.join(found, "first", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
