"""Benchmark items inside documents.

A document has an item if some window with as many words as the item has nearly
the same shingles, weighted by how often each occurs. The search is exact:

1. A bit array of fixed size marks the shingles of all items. Only stretches of
   documents are kept where some window, at any place and of any item's
   length, has enough marked shingles for the similarity asked for.
2. An item can lack few of its shingles, so a stretch that has the item has at
   least one of any few more than that. The rarest ones serve as keys to join on.
3. Each item found this way is compared with all windows of the stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.common import pieces, stored, text_or_empty, tidy
from vidlytics.llm.shingles import WORDS, windows, word_hashes

SIMILARITY = 0.8
MARK_BITS = 25  # the bit array takes 4 MB, whatever the benchmark's size
STRETCH = 4096  # window starts in one stretch, at most


def _describe_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words, firsts = word_hashes(batch.column("text"))
        each = [words[a:b] for a, b in zip(firsts, firsts[1:], strict=False)]
        yield pa.record_batch(
            [batch.column("item_id"), pa.array(map(len, each), pa.int32()), pa.array([windows(w).view(np.int64) for w in each], pa.list_(pa.int64()))],
            names=["item_id", "words", "item_shingles"],
        )


def _marks(items: DataFrame) -> np.ndarray:
    """The bit array of all shingles of the items; its rows come to the driver in a fixed number."""
    place = F.shiftrightunsigned("shingle", 64 - MARK_BITS) + 1
    rows = items.select(F.explode("item_shingles").alias("shingle")).select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for bucket, bits in rows.collect():
        marks[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return marks


def _keys(items: DataFrame) -> DataFrame:
    """The rarest shingles of each item, one more than a similar window can lack: shingle, item."""
    each = items.select("item", F.size("item_shingles").alias("n"), F.explode("item_shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count("*").alias("holders"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("holders", "shingle"))
    lacking = F.floor(F.col("n") * (1 - SIMILARITY) + 1e-9)
    return each.join(holders, "shingle").withColumn("rank", rank).where(F.col("rank") <= lacking + 1).select("shingle", "item").distinct()


def _stretches(docs: DataFrame, marks: np.ndarray, lengths: np.ndarray) -> DataFrame:
    """Stretches of ``docs`` (key, text) with enough marked shingles for an item: key, start, rest (shingles up to the text's end), shingles."""
    longest = int(lengths.max(initial=WORDS))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=2_000_000):
            words, firsts = word_hashes(batch.column("text"))
            if len(words) < WORDS:
                continue
            all_shingles = windows(words)
            place = all_shingles >> np.uint64(64 - MARK_BITS)
            marked = (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
            for k in range(1, WORDS):  # shingles that reach into the next document
                cut = firsts[1:-1] - k
                marked[cut[(cut >= 0) & (cut < len(marked))]] = 0
            before = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
            # A window that starts with a foreign shingle is no better than the next one.
            starts = np.flatnonzero(marked)
            rows = np.searchsorted(firsts, starts, side="right") - 1
            ends = firsts[rows + 1] - WORDS + 1
            reach = np.zeros(len(starts), np.int64)  # end of the longest window that may have an item
            for n in (lengths - WORDS + 1).tolist():
                stop = np.minimum(starts + n, ends)
                enough = (1 + SIMILARITY) * (before[stop] - before[starts]) >= SIMILARITY * (stop - starts + n) - 1e-9
                reach[enough] = stop[enough]
            kept = np.flatnonzero(reach)
            if not len(kept):
                continue
            starts, rows, ends, reach = starts[kept], rows[kept], ends[kept], np.maximum.accumulate(reach[kept])
            found = []
            for part in np.split(np.arange(len(starts)), np.flatnonzero(starts[1:] >= reach[:-1]) + 1):
                first, last, row, end = starts[part[0]], reach[part[-1]], rows[part[0]], ends[part[0]]
                for s in range(first, starts[part[-1]] + 1, STRETCH):
                    found.append((row, s - firsts[row], end - s, all_shingles[s : min(last, s + STRETCH + longest)].view(np.int64)))
            at, start, rest, shingles = zip(*found, strict=True)
            yield pa.record_batch(
                [batch.column("key").take(pa.array(at)), pa.array(start, pa.int64()), pa.array(rest, pa.int64()), pa.array(shingles, pa.list_(pa.int64()))],
                names=["key", "start", "rest", "shingles"],
            )

    return docs.mapInArrow(tidy(run), f"key {docs.schema['key'].dataType.simpleString()}, start long, rest long, shingles array<long>")


def best_window(shingles: np.ndarray, rest: int, item: np.ndarray) -> tuple[int, float]:
    """Start and weighted similarity of the window most like ``item``, the first of equal ones."""
    values, counts = np.unique(item, return_counts=True)
    which = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
    starts = np.flatnonzero(values[which] == shingles)
    if not len(starts):
        return 0, 0.0
    # A shingle counts in the windows around it that don't have it as often as the item already.
    order = starts[np.argsort(which[starts], kind="stable")]
    kind = which[order]
    earlier = np.arange(len(order)) - counts[kind]
    full = (earlier >= 0) & (kind[earlier] == kind)
    since = np.maximum(np.where(full, order[earlier] + 1, 0), order - len(item) + 1)
    common = np.cumsum(np.bincount(since, minlength=len(shingles) + 1) - np.bincount(order + 1, minlength=len(shingles) + 1))[starts]
    similarity = common / (np.minimum(len(item), rest - starts) + len(item) - common)
    best = int(similarity.argmax())
    return int(starts[best]), float(similarity[best])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(k) for k in ("shingles", "rest", "item_shingles"))
        found = [best_window(a.values.to_numpy(), rest.as_py(), b.values.to_numpy()) for a, rest, b in zip(*columns, strict=True)]
        starts = np.array([s for s, _ in found], np.int64) + batch.column("start").to_numpy()
        yield pa.record_batch(
            [batch.column("key"), batch.column("item_id"), pa.array(starts), batch.column("words"), pa.array([x for _, x in found], pa.float64())],
            names=["key", "item_id", "start", "words", "similarity"],
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str | Column = "doc_id") -> DataFrame:
    """The benchmark items in documents: key, item_id, start and words of the best window, similarity.

    ``docs`` has text and the key column, ``benchmark`` item_id and text. NULL and
    empty texts and items of fewer than five words match nothing. Rows with the
    same key count as one document. Other columns are ignored.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_or_empty("text").alias("text"))
        .mapInArrow(tidy(_describe_items), "item_id long, words int, item_shingles array<long>").where(F.col("words") >= WORDS)
        .withColumn("item", F.monotonically_increasing_id()), "benchmark",
    )
    lengths = np.array(sorted(r.words for r in items.select("words").distinct().collect()), np.int64)
    texts = docs.select((F.col(key) if isinstance(key, str) else key).alias("key"), text_or_empty("text").alias("text"))
    # Stored, as the numbers of the rows must stay the same.
    found = stored(_stretches(texts, _marks(items), lengths).withColumn("stretch", F.monotonically_increasing_id()), "stretches")
    keys = stored(_keys(items), "benchmark-keys")
    pairs = found.select("stretch", F.explode("shingles").alias("shingle")).join(keys, "shingle").select("stretch", "item").distinct()
    schema = f"key {found.schema['key'].dataType.simpleString()}, item_id long, start long, words int, similarity double"
    candidates = pairs.join(found, "stretch").join(items, "item")
    compared = candidates.select("key", "item_id", "start", "rest", "words", "shingles", "item_shingles").mapInArrow(tidy(_compared), schema)
    best = F.max_by(F.struct("start", "words", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return compared.where(F.col("similarity") >= SIMILARITY).groupBy("key", "item_id").agg(best).select("key", "item_id", "best.*")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without benchmark items, with the same columns.

    Documents are matched by their text, so repeated and missing ids do no harm.
    """
    mark = F.unhex(F.md5(text_or_empty("text")))
    # Stored, so that its size is known: few keys are broadcast and the documents stay where they are.
    leaked = stored(find_leaks(docs, benchmark, mark).select("key").distinct(), "leaked")
    rows = docs.select(F.struct("*").alias("row"), mark.alias("mark"))  # packed, so that no column name can clash
    return rows.join(leaked, F.col("mark") == F.col("key"), "left_anti").select("row.*")
