"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from k-means on integer components, so results are exact and
the same however the table is partitioned. After the first pass most parts need
no search: each keeps its closest other entries with lower bounds on their
distances, in order, and one outer bound for all the rest. When entries move,
the bounds shrink by as much; only entries whose bound no longer excludes them
are measured, in integers. The lists get shorter as the codebooks settle.

Vectors are never shuffled or collected. Each pass writes the vectors with
their bounds; what leaves a task are sums for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.common import discard
from vidlytics.session import run_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 1 << 24  # integer components are kept within this size, so that squared distances fit 64 bits
LISTED, FEWEST = 4, 2  # entries with bounds of their own, at first and at least
ENOUGH = 0.9  # the lists are as long as this share of the parts needs
FAR = np.iinfo(np.int32).max

STATE = pa.schema(
    [("vec_id", pa.int64()), ("label", pa.string()), ("vector", pa.list_(pa.int32())), ("code", pa.list_(pa.int16())), ("near", pa.list_(pa.int16()))]
    + [("bounds", pa.list_(pa.int32())), ("error", pa.int64()), ("sums", pa.list_(pa.int64())), ("needed", pa.list_(pa.int64()))]
)
STATE_SQL = (
    "vec_id long, label string, vector array<int>, code array<short>, near array<short>, bounds array<int>, "
    "error long, sums array<long>, needed array<long>"
)


class Nearest(NamedTuple):
    """The nearest entry of each part, its squared distance, the entries listed next to it, and the bounds: one for each and the outer one."""

    code: np.ndarray
    error: np.ndarray
    near: np.ndarray
    bounds: np.ndarray


def integers(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def below(squares: np.ndarray) -> np.ndarray:
    """Integers not above the roots of ``squares``."""
    return np.floor(np.sqrt(squares.astype(np.float64)) * (1 - 1e-15)).astype(np.int64)


def measure_all(x: np.ndarray, book: np.ndarray, listed: int) -> Nearest:
    """Compares each row of ``x`` with every entry."""
    squares = ((x[:, None] - book[None]) ** 2).sum(axis=2)
    order = np.argsort(squares, axis=1, kind="stable")  # of equal entries the lower one
    squares = np.take_along_axis(squares, order, axis=1)
    near, bounds = np.zeros((len(x), listed), np.int64), np.full((len(x), listed + 1), FAR, np.int64)
    near[:, : len(book) - 1] = order[:, 1 : listed + 1]
    bounds[:, : len(book) - 1] = below(squares[:, 1 : listed + 2])
    return Nearest(order[:, 0], squares[:, 0], near, bounds)


def measure_unsure(x: np.ndarray, book: np.ndarray, old: Nearest, moves: np.ndarray) -> tuple[Nearest, np.ndarray]:
    """The nearest entries after each entry moved by at most ``moves``, and how many of the listed ones each row needed (or all)."""
    listed, rows = old.near.shape[1], np.arange(len(x))
    code, near = old.code.copy(), old.near.copy()
    bounds = np.maximum(0, old.bounds - np.column_stack([moves[near], np.full(len(x), moves.max())]))
    error = ((x - book[code]) ** 2).sum(axis=1)
    unsure = bounds[:, :-1] ** 2 <= error[:, None]
    exact = np.full(near.shape, np.iinfo(np.int64).max)
    at = np.nonzero(unsure)
    exact[at] = ((x[at[0]] - book[near[at]]) ** 2).sum(axis=1)
    bounds[at] = below(exact[at])

    least = exact.min(axis=1)
    place = np.where(exact == least[:, None], near, len(book)).argmin(axis=1)
    entry = near[rows, place]
    swap = np.flatnonzero((least < error) | ((least == error) & (entry < code)))
    near[swap, place[swap]], bounds[swap, place[swap]] = code[swap], below(error[swap])
    code[swap], error[swap] = entry[swap], least[swap]

    rest = bounds[:, -1] ** 2 <= error
    for kept, new in zip((code, error, near, bounds), measure_all(x[rest], book, listed), strict=True):
        kept[rest] = new
    order = np.argsort(bounds[:, :-1], axis=1, kind="stable")
    bounds[:, :-1] = np.take_along_axis(bounds[:, :-1], order, axis=1)
    return Nearest(code, error, np.take_along_axis(near, order, axis=1), bounds), np.where(rest, listed + 1, unsure.sum(axis=1))


def shortened(old: Nearest, listed: int) -> Nearest:
    """Lists of at most ``listed`` entries; the outer bound then holds for the others too."""
    return old._replace(near=old.near[:, :listed], bounds=np.column_stack([old.bounds[:, :listed], old.bounds[:, listed:].min(axis=1)]))


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = values.reshape(len(values), -1)
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()).cast(kind))


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, PARTS, -1)


def _pass(table: DataFrame, path: str, books: np.ndarray, moves: np.ndarray | None, listed: int) -> DataFrame:
    """Assigns all parts, adds a row with sums for each task, and stores both; ``moves`` is None where there are no bounds yet."""
    entries, width = books.shape[1:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needed = np.zeros((PARTS, entries, width + 1), np.int64), np.zeros(ENTRIES + 1, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _column(batch, "vector")
            if moves is not None:
                code, near, bounds = (_column(batch, c) for c in ("code", "near", "bounds"))
            found = []
            for p in range(PARTS):
                if moves is None or entries < listed + 2:
                    found.append(measure_all(x[:, p], books[p], listed))
                else:
                    old = shortened(Nearest(code[:, p, 0], code[:, p, 0], near[:, p], bounds[:, p]), listed)
                    new, depth = measure_unsure(x[:, p], books[p], old, moves[p])
                    found.append(new)
                    needed += np.bincount(depth, minlength=len(needed))
                np.add.at(sums[p], found[p].code, np.column_stack([x[:, p], np.ones(len(x), np.int64)]))
            new = Nearest(*(np.stack(c, axis=1) for c in zip(*found, strict=True)))
            columns = [batch.column("vec_id"), batch.column("label"), _lists(x, pa.int32()), _lists(new.code, pa.int16()), _lists(new.near, pa.int16())]
            columns += [_lists(new.bounds, pa.int32()), pa.array(new.error.sum(axis=1)), *(pa.nulls(len(x), pa.list_(pa.int64())) for _ in range(2))]
            yield pa.record_batch(columns, schema=STATE)
        yield pa.RecordBatch.from_pylist([{"sums": sums.ravel().tolist(), "needed": needed.tolist()}], STATE)

    table.mapInArrow(run, STATE_SQL).write.parquet(path)
    return table.sparkSession.read.schema(STATE_SQL).parquet(path)


def _total(table: DataFrame, column: str) -> np.ndarray:
    """Element-wise sum of the arrays in a column; as many rows as the arrays have elements."""
    places = table.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("at", "n"))
    return np.array([n for _, n in sorted(map(tuple, places.groupBy("at").agg(F.sum("n")).collect()))])


def _vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """Whole vectors as integers, all of the same length, and the length of a part."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    kept = kept.where(F.col("embedding").isNotNull() & ~bad)
    width = -(-max(1, kept.agg(F.max(F.size("embedding"))).first()[0] or 0) // PARTS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            lengths = np.diff(column.offsets.to_numpy())
            x = np.zeros((batch.num_rows, PARTS * width), np.int64)
            x[np.arange(PARTS * width) < lengths[:, None]] = integers(column.flatten().to_numpy())
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), _lists(x, pa.int32())], schema=pa.schema(list(STATE)[:3]))

    return kept.mapInArrow(run, "vec_id long, label string, vector array<int>"), width


def compress_vectors(table: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors of ``table`` (vec_id, embedding, label), and the codebooks (part, entry, position).

    The codes have vec_id, label, code (an entry number for each of the 8 parts)
    and error (squared distance to what the code stands for). Codebooks start as
    the vectors with the 16 smallest vec_ids.

    Rows whose vector is NULL or has a NULL or non-finite component are left
    out. Shorter vectors are filled up with zeros to the longest one's length,
    and to a multiple of 8. Components beyond 4,096 count as that. Rows that
    repeat a vec_id are vectors of their own; one without a vec_id never starts
    a codebook unless there are fewer than 16 others. With fewer than 16 vectors
    the codebooks are smaller; an empty table gives no codes. Other columns are
    ignored.
    """
    vectors, width = _vectors(table)
    first = [r.vector for r in vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()]
    books = np.array(first, np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    if not first:
        return vectors.select("vec_id", "label", F.lit(None).cast("array<short>").alias("code"), F.lit(0).cast("long").alias("error")), books
    base = run_dir(table.sparkSession, "vector-codes")
    state, moves, listed = vectors, None, LISTED
    for n in range(ROUNDS):
        state = _pass(state, f"{base}/{n}", books, moves, listed)
        if n:
            discard(table.sparkSession, f"{base}/{n - 1}")  # the vectors and bounds of the round before
            share = np.cumsum(_total(state, "needed"))
            listed = min(listed, max(FEWEST, int(np.argmax(share >= ENOUGH * share[-1]))))
        sums = _total(state, "sums").reshape(PARTS, -1, width + 1)
        new = np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(1, sums[..., -1:]), books)
        moves = np.where((new == books).all(axis=2), 0, below(((new - books) ** 2).sum(axis=2)) + 1)
        books, state = new, state.where("sums IS NULL")
    return _pass(state, f"{base}/{ROUNDS}", books, moves, listed).where("sums IS NULL").select("vec_id", "label", "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, in order."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_digests(table: DataFrame) -> DataFrame:
    """vec_id, code (two hex digits for each part), error, label_error (of all vectors with the same label), codebooks_sha256."""
    codes, books = compress_vectors(table)
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    text = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", text.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
