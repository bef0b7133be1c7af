"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.session import run_dir

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs only its running tasks, and
    several later passes read the stored rows instead of recomputing them.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote for itself and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def texts_of(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text, so that long texts do not add up in memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        yield batch.slice(start)


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can do so.

    Python workers outlive their tasks. What they keep for later would add up
    with the needs of other stages on the same executor.
    """
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def tidy(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, releasing memory at the end of each task."""

    def tidied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return tidied


class Memo:
    """A bounded cache of the results for strings seen lately.

    Two generations: when the younger one is full, the older one is dropped, so
    frequent strings stay and rare ones go.
    """

    def __init__(self, most: int = 400_000):
        self.most, self.young, self.old = most, {}, {}

    def missing(self, keys: Iterable[str]) -> list[str]:
        """Keys of ``keys`` without a result; results of the older generation move to the younger."""
        if len(self.young) > self.most:
            self.old, self.young = self.young, {}
        out = []
        for k in set(keys).difference(self.young):
            if (v := self.old.get(k)) is None:
                out.append(k)
            else:
                self.young[k] = v
        return out
