"""Common lines: lines that many documents share go from all but one of them.

What is known about lines is kept in levelled runs. A run is a Parquet folder
sorted by line key that holds, for each key, the number of documents and the
largest doc_id. Batches of documents come in descending doc_id order. A batch
leaves out the keys that a run has already settled (enough documents seen, so
the holder is known), and adds a run of its own; full levels are compacted into
one run of the next level. Only SQL functions are used.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.llm.common import stored, text_or_empty
from vidlytics.session import run_dir

LEAST_CHARS = 40
LEAST_DOCS = 5
BATCHES = 4
RUNS_PER_LEVEL = 3
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """Hash of a line without outer white space and with A-Z in lower case; NULL for short lines."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() would also change other alphabets' letters.
    lowered = F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))
    return F.when(F.length(bare) >= LEAST_CHARS, F.unhex(F.md5(lowered)))


class LineRuns:
    """Levelled sorted runs of line keys in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None, least_docs: int = LEAST_DOCS):
        self.spark, self.least_docs = spark, least_docs
        self.folder = folder or run_dir(spark, "line-runs")
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        path = f"{self.folder}/level-{level}-run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        self.levels[level].append(self.spark.read.schema(run.schema).parquet(path))
        if len(self.levels[level]) >= RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("holder").alias("holder"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch (doc_id, key: one row for each document and key) whose doc_ids are below those added before."""
        batch = lines.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("holder"))
        for run in (run for level in self.levels for run in level):
            batch = batch.join(run.where(F.col("n_docs") >= self.least_docs).select("key"), "key", "left_anti")
        self._write(batch, 0)

    def common(self) -> DataFrame:
        """Keys found in at least ``least_docs`` documents, with the largest doc_id as holder."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("n_docs") >= self.least_docs).select("key", "holder")


def drop_common_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """doc_id, n_lines, n_dropped and the kept text of each row of ``docs`` (doc_id, text).

    A NULL or empty text is one empty line. Rows that repeat a doc_id count as one
    document and lose the same lines; a NULL doc_id never holds a line and keeps
    its own. Other columns are ignored.
    """
    spark = docs.sparkSession
    whole = docs.select("doc_id", text_or_empty("text").alias("text"))
    keys = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), line_key), lambda k: k.isNotNull()))
    lines = stored(whole.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(keys).alias("key")), "line-keys")
    runs = LineRuns(spark)
    bounds = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) or []
    edges = [None, *sorted({int(x) for x in bounds}, reverse=True), None]
    for above, least in zip(edges, edges[1:], strict=False):
        batch = lines if least is None else lines.where(F.col("doc_id") >= least)
        runs.add((batch if above is None else batch.where(F.col("doc_id") < above)).distinct())
    dropped = (
        lines.join(runs.common(), "key").where(F.col("doc_id") != F.col("holder"))
        .groupBy("doc_id").agg(F.collect_set("key").alias("gone"))
    )
    all_lines = whole.join(dropped, "doc_id", "left").select("doc_id", "gone", F.split("text", "\n").alias("lines"))
    stays = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("gone", line_key(x)), F.lit(False)))
    kept = all_lines.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.when(F.isnull("gone"), F.col("lines")).otherwise(stays).alias("kept"))
    return kept.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
