"""Finds faults in conversations and repairs their turn structure at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. A generalised LR parser reads the turns with
four edits: keep a turn, give it another role, delete it, insert an empty one.
All ways to read a conversation share one graph of stacks; stacks with equal
tops are merged, and the one with the least (cost, audit) stays.

The parser reads a conversation in segments, each from every stack top, so the
turns of one very long conversation are parsed by many tasks. Joining segments
only adds up costs. Texts take no part in this; they are read once more, in
order and as a stream, to be repaired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.common import stored

# What each stack top accepts, and the top after it. The tops: nothing yet, a system turn, a user turn that waits for its answer, and
# whole pairs (an assistant turn completes a pair at once, so shifting it and reducing the rule are one step).
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
NEEDED = {0: "u", 1: "u", 2: "a", 3: "u"}  # the role that an inserted or changed turn gets
OPEN = {0: 0, 1: 2, 2: 1, 3: 0}  # turns to insert at the end
ROLES = {"u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SEGMENT = 1000  # turns that are parsed at once
BATCH = 2_000_000  # characters of repaired text for each Arrow batch

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def offer(tops: dict[int, tuple[int, str]], top: int, cost: int, audit: str) -> None:
    """Merge a stack into those with the same top."""
    if top not in tops or (cost, audit) < tops[top]:
        tops[top] = (cost, audit)


@lru_cache(maxsize=50_000)
def parse(roles: str, faults: str) -> list[tuple[int, int, int, str]]:
    """Every (stack top before, top after, cost, audit) of a segment; roles and faults have one character for each turn.

    Turns are only inserted right before a turn that stays, or at the end: after
    deleted turns they cost the same and give the smaller audit.
    """
    out = []
    for start in SHIFT:
        tops = {start: (0, "")}
        for role, fault in zip(roles, faults, strict=True):
            after: dict[int, tuple[int, str]] = {}
            for top, (cost, audit) in tops.items():
                offer(after, top, cost + DELETE, audit + "D")
                if fault in "bd":
                    continue
                cost += TRUNCATED * (fault == "t")
                for _ in range(2):  # as it is, then with one turn inserted
                    if role in SHIFT[top]:
                        offer(after, SHIFT[top][role], cost, audit + "K")
                    top = SHIFT[top][NEEDED[top]]
                    offer(after, top, cost + RENAME, audit + "R")
                    cost, audit = cost + INSERT, audit + "I"
            tops = after
        out += [(start, top, cost, audit) for top, (cost, audit) in tops.items()]
    return out


def _codes(turns: DataFrame) -> DataFrame:
    """Turns without their texts: place in the conversation, first letter of the role, fault, and the number of equal turns."""
    bare = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    kind = F.when(bare == "", "b").when(F.right(bare, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    equal = turns.groupBy("conv_id", "turn", "role", "digest", kind.alias("fault")).agg(F.count("*").alias("times"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    return equal.withColumn("fault", F.when(seen & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))


def _segments(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Parsed segments (of ``most`` turns) of the conversations in a sorted partition, with what is needed to join them."""
    shard, number, out = TaskContext.get().partitionId(), 0, []
    key, roles, faults, turns = None, [], [], []

    def segment() -> dict:
        known = [t for t in turns if t is not None]
        reads = [{"before": b, "after": a, "cost": c, "audit": x} for b, a, c, x in parse("".join(roles), "".join(faults))]
        return {
            "conv_id": key, "shard": shard, "number": number, "roles": roles[0] + roles[-1], "blank": faults.count("b"), "duplicate": faults.count("d"),
            "truncated": faults.count("t"), "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles)),
            "first": known[0] if known else None, "last": known[-1] if known else None, "turns": len(set(known)), "reads": reads,
        }

    for batch in batches:
        for conv, turn, role, fault, times in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault", "times")), strict=True):
            for copy in range(times):
                if roles and (conv != key or len(roles) >= most):
                    out.append(segment())
                    number += 1
                    roles, faults, turns = [], [], []
                key = conv
                roles.append(role[:1] if role[:1] in ("s", "u", "a") else "-")
                faults.append("d" if copy and fault != "b" else fault)
                turns.append(turn)
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, SEGMENTS)
                out = []
    if roles:
        out.append(segment())
    yield pa.RecordBatch.from_pylist(out, SEGMENTS)


SEGMENTS = pa.schema(
    [("conv_id", pa.int64()), ("shard", pa.int64()), ("number", pa.int64()), ("roles", pa.string())]
    + [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "first", "last", "turns")]
    + [("reads", pa.list_(pa.struct([("before", pa.int64()), ("after", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])))]
)
COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation, from its segments in order."""
    schema = pa.schema([(c, pa.string() if c == "audit" else pa.int64()) for c in ("conv_id", "gaps", *COUNTS, "cost", "audit")])
    held, tops = None, {}

    def report() -> dict:
        cost, audit = min((cost + INSERT * OPEN[top], audit + "I" * OPEN[top]) for top, (cost, audit) in tops.items())
        gaps = held["last"] - held["first"] + 1 - held["turns"] if held["turns"] else 0
        return {"conv_id": held["conv_id"], "gaps": gaps, **{c: held[c] for c in COUNTS}, "cost": cost, "audit": audit}

    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if held is None or row["conv_id"] != held["conv_id"]:
                if held:
                    out.append(report())
                held, tops = row, {0: (0, "")}
            else:
                for c in COUNTS:
                    held[c] += row[c]
                held["illegal"] += held["roles"][1] + row["roles"][0] not in ("su", "ua", "au")
                held["roles"] = row["roles"]
                if row["turns"]:  # a turn number may lie on both sides of the cut
                    held["turns"] += row["turns"] - (row["first"] == held["last"])
                    held["first"] = row["first"] if held["first"] is None else held["first"]
                    held["last"] = row["last"]
            after: dict[int, tuple[int, str]] = {}
            for read in row["reads"]:
                if read["before"] in tops:
                    cost, audit = tops[read["before"]]
                    offer(after, read["after"], cost + read["cost"], audit + read["audit"])
            tops = after
        yield pa.RecordBatch.from_pylist(out, schema)
    if held:
        yield pa.RecordBatch.from_pylist([report()], schema)


def _plain(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    plain = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    return plain.withColumn("digest", F.unhex(F.md5("text")))


def inspect_conversations(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """Faults of each conversation of ``turns`` (conv_id, turn, role, text), and the cheapest repair.

    conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (turns by their first fault), illegal (neighbours whose
    roles may not follow each other), cost and audit: the initials of the edits
    (Keep, Rerole, Delete, Insert) in order, the ASCII-least of equal cost.

    A NULL role or text counts as one space, so such a text is blank and such a
    role is never kept; NULL turns come first and leave no gap; turns with the
    same number are ordered by role and text hash; rows without a conv_id are
    one conversation. Texts of any length are only hashed. Other columns are
    ignored, and an empty table gives no rows.
    """
    ordered = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    codes = _codes(_plain(turns)).repartitionByRange(*ordered).sortWithinPartitions(*ordered)
    kinds = ", ".join(f"{c} long" for c in ("blank", "duplicate", "truncated", "illegal", "first", "last", "turns"))
    reads = "reads array<struct<before: long, after: long, cost: long, audit: string>>"
    segments = codes.mapInArrow(lambda batches: _segments(batches, segment), f"conv_id long, shard long, number long, roles string, {kinds}, {reads}")
    order = ("conv_id", "shard", "number")
    return stored(segments.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_joined, REPORT), "conversation-reports")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """(conv_id, role, text) of repaired turns; the audit of a conversation comes before its turns."""
    key, audit, at, top = None, "", 0, 0

    def inserted() -> Iterator[tuple[int | None, str, str]]:
        nonlocal at, top
        while audit[at : at + 1] == "I":
            yield key, ROLES[NEEDED[top]], ""
            at, top = at + 1, SHIFT[top][NEEDED[top]]

    for batch in batches:
        for conv, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                yield from inserted()
                key, audit, at, top = conv, text, 0, 0
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            new = role[0] if edit == "K" else NEEDED[top]
            yield key, role if edit == "K" else ROLES[new], text
            top = SHIFT[top][new]
    yield from inserted()


def _with_audits(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Turns in order, each conversation led by a row with its audit."""
    rows = _plain(turns).withColumn("is_turn", F.lit(True))
    none = F.lit(None)
    heads = reports.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"), none.cast("binary").alias("digest"), F.lit(False).alias("is_turn"))
    return heads.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")


def repair_conversations(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired turns of ``turns``: conv_id, turn (from 0, without gaps), role, text.

    ``reports`` comes from ``inspect_conversations`` on the same turns. An
    inserted turn has an empty text. A conversation is read as a stream, so its
    length does not matter for memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        out, size, last, turn = [], 0, object(), 0
        for conv, role, text in _repaired(batches):
            turn = turn + 1 if conv == last else 0
            last = conv
            out.append({"conv_id": conv, "turn": turn, "role": role, "text": text})
            size += len(text) + 50
            if size > BATCH:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    return _with_audits(turns, reports).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repair_digests(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``reports`` with the SHA-256 of each repaired conversation, written as ``role:text`` lines."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "repaired_sha256"]
        last, digest, ids, found = object(), None, [], []
        for conv, role, text in _repaired(batches):
            if conv == last:
                digest.update(b"\n")
            else:
                if digest:
                    ids.append(last)
                    found.append(digest.hexdigest())
                last, digest = conv, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
            if len(ids) >= 10_000:
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.string())], names=names)
                ids, found = [], []
        if digest:
            ids.append(last)
            found.append(digest.hexdigest())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.string())], names=names)

    digests = _with_audits(turns, reports).mapInArrow(run, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "id")
    joined = reports.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
