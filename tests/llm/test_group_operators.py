"""Operators that compare documents with each other, against brute force on the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from rows import ODD, frame

from vidlytics.llm.common import texts_of
from vidlytics.llm.line_dedup import drop_common_lines
from vidlytics.llm.mixing import mix, mixed_documents

LINE = "A line that is long enough to be looked at, Number One"
LINES = [(100 + i, f"own {i}\n  {LINE.upper() if i % 2 else LINE}\t\n{LINE}\nshort\n", "l") for i in range(6)]
LINES += [(200 + i, "Une ligne assez longue pour être regardée ici É" + "\n" * i, "l") for i in range(4)] + [(210, "Une ligne assez longue pour être regardée ici é", "l")]


@pytest.fixture(scope="module", params=["odd rows", "sf0.01"])
def docs(request, spark, data_dir):
    return frame(spark, ODD + LINES) if request.param == "odd rows" else texts_of(spark, f"{data_dir}/sf0.01")


def test_common_lines(docs):
    def key(line):
        bare = line.strip(" \t\n\x0b\x0c\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), bare) if len(bare) >= 40 else None

    rows, holders = docs.collect(), defaultdict(set)
    for r in rows:
        for line in (r.text or "").split("\n"):
            if key(line) and r.doc_id is not None:
                holders[key(line)].add(r.doc_id)
    want = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if r.doc_id is None or not key(x) or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        want[(r.doc_id, len(lines), len(lines) - len(kept), "\n".join(kept))] += 1
    assert Counter(tuple(r) for r in drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()) == want
    assert any(n for _, _, n, _ in want)


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by repeated sharing of what is above the limits."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while free and left > 1e-6:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        for s in full:
            target[s] = most * sizes[s]
        free -= full
    return target


def test_mix(docs):
    rows = mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    sizes, taken = Counter(), Counter()
    for r in docs.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    targets, longest = shares(sizes), Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        longest[r.source] = max(longest[r.source], r.size)
    assert len(rows) == docs.count()
    assert all(abs(taken[s] - targets[s]) <= 1.5 * longest[s] for s in sizes)


def test_mixed_documents_keep_their_columns_and_repeat(docs):
    again = [hashlib.md5(str(sorted(map(str, mixed_documents(docs).collect()))).encode()).hexdigest() for _ in range(2)]
    assert again[0] == again[1]
    assert mixed_documents(docs).columns == docs.columns


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert drop_common_lines(empty).count() == mix(empty).count() == 0
