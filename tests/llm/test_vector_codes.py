"""Vector codes against plain k-means with Python integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from vidlytics.llm.common import texts_of
from vidlytics.llm.vector_codes import code_digests

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def expected(rows):
    """Rows of (vec_id, embedding, label) as the operator returns them."""
    kept = [(i, [math.floor(4096 * x) for x in v], k) for i, v, k in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = -(-max((len(v) for _, v, _ in kept), default=1) // 8)
    kept = [(i, v + [0] * (8 * size - len(v)), k) for i, v, k in kept]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    parts = [[v[p * size : (p + 1) * size] for _, v, _ in kept] for p in range(8)]
    books = [part[:16] for part in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry, strict=True)), n) for n, entry in enumerate(book))

    for _ in range(6):
        for p, part in enumerate(parts):
            held = [[] for _ in books[p]]
            for x in part:
                held[nearest(x, books[p])[1]].append(x)
            books[p] = [[sum(c) // len(xs) for c in zip(*xs, strict=True)] if xs else old for xs, old in zip(held, books[p], strict=True)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    found = [[nearest(part[n], book) for part, book in zip(parts, books, strict=True)] for n in range(len(kept))]
    labels = Counter()
    for (_, _, label), best in zip(kept, found, strict=True):
        labels[label] += sum(e for e, _ in best)
    return Counter((i, "".join(f"{n:02x}" for _, n in best), sum(e for e, _ in best), labels[k], digest) for (i, _, k), best in zip(kept, found, strict=True))


def odd_rows():
    rng = random.Random(9)
    rows = [(i, [round(rng.gauss(i % 5, 0.4), 2) for _ in range(24)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(400 + i, rows[i % 7][1], 3) for i in range(40)]  # repeated vectors
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan")] * 24, 1), (503, [float("inf")], 1), (504, [], None), (505, [0.5] * 21, 2)]
    return [*rows, (7, rows[7][1], 1), (7, rows[9][1], 1), (None, rows[3][1], 1), (0, [1000.0] * 24, 1)]


@pytest.mark.parametrize("rows", [odd_rows(), odd_rows()[:3], []], ids=["odd rows", "fewer than entries", "none"])
def test_codes_equal_plain_k_means(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    assert Counter(map(tuple, code_digests(table).collect())) == expected(rows)


def test_codes_of_embeddings(spark, data_dir):
    table = texts_of(spark, f"{data_dir}/sf0.01", "embeddings")
    assert Counter(map(tuple, code_digests(table).collect())) == expected([tuple(r) for r in table.select("vec_id", "embedding", "label").collect()])
