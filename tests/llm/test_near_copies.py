"""Near copies against comparing all documents, and signatures against one token at a time."""

from __future__ import annotations

import random

import numpy as np
import pytest
from rows import ODD, WORDS, frame
from test_search_operators import linked_groups

from vidlytics.llm.common import texts_of
from vidlytics.llm.near_copies import REGISTERS, draws, near_copies, signatures


def chains():
    """Made-up copies of a few texts, each with some words changed, so that many lie close to the limit and link only through others."""
    rng = random.Random(11)
    rows = []
    for group in range(4):
        base = [f"{rng.choice(WORDS)}{rng.randrange(80)}" for _ in range(150)]
        for i in range(60):
            words = list(base)
            for k in rng.sample(range(150), rng.randrange(0, 8)):
                words[k] = f"new{group}x{i}"
            rows.append((1000 + 100 * group + i, " ".join(words).upper() if i % 2 else " ".join(words), "v"))
            if i % 20 == 19:
                base = words  # the next copies start from this one
    return rows


@pytest.fixture(scope="module", params=["odd rows", "sf0.01"])
def docs(request, spark, data_dir):
    return frame(spark, ODD + chains()) if request.param == "odd rows" else texts_of(spark, f"{data_dir}/sf0.01")


def test_near_copies(docs):
    want = {i: (n, c, i == c) for i, (n, c) in linked_groups(docs, words=3, percent=85).items()}
    assert {r.doc_id: tuple(r)[1:] for r in near_copies(docs).collect()} == want


def test_signatures_equal_those_of_single_tokens():
    rng = np.random.default_rng(1)
    sets = [rng.integers(1, 1 << 63, n, dtype=np.uint64) for n in (1, 2, 30, 400, 5000)]
    for tokens, found in zip(sets, signatures(sets), strict=True):
        least = [2**64] * REGISTERS
        ranks = [draws(tokens, rank) for rank in range(REGISTERS)]
        for i in range(len(tokens)):
            order = list(range(REGISTERS))
            for rank in range(REGISTERS):
                if rank << 32 > max(least):
                    break
                place, value = int(ranks[rank][0][i]), int(ranks[rank][1][i])
                order[rank], order[place] = order[place], order[rank]
                least[order[rank]] = min(least[order[rank]], value)
        assert found.tolist() == least


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    tokens = rng.integers(1, 1 << 63, (200, 300), dtype=np.uint64)
    one, two = signatures(list(tokens[:, :250])), signatures(list(tokens[:, 50:]))
    assert abs((one == two).mean() - 200 / 300) < 0.01


def test_no_documents(spark):
    assert near_copies(frame(spark, [])).count() == 0
