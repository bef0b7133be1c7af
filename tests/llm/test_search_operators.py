"""Searches over all documents, against brute force on the same rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import ODD, WORDS, frame

import corpus_pipeline
from vidlytics.llm.common import texts_of
from vidlytics.llm.decontamination import clean_documents, find_leaks
from vidlytics.llm.secrets import PATTERNS, Field, find_secrets, secrets_digest, train
from vidlytics.llm.similar_documents import distinct_documents, similar_documents


def variants():
    """Made-up copies of one text with a few words changed each, and texts that share a long passage only."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(200)]
    rows = [(300, " ".join(base), "v")]
    for i in range(1, 40):
        words = list(base)
        for k in rng.sample(range(200), rng.randrange(1, 6)):
            words[k] = f"changed{i}"
        rows.append((300 + i, " ".join(words).title() if i % 3 else " ".join(words), "v"))
    for i in range(12):
        rows.append((400 + i, " ".join([f"own{i}x{k}" for k in range(30)] + base[:60]), "p"))
    return rows


@pytest.fixture(scope="module", params=["odd rows", "sf0.01"])
def docs(request, spark, data_dir):
    return frame(spark, ODD + variants()) if request.param == "odd rows" else texts_of(spark, f"{data_dir}/sf0.01")


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def linked_groups(docs, words=5, percent=80):
    """Size of the shingle set and group of each document, by comparing all pairs with a common shingle."""
    sets = {r.doc_id: shingles(r.text, words) for r in docs.collect() if r.doc_id is not None}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders, common = defaultdict(list), Counter()
    for i in sorted(sets):
        for s in sets[i]:
            common.update((j, i) for j in holders[s])
            holders[s].append(i)
    for (i, j), n in common.items():
        if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_similar_documents(docs):
    want = linked_groups(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()} == want
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect() if r.doc_id is not None) == Counter({c for _, c in want.values()})


def test_similar_documents_with_common_passages(spark):
    """Texts made up for the test: all share a passage, and variants lie on both sides of the limit."""
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage, texts = words(40), []
    for size in (60, 200, 400, 900):
        for _ in range(12):
            text = [*words(size // 2), *passage, *words(size // 2)]
            texts.append(text)
            for changes in (0.015, 0.02, 0.023, 0.026):
                variant = list(text)
                for i in rng.sample(range(len(text)), int(changes * len(text))):
                    variant[i] = "changed"
                texts.append(variant)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    want = linked_groups(rows)
    assert 60 < len({c for _, c in want.values()}) < 200
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(rows).collect()} == want


def test_benchmark_leaks(spark, data_dir):
    docs, items = texts_of(spark, f"{data_dir}/sf0.01"), texts_of(spark, f"{data_dir}/sf0.01", "benchmark")
    leaks = {(r.key, r.item_id) for r in find_leaks(docs, items).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    whole = {(i, b.item_id) for b in items.collect() for i, t in texts.items() if b.text in t}
    assert whole and whole <= leaks
    marks = {b.item_id: shingles(b.text) for b in items.collect()}
    assert all(len(marks[item] & shingles(texts[i])) >= 0.8 * len(marks[item]) for i, item in leaks)
    kept = {r.doc_id for r in clean_documents(docs, items).collect()}
    assert kept == set(texts) - {i for i, _ in leaks}


def test_benchmark_leaks_in_odd_rows(spark):
    item = " ".join(f"word{i}" for i in range(40))
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    cut = " ".join(item.split()[2:])  # still most of the item
    rows = [*ODD, (50, f"before {item} after", "a"), (51, f"before {cut.upper()}", "a"), (52, item[:100], "a"), (None, item, None)]
    assert {(r.key, r.item_id) for r in find_leaks(frame(spark, rows), items).collect()} == {(50, 1), (51, 1), (None, 1)}
    assert clean_documents(frame(spark, rows), items).count() == len(rows) - 3
    assert find_leaks(frame(spark, []), items).count() == find_leaks(frame(spark, rows), items.limit(0)).count() == 0


def best_similarity(words, item):
    """The highest weighted similarity of ``item`` and any window of as many words, trying all."""

    def counted(part):
        return Counter(tuple(part[i : i + 5]) for i in range(len(part) - 4))

    want = counted(item)
    return max((counted(words[i : i + len(item)]) & want).total() / (counted(words[i : i + len(item)]) | want).total() for i in range(len(words) - 4))


def leaks_by_trying_all(docs, items):
    return {(i, k) for i, words in docs.items() for k, item in items.items() if best_similarity(words, item) >= 0.8}


def leaks_found(spark, docs, items):
    rows, benchmark = ([(i, " ".join(words)) for i, words in x.items()] for x in (docs, items))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    return {(r.key, r.item_id) for r in found.collect()}


def test_benchmark_items_that_overlap_or_lie_in_each_other(spark):
    text = [f"w{i}" for i in range(120)]
    items = {1: text[:50], 2: text[40:90], 3: text[55:75], 4: text[30:120], 5: text[10:20] * 3}
    docs = {1: text[20:90], 2: ["before", *text[35:95], "after"], 3: text[50:80], 4: text, 5: text[45:70] + text[10:20] * 4, 6: text[60:70]}
    want = leaks_by_trying_all(docs, items)
    assert {(1, 2), (2, 2), (2, 3), (3, 3), (4, 4), (5, 5)} <= want
    assert leaks_found(spark, docs, items) == want


def test_benchmark_items_without_their_last_words(spark):
    """Made-up items, cut so that they are just above the limit of similarity."""
    rng = random.Random(7)
    items, docs = {}, {}
    for i in range(300):
        size = (30, 40, 100, 400)[i % 4]
        items[i] = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        cut = items[i][: size - int(0.1 * (size - 4))]
        docs[i] = [f"before{i}", *cut, *(f"after{i}x{k}" for k in range(size))]
    assert all(0.8 <= best_similarity(docs[i][:450], items[i]) <= 0.87 for i in range(0, 300, 25))
    assert leaks_found(spark, docs, items) == {(i, i) for i in items}


def test_secret_patterns(docs):
    want = Counter()
    for r in docs.collect():
        spans = []
        for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r.text or "", re.I | re.A):
            spans += [(m.start(), 0, m.end())] * (len(m[2]) >= 6)
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", r.text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", r.text or "") if len(m[0]) >= 24]
        listed = ",".join(f"{tuple(PATTERNS)[k]}:{a}:{b}" for a, k, b in sorted(spans))
        want[(r.doc_id, *(sum(k == j for _, k, _ in spans) for j in range(3)), hashlib.sha256(listed.encode()).hexdigest())] += 1
    assert Counter(tuple(r) for r in secrets_digest(docs).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()) == want


def test_the_field_finds_secrets_without_a_pattern(spark):
    rng = random.Random(1)

    def made_up(n=18):  # invented credentials
        return "".join(rng.choice("abcdefghkmnpqrstuvwxyz0123456789ABCDEFGH") for _ in range(n))

    def text(middle):
        return " ".join(rng.choices(WORDS, k=20) + [middle] + rng.choices(WORDS, k=20))

    known = [(i, text(f"password={made_up()}" if i % 2 else rng.choice(WORDS)), "a") for i in range(200)]
    hidden = {1000 + i: made_up() for i in range(50)}
    rows = known + [(i, text(f"credential: {s}"), "a") for i, s in hidden.items()]
    found = {r.doc_id: [x for x in r.spans if x.kind == "secret"] for r in find_secrets(frame(spark, rows)).collect()}
    texts = {i: t for i, t, _ in rows}
    right = sum(any(texts[i][x.start : x.end] == s for x in found[i]) for i, s in hidden.items())
    assert right >= 45 and not any(found[i] for i in range(0, 200, 2))


def test_the_field_is_trained_on_rare_secrets(spark, monkeypatch):
    """Few made-up credentials in a table far larger than the sample."""
    monkeypatch.setattr("vidlytics.llm.secrets.SAMPLE_DOCS", 20)
    text = " ".join(WORDS)
    rows = [(i, f"{text} password=x7Kq{i}Zp {text}" if i in (123, 777) else f"{text} {i}", "a") for i in range(2000)]
    assert train(frame(spark, rows)) is not None
    assert train(frame(spark, rows[:100])) is None


def test_decoding_equals_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    field = Field(rng.normal(size=(15, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 1 << 15, 5)
    bits = (features[:, None] >> np.arange(15)) & 1

    def score(path):
        return sum((bits[i] @ field.emission)[s] for i, s in enumerate(path)) + sum(field.transition[a, b] for a, b in zip((0, *path), (*path, 0), strict=True))

    paths = [tuple(map(int, np.unravel_index(k, (3,) * 5))) for k in range(3**5)]
    assert tuple(field.decode(features)) == max(paths, key=score)


def test_pipeline(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = texts_of(spark, folder)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    result = corpus_pipeline.run(spark, folder)
    assert result.count() > 0 and set(r.doc_id for r in result.collect()) <= {r.doc_id for r in docs.collect()}
