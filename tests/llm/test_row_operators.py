"""Operators that treat each document alone, against plain Python on the same texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from rows import ODD, frame
from tokenizers import Tokenizer

from vidlytics.llm.common import texts_of, tokenizer_path
from vidlytics.llm.personal_data import find_personal_data, personal_data_digest
from vidlytics.llm.quality import judge
from vidlytics.llm.sequences import UnitEncoder, crc32_of, document_digests, read_sequence, write_sequences
from vidlytics.llm.token_counts import count_tokens

# Made-up personal data for the tests.
PRIVATE = [
    (20, "Write to a.b@c.example.org_x@y.zz or @ or a@b; call +49 (30) 1234-5678 now, +1 2, ip 1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.02.255.0", "a"),
    (21, "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 12345678901234567890123 é\U0001f600 5500 0000 0000 0004", "a"),
    (22, "pay to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432, not GB82WEST12345698765433. +123456789 +1234567890123456", "a"),
]


@pytest.fixture(scope="module", params=["odd rows", "sf0.01"])
def docs(request, spark, data_dir):
    return frame(spark, ODD + PRIVATE) if request.param == "odd rows" else texts_of(spark, f"{data_dir}/sf0.01")


def keyed(rows, *columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def private_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in checks.items()}


def test_personal_data(docs):
    rows = personal_data_digest(docs).collect()
    want = Counter()
    for r in docs.collect():
        found = private_spans(r.text if r.text and len(r.text) != 50_000 else "")
        want[(r.doc_id, *map(len, found.values()), hashlib.sha256(",".join(x for k in found.values() for x in k).encode()).hexdigest())] += 1
    assert keyed(rows, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_a_text_with_very_many_matches(spark):
    """A made-up server log: its places are found without going over earlier ones again."""
    text = " ".join(f"from 10.0.{i % 256}.{i % 99} to" for i in range(40_000))
    row = personal_data_digest(frame(spark, [(1, text, "a")])).first()
    assert row.n_ip == 40_000 and row.spans == ",".join(private_spans(text)["ip"])


def test_bank_accounts_need_a_valid_checksum(spark):
    spans = personal_data_digest(frame(spark, PRIVATE)).where("doc_id = 22").first()["spans"]
    text = PRIVATE[2][1]
    found = [text[int(a) : int(b)] for k, a, b in (x.split(":") for x in spans.split(",")) if k == "iban"]
    assert found == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]


def test_bank_accounts_end_where_their_country_says(spark):
    """Made-up sentences around well-known sample accounts."""
    accounts = {
        "DE89 3704 0044 0532 0130 00 Please pay": ["DE89 3704 0044 0532 0130 00"],
        "to DE89370400440532013000 BIC COBADEFF": ["DE89370400440532013000"],
        "é NO93 8601 1117 947 2 or GB82 WEST 1234 5698 7654 32 FR14 2004 1010 0505 0001 3M02 606 X": ["NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606"],
        "Form AT12 3456 DE89 3704 0044 0532 0130 00": ["DE89 3704 0044 0532 0130 00"],
        "DE89370400440532013001 DE893704004405320130001 ZZ89370400440532013000": [],
    }
    rows = spark.createDataFrame(list(enumerate(accounts)), "doc_id long, text string")
    found = {r.doc_id: [(x.value, x.start, x.end) for x in r.iban] for r in find_personal_data(rows).collect()}
    assert found == {i: [(x, t.index(x), t.index(x) + len(x)) for x in want] for i, (t, want) in enumerate(accounts.items())}


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality(docs):
    rows = judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    want = Counter()
    for r in docs.collect():
        m = measures(r.text or "")
        want[(r.doc_id, *m, m[0] < 50 or 100 * m[4] > 50 * m[0])] += 1
    assert keyed(rows, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert not any(r.kept and r.base_failed for r in rows)


def test_a_bad_host_loses_only_documents_that_fail_a_rule(spark):
    good = " ".join(f"word{i}" for i in range(60))
    poor = good + " # # # # # # # # # #"
    rows = [(i, poor, "bad") for i in range(30)] + [(30, good, "bad"), (31, poor, "fine")] + [(40 + i, good, "fine") for i in range(30)]
    kept = {r.doc_id for r in judge(frame(spark, rows)).where("kept").select("row.doc_id").collect()}
    assert kept == {30, 31} | set(range(40, 70))


def test_clear_failures_go_on_ordinary_hosts_too(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good + (" #" * 30 if i % 20 == 0 else " #" * 7 if i % 20 == 1 else ""), f"host{i % 7}") for i in range(400)]
    judged = judge(frame(spark, rows)).select("row.doc_id", "kept", "bad_host").collect()
    assert not any(r.bad_host for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 400, 20))


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = texts_of(spark, folder, "labels").select("doc_id", "quality")
    judged = judge(texts_of(spark, folder)).select("row.doc_id", "base_failed", "kept").join(labels, "doc_id").collect()
    poor, clean = ([r for r in judged if r.quality == k] for k in (0, 1))
    assert poor and sum(r.kept for r in poor) <= 0.02 * len(poor)
    assert clean and all(r.kept or r.base_failed for r in clean)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    extra = frame(docs.sparkSession, [(90, "a<|endoftext|>B <|startoftext|><|endoftext|>x <|nothing|>", None)])
    both = docs.select("doc_id", "text").union(extra.select("doc_id", "text"))
    texts = [(r.doc_id, r.text or "") for r in both.collect()]
    counts = [len(e.ids) for e in library.encode_batch([t for _, t in texts], add_special_tokens=False)]
    want = Counter((i, len(t.encode()), n, n > 2048) for (i, t), n in zip(texts, counts, strict=True))
    assert keyed(count_tokens(both, tokenizer_path("word_bpe_49k.json")).collect(), "doc_id", "n_bytes", "n_tokens", "over_limit") == want


def test_sequences_round_trip(docs, scratch):
    file = tokenizer_path("byte_bpe_50k.json")
    manifest = write_sequences(docs, f"{scratch}/out", file)
    rows = document_digests(manifest).collect()
    library = Tokenizer.from_file(file)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    want, start, stream = Counter(), 0, []
    for (known, i, _), code in zip(texts, library.encode_batch([t for *_, t in texts], add_special_tokens=False), strict=True):
        ids = [*code.ids, 0]
        want[(i if known else None, start, len(ids), crc32_of(ids))] += 1
        start += len(ids)
        stream += ids
    assert keyed(rows, "doc_id", "start", "n_tokens", "ids_crc32") == want
    first = manifest.orderBy("shard").first()
    ids, mask = read_sequence(first.file, 0)
    n = min(first.n_tokens, 2048)
    assert ids[:n].tolist() == stream[:n] and mask.sum() == n and len(ids) == 2048


def test_new_words_go_to_the_tokenizer_together():
    file = tokenizer_path("byte_bpe_50k.json")
    library, encoder, given = Tokenizer.from_file(file), UnitEncoder(file), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    # Made-up words, some of which hold a special string, end in white space or have letters of several bytes.
    words = [f"w{i * 7919}" + ("<|endoftext|>" if i % 500 == 7 else "\u00e9x" if i % 9 == 0 else "\t" if i % 300 == 5 else "") for i in range(3000)]
    texts = [" ".join(words[:2000]), " ".join(words[2000:]), "", "a  b\n\n c "]
    ids, counts = encoder(pa.array(texts), 0)
    want = [[*x.ids, 0] for x in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == [i for x in want for i in x] and counts.tolist() == [*map(len, want)]
    assert len(given) < 1000


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    file = tokenizer_path("byte_bpe_50k.json")
    library, encoder, given = Tokenizer.from_file(file), UnitEncoder(file), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    # Made-up words, each with several marks, and places where marks, apostrophes, digits and special strings meet.
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    texts = [" " + " ".join(w + mark for w in words) for mark in ("", ",", ".", "!?", ";")]
    odd = ["don't. it's, U.S.'s x.'sa 3.14,15 a...b c?!'ll", "end.<|endoftext|>,a<|endoftext|>. \u00e9.\u00e9, a.\u00e9", ".a,", "a,\n\n b.\u3000c: d:\te", None]
    for part in (texts, odd):
        ids, counts = encoder(pa.array(part), 0)
        want = [[*x.ids, 0] for x in library.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert ids.tolist() == [i for x in want for i in x] and counts.tolist() == [*map(len, want)]
        if part is texts:
            assert sum(map(len, given)) < 1.1 * len(texts[0])


def test_words_in_use_stay_known(monkeypatch):
    monkeypatch.setattr("vidlytics.llm.sequences.MOST_KNOWN", 50)
    encoder, given = UnitEncoder(tokenizer_path("byte_bpe_50k.json")), []
    encode = encoder._encode
    encoder._encode = lambda units: given.extend(units) or encode(units)
    for i in range(5):  # made-up words: one that each text has, and 60 new ones
        encoder(pa.array([" always" + "".join(f" n{i}x{k}" for k in range(60))]), 0)
    assert b"".join(given).count(b" always") == 1


def test_empty_tables(spark, scratch):
    empty = frame(spark, [])
    assert personal_data_digest(empty).count() == judge(empty).count() == count_tokens(empty, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert document_digests(write_sequences(empty, f"{scratch}/out", tokenizer_path("byte_bpe_50k.json"))).count() == 0
