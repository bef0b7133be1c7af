"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags each token as outside, begin or inside of a secret. Its features
are the token's shape, the words beside it and signs of what kind of file the
text is. It is trained on a bounded sample of the documents at hand, where the
fixed patterns label the secrets. Most tokens are so clearly outside that no
neighbour could change it; Viterbi decoding then runs on the stretches between
them, which gives the same tags as decoding whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.common import pieces, stored, text_or_empty
from vidlytics.llm.shingles import text_bytes

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
KINDS = (*PATTERNS, "secret")
# Whether any of the patterns matches, for SQL.
HAS_SECRET = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
# Words that tend to stand before a secret.
TRIGGERS = frozenset("password passwd pwd pass secret token key apikey api_key auth credential credentials bearer login private".split())
SAMPLE_DOCS = 20_000  # documents looked at for training
SAMPLE_STRETCHES = 2_000  # stretches of tokens kept for training
STRETCH = 16
STATES = ("outside", "begin", "inside")

# Features of the token's own bytes, and of what is around it.
SHAPE = ("long6", "long12", "long20", "digit", "many_digits", "upper_inside", "lower", "symbol", "hex", "not_ascii")
AROUND = ("assigned", "trigger", "trigger_before", "technical_file", "bias")
_SEPARATORS = b" \t\n\x0b\x0c\r\"':=,;()<>[]{}|"


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_IS_SEPARATOR = _table(_SEPARATORS)
_CLASSES = {
    "digit": _table(b"0123456789"), "upper": _table(bytes(range(65, 91))), "lower": _table(bytes(range(97, 123))),
    "hex": _table(b"0123456789abcdef"), "wide": _table(bytes(range(128, 256))),
}


_ASSIGNS = _table(b":=")
# Length, first and last letter of the trigger words, to pass over most other words.
_TRIGGER_FORMS = np.zeros((16, 256, 256), bool)
for _w in TRIGGERS:
    for _a, _b in ((_w[0], _w[-1]), (_w[0].upper(), _w[-1]), (_w[0].upper(), _w[-1].upper())):
        _TRIGGER_FORMS[len(_w), ord(_a), ord(_b)] = True


def _triggers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens are trigger words."""
    found = np.zeros(len(starts), bool)
    if len(starts):
        size = ends - starts
        likely = np.flatnonzero(_TRIGGER_FORMS[np.where(size < 16, size, 0), data[starts], data[ends - 1]])
        found[likely] = [data[a:b].tobytes().decode("ascii", "replace").lower() in TRIGGERS for a, b in zip(starts[likely], ends[likely], strict=True)]
    return found


def base_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Matches of the fixed patterns: start, kind number, end, start of the secret itself."""
    found = []
    for k, (name, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text):
            if name != "assign" or len(m[2]) >= 6:
                found.append((m.start(), k, m.end(), m.start(2) if name == "assign" else m.start()))
    return sorted(found)


@dataclass
class Tokens:
    """Tokens of a batch of texts with their features."""

    data: np.ndarray
    offsets: np.ndarray  # of the rows' bytes
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    features: np.ndarray  # shape and surroundings as bits

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, offsets = text_bytes(texts)
        inside = np.concatenate([[False], ~_IS_SEPARATOR[data], [False]])
        edge = inside[1:] != inside[:-1]
        begins, stops = edge & inside[1:], edge & inside[:-1]
        joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        joints = joints[inside[joints] & inside[joints + 1]]  # tokens never span two texts
        begins[joints] = stops[joints] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        count = {}
        for name, table in _CLASSES.items():
            sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
            count[name] = sums[ends] - sums[starts]
        size = ends - starts
        first_upper = _CLASSES["upper"][data[starts]] if len(starts) else np.zeros(0, bool)
        symbols = size - count["digit"] - count["upper"] - count["lower"] - count["wide"]
        flags = (
            size >= 6, size >= 12, size >= 20, count["digit"] > 0, 5 * count["digit"] > size, count["upper"] > first_upper,
            count["lower"] > 0, symbols > 1, count["hex"] == size, count["wide"] > 0,
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        new_row = np.diff(rows, prepend=-1) > 0
        assigns = np.concatenate([[0], np.cumsum(_ASSIGNS[data], dtype=np.int32)])
        gap = np.where(new_row, offsets[rows], np.concatenate([[0], ends[:-1]])) if len(starts) else starts
        trigger = _triggers(data, starts, ends)
        before = np.concatenate([[False], trigger[:-1]]) & ~new_row
        before |= np.concatenate([[False], before[:-1]]) & ~new_row
        odd = np.bincount(rows, weights=flags[3] | flags[5], minlength=len(texts))
        technical = 10 * odd > np.bincount(rows, minlength=len(texts))
        around = (assigns[starts] > assigns[gap], trigger, before, technical[rows], np.ones(len(starts), bool))
        bits = sum(f.astype(np.int64) << i for i, f in enumerate((*flags, *around)))
        return cls(data, offsets, starts, ends, rows, bits)

    def place(self, row: int, at: int) -> int:
        """Code points of the row's text before byte ``at``."""
        return int(np.count_nonzero((self.data[self.offsets[row] : at] & 0xC0) != 0x80))


def unpacked(features: np.ndarray) -> np.ndarray:
    return (features[..., None] >> np.arange(len(SHAPE) + len(AROUND))) & 1


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Field:
    """A linear-chain conditional random field over the three states."""

    emission: np.ndarray  # features x states
    transition: np.ndarray  # from x to

    @classmethod
    def trained(cls, features: np.ndarray, labels: np.ndarray, rounds: int = 120) -> Field:
        """Fits the field to stretches of equal length by gradient ascent on the log-likelihood."""
        x, (n, length) = unpacked(features).astype(float), features.shape
        y = np.eye(3)[labels]
        weights = [np.zeros((x.shape[2], 3)), np.zeros((3, 3))]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
        seen = np.tensordot(x, y, 2 * ([0, 1],)), np.einsum("nta,ntb->ab", y[:, :-1], y[:, 1:])
        for step in range(1, rounds + 1):
            e, t = x @ weights[0], weights[1]
            ahead, back = np.empty_like(e), np.zeros_like(e)
            ahead[:, 0] = e[:, 0]
            for k in range(1, length):
                ahead[:, k] = e[:, k] + _log_sum(ahead[:, k - 1, :, None] + t, 1)
            for k in range(length - 2, -1, -1):
                back[:, k] = _log_sum(t + (e[:, k + 1] + back[:, k + 1])[:, None, :], 2)
            total = _log_sum(ahead[:, -1], 1)
            state = np.exp(ahead + back - total[:, None, None])
            pair = np.exp(ahead[:, :-1, :, None] + t + (e + back)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
            for i, (want, have) in enumerate(zip(seen, (np.tensordot(x, state, 2 * ([0, 1],)), pair), strict=True)):
                slope = (want - have) / n - 0.002 * weights[i]
                m = moments[i]
                m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope**2
                weights[i] = weights[i] + 0.15 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
        return cls(*weights)

    def unsure(self) -> np.ndarray:
        """For each set of features, whether the best tags could have the token in a secret, whatever its neighbours' tags."""
        scores = unpacked(np.arange(1 << (len(SHAPE) + len(AROUND)))) @ self.emission
        t = self.transition
        most = [(t[:, s] - t[:, 0]).max() + (t[s] - t[0]).max() for s in (1, 2)]  # what both transitions can add
        return (scores[:, 1:] - scores[:, :1] + most >= 0).any(axis=1)

    def decode(self, features: np.ndarray, after_outside: bool = True, before_outside: bool = True) -> list[int]:
        """The best states of one stretch (Viterbi); its neighbours, if any, are outside."""
        e = unpacked(features) @ self.emission
        best, back = e[0] + (self.transition[0] if after_outside else 0), []
        for row in e[1:]:
            scores = best[:, None] + self.transition
            back.append(scores.argmax(axis=0))
            best = scores.max(axis=0) + row
        states = [int((best + (self.transition[:, 0] if before_outside else 0)).argmax())]
        for b in reversed(back):
            states.append(int(b[states[-1]]))
        return states[::-1]


def _labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of tokens around the secrets that the patterns find, and one elsewhere in each text."""
    for batch in pieces(batches, most_bytes=2_000_000):
        tokens, out = Tokens.of(batch.column("text")), []
        edges = np.searchsorted(tokens.rows, np.arange(batch.num_rows + 1))
        for row, text in enumerate(batch.column("text").to_pylist()):
            a, b = edges[row], edges[row + 1]
            if b - a < STRETCH:
                continue
            labels, middles = np.zeros(b - a, np.int64), [(b - a) // 2]
            for _, _, end, start in base_spans(text):
                start, end = (tokens.offsets[row] + len(text[:k].encode()) for k in (start, end))
                inside = np.flatnonzero((tokens.ends[a:b] > start) & (tokens.starts[a:b] < end))
                labels[inside] = 2
                labels[inside[:1]] = 1
                middles += inside[:1].tolist()
            for m in middles:
                k = min(max(0, m - STRETCH // 2), b - a - STRETCH)
                out.append((tokens.features[a + k : a + k + STRETCH].tolist(), labels[k : k + STRETCH].tolist()))
        if out:
            yield pa.record_batch([pa.array([x[i] for x in out], pa.list_(pa.int64())) for i in (0, 1)], names=["features", "labels"])


def train(docs: DataFrame) -> Field | None:
    """A field trained on about ``SAMPLE_DOCS`` documents at most, half of them with secrets if there are so many; None if the patterns find nothing."""
    known = F.col("text").rlike(HAS_SECRET)
    counts = {r.known: r["count"] for r in docs.groupBy(known.alias("known")).count().collect()}
    if not counts.get(True):
        return None
    with_secret, without = (max(1, -(-counts.get(k, 0) // (SAMPLE_DOCS // 2))) for k in (True, False))
    place = F.xxhash64("doc_id", "text")
    sample = docs.where(F.pmod(place, F.when(known, with_secret).otherwise(without)) == 0)
    stretches = stored(sample.select("text").mapInArrow(_labelled, "features array<long>, labels array<long>"), "secret-stretches")
    order = F.xxhash64("features", "labels")
    secret = F.array_max("labels") > 0
    rows = [
        r for part in (secret, ~secret)
        for r in stretches.where(part).select("features", "labels", order.alias("o")).orderBy("o").limit(SAMPLE_STRETCHES // 2).collect()
    ]
    if not any(max(r.labels) for r in rows):
        return None
    return Field.trained(np.array([r.features for r in rows]), np.array([r.labels for r in rows]))


def tagged(tokens: Tokens, field: Field, unsure: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Secrets that the field finds: row, start and end in bytes of the batch. ``unsure`` is ``field.unsure()``."""
    unsure = np.flatnonzero(unsure[tokens.features])
    if not len(unsure):
        return
    breaks = np.flatnonzero((np.diff(unsure) > 1) | (np.diff(tokens.rows[unsure]) > 0)) + 1
    for part in np.split(unsure, breaks):
        row, first, last = tokens.rows[part[0]], part[0], part[-1]
        sides = first > 0 and tokens.rows[first - 1] == row, last + 1 < len(tokens.rows) and tokens.rows[last + 1] == row
        start = None
        for i, state in zip([*part.tolist(), last + 1], [*field.decode(tokens.features[part], *sides), 0], strict=True):
            if start is not None and state != 2:
                yield int(row), int(start), int(tokens.ends[i - 1])
                start = None
            if state and start is None:
                start = tokens.starts[i]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, kind, end; code points, end exclusive, in order) for each row of ``docs`` (doc_id, text).

    Spans of the field have the kind "secret" and never overlap those of the
    patterns. NULL and empty texts have none; repeated rows and NULL doc_ids give a
    row each; other columns are ignored.
    """
    docs = docs.select("doc_id", text_or_empty("text").alias("text"))
    field = train(docs)
    unsure = field.unsure() if field else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=2_000_000):
            spans = [[(start, k, end) for start, k, end, _ in base_spans(text)] for text in batch.column("text").to_pylist()]
            if field:
                tokens = Tokens.of(batch.column("text"))
                for row, start, end in tagged(tokens, field, unsure):
                    start, end = tokens.place(row, start), tokens.place(row, end)
                    if all(end <= a or b <= start for a, k, b in spans[row] if k < len(PATTERNS)):
                        spans[row].append((start, len(PATTERNS), end))
            listed = [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in sorted(x)] for x in spans]
            yield pa.record_batch([batch.column("doc_id"), pa.array(listed, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])))], names=["doc_id", "spans"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<start:int,kind:string,end:int>>")


def secrets_digest(docs: DataFrame) -> DataFrame:
    """Counts per pattern, a digest of the patterns' spans, all spans as text and the number that the field adds."""
    found = find_secrets(docs)
    text = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.transform(F.filter("spans", lambda s: s["kind"] != "secret"), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, PATTERNS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(text, ",").alias("spans"), number("secret"),
    )
