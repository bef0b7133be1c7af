"""Token counts by byte-pair merging, without producing token ids.

A word starts as a linked list of symbols. A heap holds its adjacent pairs by
merge rank; the lowest is popped and merged until no pair has a rank. The count
is the number of first symbols minus the number of merges. Words repeat, so a
bounded cache keeps the counts of words seen lately.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlytics.llm.common import Memo, pieces, text_or_empty, tidy

LIMIT = 2048
# Places where white space begins; the tokenizer's splits never span them.
_BLANK = re.compile(r"[\x20\x09-\x0D]+")


class PairMerger:
    """Counts the tokens of a BPE tokenizer file whose split pattern drops white space."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        library = Tokenizer.from_file(tokenizer_file)
        # The library's normalizer and splitter; the merging is done here.
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        # One entry for each mergeable pair: (rank, merged symbol).
        self.ranks = {(a, b): (i, a + b) for i, (a, b) in enumerate(spec["model"]["merges"])}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        self.memo, self.words = Memo(), Memo()

    def merged(self, word: str) -> int:
        """Tokens of one split word: symbols minus merges."""
        symbols = list(word)
        symbols[-1] += self.suffix
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self.ranks
        heap = [(*found, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if (found := ranks.get(pair))]
        heapify(heap)
        left = n
        while heap:
            _, joined, i, (a, b) = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = joined, None
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := ranks.get((joined, symbols[k])):
                    heappush(heap, (*found, i, (joined, symbols[k])))
            if (h := before[i]) >= 0 and (found := ranks.get((symbols[h], joined))):
                heappush(heap, (*found, h, (symbols[h], joined)))
        return left

    def chunk(self, chunk: str) -> int:
        """Tokens of a stretch without white space."""
        total = 0
        for part in self.special.split(chunk) if self.special and "<" in chunk else (chunk,):
            if self.special and self.special.fullmatch(part):
                total += 1
            elif part:
                words = [w for w, _ in self.split(self.normalize(part))]
                for w in self.words.missing(words):
                    self.words.young[w] = self.merged(w)
                total += sum(map(self.words.young.__getitem__, words))
        return total

    def __call__(self, text: str) -> int:
        chunks = [x for x in _BLANK.split(text) if x]
        for new in self.memo.missing(chunks):
            self.memo.young[new] = self.chunk(new)
        return sum(map(self.memo.young.__getitem__, chunks))


@lru_cache(maxsize=1)
def pair_merger(tokenizer_file: str) -> PairMerger:
    """The merger of this Python process; later tasks of the process find its caches filled."""
    return PairMerger(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for each row of ``docs`` (doc_id, text).

    NULL and empty texts have 0 bytes and 0 tokens. Repeated rows and NULL
    doc_ids are counted row by row; other columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = pair_merger(tokenizer_file)
        for batch in pieces(batches):
            counts = [merger(x) for x in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    rows = whole.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return rows.mapInArrow(tidy(count), "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
