"""Token ids as fixed-length training sequences in Arrow files.

Documents are tokenized in ascending id order, an end id is appended to each,
and the running stream of ids is cut into sequences of equal length. Each task
writes its stretch of the order as one uncompressed Arrow IPC file whose two
columns are fixed-size lists, ``ids`` and ``mask`` (false: padding at the end
of a file). A reader can map the file into memory and take any sequence
without copying or decoding. A second file beside it, the index, names the
documents of the stretch with their lengths.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlytics.llm.common import pieces, stored, tidy
from vidlytics.llm.shingles import text_bytes
from vidlytics.session import run_dir

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
MOST_KNOWN = 300_000  # words whose ids a Python process remembers; as many older ones stay with them
LONGEST_KNOWN = 40  # bytes of the longest of them
AT_ONCE = 5_000  # words that the tokenizer gets at once, as its results are large
JOINED = 100  # of them in one text, as each text costs the tokenizer time of its own
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])

# White space as the split patterns of byte-level tokenizers see it: bytes of one, and the last bytes of two or three with those before.
_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(0x1C, 0x21)])
_WIDE = np.zeros(1 << 24, bool)
_WIDE[[int.from_bytes(chr(c).encode()) for c in (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]] = True
# Signs that never share a token with a letter or digit before them. An apostrophe may.
_SIGN = np.isin(np.arange(256), [*b".,;:!?"])
_LETTER = np.isin(np.arange(256), [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without a change of their ids: at their starts, where white space begins, and before
    a punctuation mark that ends a word.

    No token spans the place where a space follows something else, or a mark a letter. So a word is the same
    unit with and without a comma after it.
    """
    blank = _BLANK[data]
    begins = np.zeros(len(data), bool)
    begins[3:] = blank[3:] & ~blank[2:-1]
    after = np.flatnonzero(begins[3:] & (data[2:-1] >= 0x80)) + 3  # what comes before may be a wide space
    a, b, c = (data[after - k].astype(np.int64) for k in (3, 2, 1))
    begins[after[_WIDE[a << 16 | b << 8 | c] | ((b == 0xC2) & ((c == 0x85) | (c == 0xA0)))]] = False
    begins[1:] |= _SIGN[data[1:]] & _LETTER[data[:-1]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


class UnitEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word of a batch once, and lately seen ones not again."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 65536 else "<u4")
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # Bytes that each id stands for: a byte-level token has one character for each.
        self.widths = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        if max(vocabulary.values(), default=-1) < len(self.widths):
            self.widths[[*vocabulary.values()]] = [*map(len, vocabulary)]

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)
        return [np.array(x.ids, self.kind) for x in coded]

    def _encode_joined(self, units: list[bytes]) -> list[bytes]:
        """Ids of units that begin with white space and end in a visible ASCII character.

        Many make one text, whose ids are told apart by the bytes they stand for. Where
        those do not add up to the units, as with a special string, each is encoded alone.
        """
        groups = [units[k : k + JOINED] for k in range(0, len(units), JOINED)]
        out: list[bytes] = []
        for group, ids in zip(groups, self._encode([b"".join(x) for x in groups]), strict=True):
            widths = self.widths[ids]
            ends, edges = np.cumsum(widths), np.cumsum([*map(len, group)])
            cuts = np.searchsorted(ends, edges)
            if widths.all() and ends[-1] == edges[-1] and (ends[cuts] == edges).all():
                data, size = ids.tobytes(), self.kind.itemsize
                places = [0, *((cuts + 1) * size).tolist()]
                out += [data[i:j] for i, j in zip(places, places[1:])]
            else:
                out += [x.tobytes() for x in self._encode(group)]
        return out

    def _ids(self, units: list[bytes]) -> list[bytes]:
        """Little-endian ids of each unit, in the smallest type that holds the vocabulary."""
        if len(self.known) > MOST_KNOWN:
            self.known, self.older = {}, self.known
        found, new = [*map(self.known.get, units)], []
        for i in [i for i, x in enumerate(found) if x is None]:
            if code := self.older.get(units[i]):
                found[i] = self.known[units[i]] = code  # words still in use outlive the older ones
            else:
                new.append(i)
        for part in (new[k : k + AT_ONCE] for k in range(0, len(new), AT_ONCE)):
            plain = [i for i in part if units[i][:1].isspace() and 0x20 < units[i][-1] < 0x7F]
            others = [i for i in part if not (units[i][:1].isspace() and 0x20 < units[i][-1] < 0x7F)]
            codes = [*self._encode_joined([units[i] for i in plain]), *(x.tobytes() for x in self._encode([units[i] for i in others]))]
            for i, code in zip(plain + others, codes, strict=True):
                found[i] = code
                if len(units[i]) <= LONGEST_KNOWN:
                    self.known[units[i]] = code
        return found

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each closed by ``end_id``, and their numbers."""
        data, offsets = text_bytes(texts)
        starts = unit_starts(data, offsets)
        edges = pa.array(np.append(starts, len(data)))
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, edges.buffers()[1], pa.py_buffer(data)]).dictionary_encode()
        ids = [*self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), np.array([end_id], self.kind).tobytes()]
        flat, sizes = np.frombuffer(b"".join(ids), self.kind), np.array([*map(len, ids)]) // self.kind.itemsize
        ends = np.searchsorted(starts, offsets[1:])
        order = np.insert(coded.indices.to_numpy(), ends, len(ids) - 1)
        lengths = sizes[order]
        total = np.cumsum(lengths)
        places = np.repeat((np.cumsum(sizes) - sizes)[order] - total + lengths, lengths) + np.arange(total[-1])
        return flat[places], np.diff(total[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=1)
def unit_encoder(tokenizer_file: str) -> UnitEncoder:
    """The encoder of this Python process; later tasks of the process find its cache filled."""
    return UnitEncoder(tokenizer_file)


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if re.match(r"\w+:", uri) else (fs.LocalFileSystem(), uri)


def _schema(kind: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequences(data: bytes, kind: np.dtype, length: int) -> pa.RecordBatch:
    """Whole sequences from ``data``; the last one is padded with masked zeros."""
    ids = np.frombuffer(data, kind)
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, kind)
    padded[: len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    return pa.record_batch(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), length), pa.FixedSizeListArray.from_arrays(pa.array(mask), length)],
        schema=_schema(kind, length),
    )


def write_sequences(docs: DataFrame, path: str, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """Write ``docs`` (doc_id, text) under ``path`` and return the manifest: shard, file, n_docs, n_tokens.

    A NULL or empty text is a document of the end id alone; repeated doc_ids are
    separate documents, ordered by their text; NULL doc_ids come first; an empty
    table gives an empty manifest. Other columns are ignored. Tasks write files
    under names of their own and the manifest lists those of finished tasks, so
    a repeated or lost task leaves no wrong rows.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _file_system(path)
        files.create_dir(folder, recursive=True)
        encode = unit_encoder(tokenizer_file)
        block = BATCH_SEQUENCES * length * encode.kind.itemsize
        shard = TaskContext.get().partitionId()
        name = f"part-{shard:06d}-{uuid.uuid4().hex[:12]}"
        n_docs = n_tokens = 0
        held = bytearray()
        first = next(rows := pieces(batches, most_bytes=2_000_000), None)
        if first is None:
            return
        with (
            files.open_output_stream(f"{folder}/{name}.arrow") as out,
            files.open_output_stream(f"{folder}/{name}.index.arrow") as listed,
            pa.ipc.new_file(out, _schema(encode.kind, length)) as sequences,
            pa.ipc.new_file(listed, INDEX) as index,
        ):
            batch = first
            while batch is not None:
                ids, counts = encode(batch.column("text"), end_id)
                held += ids.tobytes()
                whole = len(held) // block * block
                for at in range(0, whole, block):
                    sequences.write_batch(_sequences(bytes(held[at : at + block]), encode.kind, length))
                del held[:whole]
                index.write_batch(pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64())], schema=INDEX))
                n_docs, n_tokens = n_docs + len(counts), n_tokens + int(counts.sum())
                batch = next(rows, None)
            if held:
                sequences.write_batch(_sequences(bytes(held), encode.kind, length))
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [f"{path}/{name}"], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(tidy(write), "shard long, file string, n_docs long, n_tokens long"), "sequence-manifest")


def read_sequence(file: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local file; the ids are a view of the mapped file, not a copy."""
    reader = pa.ipc.open_file(pa.memory_map(f"{file}.arrow"))
    batch = reader.get_batch(number // BATCH_SEQUENCES)
    ids, mask = (batch.column(i)[number % BATCH_SEQUENCES].values for i in (0, 1))
    return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)


def read_documents(manifest: DataFrame) -> DataFrame:
    """Documents read back from the files of a manifest: doc_id, start, ids (binary, little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before it over all files.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            files, name = _file_system(row["file"])
            start = row["before"]
            with files.open_input_file(f"{name}.arrow") as data, files.open_input_file(f"{name}.index.arrow") as listed:
                sequences, index = pa.ipc.open_file(data), pa.ipc.open_file(listed)
                held, number = np.zeros(0, "<u4"), 0
                for k in range(index.num_record_batches):
                    ids, starts, texts = index.get_batch(k), [], []
                    at = 0
                    for n in ids.column("n_tokens").to_pylist():
                        parts = [held[at : at + n]]
                        have = len(parts[0])
                        at += have
                        while have < n:
                            batch = sequences.get_batch(number)
                            number += 1
                            held = batch.column("ids").values.to_numpy()[batch.column("mask").values.to_numpy(zero_copy_only=False)].astype("<u4")
                            at = min(len(held), n - have)
                            parts.append(held[:at])
                            have += at
                        texts.append(np.concatenate(parts).tobytes())
                        starts.append(start)
                        start += n
                    held = held[at:]
                    yield pa.record_batch([ids.column("doc_id"), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "start", "ids"])

    # One row per file: the running total needs them in one order, and each task then reads whole files.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = manifest.select("shard", "file", before.alias("before"))
    shards = max(1, manifest.count())
    return placed.repartition(shards, "shard").mapInArrow(tidy(read), "doc_id long, start long, ids binary")


def document_digests(manifest: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids of each document, read back from the files."""
    return read_documents(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def sequence_folder(docs: DataFrame) -> str:
    return run_dir(docs.sparkSession, "sequences")


def crc32_of(ids: list[int]) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.array(ids, "<u4").tobytes())
