"""Token files: a corpus as flat arrays of token ids with Elias-Fano document boundaries.

A file holds one segment of the corpus in ascending doc_id order: a header, the concatenated ids,
the doc_ids, and the documents' ends as an Elias-Fano code (low bits packed, high bits in unary),
about two bits and log2(ids per document) for each boundary instead of 64. A sampled select
structure finds the end of any document without decoding the others.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadscope.llm.bpe import WHITE_SPACE, as_written, latin_word, read_spec
from threadscope.llm.common import Remembered, starts, text_groups
from threadscope.session import materialise

#: magic, part, segment in the part, documents, documents without a doc_id (they come first),
#: ids, bytes per id, low bits, bytes of low bits, bytes of high bits
HEADER = "<8s9q"
HEADER_BYTES = struct.calcsize(HEADER)
MAGIC = b"TOKSEG01"
#: One of so many set bits has its place stored for select.
SAMPLE = 256
#: Texts may be cut where white space follows another character, and where ASCII punctuation
#: follows a Latin letter or digit: no token spans such a place.
_PIECE = re.compile(
    f"[{WHITE_SPACE}]*+(?:[0-9A-Za-z\\xC0-\\xD6\\xD8-\\xF6\\xF8-\\xFF]++(?![^{WHITE_SPACE}!-/:-@\\[-`{{-~])"
    f"|[^{WHITE_SPACE}]++)|[{WHITE_SPACE}]++"
)


class Encoder:
    """Token ids of whole texts as bytes; each distinct word goes through the tokenizer once."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known = Remembered(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        model, code = self.tokenizer.model, "H" if self.dtype.itemsize == 2 else "I"
        found = []
        for word in words:
            bare = word[1:] if word[0] in " \n" else word
            plain = bare.isascii() and bare.isalpha()
            if plain or latin_word(bare):
                written = bare if plain else as_written(bare)
                # A space belongs to the word behind it, a line feed is a token by itself.
                ids = [token.id for token in model.tokenize("Ġ" + written if word[0] == " " else written)]
                if word[0] == "\n":
                    ids = self.line_feed + ids
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found.append(array(code, ids).tobytes())
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [_PIECE.findall(text) for text in texts]
        known = self.known.results(set().union(*pieces))
        return [b"".join(map(known.__getitem__, text)) for text in pieces]


@lru_cache(maxsize=1)
def encoder_for(spec: str) -> Encoder:
    """The encoder of this Python worker; later tasks go on with the words it remembers."""
    return Encoder(spec)


class Boundaries:
    """Elias-Fano code of the ascending ends of documents in an id array."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self.low = np.unpackbits(np.frombuffer(low, np.uint8), bitorder="little")
        self.high = np.frombuffer(high, np.uint8)
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        # Select samples: the byte that holds each SAMPLE-th set bit.
        self.samples = np.searchsorted(ones, np.arange(1, n + 1, SAMPLE))
        self.before = np.r_[0, ones]

    @staticmethod
    def encode(ends: np.ndarray, total: int) -> tuple[int, bytes, bytes]:
        low_bits = max(0, int(total // max(len(ends), 1)).bit_length() - 1)
        shifts = np.arange(low_bits)
        low = np.packbits((ends[:, None] >> shifts & 1).astype(np.uint8), bitorder="little")
        high = np.zeros(len(ends) + (total >> low_bits) + 1, np.uint8)
        high[(ends >> low_bits) + np.arange(len(ends))] = 1
        return low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes()

    def select(self, i: int) -> int:
        """End of document `i`: a few bytes from a sample on, then its low bits."""
        byte = int(self.samples[i // SAMPLE])
        while self.before[byte + 1] <= i:
            byte += 1
        bits = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))
        place = byte * 8 + int(bits[i - self.before[byte]])
        low = self.low[i * self.low_bits : (i + 1) * self.low_bits]
        return ((place - i) << self.low_bits) + sum(int(bit) << k for k, bit in enumerate(low))

    def all(self) -> np.ndarray:
        """The ends of all documents at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        low = self.low[: self.n * self.low_bits].reshape(self.n, self.low_bits).astype(np.int64)
        return ((places - np.arange(self.n)) << self.low_bits) + low @ (1 << np.arange(self.low_bits))


def pack(part: int, number: int, doc_ids: list[int | None], ids: list[bytes], dtype: np.dtype) -> bytes:
    """One segment's file content."""
    ends = np.cumsum([len(x) // dtype.itemsize for x in ids], dtype=np.int64)
    total = int(ends[-1])
    low_bits, low, high = Boundaries.encode(ends, total)
    nulls = sum(x is None for x in doc_ids)
    head = (part, number, len(ids), nulls, total, dtype.itemsize, low_bits, len(low), len(high))
    known = np.array([x or 0 for x in doc_ids], "<i8").tobytes()
    return b"".join([struct.pack(HEADER, MAGIC, *head), *ids, known, low, high])


class Segment:
    """Random access to a segment: document `i` has doc_ids[i] and the ids of `document(i)`."""

    def __init__(self, content: bytes):
        magic, self.part, self.number, n, nulls, total, width, low_bits, n_low, n_high = struct.unpack_from(HEADER, content)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = HEADER_BYTES
        self.ids = np.frombuffer(content, f"<u{width}", total, at)
        at += total * width
        stored = np.frombuffer(content, "<i8", n, at).tolist()
        self.doc_ids = [None] * nulls + stored[nulls:]
        at += 8 * n
        self.boundaries = Boundaries(n, low_bits, content[at : at + n_low], content[at + n_low : at + n_low + n_high])

    def document(self, i: int) -> np.ndarray:
        start = self.boundaries.select(i - 1) if i else 0
        return self.ids[start : self.boundaries.select(i)]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, segment_bytes: int = 16 << 20
) -> None:
    """Encode every whole text, end each document with `end_id`, and write segments of about
    `segment_bytes` in ascending doc_id order (documents without a doc_id come first).

    A null text counts as empty and is its end id alone; repeated doc_ids stay neighbours; an
    empty table writes no segment. Other columns of `docs` are ignored."""
    spec = read_spec(tokenizer_path)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            content = pack(part, number, doc_ids, ids, encoder.dtype)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for rows, group in text_groups(batch):
                for doc_id, found in zip(rows["doc_id"].to_pylist(), encoder.encode(group)):
                    doc_ids.append(doc_id)
                    ids.append(found + end)
                    size += len(ids[-1])
                    if size >= segment_bytes:
                        yield flush()
                        doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    content = (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, "content binary")
    )
    # The text writer puts the bytes into files as they are, one segment in each, on any file
    # system that Spark reaches; the line feed it adds lies behind the segment's last byte.
    content.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, and ids
    as little-endian unsigned 32-bit integers, in binary."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [struct.unpack(HEADER, x) for x in batch["head"].to_pylist()]
            columns = [[x[k] for x in found] for k in (1, 2, 5)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "number", "n_ids"])

    summary = materialise(
        files.select(F.substring("content", 1, HEADER_BYTES).alias("head")).mapInArrow(
            heads, "part long, number long, n_ids long"
        ),
        "token-segments",
    )
    begins = materialise(
        starts(summary, "part", "number", "n_ids").select(
            F.col("part").alias("in_part"), F.col("number").alias("in_number"), F.col("start").alias("before")
        ),
        "token-segment-starts",
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                segment = Segment(content.as_buffer())
                ends = segment.boundaries.all()
                begin = np.r_[0, ends[:-1]]
                for k in range(0, len(ends), 2000):
                    span = slice(k, k + 2000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([segment.part] * len(ends[span]), pa.int64()),
                            pa.array([segment.number] * len(ends[span]), pa.int64()),
                            pa.array(segment.doc_ids[span], pa.int64()),
                            pa.array(begin[span]),
                            pa.array((ends - begin)[span]),
                            pa.array(
                                [segment.ids[a:b].astype("<u4").tobytes() for a, b in zip(begin[span], ends[span])],
                                pa.binary(),
                            ),
                        ],
                        ["part", "number", "doc_id", "offset", "n_tokens", "ids"],
                    )

    found = files.select("content").mapInArrow(
        documents, "part long, number long, doc_id long, offset long, n_tokens long, ids binary"
    )
    same = (F.col("part") == F.col("in_part")) & (F.col("number") == F.col("in_number"))
    return found.join(begins, same).select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
