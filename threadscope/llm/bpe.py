"""Byte-pair encoding and decoding by forced-boundary splitting.

A merge can only join two neighbouring characters that stand side by side inside some token of
the vocabulary. Every other pair of neighbours is a certain cut: what lies left and right of it
encodes independently, and the results concatenate. White space stands in no token, so texts
split there first; each distinct piece is normalised, cut at all its certain boundaries, encoded
once and remembered.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.models import BPE

from threadscope.llm.common import Remembered, freed, text_groups

#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[^{WHITE_SPACE}]+")
#: Words of these letters are one pre-token, and composed and lower-cased letter by letter.
latin_word = re.compile("[A-Za-z\\xC0-\\xD6\\xD8-\\xF6\\xF8-\\xFF]+").fullmatch
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
#: Byte-level vocabularies write a printable byte as itself and the others as U+0100 onwards.
_AS_WRITTEN = {byte: 0x100 + i for i, byte in enumerate(sorted({*range(0x100)} - _PRINTED))}


def as_written(word: str) -> str:
    """A word's UTF-8 bytes in the letters of a byte-level vocabulary."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(_AS_WRITTEN)


class ForcedBoundaryBpe:
    """Encoder for a tokenizers file whose BPE model marks word ends with a suffix and whose
    pre-tokenizer drops white space."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        model = json.loads(spec)["model"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inside = BPE(vocab=model["vocab"], merges=merges)
        self.ending = BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix)
        self.joined = {
            pair
            for token in model["vocab"]
            for pair in pairwise(token.removesuffix(suffix) if suffix else token)
        }
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: number for number, token in added.items()}
        self.tokens = {number: token for token, number in self.tokenizer.get_vocab().items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if added else None
        self.known = Remembered(lambda pieces: map(self._piece, pieces))

    def _word(self, word: str) -> list[int]:
        """Ids of one pre-tokenized word: its fragments between certain cuts, in order."""
        if self.joined.issuperset(pairwise(word)):
            return [token.id for token in self.ending.tokenize(word)]
        cuts = [i + 1 for i, pair in enumerate(pairwise(word)) if pair not in self.joined]
        ids = []
        for start, end in pairwise([0, *cuts, len(word)]):
            model = self.ending if end == len(word) else self.inside
            ids += [token.id for token in model.tokenize(word[start:end])]
        return ids

    def _piece(self, piece: str) -> tuple[bytes, str]:
        ids: list[int] = []
        for part in self.split_added.split(piece) if self.split_added else [piece]:
            if latin_word(part):
                ids += self._word(as_written(part.lower()))
            elif part in self.added:
                ids.append(self.added[part])
            elif part:
                plain = self.tokenizer.normalizer.normalize_str(part)
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self._word(word)
        return array("i", ids).tobytes(), " ".join([self.tokens[i] for i in ids])

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as 32-bit integers, and the text that they decode to."""
        pieces = _PIECE.findall(text)
        known = self.known.results(set(pieces))
        found = [known[piece] for piece in pieces]
        return b"".join([ids for ids, _ in found]), " ".join([text for _, text in found if text])


def read_spec(path: str) -> str:
    """The tokenizer file's content, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: doc_id, ids (array of token ids) and decoded (the text that they
    decode to, special tokens included).

    The ids are those the tokenizers library gives for the whole text without special tokens
    added; their strings in a text count as those tokens, as they do there. Null and empty texts
    have no ids and decode to an empty text. Repeated rows encode alike; other columns are ignored."""
    spec = read_spec(tokenizer_path)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ForcedBoundaryBpe(spec)
        for batch in batches:
            for rows, group in text_groups(batch):
                found = [encoder.encode(text) for text in group]
                ends = [0]
                for ids, _ in found:
                    ends.append(ends[-1] + len(ids) // 4)
                values = pa.Array.from_buffers(
                    pa.int32(), ends[-1], [None, pa.py_buffer(b"".join([ids for ids, _ in found]))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                        pa.array([text for _, text in found], pa.string()),
                    ],
                    schema.names,
                )

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(freed(encode), schema)
