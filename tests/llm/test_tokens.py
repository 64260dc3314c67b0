"""Encoders against the tokenizers library on whole texts; token files by an exact round trip."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from threadscope.llm.bpe import ForcedBoundaryBpe, encode_and_decode, read_spec
from threadscope.llm.token_files import Boundaries, Encoder, read_token_files, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/word_bpe_49k.json"
# Made-up texts with odd white space, control characters, marks and special tokens.
ODD = [
    "", " ", "a", "It's  they'll\t\n x1c\x1c!\x1cb", "é é ́x ß ŞΣ ΟΔΟΣ'Σ", "a   b　c",
    "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "日本語 テキスト 🙂🙂 ‍", "12345 67.89 --- ###", "word " * 3000,
    "x" * 5000, "a \n\n  b\r\n c \t", "\x00 \x85\x1f ",
]
ALPHABET = st.sampled_from(list("aZé'stlv19 .!-\n\t\r\x1c\x85\xa0 ́Σß<|>İ語🙂")) | st.characters(codec="utf-8")
TEXT = st.text(ALPHABET, max_size=40)
LIBRARY = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
WORD_BPE, BYTE_BPE = ForcedBoundaryBpe(read_spec(WORDS)), Encoder(read_spec(BYTES))


def check_words(text):
    ids, decoded = WORD_BPE.encode(text)
    want = LIBRARY[WORDS].encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, np.int32).tolist() == want
    assert decoded == LIBRARY[WORDS].decode(want, skip_special_tokens=False)


def check_bytes(text):
    want = LIBRARY[BYTES].encode(text, add_special_tokens=False).ids
    assert np.frombuffer(BYTE_BPE.encode([text])[0], np.uint16).tolist() == want


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_in_the_library(text):
    check_words(text)
    check_bytes(text)


@settings(max_examples=1500, deadline=None)
@given(TEXT)
def test_any_text_encodes_as_in_the_library(text):
    check_words(text)
    check_bytes(text)


@given(st.lists(st.integers(0, 5000), min_size=1, max_size=900))
def test_boundaries_select_every_end(sizes):
    ends = np.cumsum(sizes, dtype=np.int64)
    code = Boundaries(len(ends), *Boundaries.encode(ends, int(ends[-1])))
    assert code.all().tolist() == ends.tolist()
    assert [code.select(i) for i in range(0, len(ends), 7)] == ends[::7].tolist()


def test_token_files_round_trip(spark, scratch_dir):
    rows = [(i * 13 % 1000, ODD[i % len(ODD)], "s") for i in range(300)] + [(500_000_000_000, None, None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    write_token_files(docs, f"{scratch_dir}/tokens", BYTES, segment_bytes=30_000)
    got = read_token_files(spark, f"{scratch_dir}/tokens").collect()
    start = 0
    want = {}
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = LIBRARY[BYTES].encode(text or "", add_special_tokens=False).ids + [0]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in got} == want


def test_bpe_table(spark):
    rows = [(i, text, 1) for i, text in enumerate([*ODD, None])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, decoded int")
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_and_decode(docs, WORDS).collect()}
    for doc_id, text, _ in rows:
        ids = LIBRARY[WORDS].encode(text or "", add_special_tokens=False).ids
        assert got[doc_id] == (ids, LIBRARY[WORDS].decode(ids, skip_special_tokens=False))
    assert encode_and_decode(docs.limit(0), WORDS).collect() == []


def test_empty_token_files(spark, scratch_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/none", BYTES)
    assert read_token_files(spark, f"{scratch_dir}/none").collect() == []
