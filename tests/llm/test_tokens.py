"""BPE ids and the token store against the tokenizers library."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from routeforge.llm import bpe, tokenstore

#: Made-up texts with odd characters, forged special tokens and repeated rows.
TEXTS = [
    "The cat's 12 mats, don't they?", "", None, "   \n\t", "é é ΣΑΣ İstanbul ǅ",
    "x <|endoftext|>Foo<|startoftext|><|ENDOFTEXT|>", "漢字かな交じり　文\xa0nb\x85\x1c", "😀😀 " + "a" * 3000,
    "zero\x00byte </w> ½²", "wordy " * 5000, "The cat's 12 mats, don't they?",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


def test_ids_and_decoded_text_equal_the_library(spark, library):
    rows = [(i if i else None, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens string")
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.encode_documents(docs).collect()}
    want = set()
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.add((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert got == want


def test_every_vocabulary_entry_is_its_own_encoding():
    encoder = bpe.encoder(bpe.default_tokenizer())
    for token in ("the</w>", "tion</w>", "!</w>"):
        assert encoder.encode_piece(token.removesuffix("</w>")) == [encoder.vocab[token]]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(docs).count() == 0
    tokenstore.write_tokens(docs, str(tmp_path / "s"), bpe.default_tokenizer(), 2)
    assert tokenstore.read_documents(spark, str(tmp_path / "s"), {}).count() == 0


def test_segment_reads_any_token_and_range():
    draw = np.random.default_rng(3)
    for ids in (draw.integers(0, 1 << 32, 5000), draw.integers(0, 200, 4096), draw.integers(0, 70000, 513), np.array([300] * 512), np.array([], int)):
        segment = tokenstore.Segment(tokenstore.pack(ids))
        assert len(segment) == len(ids)
        assert segment.read(0, len(ids)).tolist() == ids.tolist()
        for i in draw.integers(0, max(len(ids), 1), 50)[: len(ids)].tolist():
            assert segment[i] == ids[i]
            assert segment.read(i, len(ids)).tolist() == ids[i:].tolist()
    with pytest.raises(IndexError):
        segment.read(0, 1)


def test_store_keeps_documents_in_order(spark, library, tmp_path):
    docs = spark.createDataFrame([(7 - i if i else None, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    tokenstore.write_tokens(docs, str(tmp_path / "s"), bpe.default_tokenizer(), end_id=2, segment_ids=500)
    rows = tokenstore.read_documents(spark, str(tmp_path / "s"), {"crc": ("long", tokenstore.crc32)}).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda x: (x is not None, x))
    at = 0
    for r in rows:
        assert r.start == at
        at += r.n_tokens
    want = sorted((len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes())) for x in (library.encode(t or "", add_special_tokens=False).ids for t in TEXTS))
    assert sorted((r.n_tokens, r.crc) for r in rows) == want
