"""Packing and token files: every id is found again where the result says."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, by_id, docs, folder, prose
from wordtally.llm import packing, token_files
from wordtally.llm.piece_encoder import PieceEncoder, read_vocabulary

TEXTS = [*ODD, "it's <|endoftext|> (odd),  spacing \t\n here.", *[prose(i, 30 * i) for i in range(40)]]


def encoded(name: str, end: int) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array([*e.ids, end], "<u4") for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.mark.parametrize("name", [packing.VOCABULARY, token_files.VOCABULARY])
def test_encoding_by_pieces_changes_no_token(name):
    r = random.Random(3)
    signs = ["a", "b", "é", "É", " ", " ", "  ", "\n", "\t", " ", " ", "　", "\u0085", ".", ",", "'s", "!", "12", "<|endoftext|>", "漢", "́", "Σ", "İ", "\r\n"]
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 30))) for _ in range(5000)]
    encoder = PieceEncoder(read_vocabulary(name))
    expected = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == [e.ids for e in expected]


def test_packed_pieces_hold_every_id_once(spark, tmp_path):
    pieces = packing.packed_pieces(spark, folder(spark, tmp_path, docs(spark, TEXTS).repartition(2))).collect()
    ids, sequences = encoded(packing.VOCABULARY, packing.END_OF_DOCUMENT), {}
    for doc, expected in enumerate(ids):
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(expected))
            assert p.ids_crc32 == zlib.crc32(expected[at : at + p.length].tobytes())
            at += p.length
        assert at == len(expected)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) == 4096 and sum(n < 4096 for n in sequences.values()) <= 2


def test_token_files_give_back_every_document(spark, tmp_path):
    got = by_id(token_files.token_file_checksums(spark, folder(spark, tmp_path, docs(spark, TEXTS))))
    start = 0
    for doc, expected in enumerate(encoded(token_files.VOCABULARY, token_files.END_OF_DOCUMENT)):
        assert tuple(got[doc])[1:] == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_padding_is_masked(tmp_path):
    writer = token_files.SequenceWriter(f"{tmp_path}/x.arrow", np.uint16, length=8)
    assert [writer.add(np.arange(n)) for n in (5, 0, 6)] == [0, 5, 5]
    writer.close()
    table = pa.ipc.open_file(f"{tmp_path}/x.arrow").read_all()
    assert table["mask"].to_pylist() == [[True] * 8, [True] * 3 + [False] * 5]
