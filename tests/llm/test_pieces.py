"""Subword ids and places against the sentencepiece library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from salesflow.llm.pieces import Normaliser, PieceEncoder, encode_pieces, piece_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_digests_are_those_of_the_library(odd_docs, odd_texts, no_docs):
    library = SentencePieceProcessor(model_file=MODEL)
    expected = []
    for doc_id, text in odd_texts:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         sha256(library.decode(ids).encode()).hexdigest(),
                         len((text or "").encode())))
    got = [tuple(r) for r in piece_digests(odd_docs, MODEL).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert piece_digests(no_docs, MODEL).count() == 0


def test_pieces_cover_the_source(odd_docs, odd_texts):
    texts = {i: (t or "").encode() for i, t in odd_texts}
    for r in encode_pieces(odd_docs, MODEL).collect():
        data = texts[r.doc_id]
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == data


def test_odd_strings():
    chance, encoder = random.Random(0), PieceEncoder(MODEL)
    texts = ["".join(chance.choices(" ▁ab\n\té日\U0001F600<>s/%", k=chance.randint(1, 30)))
             for _ in range(2_000)]
    for text, found in zip(texts, encoder.encode(texts), strict=True):
        assert found.ids.tolist() == encoder.library.encode(text)


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_equals_the_librarys(rule):
    library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True,
                                      escape_whitespaces=True, remove_extra_whitespaces=True)
    own = Normaliser(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    chance = random.Random(1)
    for _ in range(2_000):
        text = "".join(chance.choices(" ▁ab\n\téßﬁ①Ａｶﾞ日\U0001F600　Å̊ÀİK½", k=chance.randint(0, 20)))
        found = own(text)
        assert found.text == library.normalize(text)
        assert len(found.source) == len(found.text.encode()) + 1
        assert (np.diff(found.source) >= 0).all()
