"""Packing: whole documents, gapless sequences, few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from salesflow.llm.packing import WordEncoder, pack, plan_runs, token_pieces, token_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(odd_docs, odd_texts):
    capacity = 128
    packed = pack(token_pieces(odd_docs, TOKENIZER, capacity, keep_ids=True), capacity).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for doc_id, text in odd_texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            own = np.array(ids[at:at + capacity], "<u4").tobytes()
            expected[doc_id, piece, at, len(own) // 4, zlib.crc32(own)] += 1
    assert expected == Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(r.length for r in packed)
    assert len(sequences) <= 1.02 * total / capacity + 1


def test_sequences_join_their_pieces(odd_docs):
    packed = pack(token_pieces(odd_docs, TOKENIZER, 64, keep_ids=True), 64)
    for r in token_sequences(packed).collect():
        assert len(r.ids) == 4 * r.length <= 256


def test_plan_is_close_to_the_least_number_of_sequences():
    chance = random.Random(2)
    for _ in range(50):
        sizes = [chance.randint(1, 100) for _ in range(200)]
        runs = plan_runs(dict(Counter(sizes)), 100)
        assert max(r[3] for r in runs) + 1 <= 1.15 * max(sum(sizes) / 100,
                                                         sum(s > 50 for s in sizes)) + 1


def test_no_documents(no_docs):
    assert pack(token_pieces(no_docs, TOKENIZER)).count() == 0


def test_words_encode_as_in_their_text():
    chance, encoder = random.Random(3), WordEncoder(TOKENIZER)
    words = ["".join(chance.choices("abTHEéÉßΣσİı'st.,!?-_12½²日e\u0301\u00a0#", k=chance.randint(0, 9)))
             for _ in range(20_000)] + ["it's", "'s", "a's.", "<|endoftext|>", "x<|startoftext|>."]
    known = encoder.words.learn(words)
    for word in words:
        ids = Tokenizer.encode(encoder.full, word, add_special_tokens=False).ids
        assert known[word] == np.array(ids, "<u4").tobytes(), word
