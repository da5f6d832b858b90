"""Packed sequences give back every document's tokens and waste little."""

from __future__ import annotations

import os
import zlib

import numpy as np
import tokenizers

from eventide.llm.packing import pack_documents, plan_sequences, token_pieces


def _best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


def test_packed_pieces_restore_all_tokens(make_docs, prose):
    rows = [*prose, (700, "  x   y　 z  \r\n\n 12 'tis it's <|endoftext|> \U0001f600 " * 30), (701, "a" * 3000), (None, "lost id"),
            (702, "x" + " " * 1_000_000 + "y"), (703, "\n" * 1_000_000), (704, " \t\u3000" * 2000 + "z" + "\r\n" * 1000 + " b" + " " * 1000)]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    for capacity in (64, 2048):
        ids = {(r.doc_id, r.piece): np.frombuffer(r.ids, "<u4").tolist() for r in token_pieces(make_docs(rows), capacity=capacity).collect()}
        got = pack_documents(make_docs(rows), capacity=capacity).collect()
        sequences, texts = {}, {}
        for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
            tokens = ids[r.doc_id, r.piece]
            assert (len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes()), len(texts.get(r.doc_id, []))) == (r.length, r.ids_crc32, r.start)
            assert r.length == capacity or r.piece == 0
            texts.setdefault(r.doc_id, []).extend(tokens)
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert texts == want
        for places in sequences.values():
            places.sort()
            assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
            assert sum(n for _, n in places) <= capacity
        assert len(sequences) <= _best_fit([r.length for r in got], capacity)
    assert pack_documents(make_docs([])).count() == 0


def test_plan_needs_few_sequences():
    rng = np.random.default_rng(1)
    for sizes in (rng.integers(1, 101, 500), rng.integers(30, 60, 300), rng.integers(51, 101, 40), np.full(9, 34)):
        counts = np.bincount(sizes, minlength=101)
        plan = plan_sequences(counts)
        assert len(plan) <= 600
    assert plan_sequences(np.bincount([60, 50, 40, 30, 20], minlength=101))[:, 2].max() == 1
