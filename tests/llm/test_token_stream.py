"""Sequences cut from the token stream give back every document's tokens and need no padding."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import tokenizers

from eventide.llm.token_stream import concatenate_and_cut, window_starts


def _tokens(rows):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]


def _check(make_docs, rows, capacity):
    got = concatenate_and_cut(make_docs(rows), capacity=capacity).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    lengths = []
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        lengths.append(sum(n for _, n in places))
    assert all(n == capacity or n < capacity and n & (n - 1) == 0 for n in lengths)
    assert len(lengths) <= sum(lengths) // capacity + capacity.bit_length()
    want = Counter()
    pieces = {(r.doc_id, r.start, r.doc_tokens): (r.length, r.ids_crc32) for r in got}
    for doc, ids in _tokens(rows):
        start = 0
        while start < len(ids):
            length, crc = pieces[doc, start, len(ids)]
            assert crc == zlib.crc32(np.array(ids[start: start + length], "<u4").tobytes())
            want[doc, start, length] += 1
            start += length
        assert start == len(ids)
    return got, want


def test_pieces_restore_all_tokens(make_docs, prose):
    rows = [*prose, (700, "  x   y　 z \x85 \r\n\n 12 'tis it's <|endoftext|> ΣΑΣ Σ \U0001f600 é " * 30), (701, "a" * 3000),
            (702, " " * 1_000_000), (703, "\n" * 50_000 + "end"), (None, "lost id")]
    for capacity in (64, 4096):
        got, want = _check(make_docs, rows, capacity)
        assert Counter((r.doc_id, r.start, r.length) for r in got) == want


def test_repeated_ids_are_documents_of_their_own(make_docs):
    rows = [(1, "one two three")] * 3 + [(2, None)]
    got = concatenate_and_cut(make_docs(rows), capacity=8).collect()
    assert sum(r.length for r in got) == sum(len(ids) for _, ids in _tokens(rows))


def test_no_documents(make_docs):
    assert concatenate_and_cut(make_docs([])).count() == 0


def test_the_rest_is_cut_at_powers_of_two():
    assert window_starts(4096 * 3 + 1030, 4096).tolist() == [12288, 12288 + 1024, 12288 + 1028, 12288 + 1030]
    assert window_starts(8192, 4096).tolist() == [8192]
