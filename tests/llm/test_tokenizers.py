"""Byte-pair ids, unigram counts and stored shards against the public tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers

from martwright.llm import bpe, grammar, unigram
from martwright.sources import storage

ODD = [
    "",
    " ",
    "  two  blanks \n\n line ",
    "it's WE'LL don't 12345 ½",
    "<|endoftext|>x<|endoftext|> y",
    "日本語 🤷🏽‍♀️ é",
    "\x00\x1c\x85",
    "a" * 5000,
    "\U00010940 new letters",
]


def made_up(n: int, letters: str) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def bpe_text(tokenizers_folder):
    return bpe.read_vocabulary(os.path.join(tokenizers_folder, "byte_bpe_50k.json"))


def test_ids_equal_the_library(bpe_text):
    library, own, fast = tokenizers.Tokenizer.from_str(bpe_text), bpe.vocabulary(bpe_text), bpe.library_encoder(bpe_text)
    texts = ODD + made_up(3000, "aabcdeginorst  '\n.,1éß")
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == expected.ids
        assert fast(text).tolist() == expected.ids
        assert own.decode(own.encode(text)).decode() == text


def test_repeated_words_are_encoded_once(bpe_text, monkeypatch):
    library, fast = tokenizers.Tokenizer.from_str(bpe_text), bpe.LibraryEncoder(bpe_text)
    texts = [*ODD, *made_up(3000, "aabcdeginorst  '\n.,1éß"), "", " ", "one", " one", "one ", "a\n b \nc"]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in fast.encode_all(texts)] == expected
    assert fast.encode_all([]) == []
    seen, plain = [], fast._ordinary
    monkeypatch.setattr(fast, "_ordinary", lambda text: seen.append(text) or plain(text))
    fast.encode_all(["some words again", "some words again and again"] * 100)
    assert sum(text.count("words") for text in seen) == 1


def test_encode_and_decode_a_table(documents, bpe_text):
    rows = list(enumerate(ODD)) + [(90, None), (None, "no id"), (1, " ")]
    encoded = bpe.encode(documents(rows), bpe_text)
    decoded = bpe.decode(encoded, bpe_text)
    assert sorted((r.doc_id or -1, r.decoded) for r in decoded.collect()) == sorted((i or -1, t or "") for i, t in rows)
    # A column that is called like the new one is replaced.
    assert bpe.encode(encoded, bpe_text).columns == encoded.columns
    assert bpe.encode(documents([]), bpe_text).count() == 0


def test_token_counts_equal_the_library(documents, tokenizers_folder):
    pieces = unigram.read_pieces(os.path.join(tokenizers_folder, "piece_bpe_32k.model"))
    library = tokenizers.Tokenizer(tokenizers.models.Unigram(list(pieces), unk_id=0, byte_fallback=True))
    library.normalizer = tokenizers.normalizers.Sequence(
        [tokenizers.normalizers.Prepend("▁"), tokenizers.normalizers.Replace(" ", "▁")]
    )
    texts = ODD + made_up(3000, "aabcdeginorst  '\n.,1éЖ日▁")
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    counted = unigram.count_tokens(documents(list(enumerate(texts)) + [(-1, None)]), pieces)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {-1: 0, **dict(enumerate(expected))}


def test_ties_and_inner_blanks_equal_the_library():
    alphabet = [(f"<0x{b:02X}>", -30.0) for b in range(256)]
    # Made-up vocabularies: equal scores everywhere, and a piece that runs into the next word.
    for pieces in (
        [("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -4.0), ("aba", -6.0), ("▁", -1.0)],
        [("a", -3.0), ("b", -3.0), ("a▁b", -1.0), ("▁", -2.0), ("▁a", -4.0)],
    ):
        vocabulary = tuple([("<unk>", -50.0), *alphabet, *pieces])
        library = tokenizers.Tokenizer(tokenizers.models.Unigram(list(vocabulary), unk_id=0, byte_fallback=True))
        counter = unigram.Counter(vocabulary)
        for text in made_up(500, "aab c"):
            marked = "▁" + text.replace(" ", "▁")
            assert counter.count(text) == len(library.encode(marked).ids), text


def test_grammar_shards_give_every_range_back():
    rng = np.random.default_rng(3)
    for _ in range(200):
        size = int(rng.integers(1, 400))
        ids = rng.integers(0, rng.integers(1, 6), size)
        ends = np.sort(rng.integers(0, size + 1, 4))
        ends[-1] = size
        terminals, rules, spans, symbols = grammar.compress(ids, ends)
        shard = grammar.Shard(terminals, rules, spans, symbols)
        a, b = sorted(rng.integers(0, size + 1, 2))
        assert shard.read(a, b).tolist() == ids[a:b].tolist()
        # No symbol reaches over the end of a document.
        assert set(ends[ends > 0]) <= set(shard.ends)


def test_stored_shards(corpus_session, documents, bpe_text, monkeypatch):
    monkeypatch.setattr(grammar, "SHARD_IDS", 50)
    rows = [(i, t) for i, t in enumerate(made_up(60, "abc de"))] + [(7, "repeated"), (None, "no id"), (100, None)]
    location = storage.new_location(corpus_session, "shards")
    encode = lambda texts: map(bpe.library_encoder(bpe_text), texts)
    grammar.write(documents(rows), location, encode, end_id=0)
    found = sorted(grammar.read(corpus_session, location).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for row in found:
        ids = np.frombuffer(row.packed_ids, "<u4")
        assert (row.start, row.n_tokens, ids[-1]) == (at, len(ids), 0)
        assert bpe.vocabulary(bpe_text).decode(ids[:-1]).decode() in {t or "" for i, t in rows if i == row.doc_id}
        at += len(ids)


def test_no_documents_make_no_shards(corpus_session, documents, bpe_text):
    location = storage.new_location(corpus_session, "shards")
    grammar.write(documents([]), location, lambda texts: map(bpe.library_encoder(bpe_text), texts))
    assert grammar.read(corpus_session, location).count() == 0


def test_very_long_pieces(tokenizers_folder):
    tokenizer = bpe.read_vocabulary(f"{tokenizers_folder}/byte_bpe_50k.json")
    encoder = bpe.LibraryEncoder(tokenizer)
    for text in (" " * 1_000_000 + "end", "ab" * 200_000):
        ids = encoder(text)
        assert encoder.own.decode(ids).decode() == text
        assert (ids == encoder.own.encode(text)).all()


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(5)
    ids = rng.zipf(1.3, 60_000).clip(max=3000).astype(np.uint32)
    ends = np.append(np.arange(500, 60_000, 500), 60_000)
    terminals, rules, spans, symbols = grammar.compress(ids, ends)
    shard = grammar.Shard(terminals, rules, spans, symbols)
    assert (shard.read(0, len(ids)) == ids).all()
    for start in rng.integers(0, len(ids), 50):
        assert (shard.read(start, start + 700) == ids[start : start + 700]).all()
    inner = ~np.isin(shard.ends[:-1], ends) & (symbols[1:] != symbols[:-1])
    left = Counter(zip(symbols[:-1][inner].tolist(), symbols[1:][inner].tolist()))
    # Pairs that overlap others may keep a few places that cannot be replaced together.
    assert max(left.values()) < 2 * grammar.MIN_REPLACED
