"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file.

Encoding never replays merges. An Aho-Corasick automaton finds the vocabulary
entries that occur in a piece of text, the longest one at each position is tried
first, and two neighbours are accepted only if merging their bytes would leave
exactly these two tokens. When no entry fits, the encoder steps back one token and
tries the next shorter one. A position that once led nowhere is never entered
again, so the work is linear in the length of the piece. The answers to "may these
two stand side by side" are kept in a table.

Decoding looks ids up in a table of offsets into one long string of token bytes.
"""

from __future__ import annotations

import json
import struct
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martwright.llm.batches import add_columns, held

# How a byte-level tokenizer splits text before it merges: contractions, then words, numbers and
# other signs with the blank before them, then white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The library's split fails on very long white space; texts with so much of it are split here.
LONG_BLANK = regex.compile(r"\s{10000}")
# A blank that more white space or the end follows; any other blank starts a new piece.
LOOSE_BLANK = regex.compile(r" (?:\s|\Z)")
# Encoded pieces in each of the two generations that a worker remembers.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, with its byte.

    Printable Latin-1 signs stand for themselves, the other bytes for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level BPE tokenizer file.

    Raises ``ValueError`` for files with a normalizer, another split rule, or
    merges that give one token in two ways.
    """

    def __init__(self, text: str):
        import tokenizers

        spec = json.loads(text)
        splitter = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE files are supported")
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.splitter = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.letters = letters
        self.added = added
        self.added_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
            if added
            else None
        )

        size = max([*vocab.values(), *added.values()]) + 1
        self.spelling = [b""] * size
        for token, i in vocab.items():
            if token not in added:
                self.spelling[i] = spell(token)
        for token, i in added.items():
            self.spelling[i] = token.encode()

        self.rank: dict[tuple[int, int], int] = {}
        self.formed: dict[int, int] = {}  # rank of the merge that forms a token
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            if whole in self.parts:
                raise ValueError(f"two merges form the token {left + right!r}")
            self.rank[pair], self.formed[whole], self.parts[whole] = rank, rank, pair

        self.fits: dict[tuple[int, int], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.matcher = ahocorasick.Automaton()
        reached = set()
        for token, i in sorted(vocab.items(), key=lambda x: self.formed.get(x[1], -1)):
            parts = self.parts.get(i)
            # A token whose own parts would never meet is in the vocabulary but never in an encoding.
            if parts and not (reached.issuperset(parts) and self._meet(*parts, self.formed[i])):
                continue
            if token not in added:
                reached.add(i)
                self.matcher.add_word(self.spelling[i].decode("latin-1"), i)
        self.matcher.make_automaton()
        # The next shorter token that starts like a token, if there is one.
        known = {self.spelling[i]: i for i in reached}
        self.shorter: dict[int, int] = {}
        for spelled, i in known.items():
            starts = (known.get(spelled[:n]) for n in range(len(spelled) - 1, 0, -1))
            if (start := next((t for t in starts if t is not None), None)) is not None:
                self.shorter[i] = start

        self.longest = max(map(len, self.spelling))
        sizes = np.array([len(s) for s in self.spelling], dtype=np.int64)
        self.sizes = sizes
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        self.all_bytes = np.frombuffer(b"".join(self.spelling), dtype=np.uint8)
        self.pieces = _Pieces(self)

    def _meet(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """No merge ranked under ``limit`` joins the end of ``left`` with the start of ``right``.

        Both grow towards the gap from single bytes. At any time the gap lies between one right
        part of ``left`` and one left part of ``right``; a merge of these two happens if it comes
        before either of them is taken up by its own token. Of equal merges the leftmost is first.
        """
        for end, end_taken in self._edge(left, 1):
            for start, start_taken in self._edge(right, 0):
                rank = self.rank.get((end, start))
                if rank is not None and rank < limit and rank < end_taken and rank <= start_taken:
                    return False
        return True

    def _edge(self, token: int, side: int) -> tuple[tuple[int, float], ...]:
        """The parts that end (side 1) or start (side 0) a token, largest first, and when each is taken up."""
        known = self.edges[side].get(token)
        if known is None:
            known = ((token, float("inf")),)
            if token in self.parts:
                part = self.parts[token][side]
                known += ((part, self.formed[token]), *self._edge(part, side)[1:])
            self.edges[side][token] = known
        return known

    def _side_by_side(self, left: int, right: int) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = self._meet(left, right)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece of the split."""
        size, letters = len(piece), piece.decode("latin-1")
        tokens: list[int] = []
        closed: set[int] = set()
        at, token = 0, self._longest(letters, 0) if size else None
        while at < size:
            end = at + len(self.spelling[token])
            if end not in closed and (not tokens or self._side_by_side(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = self._longest(letters, at) if at < size else None
                continue
            token = self.shorter.get(token)
            while token is None:
                closed.add(at)
                token = tokens.pop()
                at -= len(self.spelling[token])
                token = self.shorter.get(token)
        return tokens

    def _longest(self, letters: str, at: int) -> int:
        """The longest token that starts at a position; there is one, as every byte is a token."""
        return next(self.matcher.iter_long(letters[at : at + self.longest]))[1]

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text; added tokens in it keep their own id."""
        if self.added_pattern and any(token in text for token in self.added):
            parts = []
            for part in self.added_pattern.split(text):
                parts.append(
                    np.array([self.added[part]], dtype="<u4") if part in self.added else self._plain(part)
                )
            return np.concatenate(parts)
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        try:
            packed = b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))
        except _NewSign:
            # Letters that joined Unicode recently: the library may class them otherwise.
            words = (
                bytes(self.letters[c] for c in word)
                for word, _ in self.splitter.pre_tokenize_str(text)
            )
            packed = b"".join(np.array(self.encode_piece(w), dtype="<u4").tobytes() for w in words)
        return np.frombuffer(packed, dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; ``IndexError`` for ids outside the vocabulary."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        source = np.arange(total) + np.repeat(self.offsets[ids] - (ends - sizes), sizes)
        return self.all_bytes[source].tobytes()


class _NewSign(Exception):
    """A piece holds a sign that this Python's Unicode tables do not know."""


class _Pieces(dict):
    """Packed ids by piece of text, computed when first asked for.

    A full generation becomes the older one, and what is used again moves to the new one. So
    frequent pieces stay and rare ones go.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.pop(piece, None)
        if packed is None:
            if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
                raise _NewSign
            ids = self.vocabulary.encode_piece(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed


def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a file's text, built once for many tasks."""
    return held(Vocabulary, text)


class LibraryEncoder:
    """Ids of whole texts by the ``tiktoken`` library from the same vocabulary.

    For jobs that only need ids and not this module's encoder. Texts with signs that the
    libraries' Unicode tables may class differently are left to ``Vocabulary``.
    """

    def __init__(self, text: str):
        import tiktoken

        self.own = Vocabulary(text)
        merged = sorted(self.own.formed, key=self.own.formed.get)
        if merged != sorted(merged):
            raise ValueError("the ids do not follow the order of the merges")
        ranks = {s: i for i, s in enumerate(self.own.spelling) if s and i not in self.own.added.values()}
        self.encoding = tiktoken.Encoding(
            "file", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.known: dict[str, bool] = {}
        self.starts_blank = np.array([s.startswith(b" ") for s in self.own.spelling])

    def _familiar(self, text: str) -> bool:
        # Every sign up to U+033F is old; in UTF-8 the later ones start with a byte from 0xCD on.
        if text.isascii() or np.frombuffer(text.encode(), np.uint8).max() < 0xCD:
            return True
        for sign in set(text):
            if sign not in self.known:
                self.known[sign] = unicodedata.category(sign) != "Cn"
            if not self.known[sign]:
                return False
        return True

    def _library_reads(self, text: str) -> bool:
        return not (
            any(token in text for token in self.own.added) or LONG_BLANK.search(text) or not self._familiar(text)
        )

    def _ordinary(self, text: str) -> np.ndarray:
        ids = self.encoding.encode_ordinary(text)
        return np.fromiter(ids, "<u4", len(ids))

    def __call__(self, text: str) -> np.ndarray:
        return self._ordinary(text) if self._library_reads(text) else self.own.encode(text)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. No token reaches over the blank before a word, so repeated words are encoded once."""
        encoded, tails = [], []
        for text in texts:
            head, blank, tail = text.partition(" ")
            if blank and self._library_reads(text) and not LOOSE_BLANK.search(text):
                encoded.append(self._ordinary(head))
                tails.append(tail)
            else:
                encoded.append(self(text))
                tails.append(None)
        lists = pc.split_pattern(pa.array(tails, pa.string()), " ")
        words = lists.values.dictionary_encode()
        if not len(words):
            return encoded
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), " ")
        ids = self._ordinary(" " + joined[0].as_py())
        # Only the first token of a word starts with a blank.
        starts = np.flatnonzero(self.starts_blank[ids])
        which = words.indices.to_numpy()
        sizes = np.diff(starts, append=len(ids))[which]
        ends = np.cumsum(sizes)
        flat = ids[np.arange(ends[-1]) + np.repeat(starts[which] - (ends - sizes), sizes)]
        cuts = np.append(0, ends)[lists.offsets.to_numpy()]
        return [
            own if tail is None else np.concatenate([own, flat[a:b]])
            for own, tail, a, b in zip(encoded, tails, cuts[:-1], cuts[1:])
        ]


def library_encoder(text: str) -> LibraryEncoder:
    """The library's encoder for a tokenizer file's text, built once for many tasks."""
    return held(LibraryEncoder, text)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, for ``encode`` and ``decode``."""
    with open(path, encoding="utf-8") as file:
        return file.read()


IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType(), False))])
CHECKED_IDS = T.StructType([*IDS, T.StructField("round_trip", T.BooleanType())])


def _lists(encoded: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, encoded)])
    values = np.concatenate([*encoded, np.empty(0, "<u4")]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def encode(documents: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """``documents`` with the column ``ids``: the token ids of the whole text.

    ``tokenizer`` is the text of a tokenizer file. A null text has no ids, like an empty one.
    """

    def ids(texts: pa.Array) -> list[pa.Array]:
        table = vocabulary(tokenizer)
        return [_lists([table.encode(t or "") for t in texts.to_pylist()])]

    return add_columns(documents, column, IDS, ids)


def encode_checked(documents: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """Like ``encode``, with the column ``round_trip``: whether the ids decode to the same text."""

    def ids(texts: pa.Array) -> list[pa.Array]:
        table, plain = vocabulary(tokenizer), [t or "" for t in texts.to_pylist()]
        encoded = [table.encode(t) for t in plain]
        return [_lists(encoded), pa.array([table.decode(i) == t.encode() for i, t in zip(encoded, plain)])]

    return add_columns(documents, column, CHECKED_IDS, ids)


DECODED = T.StructType([T.StructField("decoded", T.StringType())])


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its ``ids`` stand for.

    Bytes that form no valid UTF-8 become U+FFFD. Null ids give an empty text.
    """

    def texts(column: pa.Array) -> list[pa.Array]:
        table = vocabulary(tokenizer)
        rows = (r.values.to_numpy(zero_copy_only=False) if r.is_valid else [] for r in column)
        return [pa.array([table.decode(np.asarray(r, np.int64)).decode("utf-8", "replace") for r in rows])]

    return add_columns(encoded, "ids", DECODED, texts)
