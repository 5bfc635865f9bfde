"""Counting the tokens of texts under a unigram tokenizer, without building the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the best total
score. Only the number of pieces is wanted here, so the search carries two numbers
for each position of the text: the best score of a cut that ends there, and how many
pieces that cut has. An Aho-Corasick automaton lists the pieces that end at each
position, longest first. A later piece replaces an earlier one only with a strictly
better score, which is how tokenizers settle ties.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martwright.llm.batches import add_columns, held

BLANK = "▁"  # stands for a space in the pieces
# How much worse than the worst piece a sign is that no piece covers.
UNKNOWN_PENALTY = 10.0
# Counted chunks that a worker remembers before it starts afresh.
REMEMBERED = 500_000


class Counter(dict):
    """Number of tokens by chunk of text, computed when first asked for.

    ``pieces`` are the vocabulary's (piece, score) pairs and must hold the 256 byte pieces
    ``<0x00>`` to ``<0xFF>``: a sign that no piece covers counts one token for each of its bytes.
    """

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        names = {piece for piece, _ in pieces}
        if not names.issuperset(f"<0x{b:02X}>" for b in range(256)):
            raise ValueError("the vocabulary has no piece for some bytes")
        self.single = {piece for piece in names if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.matcher = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        # No piece runs on into the next word or over a line end, so the best cut of a text
        # joins the best cuts of its words and can be looked up word by word.
        within = all(BLANK not in piece.lstrip(BLANK) and "\n" not in piece for piece in names)
        self.chunks = re.compile(f"{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n" if within else r"(?s).+")

    def count(self, text: str) -> int:
        """Number of tokens of a text, which gets a blank in front as tokenizers of this kind do."""
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.chunks.findall(BLANK + text.replace(" ", BLANK))))

    def __missing__(self, chunk: str) -> int:
        size = len(chunk)
        best: list[float | None] = [0.0] + [None] * size
        tokens = [0] * (size + 1)
        done = 0  # signs up to here may still lack a piece of their own

        def cover(upto: int) -> None:
            for i in range(done, upto):
                if chunk[i] not in self.single:
                    score = best[i] + self.unknown
                    if best[i + 1] is None or score > best[i + 1]:
                        best[i + 1] = score
                        tokens[i + 1] = tokens[i] + len(chunk[i].encode())

        for last, (length, piece_score) in self.matcher.iter(chunk):
            if done < last:
                cover(last)
                done = last
            start = last + 1 - length
            score = best[start] + piece_score
            if best[last + 1] is None or score > best[last + 1]:
                best[last + 1] = score
                tokens[last + 1] = tokens[start] + 1
        cover(size)
        self[chunk] = tokens[size]
        return tokens[size]


def counter(pieces: tuple[tuple[str, float], ...]) -> Counter:
    """The counter of a vocabulary, built once for many tasks."""
    return held(Counter, pieces)


def read_pieces(path: str) -> tuple[tuple[str, float], ...]:
    """The pieces and scores that a ``sentencepiece`` model file states."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size()))


N_TOKENS = T.StructType([T.StructField("n_tokens", T.LongType())])


def count_tokens(
    documents: DataFrame, pieces: tuple[tuple[str, float], ...], column: str = "text"
) -> DataFrame:
    """``documents`` with the column ``n_tokens``, the number of tokens of each whole text.

    Null and empty texts have no tokens.
    """

    def counts(texts: pa.Array) -> list[pa.Array]:
        table = counter(pieces)
        return [pa.array([table.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())]

    return add_columns(documents, column, N_TOKENS, counts)
