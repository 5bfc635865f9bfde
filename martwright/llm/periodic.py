"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a longest stretch of words that equal the words a fixed number (the period) before them. Every
run starts, at some of its words, with a Lyndon root: the part up to the next suffix that is smaller, in
one of the two orders of the words. So each word gives two candidate periods. A candidate is extended
to both sides by the longest common extension of two suffixes, which suffix trees of the words and of
their reversal answer: it is the depth of the lowest common ancestor of two leaves, the least depth
between them on an Euler tour. With a sparse table over the tour, an answer takes constant time.

Most texts have no runs. A run of at least six words and four periods repeats each of its windows of five
words, so only stretches made of such windows go into the trees, and nothing else can be part of a run.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from martwright.llm.batches import add_columns
from martwright.llm.words import combine, mix, word_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Each run repeats its windows of so many words.
WINDOW = 5
# Stretches share a tree until it has so many words; a longer stretch has a tree of its own.
TREE_WORDS = 20_000

RUNS = T.StructType(
    [
        T.StructField(
            "runs",
            T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])),
        ),
        T.StructField("collapsed", T.StringType()),
    ]
)


class SuffixTree:
    """The suffix tree of a list of numbers that ends with a number found nowhere else in it.

    ``rank`` has the place of each suffix in their order; ``common`` tells how far two suffixes agree.
    """

    def __init__(self, symbols: list[int]):
        self.size = len(symbols)
        self._tour(*self._grow(symbols))

    def _grow(self, symbols: list[int]):
        """Build the tree from left to right (Ukkonen's algorithm); edges lie in one table by node and symbol."""
        size, width = self.size, max(symbols) + 1
        start, stop, link = (array("i", [0]) * (2 * size + 1) for _ in range(3))
        suffix = array("i", [-1]) * (2 * size + 1)
        edges: dict[int, int] = {}
        nodes, leaves = 1, 0
        at, edge, length, open_suffixes = 0, 0, 0, 0
        for here, symbol in enumerate(symbols):
            open_suffixes += 1
            unlinked = 0
            while open_suffixes:
                if not length:
                    edge = here
                key = at * width + symbols[edge]
                below = edges.get(key)
                if below is None:
                    if unlinked:
                        link[unlinked] = at
                        unlinked = 0
                    parent = -1
                else:
                    first = start[below]
                    span = stop[below] - first
                    if length >= span:
                        at, edge, length = below, edge + span, length - span
                        continue
                    if symbols[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = at
                        break
                    parent = nodes
                    nodes += 1
                    start[parent], stop[parent], edges[key] = first, first + length, parent
                    start[below] = first + length
                    edges[parent * width + symbols[first + length]] = below
                    if unlinked:
                        link[unlinked] = parent
                    unlinked = parent
                    key = parent * width + symbol
                start[nodes], stop[nodes], suffix[nodes], edges[key] = here, size, leaves, nodes
                nodes += 1
                leaves += 1
                open_suffixes -= 1
                if at:
                    at = link[at]
                elif length:
                    length -= 1
                    edge = here - open_suffixes + 1
        return start, stop, suffix, edges, width, nodes

    def _tour(self, start, stop, suffix, edges: dict[int, int], width: int, nodes: int) -> None:
        """Visit the leaves in order, noting the least depth passed on the way to each."""
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        bounds = np.searchsorted(keys[order] // width, np.arange(nodes + 1)).tolist()
        leaves, turns = array("i"), array("i")
        depth = array("i", [0]) * nodes
        stack, turn = [0], 0
        first = [False] * nodes
        above = array("i", [0]) * nodes
        while stack:
            node = stack.pop()
            if not first[node]:
                turn = above[node]
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                turns.append(turn)
                continue
            deep = depth[node] = above[node] + stop[node] - start[node]
            low, high = bounds[node], bounds[node + 1]
            below = children[low:high]
            for child in below:
                above[child] = deep
            first[below[0]] = True
            below.reverse()
            stack += below
        self.rank = np.empty(self.size, np.int64)
        self.rank[np.frombuffer(leaves, np.int32)] = np.arange(self.size)
        self.least = [np.frombuffer(turns, np.int32)]
        step = 1
        while 2 * step <= self.size:
            known = self.least[-1]
            self.least.append(np.minimum(known[:-step], known[step:]))
            step *= 2

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the longest common start of each two (different) suffixes."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return found


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value; the place itself if there is none."""
    found = list(range(len(ranks)))
    waiting: list[int] = []
    for i, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found)


def runs_of(symbols: list[int]) -> np.ndarray:
    """All runs (start, length, period) in a list of numbers, by start, then period.

    The last number must be found nowhere else in the list.
    """
    n = len(symbols)
    forward, backward = SuffixTree(symbols), SuffixTree([*symbols[-2::-1], symbols[-1]])
    places = np.arange(n)
    found = []
    for ranks in (forward.rank, -forward.rank):
        following = _next_smaller(ranks.tolist())
        i = places[following > places]
        j = following[i]
        end = j + forward.common(i, j)
        start = i.copy()
        inner = i > 0
        # Word k is suffix n - 2 - k of the reversal.
        start[inner] -= backward.common(n - 1 - i[inner], n - 1 - j[inner])
        found.append(np.stack([start, end - start, j - i], axis=1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return np.unique(runs, axis=0)[:, [0, 1, 2]]


def _stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of each stretch of words in which every window of five repeats.

    Hashes here take no notice of capitals, so that a stretch may turn out to have no runs.
    """
    hashes, bounds = word_hashes(texts)
    n = len(hashes)
    if n < WINDOW:
        return (np.empty(0, np.int64),) * 3
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    windows = combine(hashes, tuple(range(WINDOW))) ^ mix(owner[: n - WINDOW + 1].astype(np.uint64) + np.uint64(1))
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    repeated = np.zeros(n, bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    # Windows that reach into the next text do not count.
    repeated[: n - WINDOW + 1] &= owner[: n - WINDOW + 1] == owner[WINDOW - 1 :]
    edges = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + WINDOW - 1
    # Two texts may meet without a gap; windows across their border are excluded above, so none spans it.
    long = ends - starts >= LEAST_WORDS
    starts, ends = starts[long], ends[long]
    texts_of = owner[starts]
    return texts_of, starts - bounds[texts_of], ends - bounds[texts_of]


def find_runs(texts: pa.Array) -> list[pa.Array]:
    """The runs of each text, and the text without the repeats."""
    words = [text.as_py().split() for text in texts.fill_null("").cast(pa.binary())]
    runs: dict[int, list[tuple[int, int, int]]] = {}
    waiting: list[tuple[int, int]] = []
    numbers: dict[bytes, int] = {}
    symbols: list[int] = []

    def solve() -> None:
        """Find the runs of all waiting stretches with one pair of trees."""
        places = np.array([at for at, _, _ in waiting])
        # Ends of stretches got negative numbers; all must be positive and different.
        shifted = [len(numbers) - s - 1 if s < 0 else s for s in symbols]
        for start, length, period in runs_of(shifted).tolist():
            at, text, first = waiting[int(np.searchsorted(places, start, side="right")) - 1]
            runs.setdefault(text, []).append((start - at + first, length, period))
        waiting.clear()
        numbers.clear()
        symbols.clear()

    for text, start, end in zip(*(a.tolist() for a in _stretches(texts))):
        if symbols and len(symbols) + end - start > TREE_WORDS:
            solve()
        waiting.append((len(symbols), text, start))
        symbols += [numbers.setdefault(word, len(numbers)) for word in words[text][start:end]]
        symbols.append(-len(waiting))
    if symbols:
        solve()

    collapsed = []
    for i, found in enumerate(words):
        if i in runs:
            runs[i].sort(key=lambda run: (run[0], run[2]))
            kept = np.ones(len(found), bool)
            for start, length, period in runs[i]:
                kept[start + period : start + length] = False
            found = [found[k] for k in np.flatnonzero(kept).tolist()]
        collapsed.append(b" ".join(found))
    rows = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(i, ())] for i in range(len(words))]
    fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return [pa.array(rows, pa.list_(fields)), pa.array(collapsed, pa.binary()).cast(pa.string())]


def collapse_runs(documents: DataFrame, column: str = "text") -> DataFrame:
    """``documents`` with the runs of each text and the text without their repeats.

    New columns, which replace input columns of the same names: ``runs``, with start (a word number
    from 0), length and period in words, by start, then period; and ``collapsed``, the words left when
    each run keeps its first period only, joined by blanks. Runs have at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods. Null and empty texts have no runs and an empty text. A tree takes about
    300 bytes of memory for each word, so a text that repeats itself for a million words takes 300 MB.
    """
    return add_columns(documents, column, RUNS, find_runs)
