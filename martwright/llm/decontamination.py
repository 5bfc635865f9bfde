"""Documents that contain passages of a benchmark, found by spaced seeds.

A seed is a window of words of which a fixed mask looks at some and ignores the others, so the
hash of a window stays the same when an ignored word was replaced. Test items and documents are
joined on these hashes. Each hit lines an item up with a place in a document; there both are
compared word by word, and a passage counts if enough of its words agree. Items shorter than a
passage count where they occur as a whole; those too short for a mask have one seed of all their words.

Documents are scanned against a bit table of the item hashes, whose size is fixed. Only
documents with a possible hit go on to the join, which decides. With a benchmark so large that the table
fills up, more documents reach the join and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.llm.batches import keep, slices
from martwright.llm.words import combine, word_hashes

# Places within a window that each mask looks at. Together they hit every passage that AGREEMENT accepts,
# wherever its replaced words are.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 5, 6, 7), (0, 1, 3, 6, 8, 9), (0, 1, 2, 4, 8, 10))
# Words of an item that must lie in a document side by side, and the share of them that must agree.
PASSAGE_WORDS = 13
# Items shorter than this are everyday phrases; they only count where they are the whole document.
PHRASE_WORDS = 8
AGREEMENT = 0.8
# Texts with fewer words have no window that a mask fits in.
SHORTEST_WINDOW = min(mask[-1] for mask in MASKS) + 1
FILTER_BITS = 24

WORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("words", T.ArrayType(T.LongType())),
        T.StructField("seeds", T.ArrayType(T.LongType())),
        T.StructField("places", T.ArrayType(T.IntegerType())),
    ]
)


def _seeds(
    words: np.ndarray, starts: np.ndarray, known: np.ndarray | None, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds in order of their place, their places, and the texts they are in.

    ``starts`` tells where each text's words begin. With ``known`` bits, only seeds that may be known.
    Besides the masks, windows of all words are taken in each of ``lengths``; without ``known`` bits,
    only those that are a whole text.
    """
    found = []
    for i, mask in enumerate([*MASKS, *(tuple(range(n)) for n in lengths)]):
        if i >= len(MASKS):
            i = len(MASKS) + len(mask)
        seeds = combine(words, mask) + np.uint64(i)
        places = np.arange(len(seeds)) if known is None else np.flatnonzero(_maybe_known(seeds, known))
        text = np.searchsorted(starts, places, side="right") - 1
        whole = places + mask[-1] < starts[text + 1]  # windows that do not reach into the next text
        if known is None and i >= len(MASKS):
            whole &= starts[text + 1] - starts[text] == len(mask)
        found.append((seeds[places[whole]], places[whole], text[whole]))
    seeds, places, text = (np.concatenate(columns) for columns in zip(*found))
    order = np.argsort(places, kind="stable")
    return seeds[order], places[order], text[order]


def _maybe_known(seeds: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether both bits of each seed are set; they are for every known one."""
    low = (seeds >> np.uint64(63 - 2 * FILTER_BITS)) & np.uint64((1 << FILTER_BITS) - 1)
    return known[(seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] & known[low.astype(np.int64)]


def _with_seeds(texts: DataFrame, known: np.ndarray | None, lengths: list[int]) -> DataFrame:
    """(id, words, seeds, places) of texts, with the seeds that ``_seeds`` finds."""
    schema = to_arrow_schema(WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                hashes, starts = word_hashes(piece.column("text"))
                seeds, places, text = _seeds(hashes, starts, known, lengths)
                edges = np.searchsorted(text, np.arange(piece.num_rows + 1))
                rows: list[list] = [[], [], [], []]
                for i in np.flatnonzero(np.diff(edges)).tolist():
                    a, b = edges[i], edges[i + 1]
                    rows[0].append(piece.column("id")[i].as_py())
                    rows[1].append(hashes[starts[i] : starts[i + 1]].view(np.int64))
                    rows[2].append(seeds[a:b].view(np.int64))
                    rows[3].append((places[a:b] - starts[i]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r, f.type) for r, f in zip(rows, schema)], schema=schema
                )

    # Letters, marks and digits only, in lower case, so that neither capitals nor signs hide a passage.
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}\s]+", " ").alias("text")
    return texts.where("id is not null").select("id", plain).mapInArrow(run, WORDS)


def _exploded(table: DataFrame, key: str) -> DataFrame:
    return table.select(F.col("id").alias(key), F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        key, F.col("s.seeds").alias("seed"), F.col("s.places").alias(f"{key}_place")
    )


def longest_overlap(agree: np.ndarray, least: int, share: float) -> int:
    """Length of the longest stretch that starts and ends with an agreement and has enough of them.

    Zero if no stretch of at least ``least`` words reaches ``share``.
    """
    # Where prefix sums of (agreement - share) rise over a stretch, its share is reached.
    height = np.concatenate([[0.0], np.cumsum(agree - share)])
    lowest = np.minimum.accumulate(height)
    best = 0
    for end in np.flatnonzero(agree) + 1:
        start = int(np.searchsorted(-lowest, -(height[end] + 1e-9)))
        best = max(best, end - start)
    return best if best >= least else 0


OVERLAPS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("n_words", T.IntegerType()),
        T.StructField("n_equal", T.IntegerType()),
    ]
)


def _verify(lined_up: DataFrame) -> DataFrame:
    schema = to_arrow_schema(OVERLAPS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            columns = (batch.column(c) for c in ("doc_id", "item_id", "first", "doc_words", "item_words"))
            for doc, item, first, ours, theirs in zip(*columns):
                agree = ours.values.to_numpy() == theirs.values.to_numpy()
                if len(agree) < PASSAGE_WORDS:  # the whole of a short item
                    length = len(agree) if agree.all() else 0
                else:
                    length = longest_overlap(agree, PASSAGE_WORDS, AGREEMENT)
                if length:
                    rows.append((doc.as_py(), item.as_py(), first.as_py(), length, int(agree.sum())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema
            )

    return lined_up.mapInArrow(run, OVERLAPS)


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places where a document repeats a benchmark item: doc_id, item_id, start, n_words, n_equal.

    ``benchmark`` has item_id and text. ``start`` is the word of the document that the comparison
    begins at, ``n_words`` the length of the longest passage of which 80 % of the words agree, ``n_equal``
    the number of equal words in the whole comparison. Passages have 13 words or more; a shorter item
    must occur as a whole, word for word, and one of less than ``PHRASE_WORDS`` words must be the whole
    document. Null and empty texts and rows with a null id take no part.
    Repeated ids are judged together.
    """
    items = keep(
        _with_seeds(
            benchmark.select(F.col("item_id").alias("id"), "text"), None, list(range(1, SHORTEST_WINDOW))
        ),
        "benchmark_seeds",
    )
    short = items.select(F.size("words").alias("n")).where(F.col("n") < SHORTEST_WINDOW).distinct()
    lengths = sorted(r.n for r in short.collect())
    item_seeds = _exploded(items, "item_id")
    # Two bits for each seed, and at most 2^FILTER_BITS distinct ones, however large the benchmark is.
    both = F.array(
        F.shiftrightunsigned("seed", 64 - FILTER_BITS),
        F.shiftrightunsigned("seed", 63 - 2 * FILTER_BITS).bitwiseAND((1 << FILTER_BITS) - 1),
    )
    bits = item_seeds.select(F.explode(both).alias("bit")).distinct()
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    known[bits.toPandas()["bit"].to_numpy(dtype=np.int64)] = True

    candidates = keep(
        _with_seeds(documents.select(F.col("doc_id").alias("id"), "text"), known, lengths), "document_seeds"
    )
    lines = (
        _exploded(candidates, "doc_id")
        .join(item_seeds, "seed")
        .select("doc_id", "item_id", (F.col("doc_id_place") - F.col("item_id_place")).alias("shift"))
        .distinct()
    )
    # Word i of the item faces word shift + i of the document, as far as both reach.
    first = F.greatest("shift", F.lit(0))
    length = F.least(F.size("theirs") + F.col("shift"), F.size("ours")) - first
    lined_up = (
        lines.join(items.select(F.col("id").alias("item_id"), F.col("words").alias("theirs")), "item_id")
        .join(candidates.select(F.col("id").alias("doc_id"), F.col("words").alias("ours")), "doc_id")
        .where(length >= F.least(F.lit(PASSAGE_WORDS), F.size("theirs")))
        .where((F.size("theirs") >= PHRASE_WORDS) | (F.size("ours") == F.size("theirs")))
        .select(
            "doc_id",
            "item_id",
            first.alias("first"),
            F.slice("ours", first + 1, length).alias("doc_words"),
            F.slice("theirs", first - F.col("shift") + 1, length).alias("item_words"),
        )
    )
    return _verify(lined_up)


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, items, n_words) of documents that repeat a benchmark passage.

    ``items`` lists the repeated items in order, ``n_words`` is the longest repeated passage.
    """
    return (
        overlaps(documents, benchmark)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"), F.max("n_words").alias("n_words"))
    )
