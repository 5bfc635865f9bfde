"""How far the sources of a language differ in the words they use.

Each source of a language gives every term of the language's vocabulary a smoothed share, in
billionths. The distance of two sources is the sum of the differences of their shares over the whole
vocabulary. A source's own terms are those it uses more than the language as a whole.

Distances come from exact matrix products. Terms are dealt into blocks. In a block, every source
has one indicator column for each count that a term has there. The product of these columns with
their own transpose holds, for each pair of sources, how many terms have count a in one and count b in
the other. That table is priced with the difference of the two shares, so a pair costs one product
per block however the counts fall. Blocks take terms that are about equally frequent, so that all but
a few blocks have few different counts, and none holds more than a set number of entries.

The result has a row for each ordered pair of sources of a language, so it is meant for sources that
can be listed, such as collections or sites, not for millions of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.batches import keep, slices

# Bytes of a text as terms are read from it: A-Z in lower case, all other ASCII signs but a-z as blanks.
# Signs outside ASCII count as letters.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Documents of a language that a term must be in.
LEAST_DOCUMENTS = 30
# Added to every count, so that a term missing from a source has a share there.
SMOOTHING = 5
UNIT = 1_000_000_000
# Terms that are listed for a source.
TOP_TERMS = 50
# Counts in a block, and indicator columns multiplied at a time; both bound a task's memory.
BLOCK_ENTRIES = 1 << 15
COLUMNS = 1 << 11
# Terms that a task counts before it hands its counts on.
COUNTED_TERMS = 400_000


COUNTS = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("documents", T.LongType()),
        T.StructField("sources", T.ArrayType(T.StringType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that have each term of a language, and its occurrences by source, over many documents at once."""
    present: dict[str, Counter] = defaultdict(Counter)
    occurrences: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, documents in present.items():
            row = {term: i for i, term in enumerate(documents)}
            sources = occurrences[lang]
            rows = np.concatenate([np.fromiter(map(row.__getitem__, c), np.int32, len(c)) for c in sources.values()])
            counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in sources.values()])
            order = np.argsort(rows, kind="stable")
            ends = pa.array(np.searchsorted(rows[order], np.arange(len(row) + 1)).astype(np.int32))
            owners = np.repeat(np.arange(len(sources)), [len(c) for c in sources.values()])
            columns = [
                pa.repeat(lang, len(row)),
                pa.array(documents.keys(), pa.binary()).cast(pa.string()),
                pa.array(documents.values(), pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(sources.keys(), pa.string()).take(pa.array(owners[order]))),
                pa.ListArray.from_arrays(ends, pa.array(counts[order])),
            ]
            yield pa.RecordBatch.from_arrays(columns, COUNTS.names)
        present.clear()
        occurrences.clear()

    for batch in batches:
        for part in slices(batch, "text"):
            langs, sources = part.column("lang").to_pylist(), part.column("source").to_pylist()
            for lang, source, text in zip(langs, sources, part.column("text").cast(pa.binary())):
                terms = text.as_py().translate(_LETTERS).split()
                present[lang].update(set(terms))
                occurrences[lang][source].update(terms)
            if sum(len(c) for by_source in occurrences.values() for c in by_source.values()) > COUNTED_TERMS:
                yield from counted()
    yield from counted()


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` by (lang, source, term) of the terms that are in enough documents of the language."""
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = keep(texts.mapInArrow(_count, COUNTS), "counts_by_task")
    known = counted.groupBy("lang", "term").agg(F.sum("documents").alias("d")).where(F.col("d") >= LEAST_DOCUMENTS)
    return (
        counted.join(known, ["lang", "term"])
        .select("lang", "term", F.inline(F.arrays_zip("sources", "counts")).alias("source", "n"))
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"))
    )


def share(count, total, vocabulary) -> F.Column:
    """Smoothed share of a term in billionths, in exact integers."""
    wide = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    parts = (total + vocabulary * SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", wide, parts).cast("long") + 1


def _level_products(left: pa.Table, right: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over the terms of one block.

    ``left`` has the terms' counts and shares, ``right`` all sources with the share of absent terms.
    """
    lang = right["lang"][0]
    absent = np.zeros(len(right), np.int64)
    absent[right["place"].to_numpy()] = right["absent"].fill_null(0).to_numpy()
    n = len(absent)
    found, row = np.unique(left["term"].to_numpy(zero_copy_only=False), return_inverse=True)
    place, count, price = (left[c].to_numpy() for c in ("place", "n", "share"))
    counts = np.zeros((n, len(found)), np.int64)
    counts[place, row] = count

    # One column for each source and count in it; of zeros, the price is that of an absent term.
    columns, owners, prices = [], [], []
    for source in range(n):
        levels, level = np.unique(counts[source], return_inverse=True)
        mine = place == source
        worth = np.full(len(levels), absent[source])
        worth[level[row[mine]]] = price[mine]
        columns.append(level)
        owners.append(np.full(len(levels), source))
        prices.append(worth)
    starts = np.concatenate([[0], np.cumsum([len(w) for w in prices])])
    total = np.zeros((n, n), np.int64)

    def indicators(first: int, last: int) -> np.ndarray:
        ones = np.zeros((len(found), starts[last] - starts[first]), np.float32)
        for source in range(first, last):
            ones[np.arange(len(found)), columns[source] + (starts[source] - starts[first])] = 1
        return ones

    groups = [0]
    for source in range(n):
        if starts[source + 1] - starts[groups[-1]] > COLUMNS and source > groups[-1]:
            groups.append(source)
    spans = list(zip(groups, groups[1:] + [n])) if len(found) else []
    for i, (a, b) in enumerate(spans):
        mine = indicators(a, b)
        worth = np.concatenate(prices[a:b])
        for c, d in spans[i:]:
            # Counts of terms are below 2^24, so the product is exact.
            joint = (mine.T @ (mine if c == a else indicators(c, d))).astype(np.int64)
            joint *= np.abs(worth[:, None] - np.concatenate(prices[c:d])[None, :])
            summed = np.add.reduceat(joint, starts[a:b] - starts[a], axis=0)
            total[a:b, c:d] = np.add.reduceat(summed, starts[c:d] - starts[c], axis=1)
    one, other = np.triu_indices(n, 1)
    return pa.table(
        {"lang": pa.repeat(lang, len(one)), "one": one.astype(np.int32), "other": other.astype(np.int32), "value": total[one, other]}
    )


def audit(documents: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and each source's own terms.

    ``documents`` needs ``text``, ``lang`` and ``source``, nulls reading as empty text; other columns
    are ignored. Returned are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair``, items are all other sources of the language. In part ``term``, items are the terms that
    the source uses more than the language, up to ``TOP_TERMS``. Both are ranked by value, then by
    item. Repeated rows count as often as they occur. An empty table gives an empty result.
    """
    counts = keep(term_counts(documents), "term_counts")

    # Sources without any kept term count as well.
    empty = F.lit("")
    sources = documents.select(F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source")).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.count("*").alias("entries"))
    languages = sizes.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    placed = keep(
        sources.join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0, ["total", "v", "lang_total"])
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("absent", F.when(F.col("v") > 0, share(F.lit(0), F.col("total"), F.col("v")))),
        "sources",
    )

    # About equally frequent terms share a block.
    frequency = F.floor(F.log2("lang_n") * 2).cast("int")
    parts = (
        sizes.groupBy("lang", frequency.alias("frequency"))
        .agg((F.floor(F.sum("entries") / BLOCK_ENTRIES) + 1).cast("int").alias("parts"))
    )
    terms = keep(
        sizes.withColumn("frequency", frequency)
        .join(parts, ["lang", "frequency"])
        .select("lang", "term", "lang_n", "frequency", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part")),
        "terms",
    )
    priced = keep(
        counts.join(terms, ["lang", "term"])
        .join(placed, ["lang", "source"])
        .select(
            "lang", "source", "term", "frequency", "part", "place", "n",
            share(F.col("n"), F.col("total"), F.col("v")).alias("share"),
            share(F.col("lang_n"), F.col("lang_total"), F.col("v")).alias("lang_share"),
        ),
        "shares",
    )

    # A block without terms gives the pairs of languages that have no vocabulary.
    blocks = terms.select("lang", "frequency", "part").distinct().unionByName(
        sources.select("lang", F.lit(-1).alias("frequency"), F.lit(0).alias("part")).distinct()
    )
    key = ["lang", "frequency", "part"]
    distances = (
        priced.select(*key, "term", "place", "n", "share")
        .groupBy(*key)
        .cogroup(placed.select("lang", "place", "absent").join(blocks, "lang").groupBy(*key))
        .applyInArrow(_level_products, "lang string, one int, other int, value long")
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
    )
    pair = lambda a, b: F.struct(F.col(a).alias("place"), F.col(b).alias("other"))
    both_ways = distances.select("lang", "value", F.inline(F.array(pair("one", "other"), pair("other", "one"))))
    names = placed.select("lang", "place", "source")
    pairs = both_ways.join(names, ["lang", "place"]).join(
        names.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), ["lang", "other"]
    )
    own = priced.where("share > lang_share").withColumn("value", F.col("share") - F.col("lang_share"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    listed = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    top = listed(own.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= TOP_TERMS)
    return listed(pairs, "pair").unionByName(top)
