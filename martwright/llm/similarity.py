"""Groups of documents whose word shingles overlap, by adaptive multi-match prefixes.

Two sets of shingles that must share most of their members also share some among the
first few of each, in any order that both follow. If a set looks at ``m - 1`` shingles more than
the one match needs, the pair must have ``m`` matches there. The join uses this twice:

1. *Screening.* Documents with the same set count as one. Every set takes about the 30 % of its
   shingles with the smallest hashes and asks how many of them any other set has. With
   fewer than the prefixes of any partner would give, no partner exists, and most documents end here. What is
   sent around is a few bytes for each of these shingles.
2. *Joining.* The remaining sets order their shingles from rare to frequent. Each estimates how many
   candidates its prefix would bring and lengthens it while the additional match saves more
   comparisons than the longer prefix costs. Sets that share most of their prefix with the same
   leading set form a cluster, so thousands of near copies meet once as a cluster and not once for
   every shingle. Members of a cluster, and of clusters with enough matches between them, are
   compared exactly, block by block.

Links give groups through connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.llm.batches import keep, release, slices
from martwright.llm.components import connected
from martwright.llm.words import combine, mix, word_hashes

# Documents for each part of the screening; a part holds a few million shingles.
DOCUMENTS_PER_PART = 10_000
# Cells of the table that estimates how frequent a shingle is.
CELLS = 1 << 19
# Largest number of matches that a prefix is lengthened for.
MOST_MATCHES = 16
# Comparing two sets costs about as much as reading so many entries of the prefix index.
COMPARISON_COST = 20.0
# Shingles in a block of sets that are compared together.
BLOCK_SHINGLES = 200_000
# Bits that mark ids in ``_probably_in``: eight megabytes.
FILTER_BITS = 26


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed ``width``-word shingles of each text.

    A text with fewer words is one shingle, a text without words has none.
    """
    hashes, starts = word_hashes(texts)
    windows = combine(hashes, tuple(range(width)))
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= width:
            yield np.unique(windows[a : b - width + 1])
        elif b > a:
            whole = combine(hashes[a:b], tuple(range(b - a)))
            yield mix(whole + np.uint64(b - a))
        else:
            yield hashes[:0]


def _set_key(members: np.ndarray) -> int:
    return int(mix(members.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(members)))[0].view(np.int64))


def _fewest_shared(size: np.ndarray | int, percent: int):
    """Members that a set of this size shares with any partner."""
    return (percent * size + 99) // 100


def screened(size: np.ndarray | int, percent: int):
    """Shingles that a set of this size is screened by."""
    spare = size - _fewest_shared(size, percent)
    return spare + np.minimum(spare + 1, size - spare)


@lru_cache(maxsize=1 << 16)
def least_matches(size: int, percent: int) -> int:
    """Matches that the screening finds at least between a set of this size and any partner.

    At worst, what only one of the two has comes first in both. A smaller partner sends fewer
    shingles, so each possible size is looked at.
    """
    partner = np.arange(_fewest_shared(size, percent), 100 * size // percent + 1)
    shared = -(-percent * (size + partner) // (100 + percent))
    alone = np.maximum(size - screened(size, percent), partner - screened(partner, percent))
    return int((shared - alone).min())


SCAN = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("set_key", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("needed", T.LongType()),
        T.StructField("found", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("batch", T.LongType()),
        T.StructField("single", T.BinaryType()),
        T.StructField("owner", T.BinaryType()),
        T.StructField("keys", T.BinaryType()),
        T.StructField("several", T.BinaryType()),
    ]
)


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema],
        schema=schema,
    )


def _scan(documents: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """Rows of three kinds: each document's set, what sets found within a batch, and questions by part."""
    schema = to_arrow_schema(SCAN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in slices(batch, "text"):
                number += 1
                keys, sizes, needs = [], [], []
                distinct: dict[int, np.ndarray] = {}
                for members in shingle_sets(piece.column("text"), width):
                    size = len(members)
                    keys.append(_set_key(members) if size else None)
                    sizes.append(size)
                    needs.append(least_matches(size, percent))
                    if size:
                        distinct[keys[-1]] = members[: screened(size, percent)]
                yield _rows(
                    schema, doc_id=piece.column("doc_id").to_pylist(), set_key=keys, size=sizes, needed=needs
                )
                if not distinct:
                    continue
                known = np.array(list(distinct), dtype=np.int64)
                asked = np.concatenate(list(distinct.values()))
                owner = np.repeat(np.arange(len(known), dtype=np.uint32), [len(p) for p in distinct.values()])
                _, first, back, times = np.unique(asked, return_index=True, return_inverse=True, return_counts=True)
                repeated = times[back] > 1
                found = np.bincount(owner[repeated], minlength=len(known))
                yield _rows(schema, set_key=known[found > 0], found=found[found > 0])

                # Shingles that several sets of the batch have are sent once, without an owner.
                several = asked[first[times > 1]]
                single, owner = asked[~repeated], owner[~repeated]
                to, to_several = ((x >> np.uint64(32)) % np.uint64(parts) for x in (single, several))
                order, order_several = np.argsort(to, kind="stable"), np.argsort(to_several, kind="stable")
                single, owner, several = single[order], owner[order], several[order_several]
                edges = np.searchsorted(to[order], np.arange(parts + 1))
                edges_several = np.searchsorted(to_several[order_several], np.arange(parts + 1))
                rows: dict[str, list] = {k: [] for k in ("part", "single", "owner", "keys", "several")}
                for part in np.flatnonzero(np.diff(edges) + np.diff(edges_several)).tolist():
                    a, b = edges[part], edges[part + 1]
                    own, place = np.unique(owner[a:b], return_inverse=True)
                    rows["part"].append(part)
                    rows["single"].append(single[a:b].astype("<u4").tobytes())
                    rows["owner"].append(place.astype("<u4").tobytes())
                    rows["keys"].append(known[own].astype("<i8").tobytes())
                    rows["several"].append(
                        several[edges_several[part] : edges_several[part + 1]].astype("<u4").tobytes()
                    )
                yield _rows(schema, batch=[number] * len(rows["part"]), **rows)

    return documents.select("doc_id", "text").mapInArrow(run, SCAN)


ANSWERS = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("keys", T.BinaryType()),
        T.StructField("found", T.BinaryType()),
    ]
)
FOUND = T.StructType([T.StructField("set_key", T.LongType()), T.StructField("found", T.LongType())])


def _answer(table: pa.Table) -> pa.Table:
    """For each batch that asked: how many of its sets' shingles in this part other sets have too."""
    column = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
    singles, several = column("single", "<u4"), np.concatenate(column("several", "<u4"))
    owner = np.concatenate([k[o] for k, o in zip(column("keys", "<i8"), column("owner", "<u4"))])
    single = np.concatenate(singles)
    found = np.zeros(len(single), dtype=bool)
    if len(single):
        order = np.argsort(single, kind="stable")
        ordered, by = single[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        shared = np.minimum.reduceat(by, starts) != np.maximum.reduceat(by, starts)
        shared |= np.isin(ordered[starts], several)
        found[order] = np.repeat(shared, np.diff(np.append(starts, len(single))))
    rows: dict[str, list] = {"batch": [], "keys": [], "found": []}
    end = 0
    for batch, asked in zip(table.column("batch").to_pylist(), singles):
        start, end = end, end + len(asked)
        keys, counts = np.unique(owner[start:end][found[start:end]], return_counts=True)
        if len(keys):
            rows["batch"].append(batch)
            rows["keys"].append(keys.tobytes())
            rows["found"].append(counts.astype("<i8").tobytes())
    return pa.Table.from_batches([_rows(to_arrow_schema(ANSWERS), **rows)])


def _add_up(table: pa.Table) -> pa.Table:
    """The answers to one batch, summed for each of its sets."""
    keys, counts = (
        np.frombuffer(b"".join(table.column(c).to_pylist()), "<i8") for c in ("keys", "found")
    )
    distinct, place = np.unique(keys, return_inverse=True)
    found = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
    return pa.table({"set_key": distinct, "found": found})


SETS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("members", T.BinaryType()),
    ]
)


def _whole_sets(documents: DataFrame, width: int) -> DataFrame:
    """The full sets of documents that carry the key they were found under."""
    schema = to_arrow_schema(SETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                ids, sets = [], []
                wanted = zip(piece.column("doc_id").to_pylist(), piece.column("set_key").to_pylist())
                for (doc_id, key), members in zip(wanted, shingle_sets(piece.column("text"), width)):
                    if len(members) and _set_key(members) == key:
                        ids.append(doc_id)
                        sets.append(members)
                yield _rows(schema, id=ids, size=[len(s) for s in sets], members=[s.tobytes() for s in sets])

    return documents.select("doc_id", "set_key", "text").mapInArrow(run, SETS)


def _probably_in(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without most of those whose doc_id is not among ``ids``, and without moving any.

    The ids are marked in a bit table of at most 2^FILTER_BITS bits, however many they are. It is sent to
    the documents, so only those that pass have to be joined with ``ids`` for the exact answer.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    marks = ids.select(place.alias("place")).select(
        F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit")
    )
    table = marks.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.expr("substring(marks, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    placed = documents.withColumn("place", place).select(
        *documents.columns, F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit")
    )
    marked = F.expr("bit % 8").cast("int")
    return (
        placed.join(F.broadcast(table), "bucket")
        .where(byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), marked)) != 0)
        .select(*documents.columns)
    )


def _frequencies(sets: DataFrame) -> np.ndarray:
    """Estimated number of sets for each cell of shingles, summed in two steps of a few megabytes a row."""
    schema = T.StructType([T.StructField("counts", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            members = np.frombuffer(b"".join(batch.column("members").to_pylist()), np.uint64)
            total += np.bincount(_cell(members), minlength=CELLS)
        # One task counts far fewer than 2^32 members, and there is a row for each task.
        yield _rows(to_arrow_schema(schema), counts=[total.astype("<u4").tobytes()])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), "<u4")
        yield _rows(to_arrow_schema(schema), counts=[total.tobytes()])

    partial = sets.select("members").mapInArrow(run, schema)
    steps = max(1, int(sets.rdd.getNumPartitions() ** 0.5))
    total = np.zeros(CELLS, dtype=np.int64)
    for row in partial.repartition(steps).mapInArrow(join, schema).toLocalIterator():
        total += np.frombuffer(row.counts, np.int64)
    return total


def _cell(members: np.ndarray) -> np.ndarray:
    return (members >> np.uint64(20)).astype(np.int64) % CELLS


PREFIXES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("matches", T.IntegerType()),
        T.StructField("prefix", T.ArrayType(T.LongType())),
        T.StructField("levels", T.ArrayType(T.IntegerType())),
    ]
)


def choose_prefix(frequency: np.ndarray, spare: int, noise: float) -> int:
    """How many matches to ask for, given the frequencies of a set's shingles from rare to frequent.

    A prefix for ``m`` matches has ``spare + m`` shingles. The entries that they lead to are read
    once, and at most that number divided by ``m`` of other sets can have ``m`` matches.
    """
    most = min(MOST_MATCHES, len(frequency) - spare)
    read = np.cumsum(np.maximum(frequency[: spare + most] - 1 - noise, 0))[spare:]
    return int(np.argmin(read * (1 + COMPARISON_COST / np.arange(1, most + 1)))) + 1


def _prefixes(sets: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    schema = to_arrow_schema(PREFIXES)
    noise = float(frequencies.mean())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("id", "matches", "prefix", "levels")}
            for key, packed in zip(batch.column("id").to_pylist(), batch.column("members").to_pylist()):
                members = np.frombuffer(packed, np.uint64)
                often = frequencies[_cell(members)]
                order = np.lexsort((members, often))
                spare = len(members) - _fewest_shared(len(members), percent)
                matches = choose_prefix(often[order], spare, noise)
                order = order[: spare + matches]
                level = np.maximum(np.arange(len(order)) - spare + 1, 1)
                shared = often[order] > 1  # the others are in no other set
                rows["id"].append(key)
                rows["matches"].append(matches)
                rows["prefix"].append(members[order][shared].view(np.int64))
                rows["levels"].append(level[shared].astype(np.int32))
            yield _rows(schema, **rows)

    return sets.select("id", "members").mapInArrow(run, PREFIXES)


LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def link_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """A group label for each set of ``left`` and then ``right``: linked sets get the same one.

    Every set of ``left`` is compared with every set of ``right``, exactly.
    """
    sizes = np.array([len(s) for s in right])
    members, owner = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    label = np.arange(len(left) + len(right))
    for i, own in enumerate(left):
        first, last = np.searchsorted(members, own, "left"), np.searchsorted(members, own, "right")
        times = last - first
        at = np.arange(times.sum()) + np.repeat(first - (np.cumsum(times) - times), times)
        shared = np.bincount(owner[at], minlength=len(right))
        linked = np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared))
        joined = np.unique(label[np.append(linked + len(left), i)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    return label


def _one_by_one(rows: DataFrame) -> DataFrame:
    """A row for each set in the blocks of ``rows``, those of a row together and block by block.

    Blocks hold megabytes and meet many others. Sent whole, a batch of them takes a multiple of the memory
    that comparing two needs.
    """

    def numbered_sets(block: int, column: str) -> Column:
        return F.transform(column, lambda s: F.struct(F.lit(block).alias("block"), s["id"].alias("id"), s["members"].alias("members")))

    blocks = [numbered_sets(*x) for x in enumerate(rows.columns)]
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    return numbered.select("row", F.explode(F.concat(*blocks)).alias("set")).select("row", "set.*")


def _compare(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each row's block of sets, or between its two blocks if it has a second."""
    schema = to_arrow_schema(LINKS)
    blocks = len(rows.columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for piece in slices(batch, "members"):
                yield from zip(*(piece.column(c).to_pylist() for c in ("row", "block", "id", "members")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for _, together in groupby(read(batches), itemgetter(0)):
            ids, sets = [], [[] for _ in range(blocks)]
            for _, block, key, members in together:
                ids.append(key)
                sets[block].append(np.frombuffer(members, np.uint64))
            label = link_sets(sets[0], sets[-1], percent)
            if blocks == 1:
                # Both sides are the same block: the first half's labels join the second's.
                n = len(ids)
                pairs = np.stack([np.concatenate([np.arange(n)] * 2), label % n], 1)
            else:
                pairs = np.stack([np.arange(len(ids)), label], 1)
            pairs = np.array(ids, dtype=np.int64)[pairs[pairs[:, 0] != pairs[:, 1]]].reshape(-1, 2)
            yield _rows(schema, a=pairs[:, 0], b=pairs[:, 1])

    return _one_by_one(rows).mapInArrow(run, LINKS)


def _block_pairs(grouped: DataFrame, met: DataFrame) -> DataFrame:
    """Two blocks of sets in each row, whose pairs are all that clusters which ``met`` or have several blocks call for.

    ``grouped`` has a row for each block: its cluster, number, sets and weight in shingles. What is to be
    compared with a block is gathered into blocks of about the same size first. So a large cluster is not sent
    once more for every small one that it meets.
    """
    names = ("cluster", "block", "weight")
    one, two = (grouped.select(*(F.col(c).alias(f"{c}{i}") for c in names)) for i in (1, 2))
    ends = [f"{c}{i}" for i in (1, 2) for c in names]
    between = met.join(one, "cluster1").join(two, "cluster2").select(*ends)
    within = (
        one.join(two.withColumnRenamed("cluster2", "cluster1"), "cluster1")
        .where("block1 < block2")
        .withColumn("cluster2", F.col("cluster1"))
        .select(*ends)
    )
    # The first block of a pair is sent to the second, so the lighter one goes first.
    lighter = F.col("weight1") <= F.col("weight2")
    turned = lambda c, i: F.when(lighter, F.col(f"{c}{i}")).otherwise(F.col(f"{c}{3 - i}")).alias(f"{c}{i}")
    directed = between.union(within).select(*(turned(c, i) for i in (1, 2) for c in names))
    heavier = ["cluster2", "block2"]
    gathered = directed.groupBy(*heavier).agg(F.ceil(F.sum("weight1") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("cluster1", "block1"), F.col("parts")).cast("int")
    sides = [
        grouped.select(F.col("cluster").alias(f"cluster{i}"), F.col("block").alias(f"block{i}"), F.col("sets").alias(f"sets{i}"))
        for i in (1, 2)
    ]
    return (
        directed.join(gathered, heavier)
        .withColumn("part", part)
        .join(sides[0], ["cluster1", "block1"])
        .groupBy(*heavier, "part")
        .agg(F.flatten(F.collect_list("sets1")).alias("sets1"))
        .join(sides[1], heavier)
        .select("sets1", "sets2")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the sets which are connected by similar pairs."""
    prefixes = _prefixes(sets, _frequencies(sets), percent)
    entries = prefixes.select("id", "matches", F.explode(F.arrays_zip("prefix", "levels")).alias("e")).select(
        "id", "matches", F.col("e.prefix").alias("shingle"), F.col("e.levels").alias("level")
    )
    entries = keep(entries, "prefixes")
    leaders = (
        entries.groupBy("shingle")
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .where("leader < last")
        .drop("last")
    )
    shared = keep(entries.join(leaders, "shingle"), "shared_prefixes")
    cluster = keep(
        shared.groupBy("id", "leader")
        .count()
        .groupBy("id")
        .agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("cluster")),
        "clusters",
    )

    # Clusters with enough matches: as many as the least demanding member of the two asks for.
    clustered = shared.join(cluster, "id")
    demands = clustered.groupBy("cluster").agg(F.min("matches").alias("matches"))
    index = keep(
        clustered.groupBy("cluster", "shingle").agg(F.min("level").alias("level")).join(demands, "cluster"),
        "cluster_index",
    )
    first, second = (
        index.select("shingle", *(F.col(c).alias(f"{c}{i}") for c in ("cluster", "level", "matches")))
        for i in (1, 2)
    )
    needed = F.least("matches1", "matches2")
    met = (
        first.join(second, "shingle")
        .where((F.col("cluster1") < F.col("cluster2")) & (F.greatest("level1", "level2") <= needed))
        .groupBy("cluster1", "cluster2", needed.alias("needed"))
        .count()
        .where("count >= needed")
        .select("cluster1", "cluster2")
    )

    placed = sets.join(cluster, "id")
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    grouped = keep(
        placed.join(blocks, "cluster")
        .groupBy("cluster", block.alias("block"))
        .agg(F.collect_list(F.struct("id", "members")).alias("sets"), F.sum("size").alias("weight")),
        "blocks",
    )
    alone = grouped.where(F.size("sets") > 1).select("sets")
    return _compare(alone, percent).union(_compare(_block_pairs(grouped, met), percent))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document.

    Documents link when their sets of ``width``-word shingles share at least ``percent`` per cent of
    their union. ``component_id`` is the smallest id that links reach, the document's own included.
    A text with fewer words is one shingle. Documents without words link with nothing. Rows with a null
    id get their size and a null component. Repeated ids are judged row by row.
    """
    parts = 1 + documents.count() // DOCUMENTS_PER_PART
    scanned = keep(_scan(documents, width, percent, parts), "shingle_scan")
    own = scanned.where("size is not null").select("doc_id", "set_key", F.col("size").alias("n_shingles"), "needed")
    answers = (
        scanned.where("part is not null")
        .select("part", "batch", "single", "owner", "keys", "several")
        .groupBy("part")
        .applyInArrow(_answer, ANSWERS)
        .groupBy("batch")
        .applyInArrow(_add_up, FOUND)
    )
    found = (
        scanned.where("found is not null")
        .select("set_key", "found")
        .union(answers)
        .groupBy("set_key")
        .agg(F.sum("found").alias("found"))
    )
    groups = keep(
        own.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.max("needed").alias("needed"))
        .join(found, "set_key", "left")
        .select("set_key", "first_id", (F.coalesce("found", F.lit(0)) >= F.col("needed")).alias("open")),
        "distinct_sets",
    )
    open_sets = groups.where("open").select(F.col("first_id").alias("doc_id"), "set_key")
    wanted = _probably_in(documents.select("doc_id", "text"), open_sets)
    sets = keep(_whole_sets(wanted.join(open_sets, "doc_id"), width), "sets")
    joined = connected(_links(sets, percent), "a", "b")
    component = groups.join(joined, groups.first_id == joined.node, "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component")
    )
    return own.join(component, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
