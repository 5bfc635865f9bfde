"""Nearest neighbours by inner product with hierarchical small-world graphs.

The distinct vectors are dealt into shards of bounded size. Each shard becomes a graph in layers:
every vector is in the lowest one, and ever fewer are in those above. A search starts on top, walks to
the nearest vector it can reach, goes one layer down from there, and widens to a list of
candidates in the lowest layer. A stored shard is a handful of flat arrays: for each
layer the places of its vectors and a fixed number of neighbours of each. Every query visits
every shard, and the results of the shards are merged.

Searches run in step for many queries at once, so the distances of a step are one array operation.

The largest inner product is made a nearest-neighbour problem by one more dimension, which brings all vectors
to the length of the longest. The scores that come out are computed on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.llm.batches import keep

SHARD_VECTORS = 8_192
# Neighbours of a vector in the lowest layer; the others keep half as many.
DEGREE = 32
# Each layer has one of so many vectors of the layer below.
THINNING = 16
# Candidates that a search keeps while it builds the graph, and while it answers queries.
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
# Vectors that enter the graph together, and queries that are searched together.
TOGETHER = 512


def _nearest(vectors: np.ndarray, queries: np.ndarray, links: np.ndarray, starts: np.ndarray, width: int):
    """Places and scores of the best ``width`` vectors that each query reaches from its start, best first.

    ``links`` has a row for each place. All queries take their step together: each opens its best
    unopened candidate and meets the neighbours of it.
    """
    n, degree = len(queries), links.shape[1]
    rows = np.arange(n)
    found = np.full((n, width + degree), -1, dtype=np.int64)
    score = np.full((n, width + degree), -np.inf, dtype=np.float32)
    opened = np.ones((n, width + degree), dtype=bool)
    found[:, 0] = starts
    score[:, 0] = np.einsum("ij,ij->i", queries, vectors[starts])
    opened[:, 0] = False
    seen = np.zeros((n, (len(vectors) + 7) // 8), dtype=np.uint8)
    seen[rows, starts >> 3] |= (1 << (starts & 7)).astype(np.uint8)
    active = rows
    while len(active):
        waiting = np.where(opened[active, :width], -np.inf, score[active, :width])
        best = waiting.argmax(axis=1)
        still = waiting[np.arange(len(active)), best] > -np.inf
        active, best = active[still], best[still]
        if not len(active):
            break
        opened[active, best] = True
        near = links[found[active, best]]
        at = np.maximum(near, 0)
        mask = (1 << (at & 7)).astype(np.uint8)
        fresh = (near >= 0) & ((seen[active[:, None], at >> 3] & mask) == 0)
        np.bitwise_or.at(seen, (np.broadcast_to(active[:, None], at.shape)[fresh], at[fresh] >> 3), mask[fresh])
        gained = np.full(near.shape, -np.inf, dtype=np.float32)
        which, column = np.nonzero(fresh)
        gained[which, column] = np.einsum(
            "ij,ij->i", queries[active[which]], vectors[near[which, column]]
        )
        found[active, width:], score[active, width:] = near, gained
        opened[active, width:] = ~fresh
        order = np.argsort(-score[active], axis=1, kind="stable")
        for table in (found, score, opened):
            table[active] = np.take_along_axis(table[active], order, axis=1)
    return found[:, :width], score[:, :width]


def _varied(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, score: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours for each vector of ``own``, nearest first, that point different ways.

    A candidate that is closer to a chosen neighbour than to the vector itself is passed over at
    first; remaining places are filled with the nearest of those.
    """
    n, count = near.shape
    valid = (near >= 0) & np.isfinite(score) & (near != own[:, None])
    points = vectors[np.maximum(near, 0)]
    between = np.matmul(points, points.transpose(0, 2, 1))
    chosen = np.zeros((n, count), dtype=bool)
    for i in range(count):
        hidden = (chosen & (between[:, i] > score[:, i : i + 1])).any(axis=1)
        chosen[:, i] = valid[:, i] & ~hidden & (chosen.sum(axis=1) < degree)
    # Chosen ones first, then the other valid ones, both from near to far.
    rank = np.where(chosen, 0, np.where(valid, 1, 2)) * count + np.arange(count)
    order = np.argsort(rank, axis=1)[:, :degree]
    result = np.take_along_axis(np.where(valid, near, -1), order, axis=1)
    if result.shape[1] < degree:
        result = np.pad(result, ((0, 0), (0, degree - result.shape[1])), constant_values=-1)
    return result


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Make the neighbours of new vectors point back, keeping the best where a vector has too many."""
    degree = links.shape[1]
    target, source = links[new].ravel(), np.repeat(new, degree)
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    touched, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    # A vector that many new ones chose considers the first of them; the others still point to it.
    room = min(int(count.max(initial=0)), 2 * degree)
    offers = np.full((len(touched), room), -1, dtype=np.int64)
    row = np.repeat(np.arange(len(touched)), count)
    fits = place < room
    offers[row[fits], place[fits]] = source[fits]
    near = np.concatenate([links[touched], offers], axis=1)
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    for a in range(0, len(touched), TOGETHER):
        own, some = touched[a : a + TOGETHER], near[a : a + TOGETHER]
        score = np.einsum("ij,ikj->ik", vectors[own], vectors[np.maximum(some, 0)])
        score[some < 0] = -np.inf
        order = np.argsort(-score, axis=1, kind="stable")
        some, score = np.take_along_axis(some, order, 1), np.take_along_axis(score, order, 1)
        links[own] = _varied(vectors, own, some, score, degree)


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbours in each layer of a shard, lowest first, for vectors of equal length in random order.

    A layer of ``n`` vectors holds the first ``n``; free places among their neighbours hold -1.
    """
    layers: list[np.ndarray] = []
    sizes = [len(vectors)]
    while sizes[-1] > THINNING * 4:
        sizes.append(sizes[-1] // THINNING)
    for level, count in reversed(list(enumerate(sizes))):
        degree = DEGREE if level == 0 else DEGREE // 2
        links = np.full((count, degree), -1, dtype=np.int64)
        # The first vectors, those of the layer above among them, are compared with each other. Then
        # each group searches what is there already.
        done = min(count, max(2 * degree, len(layers[0]) if layers else 0))
        score = vectors[:done] @ vectors[:done].T
        np.fill_diagonal(score, -np.inf)
        order = np.argsort(-score, axis=1, kind="stable")[:, :BUILD_WIDTH]
        own = np.arange(done)
        links[:done] = _varied(vectors, own, order, np.take_along_axis(score, order, 1), degree)
        while done < count:
            new = np.arange(done, min(count, done + min(done, TOGETHER)))
            starts = _descend(vectors, vectors[new], layers)
            near, score = _nearest(vectors[:done], vectors[new], links, starts, BUILD_WIDTH)
            links[new] = _varied(vectors, new, near, score, degree)
            _link_back(vectors, links, new)
            done = new[-1] + 1
        layers.insert(0, links)
    return layers


def _descend(vectors: np.ndarray, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    """The nearest vector that each query reaches through the given layers, highest last."""
    starts = np.zeros(len(queries), dtype=np.int64)
    for links in reversed(layers):
        found, _ = _nearest(vectors[: len(links)], queries, links, starts, 4)
        starts = found[:, 0]
    return starts


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, count: int) -> np.ndarray:
    """Places of about the ``count`` best vectors for each query, best first; -1 where there are fewer."""
    width = max(SEARCH_WIDTH, 2 * count)
    parts = []
    for a in range(0, len(queries), TOGETHER):
        some = queries[a : a + TOGETHER]
        starts = _descend(vectors, some, layers[1:])
        parts.append(_nearest(vectors, some, layers[0], starts, width))
    found, score = (np.concatenate(p) for p in zip(*parts))
    return np.where(np.isfinite(score), found, -1)[:, :count]


INDEX = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("dimensions", T.IntegerType()),
        T.StructField("ids", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("vectors", T.BinaryType()),
        T.StructField("layer_sizes", T.ArrayType(T.IntegerType())),
        T.StructField("links", T.BinaryType()),
    ]
)


def _index_shard(key: tuple, table: pa.Table) -> pa.Table:
    """The graph of one shard; ids lists the rows that have each distinct vector."""
    table = table.sort_by("order")
    packed = b"".join(table.column("packed").to_pylist())
    vectors = np.frombuffer(packed, np.float32).reshape(table.num_rows, -1)
    limit = float(table.column("longest")[0].as_py())
    rest = np.sqrt(np.maximum(limit**2 - np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64), 0))
    level = np.concatenate([vectors, rest[:, None].astype(np.float32)], axis=1)
    layers = build(level)
    schema = to_arrow_schema(INDEX)
    row = [
        key[0].as_py(),
        level.shape[1],
        table.column("ids").to_pylist(),
        level.tobytes(),
        [len(links) for links in layers],
        b"".join(links.astype("<i4").tobytes() for links in layers),
    ]
    return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)


FOUND = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _search_shards(rows: DataFrame, count: int) -> DataFrame:
    """The best candidates of each query in each row's shard, with scores in double precision."""
    schema = to_arrow_schema(FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dimensions"])
                links, layers, at = np.frombuffer(row["links"], "<i4").astype(np.int64), [], 0
                for level, size in enumerate(row["layer_sizes"]):
                    degree = DEGREE if level == 0 else DEGREE // 2
                    layers.append(links[at : at + size * degree].reshape(size, degree))
                    at += size * degree
                queries = np.frombuffer(b"".join(row["packed"]), np.float32).reshape(len(row["query_ids"]), -1)
                longer = np.pad(queries, ((0, 0), (0, 1)))
                # The query's own row may be among the results, hence one more.
                found = search(vectors, layers, longer, count + 1)
                wide, exact = queries.astype(np.float64), vectors[:, :-1].astype(np.float64)
                out: tuple[list, list, list] = ([], [], [])
                for query, own, places in zip(row["query_ids"], wide, found):
                    places = places[places >= 0]
                    for place, score in zip(places.tolist(), (exact[places] @ own).tolist()):
                        ids = [x for x in row["ids"][place] if x != query][:count]
                        out[0].extend([query] * len(ids))
                        out[1].extend(ids)
                        out[2].extend([score] * len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(o, f.type) for o, f in zip(out, schema)], schema=schema)

    return rows.mapInArrow(run, FOUND)


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest other rows of each query row.

    ``vectors`` has vec_id and embedding. Nearness is the inner product; ties go to the smaller id. Rows take
    no part if the id is null or the vector is null, empty, zero or holds a null or a value that is not finite.
    All vectors must have the same number of components. Repeated rows count once. Equal vectors are
    indexed once, with the ``count + 1`` smallest ids that have them; no other can be among the nearest.
    """
    embedding = F.col("embedding").cast("array<float>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = keep(
        vectors.where(is_query.isNotNull() & F.col("vec_id").isNotNull())
        .select("vec_id", embedding.alias("v"), is_query.alias("query"))
        .where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)),
        "vectors",
    )
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    summary = usable.agg(F.max(F.sqrt(squares)).alias("longest"), F.count("*").alias("n")).first()
    shards = max(1, -(-summary.n // SHARD_VECTORS))

    # Spark ranks within each task first, so a vector with very many rows sends count + 1 of each.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = (
        usable.select("v", "vec_id")
        .distinct()
        .withColumn("place", place)
        .where(F.col("place") <= count + 1)
        .groupBy("v")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    first = F.element_at("ids", 1)
    placed = _packed(
        distinct.select(
            F.pmod(F.xxhash64(first), F.lit(shards)).cast("int").alias("shard"),
            F.hash(first, F.lit(1)).alias("order"),
            "ids",
            F.lit(summary.longest or 0.0).alias("longest"),
            "v",
        )
    )
    index = keep(placed.groupBy("shard").applyInArrow(_index_shard, INDEX), "graphs")

    # Queries meet the shards in blocks: a row for each pair of a block and a shard.
    queries = _packed(usable.where("query").select(F.col("vec_id").alias("query_id"), "v").distinct())
    blocks = (
        queries.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(max(1, summary.n // SHARD_VECTORS))).alias("block"))
        .agg(F.collect_list(F.struct("query_id", "packed")).alias("q"))
        .select(F.col("q.query_id").alias("query_ids"), F.col("q.packed").alias("packed"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    found = _search_shards(blocks.join(index, "shard"), count)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


PACKED = T.StructField("packed", T.BinaryType())


def _packed(df: DataFrame) -> DataFrame:
    """``df`` with its vector column ``v`` as the bytes of 32-bit floats, in the column ``packed``."""
    others = [f for f in df.schema.fields if f.name != "v"]
    schema = T.StructType([*others, PACKED])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [v.values.to_numpy().astype("<f4").tobytes() for v in batch.column("v")]
            columns = [batch.column(f.name) for f in others] + [pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, target)], schema=target)

    return df.mapInArrow(run, schema)
