"""Token ids stored as small grammars, readable from any position.

Documents are written in ascending order of their id and cut into shards of about a
million token ids. Each shard is compressed by pair replacement: neighbouring ids that
occur together often become one new symbol, again and again, and every replacement is a
rule "symbol = left, right". A shard stores its rules, the shortened sequence, and for every
rule how many ids it stands for, so a reader finds a position by adding up lengths and
expands only the symbols there. No symbol reaches over the end of a document.

A round replaces all frequent pairs that do not overlap instead of one pair at a time. The
more frequent pair wins where two of them overlap.

The stored table has one row for each shard:

====================  ==========================================================
part, shard           position of the shard: task that wrote it, place within it
doc_ids               ids of its documents, in order
ends                  end of each document, counted in token ids from the shard's start
terminals             rules stand for symbols from this number on, smaller ones are ids
rules                 left and right symbol of each rule, as unsigned 32-bit integers
spans                 number of ids that each rule stands for, likewise
symbols               the shortened sequence, likewise
====================  ==========================================================
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.llm.batches import slices

SHARD_IDS = 1_000_000
# A pair becomes a rule if at least so many of its occurrences in the shard can be replaced.
MIN_REPLACED = 6
# When a round shortens the sequence by less than this share, the frequent pairs left are replaced one by one.
MIN_GAIN = 0.02
# Size of the table that counts pairs; this one stays in a processor's cache.
SLOT_BITS = 18

SHARDS = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("terminals", T.LongType()),
        T.StructField("rules", T.BinaryType()),
        T.StructField("spans", T.BinaryType()),
        T.StructField("symbols", T.BinaryType()),
    ]
)


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The place of each pair in a table of 2 ** SLOT_BITS."""
    mixed = (left * np.uint32(0x9E3779B1)) ^ (right * np.uint32(0x85EBCA77))
    return (mixed >> np.uint32(32 - SLOT_BITS)).astype(np.intp)


def _replace_rest(symbols: np.ndarray, final: np.ndarray, known: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Replace pairs until none has enough occurrences left that can be replaced; the shorter sequence and the rules of each round.

    Only the places of frequent pairs are looked at. A replacement makes new pairs around it, and as they have a
    new symbol in them, all their places are known.
    """
    size = len(symbols)
    symbols, final = symbols.astype(np.uint64), np.append(final, True)
    after, before = np.arange(1, size + 1), np.arange(-1, size)
    alive, weight = np.ones(size, bool), np.zeros(size + 1, np.int64)
    known_places = np.zeros(size, bool)
    places = np.flatnonzero(~final[:-1])
    # A pair is no more frequent than all pairs of its slot together.
    slot = _slots(symbols[places].astype(np.uint32), symbols[places + 1].astype(np.uint32))
    places = places[np.bincount(slot, minlength=1 << SLOT_BITS)[slot] >= MIN_REPLACED]
    rules = []
    while len(places):
        pair = (symbols[places] << np.uint64(32)) | symbols[after[places]]
        found, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        often = count[which] >= MIN_REPLACED
        places, which = places[often], which[often]
        weight[places] = count[which]
        # Of overlapping pairs the heaviest is replaced, of equal ones the first.
        best = (weight[places] > weight[before[places]]) & (weight[places] >= weight[after[places]])
        weight[places] = 0
        enough = np.bincount(which[best], minlength=len(found)) >= MIN_REPLACED
        best &= enough[which]
        if not best.any():
            break
        number = known + np.cumsum(enough) - 1
        made = found[enough]
        rules.append(np.stack([made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        known += len(made)

        at, gone = places[best], after[places[best]]
        symbols[at] = number[which[best]]
        final[at] = final[gone]
        after[at] = after[gone]
        before[after[at]] = at
        alive[gone] = False
        known_places[places] = True
        new = before[at][before[at] >= 0]
        new = new[~known_places[new]]
        known_places[places] = False
        places = np.concatenate([places, np.unique(new)])
        places = places[alive[places] & ~final[places]]
    return symbols[alive].astype(np.uint32), rules


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Terminals, rules, spans and symbols of a sequence of ids that is cut at ``ends``."""
    symbols = ids.astype(np.uint32)
    terminals = int(symbols.max()) + 1 if len(symbols) else 0
    final = np.zeros(len(symbols), dtype=bool)
    final[np.asarray(ends)[np.diff(ends, prepend=0) > 0] - 1] = True
    rules = [np.empty((0, 2), np.uint32)]
    known = terminals
    owner = np.empty(1 << SLOT_BITS, dtype=np.uint64)
    while len(symbols) > 1:
        left, right = symbols[:-1], symbols[1:]
        pair = (left.astype(np.uint64) << np.uint64(32)) | right
        slot = _slots(left, right)
        # Each slot counts one pair only; the others that fall into it wait for a later round.
        owner[slot] = pair
        own = (owner[slot] == pair) & ~final[:-1]
        count = np.bincount(slot[own], minlength=1 << SLOT_BITS).astype(np.int32)
        count[count < MIN_REPLACED] = 0
        weight = np.zeros(len(slot) + 2, dtype=np.int32)
        np.multiply(count[slot], own, out=weight[1:-1])
        # Of overlapping pairs the heaviest is replaced, of equal ones the first.
        at = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] >= weight[2:]))
        count = np.bincount(slot[at], minlength=1 << SLOT_BITS)
        at = at[count[slot[at]] >= MIN_REPLACED]
        if not len(at):
            break
        used = np.zeros(1 << SLOT_BITS, dtype=bool)
        used[slot[at]] = True
        chosen = np.flatnonzero(used)
        number = np.empty(1 << SLOT_BITS, dtype=np.uint32)
        number[chosen] = np.arange(known, known + len(chosen), dtype=np.uint32)
        made = owner[chosen]
        rules.append(np.stack([made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        known += len(chosen)

        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols = symbols.copy()
        symbols[at] = number[slot[at]]
        final[at] = final[at + 1]
        symbols, final = symbols[stays], final[stays]
        if len(at) < MIN_GAIN * len(stays):
            break

    symbols, added = _replace_rest(symbols, final, known)
    rules += added
    known += sum(map(len, added))
    spans = np.ones(known, dtype=np.uint32)
    first = terminals
    # The parts of a rule are ids or rules of earlier rounds.
    for added in rules:
        spans[first : first + len(added)] = spans[added[:, 0]] + spans[added[:, 1]]
        first += len(added)
    return terminals, np.concatenate(rules), spans[terminals:], symbols


class Shard:
    """A stored shard opened for reading."""

    def __init__(self, terminals: int, rules: np.ndarray, spans: np.ndarray, symbols: np.ndarray):
        self.terminals, self.rules, self.symbols = terminals, rules.reshape(-1, 2), symbols
        self.spans = np.concatenate([np.ones(terminals, np.int64), spans.astype(np.int64)])
        self.ends = np.cumsum(self.spans[symbols])

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        # Every symbol is written where its ids start. The two parts of a rule then take its place, and only
        # parts that are rules themselves are looked at again.
        sizes = self.spans[symbols]
        ends = np.cumsum(sizes)
        ids = np.empty(ends[-1], dtype=np.uint32)
        ids[ends - sizes] = symbols
        at = (ends - sizes)[symbols >= self.terminals]
        while len(at):
            left, right = self.rules[ids[at] - self.terminals].T
            behind = at + self.spans[left]
            ids[at], ids[behind] = left, right
            at = np.concatenate([at[left >= self.terminals], behind[right >= self.terminals]])
        return ids

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only the symbols that cover them are expanded."""
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, end - 1], side="right")
        skipped = int(self.ends[first] - self.spans[self.symbols[first]])
        return self._expand(self.symbols[first : last + 1])[start - skipped : end - skipped]


def write(
    documents: DataFrame,
    location: str,
    encode: Callable[[list[str]], Iterable[np.ndarray]],
    end_id: int = 0,
) -> None:
    """Store the token ids of all documents at ``location``, in ascending order of ``doc_id``.

    ``encode`` turns texts into ids. ``end_id`` follows the ids of each document, also of null and
    empty texts. Documents with a null id come first; repeated ids are kept, in any order.
    """
    schema = to_arrow_schema(SHARDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        rows: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(r) for r in rows])
            terminals, rules, spans, symbols = compress(np.concatenate(rows), ends)
            row = [part, made, keys, ends.tolist(), terminals]
            row += [x.astype("<u4").tobytes() for x in (rules, spans, symbols)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema
            )

        held = 0
        for batch in batches:
            for piece in slices(batch, "text"):
                ids = encode([t or "" for t in piece.column("text").to_pylist()])
                for key, own in zip(piece.column("doc_id").to_pylist(), ids):
                    keys.append(key)
                    rows.append(np.append(own, np.uint32(end_id)).astype(np.uint32))
                    held += len(rows[-1])
                    if held >= SHARD_IDS:
                        yield shard()
                        keys, rows, held, made = [], [], 0, made + 1
        if rows:
            yield shard()

    ordered = (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(run, SHARDS).write.parquet(location)


DOCUMENTS = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("packed_ids", T.BinaryType()),
    ]
)


def read(spark: SparkSession, location: str, content: Column | None = None) -> DataFrame:
    """The stored documents: doc_id, start, n_tokens and packed_ids.

    ``start`` counts the ids of all documents before. ``packed_ids`` holds the ids, the end id
    included, as little-endian unsigned 32-bit integers. Readers that need only something computed
    from them pass it as ``content``, which then takes the place of ``packed_ids`` and is all that
    Spark moves between tasks.
    """
    content = F.col("packed_ids") if content is None else content
    shards = spark.read.schema(SHARDS).parquet(location)
    schema = to_arrow_schema(DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                opened = Shard(row["terminals"], *(np.frombuffer(row[k], "<u4") for k in ("rules", "spans", "symbols")))
                starts = [0, *row["ends"][:-1]]
                ids = opened.read(0, row["ends"][-1]).astype("<u4")
                packed = [ids[a:b].tobytes() for a, b in zip(starts, row["ends"])]
                n = len(packed)
                columns = [[row["part"]] * n, [row["shard"]] * n, row["doc_ids"], starts]
                columns += [[len(p) // 4 for p in packed], packed]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
                )

    # Running totals in two steps, so that no task sees more than the shards of one writing task
    # or one row for each writing task.
    length = F.element_at("ends", -1)
    sizes = shards.select("part", "shard", length.alias("length"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        sizes.groupBy("part")
        .agg(F.sum("length").alias("length"))
        .select("part", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("before_part"))
    )
    starts = sizes.select(
        "part", "shard", F.coalesce(F.sum("length").over(within), F.lit(0)).alias("before_shard")
    ).join(parts, "part")
    decoded = shards.mapInArrow(run, DOCUMENTS).select(
        "part", "shard", "doc_id", "offset", "n_tokens", content
    )
    return (
        decoded.join(starts, ["part", "shard"])
        .select(
            "doc_id",
            (F.col("before_part") + F.col("before_shard") + F.col("offset")).alias("start"),
            "n_tokens",
            *decoded.columns[5:],
        )
    )
