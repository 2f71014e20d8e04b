"""Short codes for vectors: product quantisation by ball k-means.

Vectors become integers and are cut into parts, and each part position has a
codebook of its own. An entry and the parts assigned to it form a ball. When
the entries have moved, a part needs to be compared only with few of them:

* Entries whose distance from its own is more than twice the ball's radius
  can't win any of the ball's parts. The others are the ball's neighbours.
* A part nearer to its entry than half the way to the nearest neighbour is in the
  stable core and stays.
* Beyond the core, the half distances to the neighbours cut the ball into rings.
  A part is compared with the neighbours whose ring it has reached.

All of it is integer arithmetic on squared distances, so the codes are exactly
those of comparing every part with every entry.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from marginwatch.llm.tables import read_table
from marginwatch.operators.skew import attach_by_key
from marginwatch.sources.sinks import stage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 1 << 22  # components beyond it are cut, so that squared distances stay exact


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """The rows with a usable vector, and ``ints``: its components times 256,
    rounded down, as 32-bit numbers.

    Null vectors and those with a null or non-finite component are left out.
    Components beyond +-16384 count as that. Vectors of different
    lengths are an error.
    """
    filled = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ints = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LIMIT)), F.lit(-LIMIT))).cast("int"))
    return vectors.where(filled).select("vec_id", "label", ints.alias("ints"))


def to_parts(column: pa.Array, parts: int) -> np.ndarray:
    """Array (part position, row, component) of a batch's vectors."""
    return column.flatten().to_numpy().reshape(len(column), parts, -1).transpose(1, 0, 2).astype(np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


class Balls:
    """Codebooks (part position, entry, component) and who neighbours whom."""

    def __init__(self, entries: np.ndarray, radius: np.ndarray | None = None):
        self.entries = entries
        self.radius = radius  # upper bound for each ball, None before the first round
        if radius is None:
            return
        gap = squared(entries[:, :, None], entries[:, None])
        reach = np.where(np.sqrt(gap) <= 2 * radius[:, :, None] * (1 + 1e-9), gap, np.iinfo(np.int64).max)
        reach[:, np.arange(entries.shape[1]), np.arange(entries.shape[1])] = np.iinfo(np.int64).max
        self.order = reach.argsort(-1, kind="stable")  # neighbours of each entry, nearest first
        self.gap = np.take_along_axis(reach, self.order, -1)
        self.order = self.order[:, :, : max((self.gap < np.iinfo(np.int64).max).sum(-1).max(initial=0), 1)]
        self.gap = self.gap[:, :, : self.order.shape[2]]

    def assign(self, position: int, parts: np.ndarray, codes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, and the squared distance to it.

        ``codes`` are the parts' balls. Equal distances go to the lower entry.
        """
        entries = self.entries[position]
        if codes is None:
            away = np.stack([squared(parts, entry) for entry in entries], 1)
            best = away.argmin(1)
            return best, away[np.arange(len(parts)), best]
        own = squared(parts, entries[codes])
        # Entry j can be as near as the part's own one only within twice that distance.
        rings = (self.gap[position][codes] <= 4 * own[:, None]).sum(1)
        row = np.repeat(np.arange(len(parts)), rings)
        ring = np.arange(len(row)) - np.repeat(np.cumsum(rings) - rings, rings)
        other = self.order[position][codes[row], ring]
        rank = own * len(entries) + codes
        np.minimum.at(rank, row, squared(parts[row], entries[other]) * len(entries) + other)
        return rank % len(entries), rank // len(entries)


def assign_codes(rows: DataFrame, balls: Balls) -> DataFrame:
    """The rows with new ``codes`` and their ``distances``, one for each part."""
    held = "codes" in rows.columns
    parts, size = balls.entries.shape[0], balls.entries.shape[2]
    kept = rows.select("vec_id", "label", "ints", *(["codes"] if held else []))

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            found = to_parts(batch.column(2), parts)
            if found.shape[2] != size:
                raise ValueError(f"vectors of {found.shape[2] * parts} and {size * parts} components")
            before = np.array(batch.column(3).to_pylist()).T if held else [None] * parts
            codes, away = zip(*[balls.assign(p, found[p], before[p]) for p in range(parts)])
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * parts)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.stack(x, 1).ravel().astype(t))) for x, t in ((codes, np.int32), (away, np.int64))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], ["vec_id", "label", "ints", "codes", "distances"])

    schema = rows.select("vec_id", "label", "ints").schema.add("codes", ArrayType(IntegerType())).add("distances", ArrayType(LongType()))
    return kept.mapInArrow(assign, schema)


def moved(rows: DataFrame, balls: Balls) -> Balls:
    """The balls after their entries have moved to the mean of their parts.

    A ball's radius is taken around the old entry and grows by the way that the
    entry moves, so no second look at the parts is needed. What comes back to the
    driver has one row for each entry.
    """
    size = balls.entries.shape[2]
    each = rows.select(F.posexplode(F.arrays_zip("codes", "distances")).alias("part", "at"), "ints")
    own = [F.get("ints", F.col("part") * size + i) for i in range(size)]
    sums = each.groupBy("part", "at.codes").agg(F.count(F.lit(1)), F.max("at.distances"), *[F.sum(x) for x in own]).collect()
    entries, radius = balls.entries.copy(), np.zeros(balls.entries.shape[:2])
    for part, code, count, farthest, *total in sums:
        entries[part, code] = [x // count for x in total]
        radius[part, code] = math.sqrt(farthest)
    return Balls(entries, radius + np.sqrt(squared(entries, balls.entries)))


def first_entries(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks made of the vectors with the smallest ids."""
    first = rows.select("vec_id", "ints").orderBy("vec_id", "ints").limit(entries).collect()
    vectors = np.array([r.ints for r in first], np.int64)
    return vectors.reshape(len(first), parts, -1).transpose(1, 0, 2)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, codes and squared distances of each vector's parts, and the
    codebooks (part, entry, component).

    ``vectors`` has vec_id, embedding and label; other columns are not read. See
    :func:`whole_vectors` for what is left out. Repeated rows are coded alike.
    Without any vector, the codebooks are empty.
    """
    rows = stage(whole_vectors(vectors), "whole-vectors")
    start = first_entries(rows, parts, entries) if not rows.isEmpty() else np.zeros((parts, 0, 0), np.int64)
    if not start.size:
        return rows.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.array().cast("array<bigint>").alias("distances")), start
    balls = Balls(start)
    for _ in range(rounds):
        rows = stage(assign_codes(rows, balls), "vector-codes")
        balls = moved(rows, balls)
    return assign_codes(rows, balls).drop("ints"), balls.entries


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every vector, its error and the error of all vectors that
    share its label."""
    coded, books = compress(read_table(spark, base_dir, "embeddings", "vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    rows = stage(coded.select("vec_id", code.alias("code"), error.alias("error"), group.alias("group")), "vector-errors")
    sums = rows.groupBy("group").agg(F.sum("error").alias("label_error"))
    rows = attach_by_key(rows, sums, ["group"], "inner", salt_cols=["vec_id"])
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
