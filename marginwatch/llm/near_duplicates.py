"""Near-duplicate documents by SetSketch registers and exact confirmation.

A document is the set of its word shingles. Its sketch has 160 registers, each
the truncated, exponentially spaced minimum of a random value over the set: the
register of a union is the larger of two, and equal registers grow likelier
with similarity. Documents that agree on a whole band of registers are compared
by the joint likelihood of their registers; what is plausibly similar enough
forms clusters, and inside a cluster every pair is decided on the full sets.

Texts with equal sets are one class throughout, and clusters of very many
different texts are split into cells, so no group of copies meets in one task.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from marginwatch.llm.graph import connected_components
from marginwatch.llm.hashing import STEP, mix, segment_hashes
from marginwatch.llm.tables import read_table, steps
from marginwatch.plans.common import staged

BASE = 1.001  # spacing of the register values
RATE = 20.0
TOP = 65535
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
CELL = 512  # different texts of one group that a task compares at once
NEAR = 0.1  # Jaccard distance within which a leader stands for a member of its group

_RANDOM = np.random.default_rng(20240607)
_BYTE_HASH = _RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``width``-word shingles of each text.

    Words are runs of anything but ASCII white space, A to Z lower-cased. A text
    with fewer words is one shingle; one without words has none.
    """
    raw = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = _LOWER[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)]
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    gap = _SPACES[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    words = segment_hashes(_BYTE_HASH[data], starts, ends)
    last = np.searchsorted(starts, text_ends)
    first = np.concatenate(([0], last[:-1]))
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = mix(rolled * STEP + words[i : i + len(rolled)])
    out = []
    for a, b in zip(first, last):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                short = mix(short * STEP + word)
            out.append(short)
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[i : i + 1024, None] * _FACTORS).min(0), out=lowest)
    value = -np.log1p(-np.minimum((lowest + 0.5) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, TOP).astype("<u2")


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float, doubt: float = 12.5) -> np.ndarray:
    """Whether each pair may reach similarity ``least``, given its registers.

    Compares the joint likelihood of larger, smaller and equal registers at
    ``least`` with the highest at any lower similarity; a pair is dropped only
    if the logarithms differ by more than ``doubt`` (five standard deviations).
    """
    more, less = (a > b).sum(-1), (a < b).sum(-1)
    same = REGISTERS - more - less
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    most = np.minimum(u / v, v / u)

    def log_likelihood(similarity):
        s = np.minimum(similarity, most * (1 - 1e-9))
        chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
        shared = s / (1 + s)  # of the two sizes' sum
        up, down = chance(u - shared), chance(v - shared)
        part = lambda n, p: n * np.log(np.maximum(p, 1e-12))
        return part(more, up) + part(less, down) + part(same, 1 - up - down)

    best = np.max([log_likelihood(s) for s in np.linspace(0.0, least, 41)], axis=0)
    return (most >= least) & (best - log_likelihood(least) <= doubt)


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set, registers and band keys."""
    rows = documents.select("doc_id", "text")

    def sketch(batches):
        for batch in batches:
            sizes, digests, sketches, bands = [], [], [], []
            for run in steps(batch.column(1).to_pylist()):
                for each in shingle_sets(run, width):
                    sizes.append(len(each))
                    if not len(each):
                        digests.append(None), sketches.append(None), bands.append(None)
                        continue
                    found = registers(each)
                    digests.append(hashlib.blake2b(each.tobytes(), digest_size=16).digest())
                    sketches.append(found.tobytes())
                    key = np.arange(BANDS, dtype=np.uint64)
                    for column in found.reshape(BANDS, ROWS).T:
                        key = mix(key * STEP + column)
                    bands.append(key.view(np.int64))
            columns = [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(sketches, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "registers", "bands"])

    schema = rows.select("doc_id").schema.add("n_shingles", "long").add("digest", "binary")
    return rows.mapInArrow(sketch, schema.add("registers", "binary").add("bands", ArrayType(LongType())))


def cells(members: DataFrame, *group: str) -> DataFrame:
    """doc_id and cell, for every cell in which a member (node) is compared.

    Any two members of a group meet in a cell. A group of more than ``CELL``
    is dealt into blocks, and each pair of blocks is a cell.
    """
    blocks = members.groupBy(*group).agg(F.ceil(F.count("*") / (CELL // 2)).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    placed = members.join(blocks, [*group]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return placed.withColumn("other", other).where("blocks = 1 or other != block").select(
        F.col("node").alias("doc_id"),
        F.struct(*group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("cell"),
    )


def outsider_cells(members: DataFrame) -> DataFrame:
    """doc_id and cell, for every cell in which a member (node) is compared.

    Every member of a group (band, level) meets every one that is ``outside``. Both
    are dealt into blocks of about ``CELL``, and a block of either kind makes a cell.
    Where few are outside, the cells grow in proportion to the group.
    """
    blocks = lambda count: F.ceil(count / CELL).cast("int")
    sizes = members.groupBy("band", "level").agg(blocks(F.count("*")).alias("blocks"), blocks(F.count_if("outside")).alias("outer"), F.count("*").alias("n"))
    placed = members.join(sizes.where("n > 1 and outer > 0"), ["band", "level"])
    i, j = (F.pmod(F.xxhash64("node"), n).cast("int") for n in ("outer", "blocks"))
    with_all = F.transform(F.sequence(F.lit(0), F.col("outer") - 1), lambda x: F.struct("band", "level", x.alias("i"), j.alias("j")))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.col("outside") & (x != j))
    meets = F.concat(with_all, F.transform(others, lambda x: F.struct("band", "level", i.alias("i"), x.alias("j"))))
    return placed.select(F.col("node").alias("doc_id"), F.explode(meets).alias("cell"))


def size_classes(size: Column, similarity: float) -> Column:
    """The two classes of a set's size. Sets that reach ``similarity`` differ in
    size by that factor at most, and so have a class in common."""
    step = math.log(1 / similarity) + 1e-9
    level = F.floor(F.log(size) / step)
    return F.array(level, level + 1)


def band_groups(classes: DataFrame, similarity: float) -> DataFrame:
    """band, level, a and b: each member b of a group with the group's leader a.

    A group shares a band and a size class.
    """
    members = classes.select(F.col("doc_id").alias("b"), "n_shingles", F.explode("bands").alias("band")).repartition("band")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = members.join(shared, "band").select("b", "band", F.explode(size_classes(F.col("n_shingles"), similarity)).alias("level"))
    # The same few texts lead most groups that they are in, so most members meet few leaders.
    leaders = members.groupBy("band", "level").agg(F.min(F.struct(F.xxhash64("b"), "b")).alias("first"))
    return members.join(leaders.select("band", "level", F.col("first.b").alias("a")), ["band", "level"]).where("a != b")


def leader_tests(classes: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """For pairs (a, b), whether they may be ``linked`` and whether they are ``near``."""
    side = lambda name: classes.select(
        F.col("doc_id").alias(name), F.col("registers").alias(f"registers_{name}"), F.col("n_shingles").alias(f"size_{name}")
    )
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "registers_a", "registers_b", "size_a", "size_b")

    def test(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, REGISTERS) for i in (2, 3))
            sizes = [batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (4, 5)]
            near = (a == b).mean(1) >= 1 - NEAR
            linked = near | plausible(a, b, *sizes, similarity - NEAR)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked), pa.array(near)], ["a", "b", "linked", "near"])

    return pairs.mapInArrow(test, pairs.select("a", "b").schema.add("linked", "boolean").add("near", "boolean"))


def candidate_links(spark: SparkSession, classes: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that join up all classes that share a band and may be
    similar enough.

    Each member of a band group is tested against the group's leader. What
    resembles a member near the leader also resembles the leader, less by
    ``NEAR`` at most (Jaccard distances obey the triangle inequality), so links
    to leaders are looser by that much and near members need no other test. Two
    members that both link to the leader are joined up by it. What remains are
    the outsiders, which have no link to the leader: they are compared with all
    members that are not near it.
    """
    groups = staged(spark, band_groups(classes, similarity), "band-groups")
    tests = staged(spark, leader_tests(classes, groups.select("a", "b").distinct(), similarity), "leader-tests")
    rest = groups.join(tests.where("not near"), ["a", "b"]).select("band", "level", F.col("b").alias("node"), (~F.col("linked")).alias("outside"))
    rest = staged(spark, rest, "open-groups")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("registers").to_pylist()), "<u2").reshape(-1, REGISTERS)
        sizes = table.column("n_shingles").to_numpy().astype(float)
        linked = [plausible(sketch[i : i + 16, None], sketch, sizes[i : i + 16, None], sizes, similarity) for i in range(0, len(ids), 16)]
        group = first_reached(np.concatenate(linked))
        other = group != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[group[other]]})

    sketches = classes.select("doc_id", "registers", "n_shingles")
    found = outsider_cells(rest).join(sketches, "doc_id").groupBy("cell").applyInArrow(compare, "a long, b long")
    return tests.where("linked").select("a", "b").union(found)


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is linked
    to, directly or over others."""
    n = len(linked)
    np.fill_diagonal(linked, True)
    group = np.arange(n)
    while True:
        lower = np.where(linked, group, n).min(1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the place of the first set it is linked to, directly or
    over others. Two sets link if 100 * intersection >= percent * union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    everywhere = times == n  # common to all: counted, not multiplied
    shared = np.full((n, n), float(everywhere.sum()), np.float32)
    useful = np.flatnonzero((times > 1) & ~everywhere)
    place = np.full(len(values), -1)
    place[useful] = np.arange(len(useful))
    at = place[column]
    order = np.argsort(at, kind="stable")
    at, row = at[order], row[order]
    for start in range(0, len(useful), 4096):
        a, b = np.searchsorted(at, (start, start + 4096))
        part = np.zeros((n, min(4096, len(useful) - start)), np.float32)
        part[row[a:b], at[a:b] - start] = 1
        shared += part @ part.T
    union = sizes[:, None] + sizes - shared
    return first_reached(100 * shared >= percent * union)


def confirmed_links(documents: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) that join exactly the classes linked on their full sets.

    ``clusters`` has node and component.
    """
    texts = documents.select("doc_id", "text").join(clusters.select(F.col("node").alias("doc_id")), "doc_id")

    def hashes(batches):
        for batch in batches:
            found = [each.tobytes() for run in steps(batch.column(1).to_pylist()) for each in shingle_sets(run, width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    sets = texts.mapInArrow(hashes, texts.select("doc_id").schema.add("shingles", "binary"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        group = linked_groups([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        other = group != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[group[other]]})

    return cells(clusters, "component").join(sets, "doc_id").groupBy("cell").applyInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """n_shingles and component_id of each document.

    ``documents`` has a unique integer doc_id and text; other columns are not
    read. Documents are linked if 100 * intersection >= percent * union of their
    shingle sets, and component_id is the smallest doc_id reachable over links.
    Null texts and texts without words have no shingles and no links.
    """
    sketches = staged(spark, sketch_documents(documents, width), "sketches")
    filled = sketches.where("digest is not null")
    groups = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    groups = staged(spark, groups, "classes")
    classes = filled.join(groups.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    clusters = connected_components(spark, candidate_links(spark, classes, percent / 100))
    links = connected_components(spark, confirmed_links(documents, clusters, width, percent))
    named = groups.join(links.withColumnRenamed("node", "first_id"), "first_id", "left")
    named = named.select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by two-word shingles."""
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")
    return near_duplicates(spark, documents, width=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (five-word shingles).

    Rows that share an id stay or go together; rows without one stay.
    """
    others = near_duplicates(spark, documents).where("doc_id != component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
