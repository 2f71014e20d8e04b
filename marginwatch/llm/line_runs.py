"""Remove lines that many documents share.

How many documents hold a line is kept in levelled runs: tables of line hashes
with counts, sorted by hash. Documents are taken in batches. A batch is
anti-joined with the lines that are known to be common, which need no more
counting, and adds the rest as a run of its own. When a level has several runs,
they are merged into one run of the next level, so a hash is rewritten only as
often as there are levels. Runs can be kept, and later batches go on from them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm.tables import read_table
from marginwatch.sources.sinks import stage

SPACES = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key", "key2"]  # 128 bits of a line
DOCUMENT = ["doc_id", "version"]
BATCHES = 6
RUNS = 3  # of a level, before they are merged


@dataclass
class LineRuns:
    """Runs by level, and the lines that are known to be common."""

    common: list[DataFrame] = field(default_factory=list)
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hashes(documents: DataFrame, least_length: int) -> DataFrame:
    """doc_id, version, position and key of every line that may be removed.

    A line's key is the line without white space at its ends, A to Z in lower
    case. ``version`` tells apart different texts that share an id.
    """
    folded = lines_of(F.translate("text", CAPITALS, SMALL))
    lines = documents.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(folded).alias("position", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(SPACES))).where(F.length("line") >= max(least_length, 1))
    return lines.select(*DOCUMENT, "position", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"))


def merged(runs: list[DataFrame]) -> DataFrame:
    """One run with the summed counts of several."""
    return reduce(DataFrame.union, runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"))


def add_run(runs: LineRuns, counts: DataFrame, least: int, level: int = 0) -> None:
    """Store counts as a sorted run of a level, and merge a full level into the next."""
    ordered = counts.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    run = stage(ordered.withColumn("common", F.col("documents") >= least), "line-run", partition_by=["common"])
    runs.common.append(run.where("common").select(*KEY))
    if level == len(runs.levels):
        runs.levels.append([])
    runs.levels[level].append(run.where("not common").select(*KEY, "documents"))
    if len(runs.levels[level]) == RUNS:
        full, runs.levels[level] = runs.levels[level], []
        add_run(runs, merged(full), least, level + 1)


def add_batch(runs: LineRuns, lines: DataFrame, least: int) -> None:
    """Count the documents of a batch for each line that is not yet common.

    Copies of a document (same id and text) are one document, also if they
    come in the same batch twice; batches must not share documents.
    """
    counts = lines.select(*KEY, *DOCUMENT).distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"))
    if runs.common:
        counts = counts.join(reduce(DataFrame.union, runs.common).hint("merge"), KEY, "left_anti")
    add_run(runs, counts, least)


def common_lines(runs: LineRuns, least: int) -> DataFrame:
    """The keys that at least ``least`` documents of all batches hold."""
    rest = [run for level in runs.levels for run in level]
    found = [merged(rest).where(F.col("documents") >= least).select(*KEY)] if rest else []
    return stage(reduce(DataFrame.union, runs.common + found), "common-lines")


def drop_common_lines(documents: DataFrame, least: int = 10, least_length: int = 1) -> DataFrame:
    """The documents without the lines that ``least`` of them or more hold.

    ``documents`` has doc_id and text; all columns are kept, and ``n_lines`` and
    ``n_dropped`` are added. Lines shorter than ``least_length`` stay, empty
    ones always. A null text is one empty line and stays null. Rows without an id
    are told apart by their texts; rows equal in both count as one document and
    lose the same lines.
    """
    lines = line_hashes(documents, least_length).withColumn("batch", F.spark_partition_id() % BATCHES)
    lines = stage(lines, "line-hashes", partition_by=["batch"])

    runs = LineRuns()
    for batch in sorted({0, *(row.batch for row in lines.select("batch").distinct().collect())}):
        add_batch(runs, lines.where(F.col("batch") == batch), least)
    common = common_lines(runs, least)

    dropped = lines.join(common, KEY).groupBy(*DOCUMENT).agg(F.collect_set("position").alias("__dropped"))
    dropped = dropped.toDF("__of", "__version", "__dropped")
    # The lines are split before the join and put together after it.
    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    parts = documents.select(*others, lines_of(F.col("text")).alias("__lines"), F.xxhash64("text").alias("__version"))
    found = parts.join(dropped, F.col("doc_id").eqNullSafe(F.col("__of")) & (parts["__version"] == dropped["__version"]), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__dropped")
    kept = F.when(F.col("__dropped").isNull(), F.col("__lines")).otherwise(F.transform(kept, lambda i: F.get("__lines", i)))
    changed = {
        "text": F.array_join(kept, "\n"),
        "n_lines": F.coalesce(F.size("__lines"), F.lit(1)).cast("long"),
        "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
    }
    return found.select(*others, *[value.alias(name) for name, value in changed.items()])


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    documents = read_table(spark, base_dir, "documents", "doc_id", "text")
    kept = drop_common_lines(documents)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)
