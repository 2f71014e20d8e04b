"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document is taken as many whole
times as its source's target covers for sure; for the rest, documents are
ranked by random odds divided by the odds of their inclusion, and are taken in
that order wherever they still fit the target. Within a source the odds are in
proportion to a document's size, so that it is the words that are drawn evenly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginwatch.llm.tables import hashed_share, read_table
from marginwatch.plans.common import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BINS = 1024  # of the order, for each factor e of the rank; only the bin of the cut is sorted
SALTS = 32  # tasks that share a source in joins with facts about sources


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, repeats: float, weights: tuple[float, ...]) -> DataFrame:
    """source, source_size and target of each source, by the weights in turn.

    A target stops at ``repeats`` times its source's size, and the others share
    the excess by weight. In order of size per weight, the first source whose
    fair share stays below its limit sets the level for all that follow.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * repeats)
    everyone = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    words = share * F.sum("source_size").over(everyone)
    level = (words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    fair = weighed.withColumn("level", level).withColumn("place", F.row_number().over(order))
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))
    fair = fair.withColumn("level", F.min(free).over(everyone)["level"])
    target = F.least("limit", F.col("level") * F.col("weight"))  # without a level all stop at their limits
    return fair.select("source", "source_size", target.cast("double").alias("target"))


def salted(sources: DataFrame) -> DataFrame:
    """A copy of each source's row for every salt."""
    return sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def cut_bins(bins: DataFrame) -> DataFrame:
    """For each key whose words exceed its room: the bin where they do (cut),
    the words before it, and the room. ``bins`` has key, bin, words and room."""
    bins = bins.withColumn("until", F.sum("words").over(Window.partitionBy("key").orderBy("bin")))
    return bins.where("until > room").groupBy("key").agg(
        F.min("bin").alias("cut"), F.min_by(F.col("until") - F.col("words"), "bin").alias("before"), F.first("room").alias("room")
    )


def take_and_go_on(docs: DataFrame, cut: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents taken of the cut bins, and those after them that still fit.

    ``docs`` has the cut of its key, if any. The first document that does not
    fit is set aside; the others come with the room that is left.
    """
    columns = ["key", "salt", "doc_id", "size", "rank", "bin"]
    inside = Window.partitionBy("key").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = docs.where("bin = cut").withColumn("until", F.col("before") + F.sum("size").over(inside))
    taken = edge.where("until <= room")
    reached = taken.groupBy("key").agg(F.max("until").alias("reached"))
    left = cut.join(reached, "key", "left").select("key", (F.col("room") - F.coalesce("reached", "before")).alias("room"))
    later = edge.where("until > room").select(*columns).union(docs.where("bin > cut").select(*columns))
    later = later.where("size > 0").join(salted(left), ["key", "salt"]).where("size <= room")
    return taken.select("key", "doc_id"), later.select(*columns, "room")


def mix_sources(
    sizes: DataFrame, share: float = 1.5, repeats: float = 2.0, weights: tuple[float, ...] = WEIGHTS, seed: int = 11
) -> DataFrame:
    """How often to take each document.

    ``sizes`` has doc_id, source (null is a source too) and size in words, and
    should be a stored table, as it is read several times. Adds source_size,
    target and copies (0 up to ``repeats``). Rows that share an id share their
    place in the order. Documents without words fill no target; they are taken
    like others of their rank.

    The running total of a source is found in two steps, over bins of the order
    and then within the one part where the target is met, so a source
    with most of the rows is never sorted as a whole. A document that does not
    fit is set aside and the total goes on over those after it, until none fits.
    """
    targets = source_targets(sizes, share, repeats, weights)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("ratio", F.round(ratio, 12)).withColumn("whole", F.floor("ratio").cast("int"))
    targets = targets.withColumn("chance", F.col("ratio") - F.col("whole"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    u = F.greatest(hashed_share("doc_id", seed), F.lit(1e-12))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    docs = sizes.select("doc_id", "source", "size", key.alias("key"), salt.alias("salt"), u.alias("u"))
    facts = targets.select(key.alias("key"), "source_size", "target", "whole", "chance", "rest")
    docs = docs.join(salted(facts), ["key", "salt"])
    # What the odds of all documents of a source have in common does not change their order.
    odds = F.col("chance") / (1 - F.col("chance")) * F.greatest("size", F.lit(1))
    docs = docs.withColumn("rank", F.when(F.col("chance") > 0, F.col("u") / (1 - F.col("u")) / odds))
    spark = sizes.sparkSession
    docs = staged(spark, docs.withColumn("bin", F.floor(F.ln("rank") * BINS)), "mix-ranks")

    ranked = docs.where("chance > 0")
    cut = cut_bins(ranked.groupBy("key", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("room")))
    cut = staged(spark, cut, "mix-cuts")
    docs = docs.join(salted(cut), ["key", "salt"], "left")
    taken, later = take_and_go_on(docs.where("chance > 0"), cut)
    extra = [staged(spark, taken, "mix-taken")]
    while not (later := staged(spark, later, "mix-later")).isEmpty():
        next_cut = cut_bins(later.groupBy("key", "bin").agg(F.sum("size").alias("words"), F.first("room").alias("room")))
        next_cut = staged(spark, next_cut, "mix-cuts")
        placed = later.drop("room").join(salted(next_cut), ["key", "salt"], "left")
        taken, later = take_and_go_on(placed, next_cut)
        whole = placed.where("cut is null or bin < cut").select("key", "doc_id")
        extra.append(staged(spark, taken.union(whole), "mix-taken"))
    extra = reduce(DataFrame.union, extra).distinct().withColumn("extra", F.lit(1))
    chosen = docs.join(extra, ["key", "doc_id"], "left")
    more = F.when((F.col("chance") > 0) & (F.col("cut").isNull() | (F.col("bin") < F.col("cut"))), 1)
    copies = F.col("whole") + F.coalesce(more, "extra", F.lit(0))
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    documents = read_table(spark, base_dir, "documents", "doc_id", "text", "source")
    sizes = staged(spark, documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mixed = mix_sources(sizes)
    taken = (F.col("size") * F.col("copies")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def apply_mix(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents as the mix takes them: left out, kept, or repeated.

    Rows that share an id, or have none, are repeated alike.
    """
    sizes = staged(spark, documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    copies = mix_sources(sizes).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    repeated = documents.join(copies, F.col("doc_id").eqNullSafe(F.col("__id")))
    repeated = repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(*documents.columns)
