"""Allow or block web addresses: rules first, a trained model for the rest.

The model is a logistic regression over hashed character n-grams of host and
path, trained from a small table of labelled addresses. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm.tables import hashed_share, read_table

# (host, path, verdict): a rule holds for its host and all hosts below it.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    in lower case; empty for a null or an address without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, LETTERS, LETTERS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    out = None
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value) if out is None else out.when(fits, value)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def n_grams(text: Column, mark: str, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """Character n-grams of a text between ``^`` and ``$``, each led by a mark."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(
        F.array(
            *(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1))),
                    lambda i, n=n: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))),
                )
                for n in sizes
            )
        )
    )


def with_features(urls: DataFrame, buckets: int) -> DataFrame:
    grams = urls.withColumn("grams", F.concat(n_grams(F.col("host"), "h"), n_grams(F.col("path"), "p")))
    return HashingTF(numFeatures=buckets, inputCol="grams", outputCol="features", binary=True).transform(grams)


def judge_urls(
    urls: DataFrame,
    rules: list[tuple[str, str, str]],
    labelled: DataFrame,
    buckets: int = 1 << 14,
    default: str = "allow",
) -> DataFrame:
    """Add rule and verdict to ``urls`` (columns host, path and any others).

    ``labelled`` holds host, path and verdict, a small table. If it lacks one of
    the two verdicts, addresses without a rule get the only one it has, or
    ``default``. Repeated addresses get the same verdict.
    """
    known = [r[0] for r in labelled.select("verdict").distinct().collect()]
    ruled = urls.withColumn("ruled", rule_of(F.col("host"), F.col("path"), rules))
    if set(known) == {"allow", "block"}:
        examples = with_features(labelled, buckets).select(
            "features", (F.col("verdict") == "block").cast("double").alias("label")
        )
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(examples)
        scored = model.transform(with_features(ruled, buckets))
        learned = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    else:
        scored, learned = ruled, F.lit(known[0] if known else default)
    return scored.select(
        *urls.columns,
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", learned).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base_dir: str, examples: int = 5000) -> DataFrame:
    """The verdict on the address of every page.

    The labelled table is drawn from the pages that a rule decides: about
    ``examples`` of them, chosen by a hash of the id.
    """
    pages = read_table(spark, base_dir, "pages", "page_id", "url")
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    decided = pages.withColumn("verdict", rule_of(F.col("host"), F.col("path"), RULES)["verdict"]).where("verdict is not null")
    share = min(1.0, examples / max(decided.count(), 1))
    labelled = decided.where(hashed_share("page_id", 3) < share).select("host", "path", "verdict")
    return judge_urls(pages, RULES, labelled)
