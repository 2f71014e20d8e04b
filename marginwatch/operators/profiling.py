"""Profile of a wide table whose columns are not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, DoubleType, FloatType, MapType, StringType, StructType

LONG_VALUE = 32  # bytes from which a value is counted by its SHA-256


def value_key(name: str, kind: DataType) -> Column:
    """Bytes that are equal exactly where two values of a column are equal.

    Long values are replaced by their SHA-256, so that counting them moves no
    texts. The two zeros of a float are one value.
    """
    column = F.col(name)
    if isinstance(kind, (FloatType, DoubleType)):
        column = column + F.lit(0).cast(kind)
    if isinstance(kind, (ArrayType, MapType, StructType)):
        column = F.when(column.isNotNull(), F.to_json(F.struct(column), {"ignoreNullFields": "false"}))
    raw = column if isinstance(kind, BinaryType) else column.cast("string").cast("binary")
    return F.when(F.octet_length(raw) < LONG_VALUE, raw).otherwise(F.unhex(F.sha2(raw, 256)))


def same_columns(table: DataFrame, groups: list[list[str]]) -> list[list[str]]:
    """Split groups of look-alike columns into groups that are equal in every row.

    One scan compares each column with the first of its group; those that differ
    from it form a group of their own and are compared again.
    """
    equal = []
    while groups := [g for g in groups if len(g) > 1]:
        tests = [F.bool_and(F.col(g[0]).eqNullSafe(F.col(c))).alias(c) for g in groups for c in g[1:]]
        found = table.agg(*tests).first()
        equal += [[g[0], *[c for c in g[1:] if found[c] is not False]] for g in groups]
        groups = [[c for c in g[1:] if found[c] is False] for g in groups]
    return equal


def column_profile(table: DataFrame) -> DataFrame:
    """Gaps, distinct values, the most frequent value's rows and exact copies of
    every column that ``table`` has, whatever its columns are called.

    First, one scan counts gaps and adds up a hash of each value with its row, a
    sum that only equal columns share. Those that agree are then compared row by
    row. Values are counted once for each group of equal columns, by (column,
    value) within each task first, so a value that fills a third of the table
    is counted where it lies.
    """
    names, kinds = table.columns, [field.dataType for field in table.schema]
    columns = [f"c{i}" for i in range(len(names))]
    table = table.toDF(*columns)
    facts = []
    for c, kind in zip(columns, kinds):
        blank = F.when(F.trim(F.col(c)) == "", 1) if isinstance(kind, StringType) else F.lit(None)
        mark = F.xxhash64("row", value_key(c, kind)).cast("decimal(20,0)")
        facts += [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"), F.count(blank).alias(f"{c}_blanks"), F.sum(mark).alias(f"{c}_mark")]
    found = table.withColumn("row", F.monotonically_increasing_id()).agg(*facts).first()

    alike: dict[tuple, list[str]] = {}
    for c, kind in zip(columns, kinds):
        alike.setdefault((kind.simpleString(), found[f"{c}_mark"]), []).append(c)
    comparable = [group for (kind, _), group in alike.items() if "map<" not in kind]
    copies = {c: group for group in same_columns(table, comparable) for c in group}

    profile = []
    for c, name in zip(columns, names):
        group = copies.get(c, [c])
        others = sorted(names[int(o[1:])] for o in group if o != c)
        profile.append((name, group[0], found[f"{c}_nulls"], found[f"{c}_blanks"], others))
    profile = table.sparkSession.createDataFrame(
        profile, "column_name string, counted string, nulls long, blanks long, same_as array<string>"
    )

    firsts = [(c, kind) for c, kind in zip(columns, kinds) if copies.get(c, [c])[0] == c]
    values = F.array(*[F.struct(F.lit(c).alias("counted"), value_key(c, kind).alias("value")) for c, kind in firsts])
    rows = table.select(F.inline(values)).where("value is not null").groupBy("counted", "value").count()
    counts = rows.groupBy("counted").agg(F.count(F.lit(1)).alias("distinct_values"), F.max("count").alias("top_count"))
    return profile.join(counts, "counted", "left").select(
        "column_name",
        "nulls",
        "blanks",
        F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
        F.coalesce("top_count", F.lit(0).cast("long")).alias("top_count"),
        "same_as",
    )
