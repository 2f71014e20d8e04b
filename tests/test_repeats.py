"""Rows that may be repeated, in a made-up table."""

from marginwatch.operators import quality


def test_possible_repeats_are_found_without_shuffling_the_rows(spark):
    rows = spark.range(3000).selectExpr("id", "case when id % 1000 = 7 then null else id % 2990 end as a", "'x' as b")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many repeats
    try:
        found = quality.possibly_repeated(rows, ["a", "b"])
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
        got = {row.id for row in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {*range(10), 1007, 2007, *range(2990, 3000)} - {2997}
