"""The skew-safe operators against plain window and join computations on
rows that include a hot group, NULL keys, NULL values and ties."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginwatch.operators.sequence import ordered_scan
from marginwatch.operators.skew import attach_by_key, hot_keys


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(5)
    data = []
    for i in range(3000):
        g = 1 if i % 3 == 0 else rnd.choice([None, 2, 3, 4, 5, 6, 7, 8, 9, 10])
        ts = rnd.choice([None] + list(range(40)))
        v = rnd.choice([None, -5, 0, 3, 7, 11])
        data.append((g, ts, i, v))
    return spark.createDataFrame(data, "g bigint, ts bigint, id bigint, v bigint")


def test_ordered_scan_matches_window(rows):
    got = ordered_scan(rows, ["g"], [F.col("ts").asc_nulls_first(), F.col("id").asc()],
                       sums=["v"], lags=["ts"], partitions=7, spread_ties=False)
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_first(), F.col("id").asc())
    want = rows.select(
        "g", "ts", "id", "v",
        F.row_number().over(w).alias("seq"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_v"),
        F.lag("ts").over(w).alias("prev_ts"),
    )
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=key) == sorted(
        map(tuple, want.collect()), key=key
    )


def test_ordered_scan_splits_a_group_of_identical_rows(spark):
    same = spark.createDataFrame([(1, 5)] * 500 + [(2, 5)] * 3, "g bigint, v bigint")
    got = ordered_scan(same, ["g"], [], sums=["v"], partitions=6)
    seqs = sorted(r.seq for r in got.where("g = 1").collect())
    assert seqs == list(range(1, 501))
    assert got.where("g = 1").agg(F.max("run_v")).first()[0] == 2500


def test_attach_by_key_equals_plain_join(spark, rows):
    small = spark.createDataFrame([(g, g * 10) for g in range(1, 10)], "g bigint, w bigint")
    hot = hot_keys(rows, ["g"], 20).collect()
    assert any(r.g == 1 and r._splits > 1 for r in hot)
    for how in ("left", "inner"):
        got = attach_by_key(rows, small, ["g"], how, limit=20)
        want = rows.join(small, "g", how)
        key = lambda r: tuple(str(x) for x in r)
        assert sorted(map(tuple, got.select(*want.columns).collect()), key=key) == sorted(
            map(tuple, want.collect()), key=key
        )
