"""Export time parsing: format, rounding to the minute and validity."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginwatch.functions.dates import export_ts_is_valid, parse_export_ts

CASES = [
    ("1/31/2018 22:56", dt.datetime(2018, 1, 31, 22, 56), True),
    ("2/3/2018 4:05:29.998", dt.datetime(2018, 2, 3, 4, 5), True),
    ("2/3/2018 4:05:29.999", dt.datetime(2018, 2, 3, 4, 6), True),
    ("12/31/2017 23:59:30", dt.datetime(2018, 1, 1, 0, 0), True),
    ("3/11/2018 2:30:10", dt.datetime(2018, 3, 11, 2, 30), True),
    ("2/29/2016 10:00", dt.datetime(2016, 2, 29, 10, 0), True),
    ("12/31/2017 23:59:59.999", dt.datetime(2018, 1, 1, 0, 0), True),
    (None, None, True),
    ("junk", None, False),
    ("", None, False),
    ("  ", None, False),
    ("N/A", None, False),
    ("2016-13-45 25:61", None, False),
    ("2/30/2016 10:00", None, False),
    ("13/1/2016 10:00", None, False),
    ("1/1/2016 24:00", None, False),
    ("1/1/2016 10:60", None, False),
    ("1/1/2016 10:00:60", None, False),
    (" 1/1/2016 10:00", None, False),
    ("1/1/2016 10:00 ", None, False),
    ("1/1/2016 10:00\n", None, False),
    ("1/1/2016 10:00:5", None, False),
    ("1/1/2016 10:00:05.12", None, False),
]


@pytest.mark.parametrize("text,expected,valid", CASES)
def test_parse(spark, text, expected, valid):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(text,)], "t string")
        row = df.select(parse_export_ts("t").alias("ts"), export_ts_is_valid("t").alias("ok")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["ok"] is valid
    assert row["ts"] == expected


def test_type_is_zoneless(spark):
    df = spark.createDataFrame([("1/31/2018 22:56",)], "t string").select(parse_export_ts("t").alias("ts"))
    assert df.schema["ts"].dataType.typeName() == "timestamp_ntz"
