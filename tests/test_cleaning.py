"""Cleaning rules: cost, status groups, country recoding, renames, checks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginwatch.operators import cleaning
from marginwatch.sources.items import (
    REQUIRED_COLUMNS,
    MissingColumnsError,
    normalize_columns,
    normalize_label,
    read_order_items,
    require_columns,
)
from support import data_dir


def test_item_cost(spark):
    rows = [(Decimal("90"), Decimal("20")), (Decimal("50"), Decimal("-30")), (Decimal("50"), None)]
    df = spark.createDataFrame(rows, "t decimal(18,2), p decimal(18,2)")
    got = [r[0] for r in df.select(cleaning.item_cost("t", "p")).collect()]
    assert got == [Decimal("70.00"), Decimal("80.00"), None]


def test_item_cost_overflow_raises(spark):
    df = spark.createDataFrame([(Decimal("100000000"), Decimal("0"))], "t decimal(18,2), p decimal(18,2)")
    with pytest.raises(Exception):
        df.select(cleaning.item_cost("t", "p")).collect()


@pytest.mark.parametrize(
    "status,group",
    [
        ("COMPLETE", "Complete or Expecting"),
        ("On_Hold ", "Complete or Expecting"),
        ("pending_payment", "Complete or Expecting"),
        ("CLOSED", "Incomplete"),
        ("SUSPECTED_FRAUD", "Incomplete"),
        ("CANCELED", "Incomplete"),
        ("CANCELLED", None),
        (" COMPLETE", None),
        (None, None),
    ],
)
def test_status_group(spark, status, group):
    df = spark.createDataFrame([(status,)], "s string")
    assert df.select(cleaning.status_group(F.col("s"))).first()[0] == group


def test_country_recoding_is_per_column(spark):
    rows = [("ee. uu.", "Estados Unidos"), ("EE. UU. ", "reino unido"), ("Estados Unidos", "EE. UU."),
            ("Puerto Rico", "REINO UNIDO")]
    df = spark.createDataFrame(rows, "c string, o string")
    got = df.select(
        cleaning.recode("c", cleaning.CUSTOMER_COUNTRY_RECODE),
        cleaning.recode("o", cleaning.ORDER_COUNTRY_RECODE),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("United States", "United States"),
        ("United States", "United Kingdom"),
        ("Estados Unidos", "EE. UU."),
        ("Puerto Rico", "United Kingdom"),
    ]


def test_normalize_label():
    assert normalize_label("Days for shipping (real)") == "days_for_shipping_real"
    assert normalize_label("order date (DateOrders)") == "order_date_dateorders"
    assert normalize_label("Late_Delivery_risk") == "late_delivery_risk"


def test_missing_columns_fail_early(spark):
    raw = read_order_items(spark, data_dir("sf0.001")).drop("customer_street", "market")
    with pytest.raises(MissingColumnsError, match="market, customer_street"):
        require_columns(raw)
    with pytest.raises(MissingColumnsError):
        cleaning.clean_items(raw)


def test_column_check_report(spark):
    raw = read_order_items(spark, data_dir("sf0.001"))
    report = cleaning.column_check(raw.drop("latitude")).collect()
    assert len(report) == 47 == len(REQUIRED_COLUMNS)
    assert [r.column_name for r in report if not r.present] == ["latitude"]


def test_labels_match_case_insensitively(spark):
    raw = read_order_items(spark, data_dir("sf0.001"))
    shouting = raw.withColumnRenamed("order_status", "Order Status")
    assert normalize_columns(shouting).columns == raw.columns


def test_clean_keeps_every_valid_row(spark):
    raw = read_order_items(spark, data_dir("sf0.01"))
    clean = cleaning.clean_items(raw)
    bad_rows = cleaning.invalid_date_rows(raw).select("order_item_id").distinct()
    assert clean.columns == cleaning.CLEAN_COLUMNS
    assert clean.count() + raw.join(bad_rows, "order_item_id", "left_semi").count() == raw.count()


def test_clean_plan_has_no_shuffle(spark):
    raw = read_order_items(spark, data_dir("sf0.001"))
    plan = cleaning.clean_items(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
