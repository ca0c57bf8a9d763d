"""Each data-quality rule is seen to pass and to fail, budgets at their edges."""

import pytest
from pyspark.sql import functions as F

from bazaar.functions import checks as C


def report(df, rules, totals=None):
    return {r["check"]: r for r in C.evaluate(df, rules, totals).collect()}


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(i, float(i), "SP" if i % 2 else "rj", i % 2) for i in range(10)] + [(None, None, None, None)]
    return spark.createDataFrame(rows, "n int, x double, state string, label int")


def test_counts_and_sums(spark, frame):
    totals = spark.createDataFrame([(11, 45.0)], "rows long, total double")
    got = report(frame, [C.not_empty(), C.row_count(F.col("rows")), C.row_count(F.col("rows"), "off", offset=1),
                         C.sum_rule("x", F.col("total")), C.sum_rule("x", 44.0, name="low"),
                         C.sum_rule("x", 44.0, "le", 1.0, name="bound"), C.distinct_count("state", 2)], totals)
    assert got["not_empty"]["passed"] and got["row_count"]["passed"] and not got["off"]["passed"]
    assert got["sum_x"]["passed"] and not got["low"]["passed"] and got["bound"]["passed"]
    assert got["distinct_state"]["passed"]


@pytest.mark.parametrize("budget,passes", [(4, True), (3, False)])
def test_range_budget_edges(frame, budget, passes):
    got = report(frame, [C.out_of_range(F.col("x"), lo=0, hi=5, max_bad=budget)])
    assert got["range"]["observed"] == 4.0 and got["range"]["passed"] is passes


def test_pattern_allowed_nulls_and_classes(frame):
    got = report(frame, [C.pattern("state", "[A-Z]{2}"), C.allowed_values("label", [0, 1]),
                         C.null_cells(frame), C.class_count("label", 2), C.negatives("x")])
    assert got["pattern_state"]["observed"] == 6.0  # five lower-case values and one NULL
    assert got["allowed_label"]["observed"] == 1.0
    assert got["null_cells"]["observed"] == 4.0
    assert got["label_balance"]["passed"] and got["negative_x"]["passed"]


def test_ratio_identity(spark):
    df = spark.createDataFrame([(2.0, 4.0, 2), (3.0, 4.0, 2), (1.0, 1.0, 0)], "v double, num double, den int")
    got = report(df, [C.ratio_identity("v", "num", "den")])
    assert got["ratio_identity"]["observed"] == 1.0 and not got["ratio_identity"]["passed"]


def test_missing_columns(spark, frame):
    got = report(frame, [C.has_columns(frame, ["n", "x", "nope"])])
    assert got["columns"]["observed"] == 1.0 and not got["columns"]["passed"]


def test_offender_listings(spark, frame):
    bad = sorted(r["state"] or "" for r in C.pattern_offenders(frame, "state", "^[A-Z]{2}$").collect())
    assert bad == ["", "rj"]
    df = spark.createDataFrame([("k1", 2.0, 4.0, 2), ("k2", 3.0, 4.0, 2)], "k string, v double, num double, den int")
    assert [r["k"] for r in C.identity_offenders(df, "k", "v", "num", "den").collect()] == ["k2"]
