"""Plan-shape checks: analyses stay JVM-side and scans read only what they need."""

import os

import pytest

from rentscope.plans import queries


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["market_overview", "room_type_performance", "monthly_availability", "monthly_review_activity"],
)
def test_analyses_have_no_python_operators(spark, snapshot, name):
    plan = _plan(getattr(queries, name)(spark, snapshot))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_monthly_availability_reads_two_fact_columns(spark, snapshot):
    df = queries.monthly_availability(spark, snapshot)
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<date_key:int,available:boolean>" in formatted


def test_numbering_avoids_single_partition_windows_over_rows(spark, snapshot):
    from pyspark.sql import functions as F

    from rentscope.operators.ranking import ordered_positions

    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7)
    plan = _plan(ordered_positions(df, [("v", True), ("id", True)], running={"s": F.col("v")}, partitions=4))
    assert "hashpartitioning(_range" in plan
