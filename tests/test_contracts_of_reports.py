"""Reports keep their promises on empty groups, repeated keys, small numbers and drifting files."""

from pyspark.sql import functions as F

from rentscope.operators import enrichment, inference
from rentscope.operators.ranking import ordered_positions
from rentscope.sources.reports import read_csv_report, write_csv_report


def test_positions_hold_with_many_more_partitions_than_rows(spark):
    df = spark.range(500).select((F.col("id") * 7919 % 1009).alias("n"))
    for partitions in (1, 200, 1500):
        rows = ordered_positions(df, [("n", False)], partitions=partitions).collect()
        assert [r.position for r in sorted(rows, key=lambda r: -r.n)] == list(range(1, 501))


def test_an_empty_group_has_a_summary_row_and_no_test(spark):
    samples = spark.createDataFrame([("H", "a", 1, 2.0), ("H", "a", 2, 4.0)], "hypothesis string, group string, unit_id long, value double")
    groups = {"H": ("a", "b")}
    rows = {r.group: r for r in inference.group_summary(samples, groups).collect()}
    assert rows["a"].observations == 2 and rows["b"].observations == 0 and rows["b"].mean is None
    test = inference.mann_whitney(samples, groups).first()
    assert (test.first_group_n, test.second_group_n, test.p_value) == (None, None, None)


def test_repeated_keys_are_reported_for_each_side(spark):
    one = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "k long")
    checks = enrichment.join_key_checks({"one": (one, "k"), "other": (one.where("k = 1"), "k")}).collect()
    assert [tuple(r) for r in checks] == [("one", 5, 2, False), ("other", 1, 0, True)]


def test_csv_reports_keep_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([(" pad ", 1)], "name string, n int")
    write_csv_report(df, str(tmp_path / "r"))
    assert read_csv_report(spark, str(tmp_path / "r"), df.schema).first().name == " pad "
