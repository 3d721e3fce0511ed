from pyspark.sql import functions as F

from rentscope.functions.parsing import parse_boolean, parse_date, parse_long, parse_percentage, parse_price, strip_text


def _values(spark, values, parser, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(parser(F.col("v"), df.schema["v"].dataType)).collect()]


def test_price_documented_cases(spark):
    assert _values(spark, ["$1,200.50", "$85", "100.25", None, ""], parse_price) == [1200.5, 85.0, 100.25, None, None]


def test_price_edge_cases(spark):
    assert _values(spark, ["-$5", "1.2.3", "10-20", "(85)", "$1,234.50"], parse_price) == [-5.0, None, None, 85.0, 1234.5]
    assert _values(spark, [1e7, None], parse_price, "double") == [1e7, None]


def test_percentage_documented_and_edges(spark):
    assert _values(spark, ["98%", "75%", "0.50", None], parse_percentage) == [0.98, 0.75, 0.5, None]
    assert _values(spark, ["1", "1%", "150", "N/A", " 97% "], parse_percentage) == [1.0, 0.01, 1.5, None, 0.97]


def test_boolean_documented_and_edges(spark):
    values = ["t", "f", "True", "False", "yes", "no", None, " YES ", "1.0", "maybe"]
    assert _values(spark, values, parse_boolean) == [True, False, True, False, True, False, None, True, None, None]


def test_text_strips_unicode_whitespace(spark):
    df = spark.createDataFrame([("\t a b  ",), ("　",), ("x\ny",), ("  ",)], "v string")
    assert [r[0] for r in df.select(strip_text(F.col("v"))).collect()] == ["a b", None, "x\ny", None]


def test_dates_must_name_real_days(spark):
    import datetime as dt

    values = ["2026-06-29", "2026-02-30", "", "2026", None, "29/06/2026"]
    assert _values(spark, values, parse_date) == [dt.date(2026, 6, 29), None, None, None, None, None]


def test_integers_keep_every_digit(spark):
    values = ["1234567890123456789", "3.0", "3.5", "12", "x", None]
    assert _values(spark, values, parse_long) == [1234567890123456789, 3, None, 12, None, None]


def test_padded_and_plain_dates_and_flags_read_alike(spark):
    rows = [(pad + date + pad, pad + flag + pad) for pad in ("", " ", "\u00a0") for date, flag in [("2026-02-28", "t"), ("2026-02-30", "F"), ("x", "x")]]
    frame = spark.createDataFrame(rows, "date string, flag string")
    found = frame.select(parse_date(frame["date"]).cast("string"), parse_boolean(frame["flag"])).collect()
    assert list(map(tuple, found)) == [("2026-02-28", True), (None, False), (None, None)] * 3
