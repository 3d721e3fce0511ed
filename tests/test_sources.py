import gzip
import os
import tempfile

from pyspark.sql.types import LongType, StringType, StructField, StructType

from rentscope.sources.geojson import geojson_features, read_geojson_file
from rentscope.sources.reports import read_csv_report, read_csv_source, write_csv_report

SCHEMA = StructType([StructField("id", LongType()), StructField("about", StringType()), StructField("rate", StringType())])

# Made-up host descriptions for the test, with quoted newlines, commas and quotes.
CSV_TEXT = (
    "id,about,rate\n"
    '1234567890123456789,"Line one\nline two, with a comma",97%\n'
    '2,"He said ""hi""",N/A\n'
    "3,,NA\n"
    ",plain,\n"
)


def test_csv_source_handles_quotes_newlines_gzip_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-source-")
    plain = os.path.join(folder, "plain.csv")
    with open(plain, "w") as handle:
        handle.write(CSV_TEXT)
    zipped = os.path.join(folder, "zipped.csv.gz")
    with gzip.open(zipped, "wt") as handle:
        handle.write(CSV_TEXT)
    for path in (plain, zipped):
        rows = read_csv_source(spark, path, SCHEMA).collect()
        assert len(rows) == 4
        assert rows[0].id == 1234567890123456789 and rows[0].about == "Line one\nline two, with a comma"
        assert rows[1].about == 'He said "hi"' and rows[1].rate is None
        assert rows[2].about is None and rows[2].rate is None and rows[3].id is None
    header_only = os.path.join(folder, "empty.csv")
    with open(header_only, "w") as handle:
        handle.write("id,about,rate\n")
    assert read_csv_source(spark, header_only, SCHEMA).count() == 0


def test_csv_report_round_trip_and_missing_report(spark):
    folder = tempfile.mkdtemp(prefix="csv-report-")
    df = spark.createDataFrame([(1, "a, b", None), (2, 'say "x"', "x\ny")], SCHEMA)
    write_csv_report(df, os.path.join(folder, "r.csv"))
    back = read_csv_report(spark, os.path.join(folder, "r.csv"), SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    missing = read_csv_report(spark, os.path.join(folder, "never.csv"), SCHEMA)
    assert missing.count() == 0 and missing.schema == SCHEMA


def test_geojson_file_features(spark):
    folder = tempfile.mkdtemp(prefix="geojson-")
    path = os.path.join(folder, "areas.geojson")
    with open(path, "w") as handle:
        handle.write(
            '{"type": "FeatureCollection", "features": ['
            '{"type": "Feature", "properties": {"neighbourhood": "A", "neighbourhood_group": null},'
            ' "geometry": {"type": "Polygon", "coordinates": [[[1.0, 2.0], [1.5, 2.0], [1.0, 2.5], [1.0, 2.0]],'
            ' [[1.1, 2.1], [1.2, 2.1], [1.1, 2.2], [1.1, 2.1]]]}},'
            '{"type": "Feature", "properties": {"neighbourhood": "B", "neighbourhood_group": "G"},'
            ' "geometry": {"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]}}]}'
        )
    rows = geojson_features(read_geojson_file(spark, path)).collect()
    assert [(r.feature_index, r.neighbourhood, r.ring_count, r.point_count, r.feature_count) for r in rows] == [
        (0, "A", 2, 8, 2),
        (1, "B", 1, 4, 2),
    ]
    assert rows[1].geometry_json == '{"type":"Polygon","coordinates":[[[0.0,0.0],[1.0,0.0],[0.0,1.0],[0.0,0.0]]]}'
    assert rows[0].neighbourhood_group is None


def test_csv_exports_land_as_a_snapshot(spark):
    from rentscope.plans.stages import land_csv_sources
    from rentscope.sources.layers import Layers
    from rentscope.sources.tables import read_source

    folder = tempfile.mkdtemp(prefix="csv-landing-")
    calendar = os.path.join(folder, "calendar.csv.gz")
    with gzip.open(calendar, "wt") as handle:
        handle.write("listing_id,date,available,minimum_nights,maximum_nights\n")
        handle.write("1,2026-06-29,t,1,30\n1,2026-06-30,f,,30\n,2026-02-30,NA,2,-1\n")
    reviews = os.path.join(folder, "reviews.csv")
    with open(reviews, "w") as handle:
        # Made-up review text for the test, with a quoted newline.
        handle.write('listing_id,id,date,reviewer_id,reviewer_name,comments\n1,10,2026-01-02,5,Ann,"Great\nstay"\n')
    layers = Layers(spark, os.path.join(folder, "out"))
    report = land_csv_sources(spark, {"calendar_days": calendar, "review_details": reviews}, layers).collect()
    assert [(r.source, r.row_count) for r in report] == [("calendar_days", 3), ("review_details", 1)]
    landed = read_source(spark, layers.path("raw", ""), "calendar_days").orderBy("date").collect()
    assert landed[0].available is None and landed[0].listing_id is None and landed[2].minimum_nights is None
    assert read_source(spark, layers.path("raw", ""), "review_details").first().comments == "Great\nstay"
