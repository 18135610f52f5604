import pytest

from fitserve.plans import ingest, sql_text
from fitserve.schema import MIX_FEATURES, MIX_TARGET
from fitserve.sources.csv_lines import parse_csv_lines
from tests.compare import assert_same_rows, duck

MEASURES = (*MIX_FEATURES, MIX_TARGET)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ingested_rows_match_sql(spark, data_root, folder, scratch_dir):
    tables = f"{data_root}/{folder}"
    rows = ingest.ingest_mix_csv_exports(spark, tables, scratch_dir)
    assert_same_rows(rows, duck(tables), sql_text("mix_csv_export_rows"))


def test_every_line_is_used_quarantined_or_blank(spark, sf01):
    parsed = ingest.parse_mix_exports(spark, sf01)
    lines = spark.read.parquet(f"{sf01}/mix_csv_lines.parquet")
    blank = lines.filter("trim(regexp_replace(line, '\\r$', '')) = ''").count()
    headers = lines.filter("line_no = 1").count() - parsed.quarantine.filter("line_no = 1").count()
    assert parsed.rows.count() + parsed.quarantine.count() + blank + headers == lines.count()
    per_file = parsed.per_file.selectExpr("sum(valid_lines) AS v", "sum(quarantined_lines) AS q").first()
    assert per_file.v == parsed.rows.count() and per_file.q == parsed.quarantine.count()


def test_edge_lines(spark):
    # Made-up export lines: padded, reordered header, CR, BOM, bad cells, repeats.
    header = "Age, Strength, Cement,BlastFurnaceSlag,FlyAsh,Water,Superplasticizer,CoarseAggregate,FineAggregate"
    lines = [
        ("a.csv", 1, "﻿" + header + "\r"),
        ("a.csv", 2, "28, 40.5, 540,0,0,162,2.5,1040,676\r"),
        ("a.csv", 3, "28,5.4000e+01,+540.,0,0,162,2.5,1040,"),
        ("a.csv", 4, "28,40,540,0,0,162,2.5,1040,NA"),
        ("a.csv", 5, '28,40,"540,5",0,0,162,2.5,1040,676'),
        ("a.csv", 6, "28,40,540,0,0,162,2.5,1040"),
        ("a.csv", 7, "   "),
        ("a.csv", 8, header),
        ("a.csv", 9, "28,40,５４０,0,0,162,2.5,1040,676"),
        ("a.csv", 10, "28,40,540,0,0,162,2.5,1040,676\u2028"),
        ("a.csv", 11, "28,40,540,0,0,162,2.5,1040,676\x85"),
        ("a.csv", 12, "28,40,540,0,0,162,2.5,1040,676\r\r"),
        ("b.csv", 1, "Cement,Water"),
        ("b.csv", 2, "1,2"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = parse_csv_lines(df, MEASURES)
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert set(rows) == {2, 3}
    assert rows[2].Cement == 540.0 and rows[2].Age == 28.0 and rows[2].Strength == 40.5
    assert rows[3].Strength == 54.0 and rows[3].Cement == 540.0 and rows[3].FineAggregate is None
    reasons = {(r.file_name, r.line_no): r.reason for r in parsed.quarantine.collect()}
    assert reasons == {("a.csv", 4): "bad_value", ("a.csv", 5): "bad_value",
                       ("a.csv", 6): "field_count", ("a.csv", 8): "repeated_header",
                       ("a.csv", 9): "bad_value", ("a.csv", 10): "bad_value",
                       ("a.csv", 11): "bad_value", ("a.csv", 12): "bad_value",
                       ("b.csv", 1): "bad_header", ("b.csv", 2): "bad_header"}
    strict = parse_csv_lines(df, MEASURES, allow_empty=False)
    assert {r.line_no for r in strict.rows.collect()} == {2}
