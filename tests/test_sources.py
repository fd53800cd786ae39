import os
import tempfile
from decimal import Decimal

import pytest

from orderlens.plans import exports
from orderlens.schemas import ORDER_PAYMENTS
from orderlens.sources.csv import check_csv_path, read_csv
from tests.oracle import assert_matches_sql


def _write(text: str, name: str = "payments.csv") -> str:
    folder = tempfile.mkdtemp(prefix="orderlens-csv-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_columns_bind_by_position_and_bad_fields_become_null(spark):
    # Made-up payment lines; "bad", "x" and the short and long rows are deliberate.
    path = _write(
        "a,b,c,d,e\n"
        "o1,1,card,2,10.50\n"
        "o2,x,card,1,bad\n"
        "o3,1,,1,\n"
        'o4,2,"",1,3\n'
        "o5,1,card\n"
        "o6,1,card,1,1,extra\n"
    )
    rows = {r.order_id: r for r in read_csv(spark, path, ORDER_PAYMENTS).collect()}
    assert len(rows) == 6
    assert rows["o1"].payment_value == Decimal("10.50000") and rows["o1"].payment_installments == 2
    assert rows["o2"].payment_sequential is None and rows["o2"].payment_value is None
    assert rows["o3"].payment_type is None and rows["o3"].payment_value is None
    assert rows["o4"].payment_type == ""
    assert rows["o5"].payment_installments is None
    assert rows["o6"].payment_value == Decimal("1")


def test_quoted_text_keeps_white_space_and_line_breaks(spark):
    # A made-up line with padded and multi-line quoted fields.
    path = _write('h1,h2,h3,h4,h5\n" o1 ",1,"multi\nline",1,1\n')
    (row,) = read_csv(spark, path, ORDER_PAYMENTS).collect()
    assert row.order_id == " o1 " and row.payment_type == "multi\nline"


@pytest.mark.parametrize("name", ["t.csv", "T.CSV", "t.csv.gz", "folder", "dir/*.csv"])
def test_accepted_csv_paths(name):
    check_csv_path(f"/data/{name}")


@pytest.mark.parametrize("name", ["t.json", "t.parquet", "t.txt"])
def test_other_formats_are_refused(name):
    with pytest.raises(ValueError):
        check_csv_path(f"/data/{name}")


def test_csv_report_sink_round_trip(spark, odd):
    assert_matches_sql(exports.csv_report_sink(spark, odd), exports.CSV_REPORT_SINK_SQL, odd)


def test_report_parquet_export_round_trip(spark, odd):
    assert_matches_sql(
        exports.report_parquet_export(spark, odd), exports.REPORT_PARQUET_EXPORT_SQL, odd
    )


def test_byte_order_mark_before_header_is_ignored(spark):
    path = _write("\ufefforder_id,payment_sequential,payment_type,payment_installments,payment_value\n"
                  "o1,1,card,1,2.50\n")
    (row,) = read_csv(spark, path, ORDER_PAYMENTS).collect()
    assert row.order_id == "o1" and row.payment_value == Decimal("2.50000")


def test_missing_path_fails_when_declared(spark):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, "/nonexistent/orderlens/payments.csv", ORDER_PAYMENTS)


def test_null_and_empty_text_survive_a_report_round_trip(spark):
    from orderlens.sources.sinks import read_csv_report, write_csv_report

    df = spark.createDataFrame(
        [("a", " padded ", 1), ("b", "", 2), ("c", None, None)], "k string, t string, n int"
    )
    target = os.path.join(tempfile.mkdtemp(prefix="orderlens-sink-"), "report")
    write_csv_report(df, target)
    back = sorted(tuple(r) for r in read_csv_report(spark, target, df.schema).collect())
    assert back == [("a", " padded ", 1), ("b", "", 2), ("c", None, None)]


def test_value_report_counts_missing_and_unparsable(spark):
    from orderlens.sources.csv import csv_value_report

    # Made-up payment lines with deliberately broken fields.
    path = _write(
        "a,b,c,d,e\n"
        "o1,1,card,2,10.50\n"
        "o2,x,card,,bad\n"
        ",1,,1.5,\n"
    )
    got = {r.column_name: (r.row_count, r.missing_values, r.unparsable_values)
           for r in csv_value_report(spark, path, ORDER_PAYMENTS, "p").collect()}
    assert got == {
        "order_id": (3, 1, 0),
        "payment_sequential": (3, 0, 1),
        "payment_type": (3, 1, 0),
        "payment_installments": (3, 1, 1),
        "payment_value": (3, 1, 1),
    }
