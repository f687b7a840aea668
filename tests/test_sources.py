"""Sources read back what was written, and the store service client retries and splits its work."""

from __future__ import annotations

import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from salesmart.plans import cleaning
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.plans.star import RawTables
from salesmart.sources import rest
from salesmart.sources.files import read_column_json, read_csv_table, read_json_records
from salesmart.sources.tables import keep_by_key
from salesmart.sources.warehouse import Warehouse
from tests.conftest import data_dir


def multiset(df, columns):
    from collections import Counter

    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_csv_round_trip_with_unnamed_first_column(spark, tmp_path):
    raw = RawTables.read(spark, data_dir("odd")).product_details
    target = str(tmp_path / "products_csv")
    # The unnamed first column of a CSV written with a row-number index.
    raw.withColumnRenamed("_c0", "").write.option("header", "true").option("escape", '"').csv(target)
    back = read_csv_table(spark, target, RAW_SCHEMAS["product_details"])
    assert back.columns[0] == "_c0"
    assert multiset(back, raw.columns) == multiset(raw, raw.columns)


def test_csv_null_markers(spark, tmp_path):
    path = tmp_path / "m.csv"
    path.write_text("a,b\nN/A,1\nx,NULL\n")
    schema = spark.createDataFrame([], "a string, b string").schema
    rows = read_csv_table(spark, str(path), schema, null_values=["N/A", "NULL"]).collect()
    assert [tuple(r) for r in rows] == [(None, "1"), ("x", None)]


def test_json_records(spark, tmp_path):
    path = tmp_path / "r.json"
    path.write_text(json.dumps([{"a": "1", "b": "x"}, {"a": "2"}]))
    schema = spark.createDataFrame([], "a string, b string").schema
    assert sorted(tuple(r) for r in read_json_records(spark, str(path), schema).collect()) == [("1", "x"), ("2", None)]


def test_column_json(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps({"day": {"0": "1", "1": "02"}, "year": {"0": "2001", "1": None}}))
    (tmp_path / "two.json").write_text(json.dumps({"day": {"0": "9"}}))
    df = read_column_json(spark, str(tmp_path), ["day", "year"])
    assert sorted((r.row_label, r.day, r.year) for r in df.collect()) == [
        ("0", "1", "2001"), ("0", "9", None), ("1", "02", None)]


def test_column_json_rows_are_put_together_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"day": {"b": "1", "a": "2", "b": "3"}, "year": {"c": 4, "a": null}, "other": {"d": 1}, "no": null}')
    df = read_column_json(spark, str(tmp_path), ["day", "year"])
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.row_label, r.day, r.year) for r in df.collect()) == [
        ("a", "2", None), ("b", "3", None), ("c", None, "4"), ("d", None, None)]


def test_join_with_a_table_kept_by_key_shuffles_the_other_side_only(spark):
    kept = keep_by_key(spark.range(100).selectExpr("cast(id as string) as k", "id"), "k")
    joined = spark.range(200).selectExpr("cast(id % 50 as string) as k").join(kept.hint("merge"), "k")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.selectExpr("sum(id)").first()[0] == 4 * sum(range(50))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("by_key_")]


def test_fetch_json_retries_throttled_requests(monkeypatch):
    answers = iter([(429, ""), (503, ""), (200, '{"number_stores": 3}')])
    monkeypatch.setattr(rest, "_get", lambda *a, **k: next(answers))
    assert rest.fetch_json("http://service.invalid/number_stores", {}, backoff=0.0) == {"number_stores": 3}


def test_fetch_json_gives_up(monkeypatch):
    monkeypatch.setattr(rest, "_get", lambda *a, **k: (404, ""))
    with pytest.raises(rest.ServiceError):
        rest.fetch_json("http://service.invalid/x", {}, backoff=0.0)


def test_store_service_reads_every_record(spark, tmp_path):
    raw = RawTables.read(spark, data_dir("sf0.001")).store_details
    os.makedirs(tmp_path / "store_details")
    records = [r.asDict() for r in raw.collect()]
    for record in records:
        (tmp_path / "store_details" / str(record["index"])).write_text(json.dumps(record))
    (tmp_path / "number_stores").write_text(json.dumps({"number_stores": len(records)}))
    df = rest.read_store_records(spark, str(tmp_path), partitions=3, requests_per_second=500, transport="file")
    assert df.rdd.getNumPartitions() == 3
    assert multiset(df, raw.columns) == multiset(raw, raw.columns)
    cleaned = cleaning.clean_stores(df)
    assert cleaned.count() == cleaning.clean_stores(raw).count()


def test_warehouse_publishes_all_or_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    a = spark.range(3).toDF("x")
    wh.publish({"a": a, "b": a})
    version = wh.new_version()
    wh.write_version("a", spark.range(10).toDF("x"), version)
    assert wh.table("a").count() == 3
    assert len(wh.unpublished_versions("a")) == 1
    wh.publish({"a": spark.range(5).toDF("x")})
    assert wh.table("a").count() == 5 and wh.table("b").count() == 3


def test_fitted_widths_for_database_tables(spark):
    from salesmart.sources.files import fitted_text_widths, jdbc_column_types

    df = spark.createDataFrame([("ab", "x", 1), (None, "xyz", 2)], "a string, b string, n int")
    widths = fitted_text_widths(df, {"b": 255})
    assert widths == {"b": 255, "a": 2}
    assert jdbc_column_types(widths) == "b VARCHAR(255), a VARCHAR(2)"
    empty = spark.createDataFrame([(None,)], "a string")
    assert fitted_text_widths(empty) == {"a": 1}


def comma_pages(data: bytes) -> list[list[list[str]]]:
    """Stands for a PDF package: pages parted by form feeds, cells by commas."""
    return [[line.split(",") for line in page.splitlines()] for page in data.decode().split("\f") if page]


def test_pdf_pages_stack_by_column_name(spark, tmp_path):
    from salesmart.sources.pdf import read_pdf_tables

    # Made-up files that only the extractor above can read.
    (tmp_path / "a.pdf").write_text("a,b\n1,2\na,b\n3,\fb,a\n5,6\n")
    rows = read_pdf_tables(spark, str(tmp_path), ["a", "b"], comma_pages).select("page", "a", "b").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "1", "2"), (1, "3", None), (2, "6", "5")]
    (tmp_path / "scan.pdf").write_text("\f")
    with pytest.raises((PySparkException, Py4JJavaError), match="scan.pdf"):
        read_pdf_tables(spark, str(tmp_path), ["a"], comma_pages).collect()


def test_malformed_csv_stops_the_job(spark, tmp_path):
    """The files are cut or reordered on purpose."""
    schema = spark.createDataFrame([], "_c0 long, a string, b string").schema
    (tmp_path / "good.csv").write_text(',a,b\n0, x ,""\n1,,"y\nz"\n')
    rows = read_csv_table(spark, str(tmp_path / "good.csv"), schema).collect()
    assert [tuple(r) for r in rows] == [(0, " x ", ""), (1, None, "y\nz")]
    for name, text in {"long.csv": ",a,b\n0,x,y,z\n", "short.csv": ",a,b\n0,x\n"}.items():
        (tmp_path / name).write_text(text)
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_csv_table(spark, str(tmp_path / name), schema).select("a").collect()
    (tmp_path / "order.csv").write_text(",b,a\n0,x,y\n")
    with pytest.raises(ValueError, match="columns"):
        read_csv_table(spark, str(tmp_path / "order.csv"), schema)


def test_cut_json_stops_the_job(spark, tmp_path):
    """The files are cut off on purpose."""
    schema = spark.createDataFrame([], "a string").schema
    (tmp_path / "lines.json").write_text('{"a": "1"}\n{"a": "2')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_json_records(spark, str(tmp_path / "lines.json"), schema).collect()
    (tmp_path / "columns.json").write_text('{"day": {"0": "1", "1": "0')
    with pytest.raises((PySparkException, Py4JJavaError), match="columns.json"):
        read_column_json(spark, str(tmp_path / "columns.json"), ["day"]).collect()


def test_requests_without_an_answer_are_retried(monkeypatch):
    answers = iter([(599, ""), (200, "[1]")])
    monkeypatch.setattr(rest, "_get", lambda *a, **k: next(answers))
    assert rest.fetch_json("http://service.invalid/x", {}, backoff=0.0) == [1]
