"""File verdicts, header drift, field binding, folding and conversions on hand-made files."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storemart.functions import convert
from storemart.functions.csv import split_record, strip_cr
from storemart.operators import parse, validate
from tests.builders import HEADER, landing

BOM = "﻿"


def _report(spark, files):
    land = landing(spark, files)
    cat = validate.file_catalog(land)
    return land, cat, {r.file_path: r for r in validate.file_validation_report(cat).collect()}


def test_split_record_handles_quotes_and_empty_fields(spark):
    rows = [("a,,b",), ('"x,y",z',), ('1,"He said ""hi"", ok",3',), (",a",), ("a,",)]
    df = spark.createDataFrame(rows, "line string").select(split_record(F.col("line")).alias("f"))
    assert [r.f for r in df.collect()] == [
        ["a", "", "b"],
        ["x,y", "z"],
        ["1", 'He said "hi", ok', "3"],
        ["", "a"],
        ["a", ""],
    ]


def test_verdicts_and_reasons(spark):
    files = {
        "d/ok.csv": [HEADER, "1,121,rice,2023-03-03,1,50,2,100"],
        "d/SALES.CSV": [HEADER],
        "d/notes.txt": ["just a note"],
        "d/case.csv": [HEADER.replace("customer_id", "Customer_ID")],
        "d/twice.csv": [HEADER + ",price"],
        "d/empty.csv": [],
        "d/header_only.csv": [HEADER],
        "d/missing.csv": [HEADER.replace("store_id", "payment_mode")],
    }
    _, _, rep = _report(spark, files)
    assert rep["d/ok.csv"].verdict == "accepted"
    assert rep["d/SALES.CSV"].reason == "not_csv"
    assert rep["d/notes.txt"].reason == "not_csv" and rep["d/notes.txt"].missing_count == 0
    assert rep["d/case.csv"].reason == "missing_columns"
    assert rep["d/twice.csv"].reason == "duplicate_columns"
    assert rep["d/empty.csv"].reason == "missing_columns" and rep["d/empty.csv"].missing_count == 8
    assert rep["d/empty.csv"].data_lines == 0
    assert rep["d/header_only.csv"].verdict == "accepted"
    assert rep["d/missing.csv"].missing_count == 1


def test_bom_crlf_reordered_and_extras(spark):
    reordered = ",".join(reversed(HEADER.split(",")))
    files = {
        "d/bom crlf.csv": [BOM + HEADER + ",payment_mode\r", '1,121,"rice, basmati",2023-6-7,1,50,2,100,cash\r'],
        "d/rev.csv": [reordered, "100,2,50,1,2023-03-03,rice,121,1"],
        "d/extras.csv": [HEADER + ",remarks,a.b", '1,121,tea,2023-03-03,1,5,1,5,"say ""hi"", ok",007'],
        "d/nulls.csv": [HEADER + ",channel,payment_mode", "1,121,tea,2023-03-03,1,5,1,5,,"],
    }
    land, cat, rep = _report(spark, files)
    assert all(r.verdict == "accepted" for r in rep.values())
    rows = {r.file_path: r for r in parse.conform_schema(land, cat).collect()}
    r = rows["d/bom crlf.csv"]
    assert (r.product_name, r.sales_date, r.additional_column) == ("rice, basmati", dt.date(2023, 6, 7), "cash")
    r = rows["d/rev.csv"]
    assert (r.customer_id, r.store_id, r.total_cost, r.additional_column) == (1, 121, Decimal("100.00"), None)
    assert rows["d/extras.csv"].additional_column == '007, say "hi", ok'
    assert rows["d/nulls.csv"].additional_column == ""


def test_conversions_turn_bad_values_into_null(spark):
    lines = [
        HEADER,
        " 7 ,121,x,2023-02-30,4e3,abc,3.0,636.0",
        'NA,121,x ,2023/03/05,"[4, 5, 6]",1.005,-2,635.600000000001',
        "null,121,X,31/12/2023,,212,two,",
    ]
    land = landing(spark, {"d/bad.csv": lines})
    cat = validate.file_catalog(land)
    rows = sorted(parse.conform_schema(land, cat).collect(), key=lambda r: r.line_no)
    a, b, c = rows
    assert (a.customer_id, a.sales_date, a.sales_person_id, a.price, a.quantity, a.total_cost) == (
        7, None, None, None, None, Decimal("636.00"))
    assert (b.customer_id, b.product_name, b.sales_date, b.price, b.quantity, b.total_cost) == (
        None, "x ", None, Decimal("1.01"), -2, Decimal("635.60"))
    assert (c.customer_id, c.sales_date, c.price, c.quantity, c.total_cost) == (None, None, Decimal("212.00"), None, None)
    fails = {(r.column_name, r.failures) for r in parse.cast_failure_report(land, cat).collect()}
    assert ("customer_id", 2) in fails and ("sales_date", 3) in fails and ("quantity", 2) in fails
    assert ("total_cost", 0) not in fails


def test_union_is_a_bag_and_empty_without_accepted_files(spark):
    land = landing(spark, {"a/x.csv": [HEADER, "1,121,r,2023-03-03,1,1,1,1"] * 1, "b/x.csv": [HEADER, "1,121,r,2023-03-03,1,1,1,1"]})
    sales = parse.union_batches(parse.conform_schema(land, validate.file_catalog(land)))
    assert sales.count() == 2
    none = landing(spark, {"a/x.txt": ["x"]})
    empty = parse.union_batches(parse.conform_schema(none, validate.file_catalog(none)))
    assert empty.count() == 0 and len(empty.columns) == 9


def test_numbers_are_judged_without_patterns(spark):
    cases = {
        " 12 ": (12, 12), "+7": (7, 7), "-7": (-7, -7), "1.5": (None, Decimal("1.50")), ".5": (None, Decimal("0.50")),
        "3.": (None, 3), ".": (None, None), "+": (None, None), "": (None, None), "4e3": (None, None), "4E3": (None, None),
        "\t12": (None, None), "12\r": (None, None), "1\u0663": (None, None), "1 2": (None, None), "9" * 20: (None, None),
    }
    text = F.col("text")
    df = spark.createDataFrame([(c,) for c in cases], "text string").select(
        "text", convert.to_long(text).alias("n"), convert.to_price(text).alias("d"), strip_cr(text).alias("line")
    )
    assert {r.text: (r.n, r.d) for r in df.collect()} == cases
    assert {r.text for r in df.collect() if r.line != r.text} == {"12\r"}
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "rlike" not in plan and "regexp" not in plan
