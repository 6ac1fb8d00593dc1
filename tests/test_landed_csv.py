"""Landed CSV parsing against a brute-force line-by-line parser written in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starmart.plans import jobs
from starmart.sources import landed_csv

STANDARD = "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"
INT = re.compile(r"^-?[0-9]+$")
AMOUNT = re.compile(r"^-?[0-9]+(\.[0-9]{1,2})?$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _parse_value(raw: str, name: str):
    """Returns (ok, value) for one field by the ingestion rules."""
    stripped = raw.lstrip(" \t")
    quoted = stripped.startswith('"') and stripped.endswith('"') and len(stripped) >= 2
    value = stripped[1:-1] if quoted else raw
    if value == "":
        return (name in ("shipping_date", "due_date", "price")), None
    if name == "order_number":
        return True, value
    if name in ("product_key", "customer_key", "quantity"):
        if not INT.match(value):
            return False, None
        v = int(value)
        limit = 2**31 if name == "quantity" else 2**63
        return (-limit <= v < limit), v
    if name in ("order_date", "shipping_date", "due_date"):
        if not DAY.match(value):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    plain = value.replace(",", "") if quoted else value
    if not AMOUNT.match(plain) or len(plain.lstrip("-").split(".")[0]) > 16:
        return False, None
    return True, Decimal(plain).quantize(Decimal("0.01"))


def reference_parse(path: str):
    table = pq.read_table(path).to_pylist()
    files = defaultdict(dict)
    landings = defaultdict(int)
    for row in table:
        files[row["file_name"]][row["line_number"]] = row["line"]
        if row["line_number"] == 1:
            landings[row["file_name"]] += 1
    good, report = [], {}
    for name, lines in files.items():
        header = [h.strip() for h in lines.get(1, "").split(",")] if 1 in lines else None
        counts = {"data": 0, "good": 0, "bad": 0, "blank": 0}
        for no in sorted(lines):
            if no == 1:
                continue
            text = lines[no]
            if text.strip() == "":
                counts["blank"] += 1
                continue
            counts["data"] += 1
            fields = _split_outside_quotes(text)
            ok = header is not None and len(fields) == 9
            values = {}
            if ok:
                for col in STANDARD.split(","):
                    if col not in header:
                        ok = False
                        break
                    good_field, v = _parse_value(fields[header.index(col)], col)
                    ok = ok and good_field
                    values[col] = v
            if ok:
                counts["good"] += 1
                good.append((name, no, *[values[c] for c in STANDARD.split(",")]))
            else:
                counts["bad"] += 1
        report[name] = (landings[name], lines.get(1) == STANDARD, counts["data"], counts["good"],
                        counts["bad"], counts["blank"])
    return good, report


def _split_outside_quotes(text: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_ingest_matches_reference_parser(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    if not os.path.isdir(folder):
        pytest.skip("no such sample")
    want_good, want_report = reference_parse(os.path.join(folder, "landed_sales_csv.parquet"))
    got_good = [tuple(r) for r in jobs.ingest_landed_sales_csv(spark, folder).collect()]
    assert sorted(got_good, key=lambda r: (r[0], r[1])) == sorted(want_good, key=lambda r: (r[0], r[1]))
    got_report = {r[0]: tuple(r)[1:] for r in jobs.csv_file_load_report(spark, folder).collect()}
    assert got_report == want_report


def test_quarantine_reasons(spark):
    # Made-up export lines for this test: a re-landed file, a reordered header and broken values.
    rows = [
        ("a.csv", 1, STANDARD), ("a.csv", 2, 'SO1,10,20,2024-01-02,,2024-01-09, "1,234.50",3,'),
        ("a.csv", 3, "SO2,10,20,2021-02-30,2021-03-01,2021-03-02,5.00,1,5.00"),
        ("a.csv", 4, "SO3,10,20,2024-01-02,2024-01-03,2024-01-09,5.001,1,5.00"),
        ("a.csv", 5, "SO4,10,20,2024-01-02"), ("a.csv", 6, ""),
        ("a.csv", 1, STANDARD), ("a.csv", 2, 'SO1,10,20,2024-01-02,,2024-01-09, "1,234.50",3,'),
        ("b.csv", 1, "quantity,order_number,product_key,customer_key,order_date,shipping_date,due_date,"
                     "sales_amount,price"),
        ("b.csv", 2, "two,SO5,1,2,2024-01-01,2024-01-02,2024-01-03,1.00,1.00"),
        ("b.csv", 3, "2,SO6,1,2,2024-01-01,2024-01-02,2024-01-03,1.00,0.50"),
    ]
    landed = spark.createDataFrame(rows, "file_name string, line_number int, line string")
    parsed = {(r.file_name, r.line_number): r for r in landed_csv.parse_landed_lines(landed).collect()}
    assert parsed[("a.csv", 2)].is_good and parsed[("a.csv", 2)].sales_amount == Decimal("1234.50")
    assert parsed[("a.csv", 2)].shipping_date is None and parsed[("a.csv", 2)].price is None
    assert parsed[("a.csv", 3)].reason == "invalid order_date"
    assert parsed[("a.csv", 4)].reason == "invalid sales_amount"
    assert parsed[("a.csv", 5)].reason == "expected 9 fields"
    assert parsed[("b.csv", 2)].reason == "invalid quantity"
    assert parsed[("b.csv", 3)].is_good and parsed[("b.csv", 3)].quantity == 2
    assert ("a.csv", 6) not in parsed
    report = {r.file_name: tuple(r)[1:] for r in landed_csv.csv_file_load_report(landed).collect()}
    assert report == {"a.csv": (2, True, 4, 1, 3, 1), "b.csv": (1, False, 2, 1, 1, 0)}


def test_fields_are_cut_at_commas_with_an_even_number_of_quotes_behind_them(spark):
    rng = random.Random(3)
    lines = ["", ",", '"', '","', '",', ',",'] + ["".join(rng.choice('a ,,"') for _ in range(rng.randrange(1, 25))) for _ in range(500)]

    def fields(line):
        cuts = [i for i, c in enumerate(line) if c == "," and line.count('"', i) % 2 == 0]
        return [line[a + 1:b] for a, b in zip([-1, *cuts], [*cuts, len(line)])]

    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", landed_csv.split_fields("line").alias("fields"))
    for row in got.collect():
        assert row.fields == fields(row.line), row.line


def test_a_long_junk_line_is_split_in_linear_time(spark):
    junk = spark.range(1).selectExpr("repeat(',x\"', 1000000) AS line")
    assert junk.select(landed_csv.split_fields("line").alias("f")).selectExpr("size(f)").first()[0] == 500_001


def test_each_field_is_cut_from_its_line_once(spark, capsys):
    landed = spark.createDataFrame([("a.csv", 1, landed_csv.STANDARD_HEADER)], "file_name string, line_number int, line string")
    landed_csv.parse_landed_lines(landed).select("price", "reason").explain()
    assert 0 < capsys.readouterr().out.count("array_position") <= 2 * len(landed_csv.CSV_STANDARD_COLUMNS)
