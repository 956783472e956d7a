"""Positional CSV parsing of staged lines, including malformed ones."""

from __future__ import annotations

from tidemark.sources.csv_lines import parse_lines

HEADER = "customer_id,first_name,last_name,email,street,city,state,country"


def parse(spark, lines):
    df = spark.createDataFrame([("/f.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_path string, line_no int, line string")
    return {r["line_no"]: r for r in parse_lines(df).collect()}


def test_quoting_nulls_and_untouched_text(spark):
    # Made-up rows for the test.
    rows = parse(spark, [
        "﻿" + HEADER,
        '1,"Smith, Jr",Doe,"say ""hi""",,  padded ,ST,CO\r',
        '2,"",b,c,d,e,f,g',
        "",
    ])
    assert set(rows) == {2, 3}
    r = rows[2]
    assert r["bad"] is None and r["customer_id"] == 1
    assert r["first_name"] == "Smith, Jr" and r["email"] == 'say "hi"'
    assert r["street"] is None and r["city"] == "  padded " and r["country"] == "CO"
    assert rows[3]["first_name"] == ""


def test_bad_line_reasons(spark):
    rows = parse(spark, [
        '3,"unclosed,b,c,d,e,f,g',
        '4,"x"y,b,c,d,e,f,g',
        '5,a"b,b,c,d,e,f,g',
        "6,a,b,c,d,e,f",
        "7,a,b,c,d,e,f,g,",
        "x8,a,b,c,d,e,f,g",
        "99999999999999999999,a,b,c,d,e,f,g",
        "+9,a,b,c,d,e,f,g",
        ",a,b,c,d,e,f,g",
    ])
    reasons = {n: r["bad"] for n, r in rows.items()}
    assert reasons == {1: "bad_quote", 2: "bad_quote", 3: "bad_quote", 4: "field_count", 5: "field_count",
                       6: "bad_id", 7: "bad_id", 8: None, 9: None}
    assert rows[8]["customer_id"] == 9 and rows[9]["customer_id"] is None
    assert rows[1]["first_name"] is None


def test_long_quoted_value(spark):
    value = "a" * 20000 + '""' + "b" * 20000
    rows = parse(spark, [f'10,"{value}",b,c,d,e,f,g'])
    assert rows[1]["bad"] is None and len(rows[1]["first_name"]) == 40001


def test_many_doubled_quotes_and_empty_edges(spark):
    # Made-up rows for the test.
    rows = parse(spark, ['11,"' + '""' * 100_000 + '",b,c,d,e,f,g', ",a,b,c,d,e,f,"])
    assert rows[1]["bad"] is None and rows[1]["first_name"] == '"' * 100_000
    assert rows[2]["bad"] is None and rows[2]["customer_id"] is None and rows[2]["country"] is None
