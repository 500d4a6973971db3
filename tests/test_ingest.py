"""Line parsers against a straightforward Python reading of the same rules."""

from __future__ import annotations

import os
import re

import duckdb

from tablelearn.plans import ingest
from tablelearn.sources import text

HEADER = ingest.MANIFEST_HEADER


def split_csv(line):
    fields, cur, in_quotes, quoted, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                cur.append(ch)
            i += 1
            continue
        if ch == '"':
            if cur or quoted:
                return None
            in_quotes = quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur, quoted = [], False
        elif quoted:
            return None
        else:
            cur.append(ch)
        i += 1
    if in_quotes:
        return None
    fields.append("".join(cur))
    return fields


def expected_records(lines):
    out = {}
    for lid, line in lines:
        body = line[:-1] if line.endswith("\r") else line
        if body == "" or body.lower() == HEADER.lower():
            continue
        f = split_csv(body)
        if f is None or len(f) != 12:
            continue
        ints = [f[k] for k in (0, 1, 2, 6, 7)]
        if not all(re.fullmatch(r"[+-]?\d+", v) for v in ints):
            continue

        def dec(v):
            if v == "":
                return "null"
            if v.count(",") == 1 and "." not in v:
                v = v.replace(",", ".")
            return float(v) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v) else None

        age, fare = dec(f[5]), dec(f[9])
        if age is None or fare is None:
            continue
        out[lid] = (int(f[0]), int(f[1]), int(f[2]), f[3], f[4], None if age == "null" else age, int(f[6]),
                    int(f[7]), f[8], None if fare == "null" else fare, f[10], f[11])
    return out


def test_manifest_lines_parse_like_reference_reading(spark, root):
    source = os.path.join(root, "odd")
    lines = duckdb.sql(f"select line_id, line from '{source}/manifest_lines.parquet'").fetchall()
    parsed = ingest.parse_manifest_lines(spark, source)
    got = {r["line_id"]: tuple(r[c] for c, _ in ingest.MANIFEST_FIELDS) for r in parsed.accepted.collect()}
    assert got == expected_records(lines)
    assert len(got) + parsed.quarantined.count() + parsed.skipped.count() == len(lines)


def test_hand_written_odd_lines(spark):
    # made-up lines covering quoting, decimal commas, headers and short rows
    rows = [
        (1, 'PASSENGERID,SURVIVED,PCLASS,NAME,SEX,AGE,SIBSP,PARCH,TICKET,FARE,CABIN,EMBARKED\r'),
        (2, ''),
        (3, '5,1,3,"Doe, Mrs. Ann ""Annie""",female,28.5,0,0,A/5 1,"7,25",,S'),
        (4, '6,0,3,Roe, Mr. Bob",male,30,0,0,1,7.1,,S'),
        (5, '7,0,3,"Poe, Mr. Al",male,,0,0,2,8,,S,extra'),
        (6, '8,0,3,"Poe, Mr. Al",Male ,x,0,0,2,8,,S'),
        (7, '9,1,1,"Lee, Miss. Kim",F,,0,0,3,,C12 C14,'),
    ]
    df = spark.createDataFrame(rows, "line_id long, line string")
    parsed = text.parse_csv_lines(df, HEADER, ingest.MANIFEST_FIELDS, keep=["line_id"])
    acc = {r["line_id"]: r for r in parsed.accepted.collect()}
    assert set(acc) == {3, 7}
    assert acc[3]["name"] == 'Doe, Mrs. Ann "Annie"' and acc[3]["fare"] == 7.25 and acc[3]["age"] == 28.5
    assert acc[7]["sex"] == "F" and acc[7]["age"] is None and acc[7]["fare"] is None and acc[7]["embarked"] == ""
    reasons = {r["line_id"]: r["reason"] for r in parsed.quarantined.collect()}
    assert reasons == {4: "unbalanced_quotes", 5: "field_count", 6: "bad_age"}
    assert parsed.skipped.count() == 2


def test_libsvm_lines(spark):
    # made-up sparse lines: omitted zeros, blanks, index 0, disorder, bad values
    rows = [(1, "1 1:3 2:1 3:22 6:7.25\r"), (2, "  0  1:1   3:38.5 4:1  "), (3, ""), (4, "1 0:1 2:1"),
            (5, "0 2:1 1:3"), (6, "1 1:x"), (7, "abc 1:1"), (8, "0")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    parsed = text.parse_libsvm_lines(df, 6, keep=["line_id"])
    acc = {r["line_id"]: (r["label"], list(r["features"])) for r in parsed.accepted.collect()}
    assert acc == {1: (1.0, [3.0, 1.0, 22.0, 0.0, 0.0, 7.25]), 2: (0.0, [1.0, 0.0, 38.5, 1.0, 0.0, 0.0]),
                   8: (0.0, [0.0] * 6)}
    reasons = {r["line_id"]: r["reason"] for r in parsed.quarantined.collect()}
    assert reasons == {4: "index_range", 5: "index_order", 6: "bad_token", 7: "bad_label"}
    assert parsed.skipped.count() == 1


def test_long_fields_and_inner_quotes(spark):
    # Made-up lines: a very long quoted field, many doubled quotes, a balanced quote inside a field, two carriage returns.
    lines = ['1,"' + "x," * 500_000 + '"', '2,"' + '""' * 20_000 + '"', '3,a"b,c"d', "4,e\r\r", '5,"open']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    parsed = text.parse_csv_lines(df, "id,name", [("id", "int"), ("name", "text")], keep=["line_id"])
    found = {r.id: r.name for r in parsed.accepted.collect()}
    assert found == {1: "x," * 500_000, 2: '"' * 20_000, 3: 'a"b,c"d', 4: "e\r"}


def test_unequal_counts_beyond_64_bit_products(spark):
    from tablelearn.operators import metrics

    counts = spark.createDataFrame([(10 ** 10, 10 ** 10, 0, 0, 2 * 10 ** 10)], "tp long, tn long, fp long, fn long, n long")
    assert metrics.confusion_report(counts).first().kappa == 1.0
