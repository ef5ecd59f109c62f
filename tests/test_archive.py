"""The archive readers against a plain-Python reading of the same lines (a brute-force
version of the rules), on the landed archive and on made-up awkward lines."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

import pytest

from matchday.sources import archive
from matchday.sources.tables import read_archive_lines

BOM = "﻿"
NINE = ["Match_ID", "Div", "Season", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
INT_RANGE = {"Match_ID": (-(2**63), 2**63 - 1), "Season": (-(2**31), 2**31 - 1),
             "FTHG": (-(2**31), 2**31 - 1), "FTAG": (-(2**31), 2**31 - 1)}


def clean(line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith(BOM):
        line = line[1:]
    return line


def split(text: str) -> list[str]:
    return next(csv.reader([text])) if text != "" else [""]


def files_of(rows):
    files = defaultdict(dict)
    for f, n, line in rows:
        files[f][n] = line
    return files


def data_lines(rows):
    for name, lines in files_of(rows).items():
        header = clean(lines[1]) if 1 in lines else None
        for n in sorted(lines):
            if n == 1:
                continue
            text = clean(lines[n])
            if text == "" or text == header:
                continue
            yield name, n, lines[n], text, header


def as_int(text, col):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    lo, hi = INT_RANGE[col]
    return v if lo <= v <= hi else None


def ref_scan_typed(rows):
    out = []
    for name, n, _, text, _ in data_lines(rows):
        f = split(text)
        vals = []
        for i, col in enumerate(NINE):
            raw = f[i] if i < len(f) else None
            if col in INT_RANGE:
                vals.append(as_int(raw, col))
            else:
                vals.append(raw if raw not in (None, "") else None)
        out.append((name, n, *vals))
    return sorted(out, key=repr)


def real_date(text, fmt, pattern):
    if text is None or not re.fullmatch(pattern, text):
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def ref_ingest(rows):
    valid, bad = {}, []
    for name, n, line, text, header in data_lines(rows):
        names = split(header) if header is not None else []
        f = split(text)
        get = {c: (f[names.index(c)] if c in names and names.index(c) < len(f) else None) for c in NINE}
        def nonneg(c):
            v = get[c]
            return int(v) if v is not None and re.fullmatch(r"[0-9]+", v) and int(v) < 2**63 else None
        mid, hg, ag = nonneg("Match_ID"), nonneg("FTHG"), nonneg("FTAG")
        if hg is not None and hg >= 2**31: hg = None
        if ag is not None and ag >= 2**31: ag = None
        s = get["Season"]
        season = int(s[:4]) if s is not None and re.fullmatch(r"[0-9]{4}(/[0-9]{2})?", s) else None
        d = real_date(get["Date"], "%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}") or real_date(
            get["Date"], "%d/%m/%Y", r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
        checks = [
            ("field_count", len(f) != len(names)),
            ("match_id", mid is None), ("season", season is None), ("date", d is None),
            ("goals", hg is None or ag is None), ("result", get["FTR"] not in ("H", "A", "D")),
            ("team", not get["HomeTeam"] or not get["AwayTeam"]),
        ]
        reason = next((r for r, failed in checks if failed), None)
        if reason:
            bad.append((name, n, line, reason))
            continue
        row = (mid, get["Div"], season, d, get["HomeTeam"], get["AwayTeam"], hg, ag, get["FTR"], name, n)
        if mid not in valid or (name, n) < valid[mid][-2:]:
            valid[mid] = row
    return sorted(valid.values(), key=repr), sorted(bad, key=repr)


def distinct_rows(spark, tables_dir):
    lines = read_archive_lines(spark, tables_dir)
    return [tuple(r) for r in lines.dropDuplicates(["file_name", "line_no"]).collect()], lines


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(spark, data_root, request):
    return distinct_rows(spark, f"{data_root}/{request.param}")


def test_scan_typed_matches_plain_python(landed):
    rows, lines = landed
    got = sorted((tuple(r) for r in archive.scan_typed(lines).collect()), key=repr)
    assert got == ref_scan_typed(rows)


def test_ingest_and_quarantine_match_plain_python(landed):
    rows, lines = landed
    bound = archive.bind_by_header(lines)
    want_valid, want_bad = ref_ingest(rows)
    got_valid = sorted((tuple(r) for r in archive.valid_matches(bound).collect()), key=repr)
    got_bad = sorted((tuple(r) for r in archive.quarantine(bound).collect()), key=repr)
    assert got_bad == want_bad
    assert got_valid == want_valid


def test_layouts_and_duplicates(spark, data_root):
    rows, lines = distinct_rows(spark, f"{data_root}/sf0.01")
    files = files_of(rows)
    want = []
    for name, ls in files.items():
        first = ls[1]
        header = clean(first)
        data = sum(1 for n, l in ls.items() if n > 1 and clean(l) != "" and clean(l) != header)
        empty = sum(1 for l in ls.values() if (l[:-1] if l.endswith("\r") else l) == "")
        want.append((name, header, len(split(header)), first.startswith(BOM), first.endswith("\r"), data, empty))
    got = [tuple(r) for r in archive.file_layouts(lines).collect()]
    assert sorted(got) == sorted(want)
    content = {name: tuple(sorted(ls.items())) for name, ls in files.items()}
    dups = sorted(
        (name, min(o for o in content if content[o] == c))
        for name, c in content.items()
        if min(o for o in content if content[o] == c) != name
    )
    assert sorted(tuple(r) for r in archive.duplicate_files(lines).collect()) == dups
    assert dups, "the landed archive holds re-delivered files"


def test_awkward_lines(spark):
    # Made-up archive lines: BOM, CRLF, quoted commas, doubled quotes, an empty quoted
    # field, a repeated header, an empty line, short and long rows, bad numbers.
    header = "Match_ID,Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"
    moved = "Div,Date,HomeTeam,AwayTeam,FTAG,FTHG,FTR,Match_ID,Season"
    rows = [
        ("a.csv", 1, BOM + header + "\r"),
        ("a.csv", 2, '1,D1,2001,2001-09-01,"Ash, Reserves",Birch,2,1,H\r'),
        ("a.csv", 3, '2,D1,2001,2001-09-02,"The ""Oaks""",Birch,1,1,D\r'),
        ("a.csv", 4, header + "\r"),
        ("a.csv", 5, "\r"),
        ("a.csv", 6, "3,D1,2001,2001-09-03,Ash,Birch,1\r"),
        ("a.csv", 7, "4,D1,2001,2001-09-04,Ash,Birch,1,0,H,extra\r"),
        ("a.csv", 8, '5,D1,2005/06,04/09/2005,Ash,"",1.0,?,H\r'),
        ("a.csv", 9, "6,D1,2005/06,04/09/2005,Ash,Birch,0,3,A\r"),
        ("b.csv", 1, moved),
        ("b.csv", 2, "D1,2001-09-05,Ash,Birch,0,4,H,7,2001"),
        ("b.csv", 3, "D1,2001-09-05,Ash,Birch,0,4,H,1,2001"),
        ("b.csv", 2, "D1,2001-09-05,Ash,Birch,0,4,H,7,2001"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    distinct = sorted(set(rows))
    got = sorted((tuple(r) for r in archive.scan_typed(lines).collect()), key=repr)
    assert got == ref_scan_typed(distinct)
    bound = archive.bind_by_header(lines)
    want_valid, want_bad = ref_ingest(distinct)
    assert sorted((tuple(r) for r in archive.valid_matches(bound).collect()), key=repr) == want_valid
    assert sorted((tuple(r) for r in archive.quarantine(bound).collect()), key=repr) == want_bad
    reasons = {r.line_no: r.reason for r in archive.quarantine(bound).collect() if r.file_name == "a.csv"}
    assert reasons == {6: "field_count", 7: "field_count", 8: "goals"}
    typed = {(r.file_name, r.line_no): r for r in archive.scan_typed(lines).collect()}
    assert typed[("a.csv", 3)].HomeTeam == 'The "Oaks"'
    assert typed[("a.csv", 8)].AwayTeam is None and typed[("a.csv", 8)].Season is None


def test_missing_header_column_fails(spark):
    rows = [("c.csv", 1, "Match_ID,Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTR"), ("c.csv", 2, "1,D1,2001,x,A,B,1,H")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    with pytest.raises(ValueError, match="c.csv: FTAG"):
        archive.check_headers(lines)
