"""CSV file readers: declared schema bound by position, inferred types, the header
check, and load-and-prepare. The files are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchday.functions import csvtext
from matchday.sources import csv_files

HEADER = "Match_ID,Div,Season,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"
MOVED = "Div,Date,HomeTeam,AwayTeam,FTAG,FTHG,FTR,Match_ID,Season"


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_declared_schema_binds_by_position(spark, scratch):
    folder = f"{scratch}/csv"
    _write(folder, "a.csv", [HEADER, "1,D1,2010,2010-08-15,Bayern,Dortmund,2,1,H",
                             "2,D1,2005/06,x,Ash,Birch,?,1.0,D"])
    rows = {r.Match_ID: r for r in csv_files.read_matches_csv(spark, folder).collect()}
    assert rows[1].FTHG == 2 and rows[1].FTR == "H" and rows[1].Season == 2010
    assert rows[2].Season is None and rows[2].FTHG is None and rows[2].FTAG is None
    assert csv_files.read_matches_csv(spark, folder).schema.fieldNames() == HEADER.split(",")


def test_moved_columns_load_silently_unless_checked(spark, scratch):
    folder = f"{scratch}/moved"
    _write(folder, "b.csv", [MOVED, "D1,2010-08-15,Bayern,Dortmund,1,2,H,7,2010"])
    row = csv_files.read_matches_csv(spark, folder).collect()[0]
    assert row.Match_ID is None and row.Div == "2010-08-15"
    with pytest.raises(Exception, match="(?i)header"):
        csv_files.read_matches_csv(spark, folder, check_header=True).collect()


def test_inferred_types_and_prepare(spark, scratch):
    folder = f"{scratch}/inferred"
    _write(folder, "c.csv", [HEADER, "1,D1,2010,2010-08-15,Bayern,Dortmund,2,1,H",
                             "2,D1,2010,2010-08-22,Leverkusen,Bayern,0,3,A"])
    df = csv_files.read_matches_csv(spark, folder, infer_schema=True)
    types = dict(df.dtypes)
    assert types["Match_ID"] == "int" and types["FTHG"] == "int" and types["Date"] == "date"
    prepared = csv_files.load_and_prepare(spark, folder)
    assert prepared.columns == ["Match_ID", "Div", "Season", "Date", "HomeTeam", "AwayTeam",
                                "HomeTeamGoals", "AwayTeamGoals", "FinalResult"]
    assert prepared.count() == 2


def test_each_layout_is_read_by_its_own_header(spark):
    lines = [("a", HEADER), ("a", "1,D1,2010,2010-08-15,Bayern,Dortmund,2,1,H\r"), ("b", MOVED),
             ("b", "E0,2010-08-16,Leeds,Hull,1,3,H,2,2010"), ("c", HEADER), ("c", "3,D1,2010,2010-08-17,Ulm,Fürth,0,0,D")]
    frame = spark.createDataFrame([(f, i, x) for i, (f, x) in enumerate(lines, 1)], "file_name string, line_no int, line string")
    first = {"b": 2, "c": 4}
    frame = frame.selectExpr("file_name", f"line_no - case file_name when 'b' then {first['b']} when 'c' then {first['c']} else 0 end line_no", "line")
    df = csv_files.read_lines_inferred(frame)
    types = dict(df.dtypes)
    assert types["Match_ID"] == types["FTHG"] == types["FTAG"] == "int" and types["Date"] == "date"
    assert {(r.Match_ID, r.Div, r.HomeTeam, r.FTHG, r.FTAG, r.FTR) for r in df.collect()} == {
        (1, "D1", "Bayern", 2, 1, "H"), (2, "E0", "Leeds", 3, 1, "H"), (3, "D1", "Ulm", 0, 0, "D")}
    assert csv_files.read_lines_inferred(frame.where("1 = 0")).count() == 0


def test_unclosed_quotes_and_carriage_returns(spark):
    line = 'a,"b,c",,d "e,f\r\r'
    frame = spark.createDataFrame([(line,)], "line string")
    found = frame.select(csvtext.split_fields(csvtext.clean_line("line"))).first()[0]
    assert found == ["a", '"b,c"', "", 'd "e,f\r']
    assert spark.createDataFrame([("",)], "line string").select(csvtext.fields(F.col("line"))).first()[0] == [""]
