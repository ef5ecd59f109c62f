"""Reading match CSV files with Spark's CSV reader.

Two modes: a declared schema bound by position (no inference pass, unparsable cells
become null), or types inferred from the text (one extra pass over the files). A
declared schema ignores the header names, so moved columns load silently; pass
``check_header=True`` to make the reader compare the header with the schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import csvtext
from matchday.operators.prepare import prepare_matches
from matchday.schema import MATCH_CSV_SCHEMA
from matchday.sources.archive import data_lines
from matchday.storage import new_work_path


def read_matches_csv(
    spark: SparkSession, path: str, infer_schema: bool = False, check_header: bool = False
) -> DataFrame:
    """Headed match CSV files under ``path``."""
    reader = spark.read.option("header", True)
    if infer_schema:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(MATCH_CSV_SCHEMA).option("enforceSchema", not check_header)
    return reader.csv(path)


def load_and_prepare(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files inferring types, then keep the nine match columns with readable
    score and result names."""
    return prepare_matches(read_matches_csv(spark, path, infer_schema=True))


def read_lines_inferred(lines: DataFrame) -> DataFrame:
    """Archive lines read as CSV with inferred types, each file by its own header.

    Files with the same header are one layout. Their data lines are written as text without
    headers, read back by the CSV reader, and named by that header. A column whose inferred
    types differ between layouts is text in the result; one that a layout lacks is null there.
    """
    spark = lines.sparkSession
    home = new_work_path(spark, "archive-layouts")
    rows = data_lines(lines).where("header is not null").select("header", F.col("text").alias("value"))
    # There are as many layouts as kinds of export, however many files there are.
    headers = sorted(r.header for r in rows.select("header").distinct().collect())
    if not headers:
        return spark.createDataFrame([], MATCH_CSV_SCHEMA)
    number = F.array_position(F.array(*map(F.lit, headers)), F.col("header"))
    rows.select("value", number.alias("layout")).write.partitionBy("layout").text(home)
    parts = []
    for i, header in enumerate(headers, 1):
        names = spark.range(1).select(csvtext.fields(F.lit(header))).first()[0]
        # Read as text first: its columns are those of the first line, which may lack some.
        wide = ", ".join(f"c{k} string" for k in range(len(names)))
        path = f"{home}/layout={i}"
        found = spark.read.option("inferSchema", True).csv(path)
        kinds = dict(enumerate(kind for _, kind in found.dtypes))
        text = spark.read.schema(wide).csv(path)
        parts.append(text.select(*(F.col(f"c{k}").try_cast(kinds.get(k, "string")).alias(n) for k, n in enumerate(names))))
    kinds = {}
    for part in parts:
        for name, kind in part.dtypes:
            kinds[name] = kind if kinds.get(name, kind) == kind else "string"
    same = [p.select(*(F.col(f"`{c}`").cast(kinds[c]).alias(c) for c in p.columns)) for p in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), same)
