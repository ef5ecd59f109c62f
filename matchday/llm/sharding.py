"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a score from the record's key and its own number; the highest score wins.
A new shard can only win records for itself, so growing from n to n + 1 shards moves about
one record in n + 1 and none between old shards. The draw ``weight / -ln(u)`` gives each
shard a share in proportion to its weight. Everything is a column expression, so no rows
move to find the shard; one shuffle of narrow rows numbers the records of each shard.

A null text counts as empty. Rows with equal keys share a shard and get slots of their own;
a null key is a key like others. Columns other than the key and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.sources.tables import read_table

ROW_BYTES = 16
SHARDS = 40


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard that wins the key; ``weights`` has one entry for each shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    bids = []
    for shard, weight in enumerate(weights):
        # 52 bits of the hash, shifted by a half, are a fraction strictly between 0 and 1.
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
        fraction = (drawn + F.lit(0.5)) / F.lit(float(2**52))
        bids.append(F.struct((F.lit(float(weight)) / -F.log(fraction)).alias("bid"), F.lit(shard).alias("shard")))
    return F.greatest(*bids)["shard"] if len(bids) > 1 else F.lit(0)


def assign_shards(records: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """key, size, text_crc32, law, shard, slot, and grown_shard, the shard if one more of
    weight 1 is added.

    ``slot`` numbers the records of a shard from 0 without gaps. Each shard is numbered in
    parts by a hash of the key, whose counts are summed first, so no task holds a shard.
    """
    text = F.coalesce("text", F.lit(""))
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = rendezvous_shard(F.col(key), weights).alias("shard")
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)).alias("part")
    counts = records.select(shard, part).groupBy("shard", "part").count()
    # One row for each shard and part: their number follows the cluster, not the records.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    placed = records.select(
        key,
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard,
        rendezvous_shard(F.col(key), [*weights, 1.0]).alias("grown_shard"),
        part,
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(key, "text_crc32")) - 1
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(counts), ["shard", "part"])
        .select(key, "size", "text_crc32", "law", "shard", (F.col("before") + F.col("within")).alias("slot"), "grown_shard")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 40 equal shards."""
    return assign_shards(read_table(spark, tables_dir, "documents"), "doc_id", [1.0] * SHARDS)
