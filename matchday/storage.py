"""Where jobs keep intermediate and output tables.

Jobs that must materialise data (to cut lineage, to store tables or to keep streaming
state) write below the shared folder the session names in ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage. Only a local session without
the setting gets a fresh folder of its own, so a single machine can run everything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor "
            "can read and write"
        )
    local = tempfile.mkdtemp(prefix="matchday-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint folder for one run of ``name``."""
    return f"{checkpoint_dir(spark)}/matchday/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet below the checkpoint folder and read back, for tables that
    several steps read. Parquet packs matches into a tenth of the space of a checkpoint."""
    path = new_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
