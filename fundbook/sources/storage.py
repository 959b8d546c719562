"""Where jobs write their results, and how.

Jobs never overwrite their inputs and never delete anything.  Each run
writes into a fresh folder ``<root>/<job>/<run id>``.  The root is taken
from the session: ``spark.fundbook.outputDir`` when set, otherwise the
cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory).  Only a local-mode session (one
machine, where every task sees the same disk) without either setting gets
a fresh folder under the system temp folder; on a cluster the setting is
required, so no job silently writes to one executor's disk.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.fundbook.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and outputs."""
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundbook-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared output folder: set spark.checkpoint.dir (or "
        f"{OUTPUT_DIR_CONF}) on the session to a folder every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back.

    Reading the written table back cuts the lineage: later steps start from
    stored files, so a lost executor costs a re-read, not a recomputation of
    every join and aggregation before it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Store an intermediate result in the shared folder and continue from
    the stored copy.

    One job computes and writes it; everything after reads the files.
    Values that depend on how rows were partitioned (row ids, positions)
    are fixed once, and a lost executor costs a re-read, not a rerun of
    the joins before it.
    """
    return write_table(df, run_dir(df.sparkSession, f"stages/{label}"))


def write_tables(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several snapshots under one folder; a snapshot set is complete
    only when all of them are written, and the caller reads them back only
    then."""
    return {name: write_table(df, f"{folder}/{name}") for name, df in frames.items()}
