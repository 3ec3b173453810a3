"""Session settings and shared storage locations.

Every job in this package expects timestamps to be rendered and bucketed in UTC, and it
writes checkpoints and intermediate tables below the folder the cluster names in
``spark.checkpoint.dir``. A machine-local folder is used only by local sessions that name none.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins at run time (a join side that turns
# out small is broadcast; a skewed shuffle partition is split), and the session time zone
# fixes how timestamps print and which calendar day they fall on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "tickertape",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Render and bucket timestamps in UTC, as all outputs of this package are defined."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on a ``local`` master that names none gets a temporary folder, set for the rest
    of the session. On a cluster a missing setting raises, because other executors could not
    read a machine-local folder and a job that loses its checkpoint cannot resume.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="tickertape-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming jobs and lineage cuts need a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickertape/{job}/{uuid.uuid4().hex}"


@contextmanager
def python_batches(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """While this lasts, Arrow functions get at most ``rows`` rows at a time (None: as the session says)."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows or before))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, job: str, python_rows: int | None = None, group_rows: int | None = None) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    What follows reads the files, so a lost executor costs no recomputation, and a table used
    several times is computed once. For tables with large rows, ``python_rows`` bounds the rows that Arrow functions
    in ``df`` get at a time, and ``group_rows`` those that a task holds when it writes or reads the files.
    """
    path = run_folder(df.sparkSession, job)
    writer = df.write.option("parquet.block.row.count.limit", str(group_rows)) if group_rows else df.write
    with python_batches(df.sparkSession, python_rows):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
