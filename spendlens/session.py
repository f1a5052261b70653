"""Session conventions: UTC clock and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Billing days and hours are UTC; dates and hour buckets follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage put them there. A local session that
    names none (a laptop or a test) gets a fresh folder of its own; a cluster
    session without the setting is refused, since a machine-local folder would
    not be seen by other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="spendlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (eagerly, reliably) to the shared folder, cutting its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/spendlens/{job}/{uuid.uuid4().hex}"


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that deals both sides by key.

    For tables that grow with the data: joined this way, no copy of them passes through the driver and into every executor.
    """
    return df.hint("merge")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts its lineage, and later joins know its size."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
