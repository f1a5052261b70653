"""Stream sources and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from spendlens.session import use_utc
from spendlens.sources.sinks import RUN, keep_newest, new_run_id

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path for table ``name``: the ``<name>.parquet`` file or folder, and any
    files added next to it under the same prefix."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Files are taken in arrival (modification time) order; rows in file order."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition: str | None = None) -> str:
    """Write one micro-batch as a new attempt folder under ``batch_id=`` and return the folder.

    A batch replayed after a failure adds a newer attempt beside the old one;
    readers keep each batch's newest attempt, so restarts never double rows
    and nothing written before is deleted.
    """
    folder = f"{path}/batch_id={batch_id}/{RUN}={new_run_id()}"
    (df.write.partitionBy(partition) if partition else df.write).parquet(folder)
    return folder


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch` (each batch's newest attempt), with their
    ``batch_id``; empty if none."""
    full = StructType(list(schema.fields)).add("batch_id", LongType())
    try:
        stored = spark.read.schema(StructType([*full.fields]).add(RUN, StringType())).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return keep_newest(stored, "batch_id").select(*full.fieldNames())


def run_stream(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, trigger: dict | None) -> StreamingQuery | None:
    """Start a query that keeps its state on disk (RocksDB).

    Without a ``trigger`` it handles what has arrived, its failure is raised, and nothing is returned.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, STATE_STORE)
    try:  # a query keeps the settings that it starts with
        query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(provider, before)
    if trigger is not None:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None
