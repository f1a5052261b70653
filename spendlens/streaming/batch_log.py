"""What a stream has written so far, as a table that few files hold however long the stream runs.

Every micro-batch adds one part. Whenever ``fan`` neighbouring parts of a level are complete, they are
merged into one part of the next level, and ``fan`` of those again. A part's place tells which batches it
holds: part ``i`` of level ``k`` replaces the batches from ``i * fan ** k`` up to the next part's. Readers take the
largest parts that make up all committed batches, fewer than ``fan`` of each level, and never open the others.

Nothing is deleted. A batch replayed after a failure adds a newer attempt at its parts, and each part's newest
attempt counts. Which batch was committed last is read from the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from spendlens.sources.sinks import RUN, new_run_id


def last_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The number of the last batch that a stream has committed; Spark keeps only the newest records of them."""
    try:
        commits = spark.read.text(f"{checkpoint}/commits")
    except AnalysisException:
        return None
    return commits.agg(F.max(F.col("_metadata.file_name").cast("long"))).first()[0]


class BatchLog:
    """Parts of one table under ``path``; ``merge`` turns the rows of several parts into those of one."""

    def __init__(
        self, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], partition: str | None = None, fan: int = 8
    ):
        self.path, self.schema, self.merge, self.partition, self.fan = path, schema, merge, partition, fan

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch, also an empty one, and merge the parts that it completes."""
        self._write(batch, 0, batch_id)
        level, parts = 1, batch_id + 1
        while parts % self.fan == 0:
            merged = self._read(batch.sparkSession, [(level - 1, parts - self.fan + i) for i in range(self.fan)])
            parts //= self.fan
            self._write(self.merge(merged), level, parts - 1)
            level += 1

    def read(self, spark: SparkSession, through: int | None) -> DataFrame:
        """The merged rows of all batches up to ``through``; no rows if it is None."""
        return self.merge(self._read(spark, self.parts(0 if through is None else through + 1)))

    def parts(self, batches: int) -> list[tuple[int, int]]:
        """(level, part) of the fewest parts that hold the first ``batches`` batches."""
        found, level = [], 0
        while batches:
            batches, rest = divmod(batches, self.fan)
            found += [(level, batches * self.fan + i) for i in range(rest)]
            level += 1
        return found

    def _write(self, rows: DataFrame, level: int, part: int) -> None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.partition:  # parts hold sums and newest rows, so each value's rows fit one writer
            rows = rows.repartition(self.partition)
        writer = rows.write.partitionBy(self.partition) if self.partition else rows.write
        writer.parquet(f"{self.path}/level={level}/part={part}/{RUN}={new_run_id()}")

    def _read(self, spark: SparkSession, parts: list[tuple[int, int]]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        place = StructType(list(self.schema.fields)).add("level", IntegerType()).add("part", LongType()).add(RUN, StringType())
        folders = [f"{self.path}/level={level}/part={part}" for level, part in parts]
        stored = spark.read.schema(place).option("basePath", self.path).parquet(*folders)
        newest = stored.groupBy("level", "part").agg(F.max(RUN).alias(RUN))
        return stored.join(newest, ["level", "part", RUN], "left_semi").select(*self.schema.fieldNames())
