"""Base classes and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.session import temporary_settings
from riskloom.sources.sinks import read_table, swap_table
from riskloom.sources.storage import exists
from riskloom.sources.tables import schema_of, create_local_df, stream_table

BATCH_ID = "batch_id"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under one shared directory.

    Rerunning a job with the same directory resumes from the checkpoint. Spark may then replay the
    last micro-batch, so every `write_batch` must be idempotent.
    """

    # Name of the input table to stream.
    source_table: str

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def run(self, input_dir: str, interval: str | None = None) -> None:
        """Run at a trigger interval (e.g. ``"1 minute"``), or process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with temporary_settings(self.spark, self.settings()):
            query = (
                self.transform(self.read(input_dir))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.output_dir}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(self.write_batch)
                .start()
            )
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def settings(self) -> dict[str, str]:
        """Return the session config overrides to apply while the job runs."""
        return {}

    def read(self, input_dir: str) -> DataFrame:
        """Read the input directory as a file stream."""
        return stream_table(self.spark, input_dir, self.source_table)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far, or an empty DataFrame if no data has arrived."""

    def empty_batch(self) -> DataFrame:
        """Return an empty DataFrame with the schema of the transformed stream."""
        return self.transform(
            create_local_df(self.spark, [], schema_of(self.source_table))
        )

    def stored(self, table: str, schema: StructType | str) -> DataFrame:
        """Read one of the job's output tables, which is empty until the first batch is written."""
        path = f"{self.output_dir}/{table}"
        return read_table(
            self.spark, schema, *([path] if exists(self.spark, path) else [])
        )


class RunningReport(StreamJob):
    """A streaming aggregation whose report is rewritten after every micro-batch.

    No watermark is set, because rows can arrive weeks late and must still count in their group.
    """

    output_mode = "complete"

    # Spark fixes this for the life of the stream and checkpoints every partition in every batch.
    # Report state is small, so a few are enough. None uses the session's shuffle partition count.
    state_partitions: int | None = 8

    def settings(self) -> dict[str, str]:
        return (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )

    def finish(self, aggregated_df: DataFrame) -> DataFrame:
        """Build the report from the aggregation state."""
        return aggregated_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        swap_table(self.finish(batch_df), f"{self.output_dir}/report")

    def result(self) -> DataFrame:
        return self.stored("report", self.finish(self.empty_batch()).schema)


def append_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Append a micro-batch idempotently: a replayed batch overwrites only its own partitions."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_ID)
        .parquet(path)
    )
