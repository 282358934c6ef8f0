"""Streaming ingestion of CSV files into the fact table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.delivery_checks import (
    delivered_facts,
    malformed_lines,
    refused_deliveries,
)
from riskloom.operators.facts import Run, with_lineage
from riskloom.operators.quality import summarise_quality
from riskloom.sources.deliveries import many_files_settings, read_landed, stream_files
from riskloom.sources.sinks import TARGET_BUCKET, with_target_bucket
from riskloom.streaming.base import StreamJob, append_batch
from riskloom.workers import run_concurrently


class CsvIngest(StreamJob):
    """Appends each CSV file in the input directory to the fact table exactly once.

    If a file cannot be read completely, the file of the same name under ``fallback`` is used. Files
    with missing columns or no readable copy go to ``refused_deliveries``, and malformed lines go to
    ``malformed_lines``; neither fails the stream. Spark skips zero-byte files, so they do not
    appear in any output.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, fallback: str | None = None
    ):
        super().__init__(spark, output_dir)
        self._run_id = Run().run_id
        self._fallback = fallback
        self._inbox = ""

    def settings(self) -> dict[str, str]:
        return many_files_settings(self.spark)

    def read(self, input_dir: str) -> DataFrame:
        self._inbox = input_dir
        return stream_files(self.spark, input_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = read_landed(batch_df, self._inbox, self._fallback)
        facts = with_lineage(delivered_facts(deliveries), Run(self._run_id))
        malformed_df = malformed_lines(deliveries)
        rejected_df = refused_deliveries(deliveries)

        def append(df: DataFrame, table: str, *partition_by: str) -> None:
            append_batch(df, f"{self.output_dir}/{table}", batch_id, *partition_by)

        run_concurrently(
            facts.sparkSession,
            lambda: append(with_target_bucket(facts), "facts", TARGET_BUCKET),
            lambda: append(malformed_df, "malformed_lines"),
            lambda: append(rejected_df, "refused_deliveries"),
        )

    def result(self) -> DataFrame:
        """Return a data quality summary for each delivery, computed from the fact table."""
        facts = self.stored(
            "facts", "delivery_id bigint, target int, row_missing_fields int"
        )
        return summarise_quality(facts, "delivery_id")
