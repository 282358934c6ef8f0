"""Streaming jobs that consume the application message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import DERIVED_FEATURES
from riskloom.operators.facts import facts_from_text, with_features
from riskloom.operators.messages import (
    MESSAGE_ORDER,
    deduplicate_within_window,
    deduplicate_messages,
)
from riskloom.operators.quality import (
    SEGMENT_KEY,
    SEGMENT_MEANS,
    combine_subtotals,
    segment_subtotals,
    summarise_quality,
    summarise_segments,
)
from riskloom.sources.keyed_table import FILE, KeyedTable
from riskloom.sources.sinks import read_table, swap_table, write_table
from riskloom.sources.storage import Journal
from riskloom.sources.tables import create_local_df
from riskloom.streaming.base import RunningReport, StreamJob

BATCHES_PER_COMPACTION = 50

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LatestMessages(StreamJob):
    """Upserts ``columns`` from each application's latest message into a keyed table.

    The table is the only state, so messages can arrive arbitrarily late, and an older message never
    overwrites a newer one. Every batch adds small files, which are compacted periodically.
    """

    source_table = "application_feed"
    columns: tuple[str, ...]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        features = with_features(facts_from_text(stream_df))
        return features.select("application_id", *MESSAGE_ORDER, *self.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table(batch_df.sparkSession)
        table.merge(batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact()

    def table(self, spark: SparkSession) -> KeyedTable:
        """Return the target table, bound to the given session."""
        return KeyedTable(
            spark, f"{self.output_dir}/applications", "application_id", MESSAGE_ORDER
        )


class FeatureUpsert(LatestMessages):
    """Maintains a feature table with one row per application."""

    columns = ("target", *DERIVED_FEATURES)

    def result(self) -> DataFrame:
        table = self.table(self.spark)
        df = table.read() if table.files() else self.empty_batch()
        return df.select("application_id", "message_id", *self.columns)


class SegmentReport(LatestMessages):
    """Updates the segment dashboard as corrections move applications between segments.

    The table's files are immutable, so each is aggregated once. A batch reads only the files it
    wrote and drops the subtotals of the files it superseded.
    """

    columns = (*SEGMENT_KEY, *SEGMENT_MEANS.values())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        report = combine_subtotals(self._refresh_subtotals(batch_df.sparkSession))
        swap_table(report, f"{self.output_dir}/report")

    def _refresh_subtotals(self, spark: SparkSession) -> DataFrame:
        table = self.table(spark)
        journal = Journal(spark, f"{self.output_dir}/subtotals/versions")
        files = set(table.files())
        last_entry = journal.latest()
        aggregated_files = set(last_entry["files"] if last_entry else ())
        subtotals = segment_subtotals(table.read(files - aggregated_files), FILE)
        if last_entry:
            previous_df = read_table(
                spark, subtotals.schema, self._copy(last_entry["copy"])
            )
            superseded_df = create_local_df(
                spark, zip(aggregated_files - files), f"{FILE} string"
            )
            subtotals = subtotals.unionByName(
                previous_df.join(superseded_df, FILE, "left_anti")
            )
        # Double-buffer the subtotals so the copy the journal points to is never being overwritten.
        copy_index = 1 - last_entry["copy"] if last_entry else 0
        written_df = write_table(subtotals, self._copy(copy_index))
        journal.append({"copy": copy_index, "files": sorted(files)})
        return written_df

    def _copy(self, copy_index: int) -> str:
        return f"{self.output_dir}/subtotals/copy_{copy_index}"

    def result(self) -> DataFrame:
        return self.stored("report", summarise_segments(self.empty_batch()).schema)


class DailyQuality(RunningReport):
    """Reports the feed's data quality by sent date, deduplicating redelivered messages.

    A duplicate can arrive at any time, so by default every message ID is kept in state. RocksDB
    stores the IDs on executor disks instead of the heap and checkpoints only the changes. If
    senders stop retrying after a known period, ``redelivered_within`` limits the state to IDs in
    that window. It must stay either set or unset for the life of the stream.

    The IDs are distributed across ``state_partitions``, by default the session's shuffle partition
    count. The first run fixes this number, so size it for future volume, not the current cluster.
    """

    source_table = "application_feed"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        redelivered_within: str | None = None,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, output_dir)
        self.state_partitions = state_partitions
        self._redelivered_within = redelivered_within

    def settings(self) -> dict[str, str]:
        return super().settings() | {
            f"{_STATE_STORE}.providerClass": _ROCKS_DB,
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sent_date = F.to_date(F.coalesce("sent_at", "received_at")).alias("sent_date")
        facts = facts_from_text(stream_df).select(
            "message_id", sent_date, "target", "row_missing_fields"
        )
        if self._redelivered_within and facts.isStreaming:
            deduplicated_df = deduplicate_within_window(facts, self._redelivered_within)
        else:
            deduplicated_df = deduplicate_messages(facts)
        return summarise_quality(deduplicated_df, "sent_date")
