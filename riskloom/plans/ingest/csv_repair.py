"""A delivery fact table that can be reloaded incrementally once primary source files are fixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.delivery_checks import delivered_facts, delivery_status
from riskloom.operators.delivery_lines import Deliveries
from riskloom.operators.facts import Run, with_lineage
from riskloom.operators.joins import join_lookup
from riskloom.session import temporary_settings
from riskloom.sources.deliveries import many_files_settings
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.sinks import swap_table
from riskloom.sources.storage import cut_lineage, exists, glob_escape

_SOURCE_COLUMNS = ("delivery_id", "source_file", "used_fallback")


class DeliveryTable:
    """Stores facts in ``facts/data``, and each delivery's source file and status in ``sources``.

    ``sources`` is written last, so the next load retries the work of an interrupted one.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._sources_path = f"{table_dir}/sources"
        self._facts = KeyedTable(spark, f"{table_dir}/facts", "row_id", ["ingest_ts"])

    def load(self, deliveries: Deliveries, run: Run) -> None:
        """Synchronise the table with a full snapshot of the current deliveries.

        Facts are replaced only for deliveries that were added, removed or read from a different
        source file. The others keep their ``run_id``. If nothing changed, nothing is written.
        """
        sources = cut_lineage(delivery_status(deliveries))
        with temporary_settings(self._spark, many_files_settings(self._spark)):
            if not exists(self._spark, self._sources_path):
                self._facts.replace(with_lineage(delivered_facts(deliveries), run))
            elif (changed_ids := self._changed(sources)).isEmpty():
                return
            else:
                lines = join_lookup(
                    deliveries.lines, changed_ids, ["delivery_id"], "semi"
                )
                facts = delivered_facts(Deliveries(deliveries.headers, lines))
                self._facts.exchange(changed_ids, with_lineage(facts, run))
        swap_table(sources, self._sources_path)

    def inventory(self) -> DataFrame:
        """Snapshot each delivery's ``source_file`` and fact totals, unaffected by later loads."""
        by_delivery = self._facts.read().groupBy("delivery_id")
        totals = by_delivery.agg(
            F.count("*").alias("records"),
            F.count_if(F.col("target") == 1).alias("approved_rows"),
            F.sum("row_missing_fields").alias("missing_fields"),
        )
        sources = self._sources().select("delivery_id", "source_file")
        return cut_lineage(sources.join(totals, "delivery_id", "left").fillna(0))

    def _sources(self) -> DataFrame:
        return self._spark.read.parquet(glob_escape(self._sources_path))

    def _changed(self, sources: DataFrame) -> DataFrame:
        combined_df = sources.select(*_SOURCE_COLUMNS).unionByName(
            self._sources().select(*_SOURCE_COLUMNS)
        )
        unmatched_df = combined_df.groupBy(*_SOURCE_COLUMNS).count().filter("count = 1")
        return cut_lineage(unmatched_df.select("delivery_id").distinct())


def recovery_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two inventory snapshots; ``reloaded`` flags deliveries whose source file changed."""
    initial = before.selectExpr(
        "delivery_id", "source_file AS first_source", "records AS first_rows"
    )
    return (
        initial.join(after, "delivery_id", "full")
        .fillna(0)
        .selectExpr(
            *initial.columns,
            "source_file AS final_source",
            "records AS final_rows",
            "NOT first_source <=> source_file AS reloaded",
            "approved_rows",
            "missing_fields",
        )
    )
