"""Restartable build of the fact and feature tables."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.facts import Run, facts_from_typed, with_features, with_lineage
from riskloom.sources.sinks import TARGET_BUCKET, read_table, write_by_target
from riskloom.sources.storage import Journal

FACTS = "facts"
FEATURES = "features"


class IncompleteTableError(RuntimeError):
    """Raised when reading a table that the latest run has not committed."""


class TableBuild:
    """Builds the fact and feature tables in one directory, recording commits in a journal.

    The journal is the only source of truth: files in a table's directory, even ``_SUCCESS``, may
    come from a partial write or the previous run. A run invalidates both tables in the journal
    before modifying any file, and commits each table after its last file is written.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir
        self._journal = Journal(spark, f"{output_dir}/journal")

    def run(self, applications: DataFrame) -> None:
        """Resume a run that committed only the facts for this input, or rebuild both tables."""
        if self.complete_tables() != [FACTS] or not self._facts_are_of(applications):
            self.write_facts(applications)
        self.write_features()

    def write_facts(self, applications: DataFrame) -> None:
        """Start a new run by writing the fact table."""
        facts = with_lineage(facts_from_typed(applications), Run())
        self._write(FACTS, facts, still_valid={})

    def write_features(self) -> None:
        """Write the features derived from the stored facts, preserving their run id."""
        features = with_features(self.read(FACTS))
        self._write(
            FEATURES, features, still_valid={FACTS: self._journal.latest()[FACTS]}
        )

    def complete_tables(self) -> list[str]:
        """Return the names of the tables committed by the latest run."""
        return list(self._journal.latest() or ())

    def path(self, table: str) -> str:
        """Return a table's directory."""
        return f"{self._output_dir}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a committed table, or raise `IncompleteTableError`."""
        if table not in self.complete_tables():
            raise IncompleteTableError(
                f"{self.path(table)} is not complete; run the build again."
            )
        schema = StructType.fromJson(self._journal.latest()[table])
        return read_table(self._spark, schema, self.path(table))

    def audit(self) -> DataFrame:
        """Count rows, missing fields, and distinct applications and runs per table and bucket."""
        facts, features = (
            self.read(table).withColumn("table_name", F.lit(table))
            for table in (FACTS, FEATURES)
        )
        return (
            facts.unionByName(features, allowMissingColumns=True)
            .groupBy("table_name", TARGET_BUCKET)
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("application_id").alias("application_ids"),
                F.sum("row_missing_fields").alias("missing_fields"),
                F.count_distinct("run_id").alias("run_ids"),
            )
        )

    def _facts_are_of(self, applications: DataFrame) -> bool:
        facts = facts_from_typed(applications)
        return _fingerprint(facts) == _fingerprint(
            self.read(FACTS).select(facts.columns)
        )

    def _write(self, table: str, df: DataFrame, still_valid: dict[str, dict]) -> None:
        self._journal.append(still_valid)
        written_df = write_by_target(df, self.path(table))
        self._journal.append({**still_valid, table: written_df.schema.jsonValue()})


def _fingerprint(df: DataFrame) -> Row:
    """Compute an order-independent checksum, including null flags because the hash skips nulls."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first()
