"""Writers for tables and reports. Each overwrites any existing output at its path."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.storage import (
    cut_lineage,
    exists,
    glob_escape,
    move,
    mark_created,
    delete_or_archive,
)

# Partition by a copy of ``target`` so that the original column stays in the data files.
TARGET_BUCKET = "target_bucket"

# Use standard quoting and preserve whitespace, since padded codes are distinct values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_target_bucket(df: DataFrame) -> DataFrame:
    """Add the partition column used by fact and feature tables."""
    return df.withColumn(TARGET_BUCKET, F.col("target"))


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    _overwrite_writer(df).partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, df.schema, path)


def swap_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table that has concurrent readers.

    The old table stays in place until the new one is fully staged, then two renames swap them.
    """
    spark = df.sparkSession
    versions_dir = f"{path}_versions"
    staging_path, backup_path = (f"{versions_dir}/{uuid.uuid4().hex}" for _ in range(2))
    mark_created(staging_path)
    write_table(df, staging_path)
    if table_exists := exists(spark, path):
        move(spark, path, backup_path)
    move(spark, staging_path, path)
    if table_exists:
        delete_or_archive(spark, backup_path, versions_dir)


def read_table(
    spark: SparkSession, schema: StructType | str, *paths: str, **options
) -> DataFrame:
    """Read Parquet written by `write_table`. Paths are treated as literals, not glob patterns."""
    return (
        spark.read.schema(schema).options(**options).parquet(*map(glob_escape, paths))
    )


def write_by_target(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table partitioned by target and read it back.

    Each task writes its own files to each partition. Repartitioning first on a key with only
    three values would leave all but three tasks idle.
    """
    return write_table(with_target_bucket(df), path, TARGET_BUCKET)


def write_json(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write one JSON document per row, including null fields, and read the documents back.

    If set, ``partition_by`` is the column used to partition into ``key=<value>`` directories.
    """
    if partition_by:
        writer = _overwrite_writer(
            df.withColumn("key", F.col(partition_by))
        ).partitionBy("key")
    else:
        writer = _overwrite_writer(df)
    writer.json(path, ignoreNullFields=False)
    reader = df.sparkSession.read.schema(df.schema)
    return reader.json(glob_escape(path), recursiveFileLookup=True)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers in parallel, preserving row order."""
    _overwrite_writer(df).options(**CSV_OPTIONS).csv(path)


def publish_report(report: DataFrame, path: str, *order_by: str) -> DataFrame:
    """Checkpoint a report, optionally sorted by ``order_by``, write it as CSV and return it.

    Adaptive query execution coalesces the sorted partitions, so a small report yields one file.
    """
    checkpointed = cut_lineage(report.orderBy(*order_by) if order_by else report)
    write_csv(checkpointed, path)
    return checkpointed


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `write_csv` output. Unquoted empty fields are null; quoted ones are empty strings."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(glob_escape(path), multiLine=True, nullValue="\0")


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    # Force static overwrite: dynamic mode would leave behind partitions absent from this write.
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")
