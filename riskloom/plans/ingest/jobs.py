"""Jobs that validate incoming data and load it into fact and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.fields import FIELDS
from riskloom.functions.features import DERIVED_FEATURES
from riskloom.operators.delivery_checks import malformed_lines, validate_deliveries
from riskloom.operators.facts import (
    QUALITY_COLUMNS,
    Run,
    facts_from_text,
    with_features,
    with_lineage,
)
from riskloom.operators.history import TRACKED_COLUMNS, application_versions
from riskloom.operators.messages import (
    MESSAGE_ORDER,
    count_parse_outcomes,
    split_by_time,
    with_validation_errors,
    deduplicate_messages,
)
from riskloom.plans.inputs import APPLICATION_KEY, load_facts
from riskloom.sources.deliveries import unpack_archive
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.sinks import write_by_target, write_table
from riskloom.sources.storage import output_folder
from riskloom.sources.tables import load_table


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived delivery, reporting its source file and invalid columns and lines."""
    return validate_deliveries(
        unpack_archive(load_table(spark, data_dir, "csv_deliveries"))
    )


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV lines with their location so that senders can fix them."""
    deliveries = unpack_archive(load_table(spark, data_dir, "csv_deliveries"))
    path = f"{output_folder(spark, output_dir)}/malformed_lines"
    return write_table(malformed_lines(deliveries), path)


def feed_fact_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw messages, parse them into typed facts and write them with lineage columns."""
    messages = load_table(spark, data_dir, "application_feed", with_source_file=True)
    facts = with_lineage(facts_from_text(deduplicate_messages(messages)), Run())
    written_df = write_by_target(
        facts, f"{output_folder(spark, output_dir)}/feed_facts"
    )
    return written_df.select(
        "message_id", APPLICATION_KEY, "branch_id", *FIELDS, *QUALITY_COLUMNS
    )


def field_parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, missing and unparseable values of each raw field in the feed."""
    return count_parse_outcomes(load_table(spark, data_dir, "application_feed"))


def invalid_record_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages with unparseable numbers or no decision to exclude them from training.

    A single pass writes both partitions, ``verdict=accepted`` and ``verdict=quarantined``, so each
    message is in exactly one of them.
    """
    validated_df = with_validation_errors(
        deduplicate_messages(load_table(spark, data_dir, "application_feed"))
    )
    status = F.when(F.size("bad_fields") > 0, "quarantined").otherwise("accepted")
    path = f"{output_folder(spark, output_dir)}/checked_messages"
    written_df = write_table(
        validated_df.withColumn("verdict", status), path, "verdict"
    )
    return written_df.filter(F.col("verdict") == "quarantined").select(
        "message_id", APPLICATION_KEY, "bad_fields", "invalid_record"
    )


def feature_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the four features for every application, labelled or not, and write the table."""
    columns = (
        APPLICATION_KEY,
        *FIELDS,
        "target",
        "row_missing_fields",
        *DERIVED_FEATURES,
    )
    features = with_features(load_facts(spark, data_dir)).select(
        *columns, "lineage_step"
    )
    written_df = write_by_target(
        features, f"{output_folder(spark, output_dir)}/features"
    )
    return written_df.select(*features.columns)


def fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Load the applications, then upsert the feed, keeping the latest message per application.

    The feed is merged in ``batches`` by ``received_at``. A message replaces the whole row and
    always takes precedence over a row from the initial load.
    """
    columns = (
        APPLICATION_KEY,
        "message_id",
        "branch_id",
        *FIELDS,
        "target",
        "row_missing_fields",
    )
    path = f"{output_folder(spark, output_dir)}/current_facts"
    table = KeyedTable(spark, path, APPLICATION_KEY, MESSAGE_ORDER)

    feed = load_table(spark, data_dir, "application_feed")
    null_order_cols = {
        name: F.lit(None).cast(feed.schema[name].dataType) for name in MESSAGE_ORDER
    }
    table.replace(
        load_facts(spark, data_dir)
        .withColumns(null_order_cols)
        .select(*columns, "sent_at")
    )
    for batch in split_by_time(feed, "received_at", batches):
        table.merge(facts_from_text(batch).select(*columns, "sent_at"))
    return table.read().select(*columns)


def application_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each application's version history, with validity periods and changed fields.

    The stored table also includes the branch and the sixteen fields of each version.
    """
    feed = deduplicate_messages(load_table(spark, data_dir, "application_feed"))
    initial_facts = load_facts(spark, data_dir)
    versions = application_versions(
        initial_facts, facts_from_text(feed), APPLICATION_KEY
    )
    path = f"{output_folder(spark, output_dir)}/application_history"
    return write_table(versions, path).drop(*TRACKED_COLUMNS)
