"""Deduplication, batching and validation of raw application messages."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import FIELDS, LABEL_FIELD, NUMERIC_FIELDS
from riskloom.functions.cleaning import parse_number, parse_text, encode_label
from riskloom.functions.reshaping import stack_expressions
from riskloom.operators.ordered import approx_slice_bounds

# Sort order that determines an application's latest message. Nulls sort first.
MESSAGE_ORDER = ("sent_at", "message_id")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``."""
    return messages.dropDuplicates(["message_id"])


def deduplicate_within_window(stream_df: DataFrame, watermark_delay: str) -> DataFrame:
    """Drop duplicates arriving within ``watermark_delay`` (e.g. ``"30 days"``) of the original.

    Deduplication state expires after that delay. The watermark uses processing time, so no
    message is dropped as late data.
    """
    watermarked_df = stream_df.withColumn(
        "_seen_at", F.current_timestamp()
    ).withWatermark("_seen_at", watermark_delay)
    return watermarked_df.dropDuplicatesWithinWatermark(["message_id"]).drop("_seen_at")


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Partial aggregation reduces each input partition before the shuffle, so a producer stuck on
    one application cannot overload a single task.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, "_latest.*")


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into chronological batches of similar size, with null timestamps in the first."""
    micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col(timestamp_col)
    )
    bounds = approx_slice_bounds(df, micros, num_batches)
    batch_id = sum(
        (F.when(micros > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
    return [df.filter(batch_id == i) for i in range(len(bounds) + 1)]


def count_parse_outcomes(messages: DataFrame) -> DataFrame:
    """Count the valid, missing and malformed values of each field across distinct messages."""
    flags = {f"{field}_valid": _is_valid(field) for field in FIELDS}
    flags |= {f"{field}_missing": _is_missing(field) for field in FIELDS}
    # Project to two flags per field before deduplicating to reduce the shuffle size.
    flags_df = deduplicate_messages(
        messages.withColumns(flags).selectExpr("message_id", *flags)
    )
    totals = flags_df.selectExpr(
        "count(*) AS messages", *(f"count_if({flag}) AS {flag}" for flag in flags)
    )
    count_exprs = {field: f"array({field}_valid, {field}_missing)" for field in FIELDS}
    return totals.select(
        "messages", stack_expressions(count_exprs, "field", "counts")
    ).selectExpr(
        "field",
        "counts[0] AS valid_values",
        "counts[1] AS missing_values",
        "messages - counts[0] - counts[1] AS bad_values",
    )


def with_validation_errors(messages: DataFrame) -> DataFrame:
    """Add ``bad_fields``, the fields that fail validation for training, and ``invalid_record``.

    Numeric fields may be missing but not malformed. The label must be an approval or a rejection.
    """
    error_flags = {
        field: ~(_is_valid(field) | _is_missing(field)) for field in NUMERIC_FIELDS
    }
    error_flags[LABEL_FIELD] = ~_is_valid(LABEL_FIELD)
    invalid_fields = F.array(
        *(F.when(flag, field).otherwise("") for field, flag in error_flags.items())
    )
    return messages.withColumns(
        {
            "bad_fields": F.array_remove(invalid_fields, ""),
            "invalid_record": error_flags[LABEL_FIELD],
        }
    )


def _is_missing(field: str) -> Column:
    return F.isnull(parse_text(field))


def _is_valid(field: str) -> Column:
    if field == LABEL_FIELD:
        return F.isnotnull(encode_label(f"trim({field})"))
    if field in NUMERIC_FIELDS:
        return (F.abs(parse_number(field)) < math.inf).eqNullSafe(True)
    return ~_is_missing(field)
