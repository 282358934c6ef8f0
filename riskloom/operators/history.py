"""SCD Type 2 application history: each version with its validity interval and changed fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.fields import FIELDS
from riskloom.functions.cleaning import encode_label
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordered import SLICE, slice_sorted
from riskloom.sources.storage import cut_lineage

# A change in any of these starts a new version.
TRACKED_COLUMNS = ("branch_id", *FIELDS)

STATES_PER_TASK = 200_000


def application_versions(
    stored_facts: DataFrame,
    messages: DataFrame,
    key: str,
    states_per_task: int = STATES_PER_TASK,
) -> DataFrame:
    """Return one row per application version, built from stored facts and message facts.

    The stored fact comes first, then the messages by ``sent_at`` (nulls first) and ``message_id``.
    Consecutive duplicate states are dropped. ``valid_to`` is the next version's ``valid_from``,
    which may itself be null, so use ``is_current`` to identify the latest version.

    States are shuffled once, by key. Skewed keys with more than ``states_per_task`` states, such
    as those from a stuck producer, are range-partitioned across tasks with the same result.
    """
    null_message_id = F.lit(None).cast("bigint")
    states = _states(stored_facts, key, "submitted_at", null_message_id).unionByName(
        _states(messages, key, "sent_at", F.col("message_id"))
    )
    message_counts = messages.groupBy(key).count()
    skewed_keys = cut_lineage(
        message_counts.filter(F.col("count") >= states_per_task).select(key)
    )
    versions = _versions(
        join_lookup(states, skewed_keys, [key], "anti"), [key], F.lit(None)
    )
    if not skewed_keys.isEmpty():
        sliced_df = slice_sorted(
            join_lookup(states, skewed_keys, [key], "semi"), [key, "place"]
        )
        versions = versions.unionByName(_versions_across_slices(sliced_df, key))
    return versions.select(
        key,
        "version_no",
        "place.message_id",
        F.col("place.time").alias("valid_from"),
        F.col("next_place.time").alias("valid_to"),
        F.isnull("next_place").alias("is_current"),
        "changed_fields",
        encode_label("state.a16").alias("target"),
        "state.*",
    )


def _states(
    facts: DataFrame, key: str, timestamp_col: str, message_id: Column
) -> DataFrame:
    sort_key = F.struct(
        F.isnotnull(message_id).alias("is_message"),
        F.col(timestamp_col).alias("time"),
        message_id.alias("message_id"),
    )
    return facts.select(
        key, sort_key.alias("place"), F.struct(*TRACKED_COLUMNS).alias("state")
    )


def _versions(
    states: DataFrame, group_cols: Sequence[str], initial_state: Column
) -> DataFrame:
    """Drop unchanged states, number the versions per group and add the next version's sort key."""
    window = Window.partitionBy(*group_cols).orderBy("place")
    changed_fields_sql = ", ".join(
        f"if(earlier IS NULL OR earlier.{name} <=> state.{name}, '', '{name}')"
        for name in TRACKED_COLUMNS
    )
    return (
        states.withColumn(
            "earlier", F.coalesce(F.lag("state").over(window), initial_state)
        )
        .withColumn(
            "changed_fields", F.expr(f"array_remove(array({changed_fields_sql}), '')")
        )
        .filter(F.isnull("earlier") | (F.size("changed_fields") > 0))
        .select(
            *group_cols,
            "place",
            "state",
            "changed_fields",
            F.row_number().over(window).alias("version_no"),
            F.lead("place").over(window).alias("next_place"),
        )
    )


def _versions_across_slices(sliced_df: DataFrame, key: str) -> DataFrame:
    """Compute versions per slice and link them across slices using one summary row per slice."""
    slice_keys = [key, SLICE]
    slice_window = Window.partitionBy(key).orderBy(SLICE)
    initial_states = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.max_by("state", "place").alias("closing"))
        .select(*slice_keys, F.lag("closing").over(slice_window).alias("opening"))
    )
    states = join_lookup(sliced_df, initial_states, slice_keys, "left")
    versions = cut_lineage(_versions(states, slice_keys, F.col("opening")))
    slice_boundaries = (
        versions.groupBy(*slice_keys)
        .agg(F.count("*").alias("versions"), F.min("place").alias("first_place"))
        .select(
            *slice_keys,
            (F.sum("versions").over(slice_window) - F.col("versions")).alias(
                "versions_before"
            ),
            F.lead("first_place").over(slice_window).alias("following"),
        )
    )
    adjusted_cols = {
        "version_no": (F.col("versions_before") + F.col("version_no")).cast("int"),
        "next_place": F.coalesce("next_place", "following"),
    }
    joined_df = join_lookup(versions, slice_boundaries, slice_keys)
    return joined_df.withColumns(adjusted_cols).drop(
        SLICE, "versions_before", "following"
    )
