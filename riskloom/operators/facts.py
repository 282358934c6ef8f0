"""Row-level transformations from incoming applications to facts and features."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import FIELDS, LABEL_FIELD, NUMERIC_FIELDS
from riskloom.functions.cleaning import (
    finite_or_null,
    missing_field_count,
    parse_number,
    parse_text,
    encode_label,
)
from riskloom.functions.features import derived_features
from riskloom.sources.tables import require_columns

QUALITY_COLUMNS = ("target", "row_missing_fields", "invalid_record")

# The lineage tag of rows in the feature table.
FEATURE_STEP = "distributed_processing"


@dataclass(frozen=True)
class Run:
    """A single job run. All rows it writes share the same run ID and timestamp."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def facts_from_typed(applications: DataFrame) -> DataFrame:
    """Build facts from typed rows, replacing NaN and infinity with null. Strings are unchanged."""
    require_columns(applications, FIELDS)
    target = encode_label(LABEL_FIELD)
    return applications.withColumns(
        {name: finite_or_null(name) for name in NUMERIC_FIELDS}
    ).withColumns(
        {
            "target": target,
            "row_missing_fields": missing_field_count(),
            "invalid_record": F.isnull(target),
        }
    )


def facts_from_text(raw: DataFrame) -> DataFrame:
    """Trim and parse raw strings into facts. Missing markers and malformed numbers become null."""
    require_columns(raw, FIELDS)
    parsed_cols = {
        name: parse_number(name) if name in NUMERIC_FIELDS else parse_text(name)
        for name in FIELDS
    }
    return facts_from_typed(raw.withColumns(parsed_cols))


def with_lineage(facts: DataFrame, run: Run) -> DataFrame:
    """Add the ``run_id`` and ``ingest_ts`` lineage columns for the given run."""
    return facts.withColumns(
        {"run_id": F.lit(run.run_id), "ingest_ts": F.lit(run.started_at)}
    )


def with_features(facts: DataFrame) -> DataFrame:
    """Add the debt ratio, the log income, the two flags and the ``lineage_step`` tag."""
    return facts.withColumns(
        {**derived_features(), "lineage_step": F.lit(FEATURE_STEP)}
    )


def filter_labelled(facts: DataFrame) -> DataFrame:
    """Return the labelled applications, which are the only rows used for fitting."""
    return facts.filter(F.isnotnull("target"))


def submission_month() -> Column:
    """Return ``submitted_at`` truncated to the first day of the month."""
    return F.trunc(F.to_date("submitted_at"), "month")
