"""Input table schemas and the readers that enforce them."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.fields import FIELDS, NUMERIC_FIELDS

TYPED_FIELDS = {
    field: "double" if field in NUMERIC_FIELDS else "string" for field in FIELDS
}
RAW_FIELDS = dict.fromkeys(FIELDS, "string")

# By default, a file stream silently skips files over a week older than the newest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

# Use timestamp_ntz so that a row's day and month do not depend on the session time zone.
SCHEMAS = {
    "applications": {
        "application_id": "bigint",
        "branch_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **TYPED_FIELDS,
    },
    "application_feed": {
        "message_id": "bigint",
        "application_id": "bigint",
        "branch_id": "bigint",
        "sent_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **RAW_FIELDS,
    },
    "csv_deliveries": {
        "delivery_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "remote_path": "string",
        "remote_text": "string",
        "local_path": "string",
        "local_text": "string",
    },
    "score_log": {
        "case_id": "bigint",
        "run_id": "string",
        "model": "string",
        "holdout": "string",
        "branch_id": "bigint",
        "target": "int",
        "probability": "double",
        "a15": "double",
        "a3": "double",
        "a13": "string",
        "scored_at": "timestamp_ntz",
    },
    "scaling_timings": {
        "timing_id": "bigint",
        "run_id": "string",
        "sweep_id": "bigint",
        "scaling_type": "string",
        "resource_level": "int",
        "rows_processed": "bigint",
        "elapsed_seconds": "double",
        "measured_at": "timestamp_ntz",
    },
    "model_fits": {
        "fit_id": "bigint",
        "run_id": "string",
        "model": "string",
        "training_seconds": "double",
        "model_path": "string",
    },
    "model_terms": {
        "term": "string",
        "feature": "string",
        "category": "string",
        "fill_value": "double",
        "weight": "double",
    },
    "model_nodes": {
        "node_id": "bigint",
        "model": "string",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "left_categories": "array<string>",
        "missing_left": "boolean",
        "node_value": "double",
    },
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with an error listing every required column missing from the DataFrame."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(f"The table lacks the columns {', '.join(missing)}.")


def schema_of(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def load_table(
    spark: SparkSession, data_dir: str, table: str, with_source_file: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (file or directory) and cast it to the declared schema.

    ``with_source_file`` adds a column with the path of each row's source file.
    """
    raw_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    require_columns(raw_df, SCHEMAS[table])
    columns = [
        f"cast({name} AS {dtype}) AS {name}" for name, dtype in SCHEMAS[table].items()
    ]
    if with_source_file:
        columns.append("_metadata.file_path AS source_file")
    return raw_df.selectExpr(*columns)


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using the table's declared schema."""
    reader = spark.readStream.schema(schema_of(table)).option(
        "recursiveFileLookup", True
    )
    return reader.options(maxFilesPerTrigger=files_per_batch, **ANY_FILE_AGE).parquet(
        input_dir
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one row per model.

    Converting through Arrow produces a local relation of known size that needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
