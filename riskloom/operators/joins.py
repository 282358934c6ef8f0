"""Broadcast or salted joins between a large table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, types
from pyspark.sql import functions as F

from riskloom.sources.storage import cut_lineage

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 1_000_000

# Salt only the N most frequent keys. Any other key holds at most 1/N of the rows.
MAX_SALTED_KEYS = 100_000

_BYTES_PER_VALUE = 16
_BYTES_PER_NUMBER = 8


def fits_broadcast(schema: types.StructType, limit_bytes: int | None = None) -> Column:
    """Return an aggregate testing whether these columns' estimated size fits the broadcast limit."""
    row_bytes = sum(_value_bytes(field) for field in schema)
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= (
        limit_bytes or BROADCAST_LIMIT_BYTES
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    limit_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup is materialised once and its size estimated. A small lookup is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled, and the skewed keys of ``df`` are salted.
    """
    lookup_df = cut_lineage(lookup_df)
    if lookup_df.agg(fits_broadcast(lookup_df.schema, limit_bytes)).first()[0]:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return _salted_join(df, lookup_df, join_keys, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*join_keys)
    skewed_keys = cut_lineage(
        df.groupBy(key_hash.alias("_key_hash"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        annotated_df = input_df.join(
            F.broadcast(skewed_keys), key_hash == F.col("_key_hash"), "left"
        )
        return annotated_df.select(*input_df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    # Hashing the partition ID spreads even identical rows and is stable across task retries.
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    joined_df = add_salt(df, row_salt).join(
        add_salt(lookup_df, all_salts), [*join_keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def _value_bytes(field: types.StructField) -> Column:
    dtype = field.dataType
    if isinstance(dtype, types.StringType):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(dtype, types.AtomicType):
        return F.lit(_BYTES_PER_VALUE)
    elif isinstance(dtype, types.ArrayType) and isinstance(
        dtype.elementType, types.NumericType
    ):
        payload_bytes = F.array_size(field.name) * _BYTES_PER_NUMBER
    else:
        # An element of an array or struct takes at least two characters of JSON.
        payload_bytes = F.octet_length(F.to_json(field.name)) * (_BYTES_PER_VALUE // 2)
    return F.coalesce(payload_bytes.cast("bigint"), F.lit(0)) + _BYTES_PER_VALUE
