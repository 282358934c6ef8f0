"""Pearson and Spearman correlations among a few numeric columns, for any number of rows."""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.reshaping import unpivot_fields
from riskloom.operators.joins import BROADCAST_LIMIT_BYTES, fits_broadcast, join_lookup
from riskloom.operators.quantiles import value_distribution
from riskloom.sources.storage import cut_lineage
from riskloom.sources.tables import create_local_df
from riskloom.workers import run_concurrently

_CORRELATION_SCHEMA = (
    "input_a string, input_b string, records bigint, pearson double, spearman double"
)


def compute_correlations(
    df: DataFrame, key: str, columns: Sequence[str], binary_cols: Collection[str] = ()
) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` for every column pair, imputing nulls with the mean.

    Ranks are exact, and ties get their average rank. Both coefficients are null for a column with
    fewer than two distinct values. ``key`` must be unique. ``binary_cols`` names columns that are
    always 0 or 1; they are not ranked, as ranking would not change their correlations.
    """
    numeric_df = df.select(key, *(F.col(name).cast("double") for name in columns))
    column_stats = (
        F.struct(F.min(name), F.avg(name), F.max(name)).alias(name) for name in columns
    )
    summary = numeric_df.agg(F.count("*").alias("_records"), *column_stats).first()
    row_count = summary["_records"]
    imputed = {}
    centred = {}
    for name in sorted(columns):
        low, mean, high = summary[name]
        if low != high:
            imputed[name] = F.coalesce(name, F.lit(mean))
            centred[name] = (F.col(name) - mean) / (high - low)
    numeric_df = numeric_df.withColumns(imputed)

    def compute_spearman() -> dict[tuple[str, str], float]:
        centred_binary = {
            name: value for name, value in centred.items() if name in binary_cols
        }
        rank_cols = [name for name in centred if name not in binary_cols]
        ranks_df = _centred_ranks(
            numeric_df.withColumns(centred_binary), key, rank_cols, list(centred_binary)
        )
        return _cosine_similarities(ranks_df, {name: F.col(name) for name in centred})

    pearson, spearman = run_concurrently(
        df.sparkSession,
        lambda: _cosine_similarities(numeric_df, centred),
        compute_spearman,
    )
    pairs = combinations(sorted(columns), 2)
    result_rows = [
        (*pair, row_count, pearson.get(pair), spearman.get(pair)) for pair in pairs
    ]
    return create_local_df(df.sparkSession, result_rows, _CORRELATION_SCHEMA)


def _centred_ranks(
    df: DataFrame, key: str, rank_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Replace the values in ``rank_cols`` with their mean-centred ranks.

    Only distinct values are sorted, for all columns at once, and their ranks are joined back. The
    columns share one broadcast budget. Those whose ranks fit in it use a broadcast join, so only
    high-cardinality columns cause a shuffle.
    """
    if not rank_cols:
        return df
    distribution_df = value_distribution(
        df.select(unpivot_fields(rank_cols, "value")), ["field"]
    )
    rank = F.expr("records_before + (records - records_total) / 2").alias("rank")
    ranks_df = cut_lineage(distribution_df.select("field", _to_join_key("value"), rank))

    limit_bytes = BROADCAST_LIMIT_BYTES // len(rank_cols)
    size_check_df = ranks_df.groupBy("field").agg(
        fits_broadcast(ranks_df.drop("field").schema, limit_bytes)
    )
    broadcast_cols = sorted(name for name, fits in size_check_df.collect() if fits)
    shuffle_cols = [name for name in rank_cols if name not in broadcast_cols]

    df = _merge_duplicate_keys(df, key, rank_cols, passthrough_cols)
    if len(shuffle_cols) > 1:
        df = _rank_multiple_columns(
            df, [key, *passthrough_cols], shuffle_cols, ranks_df, limit_bytes
        )
    elif shuffle_cols:
        df = _rank_single_column(df, shuffle_cols[0], ranks_df, limit_bytes)
    if shuffle_cols and broadcast_cols:
        # Avoid rescanning the high-cardinality columns' ranks for each broadcast join.
        ranks_df = cut_lineage(
            ranks_df.filter(F.col("field").isin(broadcast_cols)).repartition("field")
        )
    for name in broadcast_cols:
        df = _rank_single_column(df, name, ranks_df, limit_bytes)
    return df


def _to_join_key(column: str) -> Column:
    """Hash a double to a bigint join key, for which Spark builds much smaller hash tables.

    On a single 64-bit value xxhash64 is one-to-one, so only equal numbers, like 0 and -0, match.
    """
    return F.xxhash64(column).alias("code")


def _merge_duplicate_keys(
    df: DataFrame, key: str, rank_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key`` and ``passthrough_cols``, keeping the maximum of each ranked column.

    The initial uniqueness check shuffles only the keys.
    """
    if df.agg(F.count_distinct(key) == F.count("*")).first()[0]:
        return df.select(key, *passthrough_cols, *rank_cols)
    return df.groupBy(key, *passthrough_cols).agg(
        *(F.max(name).alias(name) for name in rank_cols)
    )


def _rank_single_column(
    df: DataFrame, column: str, ranks_df: DataFrame, limit_bytes: int
) -> DataFrame:
    """Replace one column with its ranks by joining the full rows, without unpivoting."""
    lookup_df = ranks_df.filter(F.col("field") == column).select(
        "code", F.col("rank").alias(column)
    )
    keyed_df = df.select("*", _to_join_key(column)).drop(column)
    return join_lookup(keyed_df, lookup_df, ["code"], limit_bytes=limit_bytes).drop(
        "code"
    )


def _rank_multiple_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    ranks_df: DataFrame,
    limit_bytes: int,
) -> DataFrame:
    """Replace several columns with their ranks, shuffling unpivoted values instead of full rows."""
    unpivoted_df = df.select(*keys, unpivot_fields(columns, "value")).select(
        *keys, "field", _to_join_key("value")
    )
    lookup_df = ranks_df.filter(F.col("field").isin(*columns))
    joined_df = join_lookup(
        unpivoted_df, lookup_df, ["field", "code"], limit_bytes=limit_bytes
    ).drop("code")
    other_cols_df = df.drop(*columns)
    pivot_aggs = [
        *(
            F.expr(f"max(if(field = '{name}', rank, NULL)) AS {name}")
            for name in columns
        ),
        *(
            F.max(name).alias(name)
            for name in other_cols_df.columns
            if name not in keys
        ),
    ]
    # The join spreads a row's values across partitions, so map-side aggregation only wastes memory.
    combined_df = joined_df.unionByName(
        other_cols_df, allowMissingColumns=True
    ).repartition(*keys)
    return combined_df.groupBy(*keys).agg(*pivot_aggs)


def _cosine_similarities(
    df: DataFrame, centred: Mapping[str, Column]
) -> dict[tuple[str, str], float]:
    """Compute correlations of non-constant, zero-mean columns from one dot product per pair."""
    if not centred:
        return {}
    pairs = list(combinations_with_replacement(centred, 2))
    totals = (
        df.withColumns(centred)
        .selectExpr(*(f"sum({a} * {b})" for a, b in pairs))
        .first()
    )
    dot_products = dict(zip(pairs, totals, strict=True))
    return {
        (a, b): max(
            -1.0,
            min(1.0, dot_product / math.sqrt(dot_products[a, a] * dot_products[b, b])),
        )
        for (a, b), dot_product in dot_products.items()
    }
