"""Category dictionaries and lookups.

Categorical fields usually have low cardinality, but upstream sources put free text in some of them,
so nothing here assumes that a dictionary is small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS
from riskloom.functions.literals import sql_literal
from riskloom.functions.reshaping import unpivot_fields
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordered import slice_sorted, with_position
from riskloom.sources.storage import cut_lineage

# A field's entries are inlined into the query plan if they stay within both limits.
MAX_INLINE_ENTRIES = 64
MAX_INLINE_BYTES = 64 * 1024


def category_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``records`` per ``field`` and ``category``, including nulls, in a single scan."""
    unpivoted_df = df.select(
        *group_cols, unpivot_fields(CATEGORICAL_FIELDS, "category")
    )
    return unpivoted_df.groupBy(*group_cols, "field", "category").agg(
        F.count("*").alias("records")
    )


def most_frequent() -> Column:
    """Aggregate `category_counts` to the non-null mode, breaking ties by the lowest category."""
    sort_key = F.when(F.isnotnull("category"), F.struct(-F.col("records"), "category"))
    return F.min_by("category", sort_key)


def fit_category_index(training_df: DataFrame) -> DataFrame:
    """Assign a zero-based ``category_index`` per field, by descending count and then category."""
    order_by = [F.desc("records"), F.col("category")]
    counts_df = category_counts(training_df).filter(F.isnotnull("category"))
    ranked_df = with_position(
        slice_sorted(counts_df, ["field", *order_by]), ["field"], order_by, "_position"
    )
    index = F.col("_position").cast("int").alias("category_index")
    return ranked_df.select("field", "category", "records", index)


class CategoryLookup:
    """Maps each of a row's categories to a numeric value, such as an index or a weight.

    Fields with few entries use an inline CASE expression; the others use a size-checked join.
    ``sizes`` holds the number of entries per field.
    """

    def __init__(self, entries_df: DataFrame, value_col: str):
        """``entries_df`` has one row per ``field`` and ``category``, with values in ``value_col``."""
        self._value_type = entries_df.schema[value_col].dataType
        self._entries = cut_lineage(
            entries_df.filter(
                F.col("field").isin(*CATEGORICAL_FIELDS) & F.isnotnull("category")
            ).select("field", "category", F.col(value_col).alias("value"))
        )
        sizes_df = self._entries.groupBy("field").agg(
            F.count("*"), F.sum(F.octet_length("category"))
        )
        self.sizes = dict.fromkeys(CATEGORICAL_FIELDS, 0)
        self._inline = {field: {} for field in CATEGORICAL_FIELDS}
        for field, count, text_bytes in sizes_df.collect():
            self.sizes[field] = count
            if count > MAX_INLINE_ENTRIES or text_bytes > MAX_INLINE_BYTES:
                del self._inline[field]
        for entry in self._entries.filter(
            F.col("field").isin(list(self._inline))
        ).collect():
            self._inline[entry.field][entry.category] = entry.value

    def attach(self, df: DataFrame, suffix: str) -> DataFrame:
        """Add ``<field><suffix>`` for each field; null where the category is null or unknown."""
        for field in CATEGORICAL_FIELDS:
            if field not in self._inline:
                lookup_df = self._entries.filter(F.col("field") == field).select(
                    F.col("category").alias(field), F.col("value").alias(field + suffix)
                )
                df = join_lookup(df, lookup_df, [field], "left")
        return df.withColumns(
            {field + suffix: self._choice(field) for field in self._inline}
        )

    def _choice(self, field: str) -> Column:
        when_clauses = " ".join(
            f"WHEN {sql_literal(category)} THEN {sql_literal(value)}"
            for category, value in sorted(self._inline[field].items())
        )
        return F.expr(
            f"CASE {field} {when_clauses} END" if when_clauses else "NULL"
        ).cast(self._value_type)


def nullify_rare_categories(df: DataFrame, min_records: int) -> DataFrame:
    """Replace categories that occur in fewer than ``min_records`` rows with null.

    Applied before training, this keeps free text from inflating the model: rare values are then
    encoded the same way as missing and unseen ones.
    """
    frequent_df = category_counts(df).filter(F.col("records") >= min_records)
    with_counts_df = CategoryLookup(frequent_df, "records").attach(df, "_records")
    masked_cols = {
        name: F.when(F.isnotnull(f"{name}_records"), F.col(name))
        for name in CATEGORICAL_FIELDS
    }
    return with_counts_df.withColumns(masked_cols).select(*df.columns)
