"""Feature preprocessing with built-in MLlib stages.

The stages transform the typed fields ``a1`` to ``a15`` into ``features``. They are saved in the
model's pipeline, so a saved model can be loaded and applied by plain Spark, without this package.

MLlib's own estimators would rescan the data for every stage, fold and grid point. Instead, two
aggregations collect `InputStatistics` for all folds or periods at once, and the stages for any
combination of them are built from those statistics.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.fields import CATEGORICAL_FIELDS, NUMERIC_FIELDS
from riskloom.functions.features import NUMERIC_INPUTS, numeric_input_sql
from riskloom.functions.literals import sql_literal
from riskloom.operators.categories import category_counts
from riskloom.operators.imputation import NO_MODE, learn_medians
from riskloom.workers import run_concurrently

FEATURES = "features"

# Categories of this many bytes or more are keyed by their SHA-256 hex digest, which is this long.
DIGEST_BYTES = 64


@dataclass
class InputStatistics:
    """Summary statistics of a labelled dataset, used to build a preprocessor."""

    records: int = 0
    positives: int = 0
    numbers: dict[str, list[Row]] = field(default_factory=lambda: defaultdict(list))
    categories: dict[str, Counter] = field(default_factory=lambda: defaultdict(Counter))

    @classmethod
    def combine(cls, partials: Iterable["InputStatistics"]) -> "InputStatistics":
        """Merge the statistics of disjoint datasets."""
        merged = cls()
        for partial in partials:
            merged.records += partial.records
            merged.positives += partial.positives
            for name, summaries in partial.numbers.items():
                merged.numbers[name] += summaries
            for name, counts in partial.categories.items():
                merged.categories[name].update(counts)
        return merged

    @property
    def has_both_classes(self) -> bool:
        """Whether the data contains both approvals and rejections."""
        return 0 < self.positives < self.records

    def mean(self, name: str) -> float:
        """Return the mean of a numeric input, or 0 if it has no non-null values."""
        summaries = [s for s in self.numbers[name] if s.present]
        if not summaries:
            return 0.0
        mean = sum(s.total for s in summaries) / sum(s.present for s in summaries)
        # Clamp to the observed range so rounding cannot add variance to an imputed constant input.
        return min(
            max(mean, min(s.low for s in summaries)), max(s.high for s in summaries)
        )

    def dictionary(self, name: str) -> list[str]:
        """Return a field's categories sorted by descending frequency, then lexicographically."""
        counts = self.categories[name]
        return sorted(counts, key=lambda category: (-counts[category], category))


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing stages, and the ``(input, category)`` pair for each vector slot.

    ``records`` is the number of training rows the stages were fitted on.
    """

    stages: PipelineModel
    slots: list[tuple[str, str | None]]
    fill_values: Mapping[str, float]
    records: int

    @property
    def keys(self) -> dict[str, list[str | None]]:
        """The category lookup keys for each categorical field, in slot order."""
        keys = {}
        for name, category in self.slots[len(self.fill_values) :]:
            keys.setdefault(name, []).append(
                None if category is None else _key(category)
            )
        return keys

    @property
    def inputs_sql(self) -> list[str]:
        """SQL expressions for the feature vector inputs, ``filled_numbers`` and ``category_keys``.

        The cost of serialising a row to Python grows with its column count, hence the two arrays.
        """
        numeric_sql = ", ".join(_imputation_sql(self.fill_values).values())
        keys_sql = ", ".join(map(_category_key_sql, self.keys))
        return [
            f"array({numeric_sql}) AS filled_numbers",
            f"array({keys_sql}) AS category_keys",
        ]


def compute_statistics_by_group(
    labelled_df: DataFrame, group_col: Column
) -> dict[Hashable, InputStatistics]:
    """Compute statistics per value of ``group_col``, a low-cardinality column such as the fold."""
    df = labelled_df.withColumn("part", group_col)

    def summarise_numeric(name: str) -> Column:
        value_sql = f"double({numeric_input_sql(name)})"
        aggregates = {"present": "count", "total": "sum", "low": "min", "high": "max"}
        fields_sql = ", ".join(
            f"{function}({value_sql}) AS {alias}"
            for alias, function in aggregates.items()
        )
        return F.expr(f"struct({fields_sql})").alias(name)

    totals_df = df.groupBy("part").agg(
        F.count("*").alias("records"),
        F.sum("target").alias("positives"),
        *map(summarise_numeric, NUMERIC_INPUTS),
    )
    # Collect each category string only once, however many groups contain it.
    categories_df = (
        category_counts(df, ["part"])
        .filter(F.isnotnull("category"))
        .groupBy("field", "category")
        .agg(F.collect_list(F.struct("part", "records")).alias("counts"))
    )
    group_rows, category_rows = run_concurrently(
        labelled_df.sparkSession, totals_df.collect, categories_df.collect
    )
    statistics = {}
    for group_row in group_rows:
        statistics[group_row.part] = InputStatistics(
            group_row.records, group_row.positives
        )
        statistics[group_row.part].numbers.update(
            {name: [group_row[name]] for name in NUMERIC_INPUTS}
        )
    for category_row in category_rows:
        for group, row_count in category_row.counts:
            statistics[group].categories[category_row.field][
                category_row.category
            ] += row_count
    return dict(sorted(statistics.items()))


def compute_statistics(labelled_df: DataFrame) -> InputStatistics:
    """Compute statistics over the entire DataFrame."""
    return InputStatistics.combine(
        compute_statistics_by_group(labelled_df, F.lit("all")).values()
    )


def build_one_hot_preprocessor(statistics: InputStatistics) -> Preprocessor:
    """Build the preprocessor for the tuned models.

    It outputs ten mean-imputed numeric features, then a one-hot block per categorical field.
    The last slot of each block is for missing and unseen categories.
    """
    categories_by_field = {
        name: statistics.dictionary(name) for name in CATEGORICAL_FIELDS
    }
    slots = [
        (name, category)
        for name, block in categories_by_field.items()
        for category in (*block, None)
    ]
    # A shared vocabulary of all slots encodes the nine fields in a single stage.
    vocabulary = [
        f"{name}={i}"
        for name, block in categories_by_field.items()
        for i in range(len(block) + 1)
    ]
    tokens = ", ".join(
        f"concat('{name}=', int({name}_index))" for name in categories_by_field
    )
    encoders = [
        _build_indexer(categories_by_field),
        SQLTransformer(
            statement=f"SELECT *, array({tokens}) AS slot_names FROM __THIS__"
        ),
        CountVectorizerModel.from_vocabulary(vocabulary, "slot_names", "one_hot"),
    ]
    encoder_inputs = {
        f"{name}_key": _category_key_sql(name) for name in categories_by_field
    }
    fill_values = {name: statistics.mean(name) for name in NUMERIC_INPUTS}
    return _build_preprocessor(
        fill_values, encoder_inputs, encoders, slots, statistics.records
    )


def build_dummy_preprocessor(
    training_df: DataFrame, statistics: InputStatistics
) -> Preprocessor:
    """Build the preprocessor for the baseline models.

    Numeric fields are median-imputed; categorical fields are mode-imputed and dummy-encoded.
    There are no derived features, and an unseen category leaves all its field's dummies at 0.
    """
    medians = learn_medians(training_df, NUMERIC_FIELDS)
    categories_by_field = {
        name: statistics.dictionary(name) or [NO_MODE] for name in CATEGORICAL_FIELDS
    }
    slots = [
        (name, category)
        for name, block in categories_by_field.items()
        for category in block
    ]
    tokens = ", ".join(
        f"concat('{name}=', coalesce({_category_key_sql(name)}, {sql_literal(_key(mode))}))"
        for name, (mode, *_) in categories_by_field.items()
    )
    vocabulary = [f"{name}={_key(category)}" for name, category in slots]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "slot_names", "one_hot")
    fill_values = {name: median or 0.0 for name, median in medians.items()}
    encoder_inputs = {"slot_names": f"array({tokens})"}
    return _build_preprocessor(
        fill_values, encoder_inputs, [encoder], slots, statistics.records
    )


def _build_preprocessor(
    fill_values: Mapping[str, float],
    encoder_inputs: Mapping[str, str],
    encoders: Sequence[Transformer],
    category_slots: Sequence[tuple[str, str | None]],
    row_count: int,
) -> Preprocessor:
    """Build stages that assemble the imputed numeric inputs, then the encoders' ``one_hot`` slots.

    Categories are stored in the encoders, so the SQL statements do not grow with cardinality.
    """
    numeric_exprs = _imputation_sql(fill_values)
    projection = ", ".join(
        f"{sql} AS {name}" for name, sql in {**numeric_exprs, **encoder_inputs}.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        *encoders,
        VectorAssembler(inputCols=[*numeric_exprs, "one_hot"], outputCol=FEATURES),
    ]
    slots = [*((name, None) for name in fill_values), *category_slots]
    return Preprocessor(PipelineModel(stages), slots, fill_values, row_count)


def _imputation_sql(fill_values: Mapping[str, float]) -> dict[str, str]:
    return {
        f"{name}_filled": f"coalesce({numeric_input_sql(name)}, {sql_literal(fill_value)})"
        for name, fill_value in fill_values.items()
    }


def _build_indexer(
    categories_by_field: Mapping[str, Sequence[str]],
) -> StringIndexerModel:
    """Build a category key indexer that maps missing and unseen keys to one past the last index.

    PySpark's own constructor would pad every field's labels with nulls to match the longest list.
    """
    gateway = SparkContext.getOrCreate()._gateway
    string_class = gateway.jvm.java.lang.String
    labels = gateway.new_array(string_class, len(categories_by_field), 0)
    for i, categories in enumerate(categories_by_field.values()):
        labels[i] = keys = gateway.new_array(string_class, len(categories))
        keys[:] = [_key(category) for category in categories]
    indexer = StringIndexerModel(
        gateway.jvm.org.apache.spark.ml.feature.StringIndexerModel(labels)
    )
    indexer.setInputCols(
        [f"{name}_key" for name in categories_by_field]
    ).setHandleInvalid("keep")
    return indexer.setOutputCols([f"{name}_index" for name in categories_by_field])


def _key(category: str) -> str:
    encoded = category.encode()
    return (
        category if len(encoded) < DIGEST_BYTES else hashlib.sha256(encoded).hexdigest()
    )


def _category_key_sql(name: str) -> str:
    utf8_sql = f"make_valid_utf8({name})"
    return f"if(octet_length({utf8_sql}) < {DIGEST_BYTES}, {utf8_sql}, sha2({utf8_sql}, 256))"
