"""Fit, apply, save and load individual models."""

import math
import time
from contextlib import closing
from dataclasses import dataclass
from threading import Lock

from pyspark import RDD
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.fields import INPUT_FIELDS
from riskloom.functions.decisions import prediction
from riskloom.models.algorithms import (
    BASELINE_FOREST_DEPTH,
    ModelFamily,
    build_baseline_estimators,
)
from riskloom.models.bulk_scores import Scorer, bulk_probabilities
from riskloom.models.bulk_vectors import vectorise_in_batches
from riskloom.models.coded_rows import Block, Coding, code_rows
from riskloom.models.preparation import (
    FEATURES,
    Preprocessor,
    build_dummy_preprocessor,
    build_one_hot_preprocessor,
    compute_statistics,
)
from riskloom.models.training_set import TrainingSet
from riskloom.operators.facts import facts_from_text
from riskloom.operators.messages import deduplicate_messages
from riskloom.sources.storage import cut_lineage
from riskloom.workers import map_concurrently, spread

# Optimisers run hundreds of passes, so tasks must amortise their launch cost yet fit in memory.
MIN_ROWS_PER_TASK = 2_500
MAX_ROWS_PER_TASK = 150_000
MAX_ROWS_PER_LINEAR_TASK = 300_000

# Below this row count, MLlib builds the vectors faster than Python workers can start.
MIN_BULK_ROWS = 200_000

# Declaring both classes saves MLlib a pass, and applies even if the data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class FittedModel:
    """A fitted classifier and the preprocessor used to train it."""

    name: str
    preparation: Preprocessor
    classifier: Model
    training_seconds: float
    scorer: Scorer | None = None

    @property
    def pipeline(self) -> PipelineModel:
        """The full pipeline, from typed input fields to predicted probability."""
        return PipelineModel([*self.preparation.stages.stages, self.classifier])

    def score(self, df: DataFrame) -> DataFrame:
        """Score typed rows with the pipeline, or the batch scorer if the training set was large."""
        if self.scorer is None:
            return score(self.pipeline, df)
        probability = bulk_probabilities(self.preparation, [self.scorer])[0]
        return df.withColumn("probability", probability).withColumn(
            "prediction", prediction()
        )

    def save(self, models_dir: str) -> str:
        """Save the model under its name, overwriting any existing one, and return the path."""
        path = f"{models_dir}/{self.name}"
        self.pipeline.write().overwrite().save(path)
        return path


class TrainingRows(TrainingSet):
    """A training set of materialised typed rows, vectorised lazily when an MLlib fit needs it."""

    def __init__(self, preprocessor: Preprocessor, df: DataFrame):
        super().__init__(preprocessor, df)
        self._stored: DataFrame | None = None
        self._vector_lock = Lock()

    def _vectors(self) -> DataFrame:
        with self._vector_lock:
            if self._stored is None:
                self._stored = checkpoint_vectors(self.preparation, self._rows)
            return self._stored

    def _code(self, seed: int) -> tuple[RDD[Block], Coding]:
        return code_rows(self.preparation, self._rows, seed)


def load_model(path: str) -> PipelineModel:
    """Load a saved model. It includes its fill values and categories, so needs no training data."""
    return PipelineModel.load(path)


def score(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the approval ``probability`` and the ``prediction``. Supports streaming DataFrames."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    scored_df = model.transform(df).select(*df.columns, probability)
    return scored_df.withColumn("prediction", prediction())


def score_messages(model_path: str, messages_df: DataFrame) -> DataFrame:
    """Parse, deduplicate and score raw messages with the model saved at ``model_path``.

    Deduplication runs between parsing and scoring. Fused into one stage, those two generate a
    method too large for the JVM to compile, which costs more than shuffling the typed fields.
    """
    scored_df = score(
        load_model(model_path), deduplicate_messages(facts_from_text(messages_df))
    )
    return scored_df.select(
        "message_id", "application_id", "target", "probability", "prediction"
    )


def tasks_per_fit(records: int, num_fits: int = 1) -> int:
    """Return the task count for each of ``num_fits`` concurrently fitted models.

    More tasks mean less work per task but more coordination overhead, so the optimal count grows
    with the square root of the row count until tasks reach their row limit. Concurrent fits share
    that count. Cluster size is deliberately ignored: it would change the random draws of seeded
    algorithms.
    """
    if not records:
        raise ValueError("There are no labelled rows to fit a model on.")
    optimal_tasks = math.sqrt(records / MIN_ROWS_PER_TASK) / num_fits
    return math.ceil(max(optimal_tasks, records / MAX_ROWS_PER_TASK))


def max_concurrent_fits(spark: SparkSession, tasks: int) -> int:
    """Return how many concurrent fits saturate the cluster: more if small, and at least two."""
    return max(2, 6 * spark.sparkContext.defaultParallelism // tasks)


def arranged(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """Repartition and sort by key, so seeded algorithms give the same model for any file layout."""
    return df.repartition(tasks, key).sortWithinPartitions(key)


def limit_partition_size(df: DataFrame, records: int) -> DataFrame:
    """Repartition to limit the rows per task, for fits that do not depend on row order.

    A vector is about 15 times the size of its Parquet row, so input splits do not bound task size.
    """
    if records <= MAX_ROWS_PER_LINEAR_TASK:
        return spread(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(records / MAX_ROWS_PER_LINEAR_TASK / cores))


def vectorise(preprocessor: Preprocessor, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``features`` and ``label`` columns, passing ``extra_cols`` through."""
    label = (
        F.col("target").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    if preprocessor.records >= MIN_BULK_ROWS:
        return vectorise_in_batches(preprocessor, df, "target", *extra_cols).select(
            FEATURES, label, *extra_cols
        )
    return preprocessor.stages.transform(df).select(FEATURES, label, *extra_cols)


def checkpoint_vectors(
    preprocessor: Preprocessor, df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Checkpoint the output of `vectorise` to shared storage.

    MLlib caches its own representation of the vectors. Starting from a checkpoint keeps the query
    plan out of its hundreds of jobs, and makes recovery from executor loss cheap.
    """
    return cut_lineage(vectorise(preprocessor, df, *extra_cols))


def fit_timed(
    name: str, estimator: Estimator, training_set: TrainingSet
) -> FittedModel:
    """Fit an estimator and record its training time."""
    start_time = time.perf_counter()
    (fit,) = training_set.fit_all([estimator])
    elapsed_seconds = time.perf_counter() - start_time
    return FittedModel(
        name, training_set.preparation, fit.classifier, elapsed_seconds, fit.scorer
    )


def fit_prepared(
    name: str, estimator: Estimator, preprocessor: Preprocessor, vectors_df: DataFrame
) -> FittedModel:
    """Fit and time an estimator on vectors produced by the preprocessor."""
    with closing(TrainingSet(preprocessor, vectors_df)) as training_set:
        return fit_timed(name, estimator, training_set)


def fit_model(family: ModelFamily, training_df: DataFrame, key: str) -> FittedModel:
    """Fit the one-hot preprocessor and the family's default estimator on the training data."""
    statistics = compute_statistics(training_df)
    preprocessor = build_one_hot_preprocessor(statistics)
    if not family.draws_at_random:
        vectors_df = checkpoint_vectors(
            preprocessor, limit_partition_size(training_df, statistics.records)
        )
        return fit_prepared(family.name, family.estimator(), preprocessor, vectors_df)
    partitioned_df = arranged(training_df, key, tasks_per_fit(statistics.records))
    checkpointed_df = cut_lineage(partitioned_df.select(*INPUT_FIELDS, "target"))
    with closing(TrainingRows(preprocessor, checkpointed_df)) as training_set:
        return fit_timed(family.name, family.estimator(), training_set)


def fit_baselines(
    training_df: DataFrame, key: str, forest_depth: int = BASELINE_FOREST_DEPTH
) -> list[FittedModel]:
    """Fit the three baseline models concurrently on shared dummy-encoded features.

    The input is scanned for counts, medians and vectors, so it should already be materialised.
    """
    statistics = compute_statistics(training_df)
    partitioned_df = arranged(training_df, key, tasks_per_fit(statistics.records))
    preprocessor = build_dummy_preprocessor(training_df, statistics)
    with closing(
        TrainingSet(preprocessor, checkpoint_vectors(preprocessor, partitioned_df))
    ) as training_set:
        return map_concurrently(
            training_df.sparkSession,
            lambda named_estimator: fit_timed(*named_estimator, training_set),
            build_baseline_estimators(statistics.records, forest_depth).items(),
        )
