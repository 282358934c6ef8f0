"""Toxicity filtering with a convolutional classifier and per-language thresholds."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import iter_text_lists
from riskloom.llm.columns import sanitized_text, with_struct_fields, with_lookup_fields
from riskloom.llm.convnet import ConvNet, ConvSettings
from riskloom.llm.training_sample import draw_sample
from riskloom.sources.storage import cut_lineage

SAMPLE_CHARACTERS = 16_000_000
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 128

_BYTES_PER_CALL = 1 << 20


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_characters: int = SAMPLE_CHARACTERS,
    settings: ConvSettings = ConvSettings(),
) -> ConvNet:
    """Fit the classifier on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Trains on untruncated texts totalling at most ``sample_characters``, with half the budget per
    class. Null and other label values are ignored. Without toxic examples, nothing is flagged.
    """
    return ConvNet(settings).fit(
        *draw_sample(documents, _deduplicate_labels(labels), sample_characters)
    )


def with_toxicity_score(documents: DataFrame, model: ConvNet) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed only from the row's full ``text``.

    Null, empty and letterless texts are all scored as empty input. Duplicate rows are preserved,
    and an existing ``score`` column is overwritten.
    """

    @F.arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.predict(texts))
            for texts in iter_text_lists(batches, _BYTES_PER_CALL)
        )

    return with_struct_fields(
        documents, F.struct(score_udf(sanitized_text()).alias("score"))
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximises F1 over all its labelled documents.

    Thresholds are multiples of 1/128, and ties go to the one closest to 0.5. Duplicate rows count
    once. Languages with fewer than ``min_examples`` of either class are omitted.
    """
    bucket = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    bucketed = scored.filter("lang IS NOT NULL").select(
        "doc_id", "lang", bucket.alias("reached")
    )
    grouped = (
        bucketed.distinct()
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "reached", "label")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    is_toxic = F.col("label") == 1
    is_flagged = F.col("reached") >= F.col("step")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    true_positives = count_where(is_toxic & is_flagged)
    half_f1 = F.try_divide(
        true_positives, count_where(is_toxic) + count_where(is_flagged)
    )
    minority_count = F.least(count_where(is_toxic), count_where(~is_toxic))
    metrics = (
        grouped.count()
        .withColumn("step", steps)
        .groupBy("lang", (F.col("step") / THRESHOLD_STEPS).alias("threshold"))
        .agg((2 * half_f1).alias("f1"), minority_count.alias("rarer"))
        .filter(F.col("rarer") >= min_examples)
    )
    order = (
        F.desc("f1"),
        F.abs(F.col("threshold") - DEFAULT_THRESHOLD),
        F.desc("threshold"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (
        metrics.withColumn("place", rank)
        .filter("place = 1")
        .select("lang", "threshold")
    )


def with_toxicity_flag(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the calibrated ``threshold`` for each ``lang``, and ``is_toxic`` (score >= threshold).

    Null languages and those with too few labels default to 0.5. The input is materialised to avoid
    scoring it twice, so drop wide columns first. Existing columns with these names are overwritten.
    """

    def build_flag_fields(match: Column) -> Column:
        threshold = F.coalesce(match["threshold"], F.lit(DEFAULT_THRESHOLD))
        is_toxic = F.col("score") >= threshold
        return F.struct(threshold.alias("threshold"), is_toxic.alias("is_toxic"))

    checkpointed = cut_lineage(scored)
    return with_lookup_fields(
        checkpointed,
        F.col("lang"),
        calibrate_thresholds(checkpointed, labels),
        build_flag_fields,
    )


def drop_toxic(
    documents: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Return the documents scoring below their language's threshold, with columns unchanged."""
    model = model or fit_toxicity_model(documents, labels)
    wrapped = documents.select(
        F.struct("*").alias("document"), "doc_id", "lang", "text"
    )
    scored = with_toxicity_score(wrapped, model).drop("text")
    return (
        with_toxicity_flag(scored, labels).filter("NOT is_toxic").select("document.*")
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document: toxic if any of its rows is labelled toxic."""
    grouped = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    return grouped.agg(F.max("toxic").cast("int").alias("label"))
