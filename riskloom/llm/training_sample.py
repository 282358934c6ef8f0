"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import sanitized_text
from riskloom.sources.storage import cut_lineage
from riskloom.sources.tables import create_local_df

# Fixed overhead added to each text's length, so the budget also bounds the number of texts.
CHARACTERS_PER_TEXT = 100


def draw_sample(
    documents: DataFrame,
    labels: DataFrame | str,
    max_characters: int,
    max_classes: int = 2,
) -> tuple[list[str], list]:
    """Return untruncated texts totalling at most ``max_characters``, and their labels.

    ``labels`` is a DataFrame of ``doc_id`` and ``label``, or a column name in ``documents``.
    The budget is split equally among the ``max_classes`` largest classes. Sampling is by text
    hash, so duplicates count once and the result is independent of partitioning. Only the sampled
    texts are shuffled. Rows with a null ``doc_id`` or label are excluded.
    """
    label_col = F.col(labels) if isinstance(labels, str) else F.lit(0)
    texts = documents.select(
        "doc_id", sanitized_text().alias("text"), label_col.alias("label")
    )
    hashed = texts.withColumn("draw", F.xxhash64("text"))
    size = (F.length("text") + CHARACTERS_PER_TEXT).alias("size")
    labelled = hashed.select("doc_id", "draw", size, "label").dropna(
        subset=["doc_id", "label"]
    )
    if isinstance(labels, DataFrame):
        labelled = labelled.drop("label").distinct().join(labels.dropna(), "doc_id")
    grouped = labelled.groupBy("label", "draw", "size")
    deduplicated = cut_lineage(grouped.agg(F.min("doc_id").alias("doc_id")))

    class_totals = deduplicated.groupBy("label").agg(F.sum("size").alias("total"))
    top_classes = cut_lineage(
        class_totals.orderBy(F.desc("total"), "label").limit(max_classes)
    )
    class_budget = max_characters // max(top_classes.count(), 1)
    # The hash only estimates a text's character offset within its class, so oversample by 2x.
    estimated_offset = (F.col("draw") / 2.0**64 + 0.5) * F.col("total")
    candidates = (
        deduplicated.join(F.broadcast(top_classes), "label")
        .filter(
            (estimated_offset <= 2 * class_budget) & (F.col("size") <= class_budget)
        )
        .orderBy(estimated_offset, "draw", "label")
        .limit(2 * max_characters // CHARACTERS_PER_TEXT)
    )
    cumulative_sizes, selected_rows = Counter(), []
    for row in candidates.collect():
        cumulative_sizes[row.label] += row.size
        if cumulative_sizes[row.label] <= class_budget:
            selected_rows.append(row)
    selected = create_local_df(
        documents.sparkSession, selected_rows, candidates.schema.toDDL()
    )
    sampled_texts = (
        hashed.drop("label").join(F.broadcast(selected), ["doc_id", "draw"]).distinct()
    )
    sample = sampled_texts.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    return sample["text"].to_pylist(), sample["label"].to_pylist()
