"""From raw documents to packed training sequences, in five stages that are each stored.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or call ``run``.

Each stage reads the full output of the previous one, and all but the last preserve their input
columns, whatever their names. Empty input produces empty output. The quality rules drop null and
empty texts, duplicate rows are reduced to one, and long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import ensure_parallelism
from riskloom.llm.packing import pack_sequences
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.pii import mask_pii
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import read_table, read_toxicity_training_labels
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.toxicity import drop_toxic, fit_toxicity_model
from riskloom.session import build_session
from riskloom.sources.storage import glob_escape, output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on ``sf_dir`` and drop texts at or above their language's threshold."""
    labels = read_toxicity_training_labels(spark, sf_dir)
    model = fit_toxicity_model(read_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(ensure_parallelism(docs), labels, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or outliers for their language."""
    return drop_low_quality(ensure_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(ensure_parallelism(docs))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every text and set ``n_chars`` to the new length."""
    masked = mask_pii(ensure_parallelism(docs))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count the tokens in each text and pack them into training sequences."""
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    return pack_sequences(count_tokens(texts, PieceModel.load()))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_people),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under its name, in ``output_dir`` or a new shared directory,
    and read back by the next. The run fails rather than overwrite an existing table.
    """
    output_root = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(glob_escape(f"{output_root}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the tables of the stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
