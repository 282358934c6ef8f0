"""Jobs that run each corpus operator on the tables in a data directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import language, piece_coding, pii, quality, search, simhash, toxicity
from riskloom.llm.columns import ensure_parallelism, sanitized_text
from riskloom.llm.packing import pack_sequences
from riskloom.llm.page_archive import archive_pages, list_archived_pages
from riskloom.llm.piece_model import PieceModel
from riskloom.llm.token_counts import count_tokens
from riskloom.sources.storage import output_folder

# Brute-force DuckDB reference query for ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the given columns (all by default) from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns or "*")


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip flags."""
    model = PieceModel.load(model_path)
    return piece_coding.encode(
        _read_documents(spark, data_dir), model, decode_again=True
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "has_parity",
        (F.col("decoded_text") == sanitized_text()).alias("round_trips"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, language profile distances and ``kept`` flag."""
    metrics = quality.with_quality_metrics(
        _read_documents(spark, data_dir, "lang")
    ).drop("text")
    flagged = quality.with_quality_flag(metrics)
    return flagged.drop("lang", "character_histogram", "word_histogram")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of each embedding whose id is divisible by 100."""
    vectors = search.quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return search.top_k_search(vectors.filter("vec_id % 100 = 0"), vectors)


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens under the model and under its best unigram segmentation.

    The two counts are equal for a unigram model.
    """
    model = PieceModel.load(model_path)
    counts = count_tokens(_read_documents(spark, data_dir), model)
    return count_tokens(counts, model.as_unigram(), "n_unigram_tokens").drop("text")


def packed_sequences(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's placement in packed training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(_read_documents(spark, data_dir), PieceModel.load(model_path))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, fitting the model and thresholds with a 20% holdout."""
    documents = _read_documents(spark, data_dir, "lang")
    labels = read_toxicity_training_labels(spark, data_dir)
    scored = toxicity.with_toxicity_score(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    return toxicity.with_toxicity_flag(scored.drop("text"), labels).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "is_toxic",
    )


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout."""
    return read_table(spark, data_dir, "labels", "doc_id", "toxic").filter(
        ~_in_fold(0, of=5)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to web archives in a new directory, then read back and list the records."""
    archive_dir = f"{output_folder(spark, output_dir)}/archives-{uuid.uuid4().hex}"
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_archived_pages(spark, archive_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language switches, training with a 25% holdout."""
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    return language.identify_languages(documents, model).drop("text", "lang")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    grouped = simhash.with_component_id(
        simhash.with_fingerprint(_read_documents(spark, data_dir)).drop("text")
    )
    return grouped.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents", "doc_id", "text", *extra_columns)
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
