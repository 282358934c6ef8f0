"""SimHash near-duplicate detection: fingerprinting, clustering and deduplication."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.byte_index import BLOCK_SIZE, find_near_duplicate_edges
from riskloom.llm.columns import (
    drop_last,
    let,
    sanitized_text,
    ngram_at,
    with_struct_fields,
    with_lookup_fields,
    split_words,
)
from riskloom.llm.components import connected_components
from riskloom.operators.joins import join_lookup
from riskloom.sources.storage import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASHES_PER_STEP = (1 << 16) - 1


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a bigint SimHash ``fingerprint`` of the full ``text``, without a shuffle.

    ASCII letters are lowercased, and a bit is set if it is set in more than half of the XXH64
    hashes of the word shingles, including duplicates. A text shorter than ``shingle_words`` is a
    single shingle. Null texts and texts without words have fingerprint 0. An existing
    ``fingerprint`` column is overwritten.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_majority_bits(row.values.to_numpy()) for row in batch], pa.int64()
            )

    hashed = with_struct_fields(
        documents, F.struct(_shingle_hashes(shingle_words).alias("fingerprint"))
    )
    return hashed.withColumn("fingerprint", simhash_udf("fingerprint"))


def with_component_id(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fingerprint``.

    The id is the minimum ``doc_id`` in the row's connected component, where edges link fingerprints
    within Hamming distance ``max_distance``. Fingerprints are deduplicated before the search, and
    pairs are not enumerated. The input is materialised, so drop wide columns first.

    Duplicate rows are preserved and share a component. Rows with a null id are included, and a
    component of only such rows has a null id. Null fingerprints match nothing. An existing
    ``component_id`` column is overwritten.
    """
    materialised = cut_lineage(fingerprinted)
    min_ids = _component_minimum(
        materialised, F.col("doc_id"), max_distance, block_size
    )

    def resolve_component_id(lookup: Column) -> Column:
        return F.struct(
            F.coalesce(lookup["first"], F.col("doc_id")).alias("component_id")
        )

    return with_lookup_fields(
        materialised, F.col("fingerprint"), min_ids, resolve_component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one document per connected component, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept; null ids sort last, and only one row is kept on a
    tie. Null texts and texts without words are treated as duplicates of each other.
    """
    wrapped = documents.select(F.struct("*").alias("document"), "text")
    fingerprinted = with_fingerprint(wrapped, shingle_words).drop("text")
    materialised = cut_lineage(
        fingerprinted.withColumn("row", F.monotonically_increasing_id())
    )
    doc_id = F.col("document.doc_id")
    sort_key = F.struct(
        doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), "row"
    )
    min_keys = _component_minimum(materialised, sort_key, max_distance, BLOCK_SIZE)
    canonical_rows = min_keys.select("fingerprint", F.col("first.row").alias("keeper"))
    joined = join_lookup(materialised, canonical_rows, ["fingerprint"], "left")
    return joined.filter("keeper IS NULL OR keeper = row").select("document.*")


def _component_minimum(
    df: DataFrame, value: Column, max_distance: int, block_size: int
) -> DataFrame:
    """Map fingerprints to their component's minimum ``value`` (``first``), omitting singletons."""
    by_fingerprint = df.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    distinct = cut_lineage(
        by_fingerprint.agg(F.min(value).alias("first"), F.count("*").alias("copies"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, block_size)
    )
    components = cut_lineage(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    min_by_root = components.groupBy("root").agg(F.min("first").alias("first"))
    return join_lookup(components.drop("first"), min_by_root, ["root"]).select(
        "fingerprint", "first"
    )


def _shingle_hashes(shingle_words: int) -> Column:
    def hash_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, shingle_words - 1)
        full_text_hash = F.array(F.xxhash64(F.array_join(words, " ")))
        ngram_hashes = F.transform(
            drop_last(words, shingle_words - 1),
            lambda _, start: F.xxhash64(ngram_at(words, start, shingle_words)),
        )
        return F.when(is_short, full_text_hash).otherwise(ngram_hashes)

    lowercased = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return let(split_words(lowercased), hash_shingles)


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
