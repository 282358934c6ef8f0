"""Tests for SimHash fingerprints and connected components against brute-force references."""

import random
import re
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
import xxhash

from riskloom.llm import byte_index, queries
from riskloom.llm.byte_index import find_near_duplicate_edges
from riskloom.llm.components import connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    with_component_id,
    with_fingerprint,
)
from riskloom.operators import joins
from riskloom.session import temporary_settings
from riskloom.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if components.setdefault(a, {a}) is not components.setdefault(b, {b}):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def flip_random_bits(value: int, num_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "ÄB",
        "äb",
        generate_text(1),
        generate_text(2, 70_000),
    ]
    documents = with_conflicting_columns(make_documents(spark, texts), "fingerprint")
    actual = [
        row.fingerprint for row in collect_sorted_by_id(with_fingerprint(documents))
    ]
    assert actual == [signed(reference_simhash(text)) for text in texts]


@pytest.mark.parametrize(
    ("distance", "block_size", "shard_bytes"),
    [
        (4, 2048, None),
        (4, 16, 2),
        (4, 50, 1),
        (4, 50, 4),
        (2, 50, 3),
        (7, 100, None),
        (0, 9, None),
    ],
)
def test_index_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, block_size, shard_bytes
):
    monkeypatch.setattr(byte_index, "_ROWS_PER_STEP", 100)
    monkeypatch.setattr(byte_index, "_TALLIES_PER_STEP", 500)
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    base_values = [rng.getrandbits(64) for _ in range(400)]
    values = [
        *base_values,
        *(flip_random_bits(value, rng.randint(1, 8), rng) for value in base_values),
        0,
        2**63,
    ]
    values += [flip_random_bits(centre, rng.randint(2, 6), rng) for _ in range(400)]
    for positions in combinations(range(8), 4):
        values += [
            value := rng.getrandbits(64),
            value ^ sum(128 << 8 * p for p in positions),
        ]
    near_pairs = (
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= distance
    )
    fingerprints = create_local_df(
        spark, zip(map(signed, set(values))), "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        fingerprints, distance, block_size, shard_bytes
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        (signed(a), signed(b)) for a, b in near_pairs
    )


def test_connected_components_merges_chains_and_hubs_across_batches(spark):
    chain = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ] * 2
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        actual = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), 40
        )
    assert dict(actual.collect()) == reference_connected_components(edges)


def test_component_id_handles_null_and_duplicate_ids_and_fingerprints(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    distant_hash = 0xFFFF << 32
    cases = [
        (5, 0, 2),
        (5, 0, 2),
        (9, 0xF, 2),
        (2, 0xFF, 2),
        (None, 0, 2),
        (1, 0x1FFF, 1),
    ]
    cases += [
        (None, distant_hash, None),
        (None, distant_hash + 1, None),
        (3, None, 3),
        (4, None, 4),
    ]
    df = create_local_df(
        spark, cases, "doc_id bigint, fingerprint bigint, expected bigint"
    )
    actual = with_component_id(
        with_conflicting_columns(df, "component_id", "first", "copies")
    ).collect()
    assert len(actual) == len(cases) and all(
        row.component_id == row.expected for row in actual
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2)
    rows = [(7, text, "en"), (3, f"{text} more", "en"), (None, text.upper(), None)]
    rows += [(4, other_text, "en")]
    rows += [
        (4, other_text, "en"),
        (4, generate_text(3), "en"),
        (8, None, "en"),
        (9, " ", "en"),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, rows), "fingerprint", "keeper"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.schema.simpleString() == documents.schema.simpleString()
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [3, 4, 4, 8]


def test_near_duplicate_groups_match_reference_on_sample_data(spark, sample_tables):
    documents = queries.read_table(spark, sample_tables, "documents").collect()
    hashes = {row.doc_id: reference_simhash(row.text) for row in documents}
    near_pairs = (
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    )
    component_ids = reference_connected_components(near_pairs)
    actual = collect_sorted_by_id(queries.near_duplicate_groups(spark, sample_tables))
    assert list(map(tuple, actual)) == [
        (n, f"{hashes[n]:016x}", component_ids[n]) for n in sorted(hashes)
    ]
