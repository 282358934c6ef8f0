"""Tests for sequence packing: known cases, a reference best fit and exact token coverage."""

import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm.packing import best_fit_decreasing, pack_sequences
from riskloom.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

COSTS = {16: 20, 32: 36, 64: 80}


def reference_best_fit(sizes: list[int]) -> list[int]:
    bins = []
    for i, size in enumerate(sizes):
        candidates = [bin for bin in bins if bin["room"] >= size]
        if not candidates:
            remaining = sum(sizes[i:])
            length = min(
                (n for n in COSTS if n >= size),
                key=lambda n: COSTS[n] / min(n, remaining),
            )
            bins += (candidates := [{"room": length, "load": 0, "used": i}])
        best_bin = min(candidates, key=lambda bin: (bin["room"], -bin["used"]))
        best_bin.update(
            room=best_bin["room"] - size, load=best_bin["load"] + size, used=i
        )
    return [bin["load"] for bin in bins]


def test_selects_lowest_cost_length_and_shrinks_bins():
    placements, bins = best_fit_decreasing([6, 6, 5, 4], {6: 9, 10: 10})
    assert placements == [(0, 0), (1, 0), (2, 0), (1, 6)]
    assert bins == [(6, 6), (10, 10), (6, 5)]


@pytest.mark.parametrize("seed", range(5))
def test_bin_loads_match_reference_best_fit(seed):
    rng = random.Random(seed)
    sizes = sorted(
        (min(64, int(rng.expovariate(0.07)) + 1) for _ in range(300)), reverse=True
    )
    assert [
        load for _, load in best_fit_decreasing(sizes, COSTS)[1]
    ] == reference_best_fit(sizes)


def test_packs_each_token_exactly_once_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.expovariate(0.05))) for doc_id in range(3000)] + [
        (7, 5)
    ] * 1500
    rows += [
        (None, 9),
        (None, 9),
        (-1, None),
        (-2, -4),
        (-3, 64),
        (-4, 128),
        (-5, 20_001),
    ]
    documents = create_local_df(spark, rows, "doc_id bigint, n_tokens int")
    packed_df = pack_sequences(
        with_conflicting_columns(documents, "copy", "shard"), COSTS, 1000
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_sequences(documents.repartition(5), COSTS, 1000)
    )

    totals, sequences = Counter(), defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.token_start):
        doc_key = (chunk.doc_id, chunk.document_tokens, chunk.copy)
        assert chunk.token_start == totals[doc_key] and chunk.token_start % 64 == 0
        assert (chunk.sequence_id is None) == (chunk.n_tokens == 0)
        totals[doc_key] += chunk.n_tokens
        sequences[chunk.sequence_id].append(chunk)
    expected = Counter((doc_id, max(count or 0, 0)) for doc_id, count in rows)
    assert (
        Counter((doc_id, total) for (doc_id, *_), total in totals.items()) == expected
    )

    del sequences[None]
    for chunks in sequences.values():
        offsets = sorted(
            c.sequence_offset + k for c in chunks for k in range(c.n_tokens)
        )
        assert offsets == list(range(chunks[0].sequence_tokens))
        assert {c.sequence_length for c in chunks} == {
            min(n for n in COSTS if n >= len(offsets))
        }
    assert totals.total() > 0.97 * sum(
        chunks[0].sequence_length for chunks in sequences.values()
    )


def test_rejects_empty_sequence_lengths(spark):
    with pytest.raises(ValueError):
        pack_sequences(spark.range(1), {})
