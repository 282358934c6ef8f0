"""End-to-end tests for the corpus pipeline. The toxic word and email address are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm import queries
from riskloom.sources.tables import create_local_df
from tests.llm.support import generate_text, with_conflicting_columns

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
JOBS = (
    queries.piece_encoding,
    queries.quality_verdicts,
    queries.nearest_vectors,
    queries.token_counts,
    queries.packed_sequences,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.personal_data_spans,
    corpus_pipeline.run,
)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(150)}
    clean |= {
        150: generate_text(150, 12_000),
        151: f"{generate_text(151)} me@example.org",
    }
    toxic = {doc_id: f"{generate_text(doc_id)} grobnik" for doc_id in range(200, 250)}
    low_quality = {
        300: None,
        301: "",
        302: "again " * 50,
        303: generate_text(303).replace(" ", "### "),
    }
    duplicates = {400: clean[0], 401: clean[150] + " more"}
    texts = [*(clean | toxic | low_quality | duplicates).items(), (1, clean[1])]
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]
    base_df = create_local_df(spark, rows, TABLES["documents"])
    documents = with_conflicting_columns(base_df, "score", "kept", "n_tokens")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(20, 240)]
    create_local_df(spark, labels, TABLES["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    packed_chunks = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    expected_ids = [
        [*clean, 1, *low_quality, *duplicates],
        [*clean, 1, *duplicates],
        clean,
        clean,
    ]
    for table, expected in zip(stage_outputs, expected_ids, strict=True):
        assert table.column_names == documents.columns
        assert sorted(table["doc_id"].to_pylist()) == sorted(expected)
    masked = clean | {151: f"{generate_text(151)} [EMAIL]"}
    for row in stage_outputs[-1].to_pylist():
        assert (row["text"], row["n_chars"]) == (
            masked[row["doc_id"]],
            len(masked[row["doc_id"]]),
        )
    assert {chunk.doc_id for chunk in packed_chunks} == set(clean)


@pytest.mark.parametrize("null_rows", [0, 2])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_and_all_null_tables(spark, tmp_path, job, null_rows):
    for name, schema in TABLES.items():
        df = create_local_df(
            spark, [[None] * len(schema.split(","))] * null_rows, schema
        )
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    drops_nulls = job in (queries.nearest_vectors, corpus_pipeline.run)
    assert len(job(spark, str(tmp_path)).collect()) == (0 if drops_nulls else null_rows)
