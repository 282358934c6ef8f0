"""Word-level language identification for texts that may contain code-switching."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import lengths_to_offsets, iter_text_lists
from riskloom.llm.columns import sanitized_text, with_struct_fields
from riskloom.llm.crf import CrfSettings, LanguageCrf
from riskloom.llm.training_sample import draw_sample

UNDETERMINED = "und"
SAMPLE_CHARACTERS = 3_000_000
MAX_LANGUAGES = 128

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"
_BYTES_TIMES_LANGUAGES_PER_CALL = 1 << 23


def fit_language_model(
    documents: DataFrame,
    sample_characters: int = SAMPLE_CHARACTERS,
    max_languages: int = MAX_LANGUAGES,
    settings: CrfSettings = CrfSettings(),
) -> LanguageCrf:
    """Fit the model on documents with ``doc_id``, ``text`` and ``lang``.

    Trains on a sample of whole texts totalling at most ``sample_characters``, split evenly across
    the ``max_languages`` largest languages. Rows with a null id, a null language or no letters are
    excluded. If no rows remain, the returned model has no languages.
    """
    valid_df = documents.filter(sanitized_text().rlike(r"\p{L}"))
    texts, languages = draw_sample(valid_df, "lang", sample_characters, max_languages)
    model = LanguageCrf(sorted(set(languages)), settings)
    return model.fit(texts, languages) if texts else model


def identify_languages(documents: DataFrame, model: LanguageCrf) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` from the full ``text``, without a shuffle.

    ``lang_pred`` is the language with the largest expected fraction of words, with ties broken
    alphabetically, and ``score`` is that fraction. ``lang_spans`` lists runs of words with the same
    most likely language, as end-exclusive code point offsets.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Duplicate rows are preserved, and existing output columns are replaced.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def identify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        max_bytes = _BYTES_TIMES_LANGUAGES_PER_CALL // len(model.languages)
        for batch in batches:
            # Batch texts of similar length, so few CRF time steps process only a single text.
            order = pc.sort_indices(pc.binary_length(batch))
            results = [
                _identify_batch(texts, model)
                for texts in iter_text_lists([batch.take(order)], max_bytes)
            ]
            yield pa.concat_arrays(results).take(pc.sort_indices(order))

    if not model.languages:
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array())
        return with_struct_fields(documents, undetermined.cast(identify_udf.returnType))
    return with_struct_fields(documents, identify_udf(sanitized_text()))


def _identify_batch(texts: list[str], model: LanguageCrf) -> pa.StructArray:
    text_indices, starts, ends, probs = model.label(texts)
    names = pa.array([*model.languages, UNDETERMINED])
    word_counts = np.bincount(text_indices, minlength=len(texts))
    expected = np.stack(
        [np.bincount(text_indices, column, len(texts)) for column in probs.T]
    )
    predicted = np.where(word_counts > 0, expected.argmax(axis=0), len(model.languages))
    scores = np.minimum(expected.max(axis=0) / np.maximum(word_counts, 1), 1)

    labels = probs.argmax(axis=1)
    span_bounds = np.flatnonzero(
        np.diff(text_indices * len(names) + labels, prepend=-1, append=-1)
    )
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    fields = [
        names.take(labels[first]),
        starts[first].astype("i4"),
        ends[last].astype("i4"),
    ]
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices[first], minlength=len(texts))),
        pa.StructArray.from_arrays(fields, ["lang", "start", "end"]),
    )
    columns = [names.take(predicted), scores, spans]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_spans"])
