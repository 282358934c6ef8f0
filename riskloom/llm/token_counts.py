"""Token counting without materialising the tokens."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.columns import sanitized_text, with_struct_fields
from riskloom.llm.distinct_words import iter_word_batches
from riskloom.llm.piece_model import SPACE_MARKER, UNIGRAM, PieceModel

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


def count_tokens(
    documents: DataFrame, model: PieceModel, output_col: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each ``text`` as ``output_col``, without a shuffle.

    The count equals the length of the ``piece_coding.encode`` output. Words are deduplicated before
    tokenising, and unigram models use ``ViterbiCounter``. BPE scores only rank merges, so the
    Viterbi path is not the BPE encoding; BPE models use the ``sentencepiece`` library instead.

    Null and empty texts have 0 tokens, and long texts are not truncated. Duplicate rows are
    preserved, and an existing column with the same name is overwritten.
    """

    @F.arrow_udf("bigint")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_word_tokens = _make_word_token_counter(model)
        for batch in iter_word_batches(batches, model):
            counts = np.fromiter(
                chain.from_iterable(map(count_word_tokens, batch.word_lists())),
                np.int32,
            )
            for word_ids, offsets in batch.slices:
                yield pa.array(np.diff(lengths_to_offsets(counts[word_ids])[offsets]))

    return with_struct_fields(
        documents, F.struct(token_count_udf(sanitized_text()).alias(output_col))
    )


class ViterbiCounter:
    """Counts the tokens in the highest-scoring segmentation of a text.

    An Aho-Corasick automaton finds the pieces that end at each character. Each position stores the
    score and token count of its best path, so no backtracking is needed.

    Scores are summed in double precision, as in the ``tokenizers`` library. ``sentencepiece`` uses
    single precision and may choose a different path when scores are within rounding error.
    """

    def __init__(self, model: PieceModel):
        scores = model.text_pieces()
        self._model = model
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        needs_normaliser = model.character_map or model.squeezes_spaces
        self._normaliser = model.normaliser() if needs_normaliser else None
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the token count, breaking ties by the path whose last piece starts earliest.

        Unknown characters use byte fallback if enabled; otherwise consecutive ones form one token.
        """
        text = self._normalised(text)
        # The extra last slot (index -1) is a sentinel for the start of the text.
        best_scores = [-inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        unknown_score = self._unknown_score
        last_unknown = None
        for end, (length, score) in self._matches(text):
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                if score > unknown_score:
                    num_tokens = 1
                elif self._model.byte_fallback:
                    num_tokens = len(text[end].encode())
                else:
                    num_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + num_tokens,
                )
        return counts[len(text) - 1]

    def _normalised(self, text: str) -> str:
        if self._normaliser is not None:
            return self._normaliser.normalize_str(text)
        return text and SPACE_MARKER * self._model.adds_marker + text.replace(
            " ", SPACE_MARKER
        )

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Return (end index, (length, score)) matches, ordered by end index, then longest first."""
        matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_indices = (
            i for i, char in enumerate(text) if char not in self._characters
        )
        unknown_matches = ((i, (1, self._unknown_score)) for i in unknown_indices)
        return sorted(chain(matches, unknown_matches), key=lambda match: match[0])


def _make_word_token_counter(model: PieceModel) -> Callable[[list[str]], Iterable[int]]:
    if model.kind == UNIGRAM:
        counter = ViterbiCounter(model)
        return lambda words: map(counter.count, words)
    processor = SentencePieceProcessor(model_proto=model.proto)
    return lambda words: map(len, processor.encode(words, num_threads=1))
