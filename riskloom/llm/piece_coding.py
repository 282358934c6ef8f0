"""SentencePiece encoding and decoding, implemented with the ``tokenizers`` library."""

import operator
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from riskloom.llm.batches import lengths_to_offsets, chunk_by_size
from riskloom.llm.columns import sanitized_text, with_struct_fields
from riskloom.llm.distinct_words import iter_word_batches
from riskloom.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    SPACE_MARKER,
    NORMAL,
    UNKNOWN,
    PieceModel,
)

_IDS_PER_CALL = 1 << 18


def encode(
    documents: DataFrame,
    model: PieceModel,
    verify: bool = True,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize the ``text`` column and add ``token_ids`` and ``has_parity``, without a shuffle.

    Distinct words are encoded in batches, using ``spark.task.cpus`` threads per task. If ``verify``
    is set, each word is also encoded with the ``sentencepiece`` library, and ``has_parity`` reports
    whether the two encodings match for every word in the text. Otherwise it is null.

    ``decode_again`` also adds ``decoded_text``. This is equivalent to calling `decode` on the ids,
    but avoids a second Python worker and tokenizer in every task.

    Null or empty texts produce no tokens, and long texts are not truncated. Duplicate rows are
    preserved, and existing output columns are replaced.
    """
    schema = "token_ids array<int>, has_parity boolean"

    @F.arrow_udf(f"{schema}, decoded_text string" if decode_again else schema)
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _build_task_tokenizer(model)
        is_decodable = _decodable_id_mask(model)
        reference = SentencePieceProcessor(model_proto=model.proto) if verify else None
        for batch in iter_word_batches(batches, model):
            results = [
                _encode_words(words, tokenizer, reference)
                for words in batch.word_lists()
            ]
            ids, lengths, is_mismatch = map(np.concatenate, zip(*results, strict=True))
            word_tokens = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)
            for word_indices, bounds in batch.slices:
                ordered = word_tokens.take(word_indices)
                text_tokens = pa.ListArray.from_arrays(
                    ordered.offsets.take(bounds), ordered.values
                )
                matches = (
                    np.diff(lengths_to_offsets(is_mismatch[word_indices])[bounds]) == 0
                )
                parity = (
                    pa.array(matches) if verify else pa.nulls(len(matches), pa.bool_())
                )
                columns = {"token_ids": text_tokens, "has_parity": parity}
                if decode_again:
                    chunks = _decode_lists(text_tokens, tokenizer, is_decodable)
                    columns["decoded_text"] = pa.chunked_array(
                        chunks, pa.string()
                    ).combine_chunks()
                yield pa.StructArray.from_arrays(columns.values(), list(columns))

    return with_struct_fields(documents, encode_udf(sanitized_text()))


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode a column of token id arrays to text.

    A null array decodes to an empty string. Null, control and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes become U+FFFD. Literal space markers in the original text become spaces.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _build_task_tokenizer(model)
        is_decodable = _decodable_id_mask(model)
        for batch in batches:
            yield from _decode_lists(batch, tokenizer, is_decodable)

    return decode_udf(token_ids)


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a ``tokenizers`` pipeline that matches SentencePiece's encoding and decoding."""
    tokenizer = Tokenizer(
        _build_bpe_model(model) if model.kind == BPE else _build_unigram_model(model)
    )
    tokenizer.normalizer = model.normaliser()
    if model.kind != BPE and model.byte_fallback:
        # Split literals like "<0x41>", which the library's unigram model would match as bytes.
        byte_literal = Regex(r"(?<=<0)x(?=[0-9A-F]{2}>)")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(byte_literal, "merged_with_next")
    steps = [decoders.ByteFallback(), decoders.Fuse()]
    if model.adds_marker or model.squeezes_spaces:
        leading_marker = (
            rf"\A{SPACE_MARKER}+" if model.squeezes_spaces else rf"\A{SPACE_MARKER}"
        )
        steps.append(decoders.Replace(Regex(leading_marker), ""))
    unk_token = _piece_names(model)[model.piece_kinds.index(UNKNOWN)]
    steps.append(decoders.Replace(unk_token, model.unknown_surface))
    tokenizer.decoder = decoders.Sequence(
        [*steps, decoders.Metaspace(SPACE_MARKER, "never")]
    )
    return tokenizer


def _piece_names(model: PieceModel) -> list[str]:
    """Return the vocabulary, prefixing special pieces with a space.

    Normalised text contains no spaces, so the prefixed pieces can never match it.
    """
    entries = zip(model.pieces, model.piece_kinds, strict=True)
    return [piece if kind in (NORMAL, BYTE) else f" {piece}" for piece, kind in entries]


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    vocab = list(zip(_piece_names(model), model.scores, strict=True))
    return models.Unigram(vocab, model.piece_kinds.index(UNKNOWN), model.byte_fallback)


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model, reconstructing the merge rules that the model file does not store.

    Any two pieces that concatenate to a third form a merge, ranked by descending score. Ties favour
    the longer left piece, to reproduce SentencePiece's leftmost-first merge order.
    """
    scores = model.text_pieces()
    names = _piece_names(model)
    merges = [
        (piece[:split], piece[split:])
        for piece in scores
        for split in range(1, len(piece))
        if piece[:split] in scores and piece[split:] in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    return models.BPE(
        {name: token_id for token_id, name in enumerate(names)},
        merges,
        unk_token=names[model.piece_kinds.index(UNKNOWN)],
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _build_task_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer whose thread count defaults to the task's CPU allocation.

    Otherwise, every task would start one thread per core on its host.
    """
    os.environ.setdefault("RAYON_NUM_THREADS", str(TaskContext.get().cpus()))
    return build_tokenizer(model)


def _encode_words(
    words: list[str], tokenizer: Tokenizer, reference: SentencePieceProcessor | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened token ids, plus each word's token count and SentencePiece mismatch flag."""
    actual = [
        word.ids
        for word in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]
    num_threads = TaskContext.get().cpus()
    expected = (
        actual
        if reference is None
        else reference.encode(words, num_threads=num_threads)
    )
    return (
        np.fromiter(chain.from_iterable(actual), np.int32),
        np.fromiter(map(len, actual), np.int32),
        np.fromiter(map(operator.ne, actual, expected), bool),
    )


def _decodable_id_mask(model: PieceModel) -> np.ndarray:
    """Return a mask of ids that decode to text, with a final sentinel for out-of-vocabulary ids."""
    return np.array([kind != CONTROL for kind in model.piece_kinds] + [False])


def _decode_lists(
    id_lists: pa.Array, tokenizer: Tokenizer, is_decodable: np.ndarray
) -> Iterator[pa.Array]:
    """Decode the id lists in order, limiting the number of ids per tokenizer call."""
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    for chunk in chunk_by_size(lengths, _IDS_PER_CALL):
        ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
        mask = is_decodable[np.clip(ids, -1, len(is_decodable) - 1)]
        split_indices = lengths_to_offsets(mask)[
            lengths_to_offsets(lengths[chunk])[1:-1]
        ]
        rows = [row.tolist() for row in np.split(ids[mask], split_indices)]
        yield pa.array(tokenizer.decode_batch(rows, False), pa.string())
