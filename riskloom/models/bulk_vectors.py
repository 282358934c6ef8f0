"""Build a preprocessor's feature vectors in Arrow batches.

The built-in MLlib stages call several functions per row, each of which converts the row again.
That overhead dominates the cost of fitting a linear model on a large table.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from riskloom.models.preparation import FEATURES, Preprocessor
from riskloom.workers import register_pickle_by_value


class InputBatch(NamedTuple):
    """A columnar batch of imputed numeric values and one-hot slot indices (-1 for no slot)."""

    numbers: np.ndarray
    slots: np.ndarray


def make_input_reader(
    preprocessor: Preprocessor,
) -> Callable[[pa.RecordBatch], InputBatch]:
    """Return an executor-side function that reads a record batch of ``inputs_sql`` columns."""
    num_numeric = len(preprocessor.fill_values)
    vocabularies = [*preprocessor.keys.values()]

    def read_batch(batch: pa.RecordBatch) -> InputBatch:
        encoded = (
            batch["category_keys"].flatten().dictionary_encode(null_encoding="encode")
        )
        slots = encoded.indices.to_numpy().reshape(-1, len(vocabularies)).T.copy()
        offset = num_numeric
        for i, keys in enumerate(vocabularies):
            indices = _category_indices(encoded.dictionary, keys)
            slots[i] = np.where(indices >= 0, offset + indices, -1)[slots[i]]
            offset += len(keys)
        imputed = batch["filled_numbers"].flatten().to_numpy().reshape(-1, num_numeric)
        return InputBatch(np.ascontiguousarray(imputed.T, float), slots)

    return read_batch


def vectorise_in_batches(
    preprocessor: Preprocessor, df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the same ``features`` as the preprocessor's stages, passing ``extra_cols`` through."""
    read_batch = make_input_reader(preprocessor)
    size = len(preprocessor.slots)

    def assemble_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numeric_values, one_hot_slots = read_batch(batch)
            slots = np.vstack(
                [np.indices(numeric_values.shape, np.int32)[0], one_hot_slots]
            ).T
            values = np.vstack([numeric_values, one_hot_slots >= 0]).T
            columns = [
                _build_sparse_vectors(slots, values, size),
                *(batch[name] for name in extra_cols),
            ]
            yield pa.record_batch(columns, names=[FEATURES, *extra_cols])

    features = StructField(
        FEATURES, VectorUDT(), metadata={"ml_attr": {"num_attrs": size}}
    )
    schema = StructType([features, *(df.schema[name] for name in extra_cols)])
    return df.selectExpr(*preprocessor.inputs_sql, *extra_cols).mapInArrow(
        assemble_vectors, schema
    )


def _category_indices(categories: pa.Array, keys: list[str | None]) -> np.ndarray:
    """Return the index of each category in ``keys``.

    Without a trailing unknown slot, nulls map to index 0 and unseen categories to -1.
    """
    has_unknown_slot = keys[-1] is None
    imputed = categories if has_unknown_slot else categories.fill_null(keys[0])
    indices = pc.index_in(imputed, pa.array(keys, categories.type))
    return indices.fill_null(len(keys) - 1 if has_unknown_slot else -1).to_numpy()


def _build_sparse_vectors(
    slots: np.ndarray, values: np.ndarray, size: int
) -> pa.StructArray:
    is_nonzero = values != 0
    offsets = np.append(0, is_nonzero.sum(axis=1).cumsum()).astype(np.int32)
    struct_fields = {
        "type": np.zeros(len(values), np.int8),
        "size": np.full(len(values), size, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, slots[is_nonzero]),
        "values": pa.ListArray.from_arrays(offsets, values[is_nonzero]),
    }
    return pa.StructArray.from_arrays([*struct_fields.values()], [*struct_fields])


register_pickle_by_value(__name__)
