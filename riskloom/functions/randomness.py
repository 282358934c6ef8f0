"""Deterministic random values based on a row's key instead of its position.

``rand(seed)`` gives a row a different value whenever the partitioning changes, which would move
rows between train and test from one action to the next. Hashing the key avoids this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def keyed_uniform(namespace: str, seed: int, *key_columns: Column | str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different namespaces give independent values."""
    key_hash = F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_columns)
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
