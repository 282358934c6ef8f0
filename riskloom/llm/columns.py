"""Column expressions and DataFrame steps that several corpus operators share."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import join_lookup
from riskloom.workers import spread


def sanitized_text() -> Column:
    """The column ``text``, with null as empty and broken UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space. A pattern would take twice as long."""
    for gap in "\t\n\v\f\r":
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def ngram_at(words: Column, start: Column, size: int) -> Column:
    """The ``size`` words from a position on, joined by spaces."""
    later = (part for k in range(1, size) for part in (F.lit(" "), words[start + k]))
    return F.concat(words[start], *later)


def drop_last(items: Column, count: int) -> Column:
    """An array without its last ``count`` items; empty if it has no more than those."""
    return F.slice(items, 1, F.greatest(F.size(items) - count, F.lit(0)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``.

    A plain expression that is used inside an array function is evaluated again for each element,
    which makes work on a long text quadratic.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or other associative fold of an array, in log n passes."""

    def widen(done: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            done,
            lambda own, at: F.when(
                at >= reach, combine(done[at - reach], own)
            ).otherwise(own),
        )

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(steps, items, widen)

    return let(values, scan)


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Work on text is so costly that a small input is worth sharing out if any core would idle."""
    return spread(scan, cores_per_split=1)


def quoted(name: str) -> str:
    """A column name that is taken literally, even if it holds a dot."""
    return "`" + name.replace("`", "``") + "`"


def with_struct_fields(frame: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same names.

    The struct is computed once per row: a later filter or projection cannot copy its expression.
    """
    added = F.inline(F.array(fields))
    others = frame.drop(*frame.select(added).columns).columns
    return frame.select(*map(quoted, others), added)


def with_lookup_fields(
    frame: DataFrame, key: Column, lookup: DataFrame, fields: Callable[[Column], Column]
) -> DataFrame:
    """Add ``fields(found)``, where ``found`` is the lookup's row for the key, or null.

    The lookup's first column is its key. It is broadcast only if it is measured to be small, and
    otherwise joined with the frame's heavy keys salted.
    """
    found = f"found_{uuid.uuid4().hex}"
    rows = frame.select(F.struct("*").alias("row"), key.alias("key"))
    first, *values = lookup.columns
    keyed = lookup.select(F.col(first).alias("key"), F.struct(*values).alias(found))
    joined = join_lookup(rows, keyed, ["key"], "left").select("row.*", found)
    return with_struct_fields(joined, fields(F.col(found))).drop(found)
