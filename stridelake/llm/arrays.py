"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each append copies the array, so long arrays are scanned in chunks.
_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas don't recompute it per element."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of an integer array with ``combine``, starting from 0.

    ``combine`` must be associative, such as sum or max.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial).cast("array<int>"),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def split_into_chunks(items: Column) -> Column:
        last_index = F.size(items) - 1
        return F.transform(
            F.sequence(F.lit(0), last_index, F.lit(_CHUNK)),
            lambda start: F.transform(
                F.sequence(start, F.least(start + _CHUNK - 1, last_index)),
                lambda i: items[i],
            ),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(chunks, scan(totals, F.lit(0)), scan))

    return let(
        values,
        lambda items: F.when(
            F.size(items) > 0, let(split_into_chunks(items), scan_chunks)
        ).otherwise(items),
    )


def offsets(lengths: Column) -> Column:
    """Return the start offsets of consecutive segments with the given lengths."""
    return running(lengths, lambda total, length: total + length)
