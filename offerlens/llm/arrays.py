"""Array expressions that stay linear in the length of the array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_starts(sizes: Column) -> Column:
    """Where each item starts when items of these sizes stand one after the other.

    Appending to an array copies it, so the sums are taken over chunks first and then over
    the chunks' totals. An empty array gives an empty array.
    """
    zero = F.lit(0).cast("long")

    def starts(values: Column) -> Column:
        """All starts of a short array, followed by its total."""
        return F.aggregate(
            values, F.array(zero), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size))
        )

    def chunked(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / CHUNK).cast("int")
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: starts(F.slice(values, i * CHUNK + 1, F.lit(CHUNK)))
        )

    def shifted(chunks: Column) -> Column:
        totals = starts(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)))
        return F.zip_with(
            chunks,
            F.slice(totals, F.lit(1), F.size(chunks)),
            lambda chunk, before: F.transform(F.slice(chunk, F.lit(1), F.size(chunk) - 1), lambda at: at + before),
        )

    def joined(values: Column) -> Column:
        return F.when(F.size(values) > 0, F.flatten(bound(chunked(values), shifted))).otherwise(
            F.array().cast("array<bigint>")
        )

    return bound(sizes, joined)
