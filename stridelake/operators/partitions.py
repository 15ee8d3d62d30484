"""Prune a stored table to the date or bucket partitions affected by new rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nearly three years of daily partitions. Only a backfill or faulty clocks affect more at once.
MAX_LISTED = 1000


@dataclass(frozen=True)
class Touched:
    """The partition ``values`` that new rows can affect. ``values=None`` means all partitions."""

    values: frozenset | None

    @classmethod
    def by(cls, df: DataFrame, partition: Column) -> "Touched":
        """Collect the partitions of ``df``, falling back to all partitions above ``MAX_LISTED``."""
        rows = df.select(partition).distinct().take(MAX_LISTED + 1)
        return cls(
            frozenset(value for (value,) in rows) if len(rows) <= MAX_LISTED else None
        )

    def with_null(self) -> "Touched":
        """Return these partitions plus the null partition."""
        return self if self.values is None else Touched(self.values | {None})

    def includes(self, partition: Column) -> Column:
        """Build a predicate for these partitions that is never null and allows partition pruning."""
        if self.values is None:
            return F.lit(True)
        is_listed = partition.isin(sorted(self.values - {None}))
        return (
            partition.isNull() | is_listed
            if None in self.values
            else partition.isNotNull() & is_listed
        )


def distinct_values(df: DataFrame, partition: Column) -> set:
    """Collect all values of a partition column to maintain the catalog, which has an entry for each."""
    return {value for (value,) in df.select(partition).distinct().collect()}
