"""SCD Type 2 history: convert each key's snapshots into versions with validity intervals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.slices import SlicePlan, plan_slices
from tillhouse.operators.windows import (
    OrderedRows,
    lead,
    order_by_slices,
    lag,
    row_number,
)

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


@dataclass(frozen=True)
class HistorySpec:
    """SCD Type 2 rules: per ``key``, in ``sequence`` order, a change to any ``tracked`` column starts a version.

    Among records with the same sequence value, the one with the greatest ``tie_breakers`` is kept.
    Records with a null key or sequence value cannot be versioned and are dropped.
    """

    key: str
    tracked: Sequence[str]
    sequence: str = "updated_at"
    tie_breakers: Sequence[str] = ("record_id",)

    def states(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one record per key and sequence value."""
        return latest_per_key(
            self._placed(df), [self.key, self.sequence], self.tie_breakers
        )

    def plan(self, df: DataFrame) -> SlicePlan:
        """Plan slices for the history of ``df`` or any subset of it."""
        return plan_slices(self._placed(df), [self.key], [self.sequence])

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the records whose tracked values changed, with the previous values in the ``before`` struct."""
        return (
            self._version_starts(df, self.plan(df))
            .result()
            .where(F.col("before").isNotNull())
        )

    def versions(self, df: DataFrame) -> DataFrame:
        """Return one row per version: key, ``version_no``, values, ``valid_from``, ``valid_to``, ``is_current``.

        A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); the latest is open-ended.
        """
        valid_from = F.col(self.sequence)
        return (
            self._version_starts(df, self.plan(df))
            .settled()
            .add(version_no=row_number(), valid_to=lead(valid_from))
            .result()
            .select(
                self.key,
                "version_no",
                *self.tracked,
                valid_from.alias("valid_from"),
                "valid_to",
                F.isnull("valid_to").alias("is_current"),
            )
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return filter_not_null(df, self.key, self.sequence).select(
            self.key, self.sequence, *self.tie_breakers, *self.tracked
        )

    def _version_starts(self, df: DataFrame, slices: SlicePlan) -> OrderedRows:
        tracked_values = F.struct(*self.tracked)
        return (
            order_by_slices(self.states(slices.colocate(self._placed(df))), slices)
            .add(before=lag(tracked_values))
            .where(~tracked_values.eqNullSafe(F.col("before")))
        )


def valid_at(versions: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions valid at the ``as_of`` timestamp, at most one per key."""
    is_unexpired = F.col("valid_to").isNull() | (as_of < F.col("valid_to"))
    return versions.where((F.col("valid_from") <= as_of) & is_unexpired)
