"""Point-in-time joins that avoid pairing each event with every version of its key.

A join on the key with a range condition compares all events of a key with all of its versions, which is
quadratic for a best seller that is also repriced often. Instead, both sides are unioned into one timeline
per key, and a running window function computes the state as of each row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.slices import SlicePlan, plan_slices
from tillhouse.operators.windows import last_non_null, order_by_slices, running_sum

_TIME, _IS_EVENT, _EVENT_ID = _ORDER = ("_time", "_is_event", "_event_id")


@dataclass(frozen=True)
class AsOfJoin:
    """An as-of join on ``key`` between events (such as orders) and versions (such as price changes).

    ``mark_time`` is the version timestamp column. A version sorts before events with the same timestamp.
    ``event_id`` is a tie-breaker that lets many events with one timestamp be split across tasks.
    """

    key: str
    event_time: str
    event_id: str
    mark_time: str

    def plan(self, events: DataFrame, versions: DataFrame) -> SlicePlan:
        """Plan slices for the joins below. Their inputs' source data works equally well and is cheaper to sample."""
        return plan_slices(self._merge(events, [], versions, []), [self.key], _ORDER)

    def latest_mark(
        self,
        events: DataFrame,
        versions: DataFrame,
        columns: Sequence[str],
        slices: SlicePlan | None = None,
    ) -> DataFrame:
        """Return each event with ``columns`` from the latest version at or before it, or nulls if there is none.

        Versions must be unique per key and timestamp. Events with a null key or timestamp never match.
        """
        timeline = self._merge(
            events,
            [F.struct("*").alias("_event")],
            versions,
            [F.struct(*columns).alias("_mark")],
        )
        return (
            order_by_slices(timeline, slices or self.plan(events, versions))
            .add(_latest=last_non_null(F.col("_mark")))
            .result()
            .where(_IS_EVENT)
            .select("_event.*", "_latest.*")
        )

    def totals_before(
        self,
        events: DataFrame,
        versions: DataFrame,
        columns: Sequence[str],
        slices: SlicePlan | None = None,
    ) -> DataFrame:
        """Return each version with the sums of ``columns`` over strictly earlier events, or 0 if there are none.

        The total over any interval is the difference between the cumulative sums at its endpoints.
        """
        timeline = self._merge(
            filter_not_null(events, self.key, self.event_time),
            columns,
            versions,
            [F.struct("*").alias("_mark")],
        )
        totals = {f"_total_{name}": running_sum(F.col(name)) for name in columns}
        return (
            order_by_slices(timeline, slices or self.plan(events, versions))
            .add(**totals)
            .result()
            .where(~F.col(_IS_EVENT))
            .select(
                "_mark.*", *[F.col(f"_total_{name}").alias(name) for name in columns]
            )
        )

    def _merge(
        self,
        events: DataFrame,
        event_columns: Sequence[Column | str],
        versions: DataFrame,
        version_columns: Sequence[Column | str],
    ) -> DataFrame:
        event_rows = events.select(
            self.key,
            F.col(self.event_time).alias(_TIME),
            F.lit(True).alias(_IS_EVENT),
            F.col(self.event_id).alias(_EVENT_ID),
            *event_columns,
        )
        version_rows = filter_not_null(versions, self.key, self.mark_time).select(
            self.key,
            F.col(self.mark_time).alias(_TIME),
            F.lit(False).alias(_IS_EVENT),
            *version_columns,
        )
        return event_rows.unionByName(version_rows, allowMissingColumns=True)
