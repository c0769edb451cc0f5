"""Sales aggregates that are updated incrementally with each load instead of being recomputed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import from_cents, sum_or_zero, to_cents
from tillhouse.operators.columns import filter_not_null
from tillhouse.plans.warehouse import Warehouse
from tillhouse.retail import ORDERS, get_current_orders
from tillhouse.sources.scratch import temporary_scratch
from tillhouse.sources.versioned_table import Batch, VersionedTable

_MEASURE_COLUMNS = ("order_count", "units", "revenue_cents")


@dataclass(frozen=True, eq=False)
class SalesSummary:
    """Order count, units and revenue per group, based on the latest delivered record of each order.

    ``groups`` are expressions on the order columns listed in ``inputs``. The ``counted`` state table stores the
    values last aggregated for each order, so that a correction can retract them. It may be partitioned by
    order id and ``table`` by group; a load then reads and rewrites only the affected partitions.
    """

    table: VersionedTable
    counted: VersionedTable
    groups: Mapping[str, Column]
    inputs: tuple[str, ...]

    def read(self) -> DataFrame:
        """Return the groups that have orders; ``changed_load`` is the last batch that changed a group's totals."""
        revenue = from_cents(F.col("revenue_cents")).alias("revenue")
        return self.table.read().select(
            *self.groups, "order_count", "units", revenue, "changed_load"
        )

    def apply(self, orders: DataFrame, batch: Batch) -> None:
        """Apply one batch, allowing for out-of-order records. Only groups whose totals change are replaced.

        The totals are committed before the order state, so a failed batch must be retried before the next one.
        """
        totals_version = self.table.version()
        state_version = self.counted.version()
        if state_version.includes(batch):
            return
        if (
            totals_version.batches != state_version.batches
            and not totals_version.includes(batch)
        ):
            raise RuntimeError(
                f"Repeat the unfinished load of {self.table.path} first: {totals_version.batches}"
            )
        columns = (*ORDERS.order, *self.inputs, "quantity", "total_amount")
        with temporary_scratch(self.table.spark) as scratch:
            incoming = scratch.store(get_current_orders(orders, *columns))
            with self.counted.matching(
                incoming, [ORDERS.key], same_part=True
            ) as existing:
                self._add(
                    scratch.store(self._differences(incoming, existing.rows)), batch
                )
                self.counted.replace(
                    existing,
                    get_current_orders(incoming.unionByName(existing.rows), *columns),
                    batch=batch,
                )

    def _add(self, deltas: DataFrame, batch: Batch) -> None:
        with self.table.matching(
            deltas, list(self.groups), nulls_match=True, same_part=True
        ) as affected_groups:
            totals = (
                deltas.unionByName(affected_groups.rows.select(*deltas.columns))
                .groupBy(*self.groups)
                .agg(*[F.sum(name).alias(name) for name in _MEASURE_COLUMNS])
                .where(F.col("order_count") > 0)
                .withColumn("changed_load", F.lit(batch.number).cast("int"))
            )
            self.table.replace(affected_groups, totals, batch=batch)

    def _differences(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Compute per-group deltas: the incoming orders' new contribution minus their old one. Drop all-zero rows."""
        state = F.struct(*ORDERS.order, *self.inputs, "quantity", "total_amount")
        states = incoming.select(ORDERS.key, state.alias("now")).unionByName(
            existing.select(ORDERS.key, state.alias("now"), state.alias("before")),
            allowMissingColumns=True,
        )
        changelog = (
            states.groupBy(ORDERS.key)
            .agg(F.array(F.max("now"), F.max("before")).alias("states"))
            .select(F.posexplode("states").alias("taken_back", "state"))
        )
        sign = (1 - 2 * F.col("taken_back")).cast("bigint")
        return (
            filter_not_null(changelog, "state")
            .select("taken_back", "state.*")
            .groupBy(*[expr.alias(name) for name, expr in self.groups.items()])
            .agg(
                F.sum(sign).alias("order_count"),
                sum_or_zero(sign * F.col("quantity")).alias("units"),
                sum_or_zero(sign * to_cents(F.col("total_amount"))).alias(
                    "revenue_cents"
                ),
            )
            .where(" OR ".join(f"{name} <> 0" for name in _MEASURE_COLUMNS))
        )


def product_month_sales(warehouse: Warehouse) -> SalesSummary:
    return SalesSummary(
        table=warehouse.gold("product_month_sales", warehouse.by_period("month_start")),
        counted=warehouse.state("product_month_orders", warehouse.by_key(ORDERS.key)),
        groups={
            "product_id": F.col("product_id"),
            "month_start": month_start(F.col("order_date")),
        },
        inputs=("product_id", "order_date"),
    )


def daily_region_sales(warehouse: Warehouse) -> SalesSummary:
    return SalesSummary(
        table=warehouse.gold("daily_region_sales"),
        counted=warehouse.state("daily_region_orders", warehouse.by_key(ORDERS.key)),
        groups={
            "sales_date": F.col("order_date").cast("date"),
            "region_id": F.col("region_id"),
        },
        inputs=("region_id", "order_date"),
    )
