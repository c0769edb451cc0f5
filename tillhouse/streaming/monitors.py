"""Streaming monitors for the product feed: data quality failure rates and sudden price changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import to_cents
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.rules import fails_rule, fails_any_rule
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import preceding_max, order_by_slices
from tillhouse.retail import ARRIVAL_ORDER, UPDATE_ORDER, PRODUCT_RULES, PRODUCTS
from tillhouse.sources.scratch import temporary_scratch
from tillhouse.sources.versioned_table import Batch, VersionedTable
from tillhouse.streaming.runner import StreamRunner

_PRICE_STATE_COLUMNS = (*UPDATE_ORDER, "price")


def monitor_product_rules(
    metrics: VersionedTable,
    products: DataFrame,
    runner: StreamRunner,
    window_days: int = 7,
    alert_percent: int = 5,
) -> StreamingQuery:
    """Count rule failures in sliding windows over ``landed_at``, with a new window starting every midnight.

    ``alert`` flags the windows in which more than ``alert_percent`` of the rows are dropped. The state grows by
    only one row per day, so the job needs no watermark and never discards late data.
    """
    counts_df = products.groupBy(
        F.window("landed_at", f"{window_days} days", "1 day")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(fails_rule(PRODUCT_RULES["rule1"])).alias("null_id_count"),
        F.count_if(fails_rule(PRODUCT_RULES["rule2"])).alias("null_name_count"),
        F.count_if(fails_any_rule(PRODUCT_RULES)).alias("dropped_count"),
    )
    exceeds_threshold = (
        F.col("dropped_count") * 100 > F.col("row_count") * alert_percent
    )
    metrics_df = counts_df.select(
        F.col("window.start").alias("window_start"),
        *counts_df.columns[1:],
        exceeds_threshold.alias("alert"),
    )
    return runner.each_batch(
        metrics_df,
        lambda batch_df, _: metrics.upsert(batch_df, ["window_start"]),
        "update",
    )


@dataclass(frozen=True)
class PriceJumpMonitor:
    """Appends to ``alerts`` when a price changes by at least ``jump_percent`` of the last accepted price.

    Rows must arrive in ``landed_at`` order. A row with a positive price is accepted if it was updated after every
    previously accepted row for its product; ``accepted`` holds the latest such row per product. State is kept in a
    table rather than in per-key streaming state, so a hot product key is still spread across tasks. The table may be
    partitioned by product, in which case a batch reads and rewrites only the partitions of its own products.
    """

    alerts: VersionedTable
    accepted: VersionedTable
    jump_percent: int = 20

    def start(self, products: DataFrame, runner: StreamRunner) -> StreamingQuery:
        valid_df = filter_not_null(products, PRODUCTS.key).where(F.col("price") > 0)
        return runner.each_batch(
            valid_df.select(PRODUCTS.key, *_PRICE_STATE_COLUMNS, "landed_at"),
            self.apply,
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch. Alerts are committed before the state, so none are lost if the batch is retried."""
        if self.accepted.version().includes(batch):
            return
        latest_df = PRODUCTS.latest(batch_df, *_PRICE_STATE_COLUMNS)
        with (
            temporary_scratch(self.alerts.spark) as scratch,
            self.accepted.matching(latest_df, [PRODUCTS.key], same_part=True) as match,
        ):
            changes_df = scratch.store(_get_accepted_rows(batch_df, match.rows))
            old_cents = to_cents(F.col("old_price"))
            new_cents = to_cents(F.col("price"))
            alerts_df = changes_df.where(
                F.abs(new_cents - old_cents) * 100 >= old_cents * self.jump_percent
            )
            alert_columns = [
                "record_id",
                PRODUCTS.key,
                "updated_at",
                "old_price",
                F.col("price").alias("new_price"),
            ]
            self.alerts.append(alerts_df.select(*alert_columns), batch=batch)
            new_state_df = PRODUCTS.latest(
                changes_df.drop("old_price").unionByName(match.rows),
                *_PRICE_STATE_COLUMNS,
            )
            self.accepted.replace(match, new_state_df, batch=batch)


def _get_accepted_rows(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the batch's accepted rows, each with the previously accepted price as ``old_price``."""
    # State rows have a null landed_at, so they sort before the batch rows.
    combined_df = batch_df.distinct().unionByName(state_df, allowMissingColumns=True)
    state = F.struct(*_PRICE_STATE_COLUMNS)
    previous_state = F.col("_best")
    return (
        order_by_slices(
            combined_df, plan_slices(batch_df, [PRODUCTS.key], ARRIVAL_ORDER)
        )
        .add(_best=preceding_max(state))
        .result()
        .where(
            F.isnotnull("landed_at")
            & (previous_state.isNull() | (state > previous_state))
        )
        .select(
            PRODUCTS.key,
            *_PRICE_STATE_COLUMNS,
            previous_state["price"].alias("old_price"),
        )
    )
