"""Buffer streaming orders until the matching customer arrives on a second stream."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import filter_new_rows
from tillhouse.sources.versioned_table import Batch, VersionedTable
from tillhouse.streaming.runner import StreamRunner

_ORDER_COLUMNS = ("order_id", "customer_id", "landed_at")
_CUSTOMER_WATERMARK_KEY = "customers_landed_through"


@dataclass(frozen=True)
class OrderCustomerJoiner:
    """Appends each order record to ``released`` exactly once, with a ``status`` and a ``released_at`` timestamp.

    The status is ``ready`` if the customer existed when the record landed, ``waited`` if the customer arrived within
    ``patience_days``, and ``timed_out`` otherwise. Each stream must arrive in ``landed_at`` order, but one may run
    ahead of the other, because only the customer stream's watermark can time out a record.

    A stream-stream join is unsuitable: a customer can match orders indefinitely, so its state could never expire.
    Instead, the job stores customer arrival times in the ``arrivals`` table and buffered records in ``held``.
    """

    released: VersionedTable
    held: VersionedTable
    arrivals: VersionedTable
    patience_days: int = 7

    def start(
        self, orders: DataFrame, customers: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        order_events_df = orders.select("record_id", *_ORDER_COLUMNS)
        customer_events_df = customers.select("customer_id", "landed_at")
        return runner.each_batch(
            order_events_df.unionByName(customer_events_df, allowMissingColumns=True),
            self.apply,
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch of order and customer rows. Customer rows have a null ``record_id``."""
        is_order = F.isnotnull("record_id")
        landed_at = F.col("landed_at")
        min_order_ts, max_customer_ts = batch_df.agg(
            F.min(F.when(is_order, landed_at)), F.max(F.when(~is_order, landed_at))
        ).first()
        watermark = self._note_arrivals(
            batch_df.where(~is_order), max_customer_ts, batch
        )

        orders_df = batch_df.where(is_order)
        buffered_df = self.held.read_or_empty(orders_df.schema)

        def classify_orders(condition: Column) -> DataFrame:
            # Duplicates are identical, and grouping by record_id alone pre-partitions the data for the joins on it.
            deduplicated_df = (
                orders_df.where(condition)
                .groupBy("record_id")
                .agg(*[F.max(name).alias(name) for name in _ORDER_COLUMNS])
            )
            unreleased_df = filter_new_rows(
                self._unreleased(deduplicated_df, min_order_ts),
                buffered_df,
                ["record_id"],
            ).unionByName(buffered_df)
            estimate_df = orders_df.where(condition).unionByName(buffered_df)
            joined_df = lookup(
                unreleased_df,
                self.arrivals.read(),
                ["customer_id"],
                estimate_from=estimate_df,
            )
            return joined_df.withColumn("status", self._status(watermark))

        # A record can stay pending only if the watermark has not passed its deadline.
        pending_df = classify_orders(
            self._deadline() >= timestamp_ntz_lit(watermark)
        ).where(F.isnull("status"))
        self.released.append(
            self._release(filter_not_null(classify_orders(F.lit(True)), "status")),
            batch=batch,
        )
        self.held.overwrite(pending_df.select(*orders_df.columns))

    def finish(self) -> None:
        """Time out all records that are still buffered. Call this after both streams have ended."""
        if not self.held.exists():
            return
        buffered_df = self.held.read()
        unreleased_df = self._unreleased(
            buffered_df, buffered_df.agg(F.min("landed_at")).first()[0]
        )
        self.released.append(
            self._release(
                unreleased_df.withColumns(
                    {"status": F.lit("timed_out"), "arrived_at": F.lit(None)}
                )
            )
        )
        self.held.overwrite(buffered_df.limit(0))

    def _note_arrivals(
        self,
        customer_events_df: DataFrame,
        max_landed_at: datetime | None,
        batch: Batch,
    ) -> datetime:
        """Record the first arrival time of each new customer and return the customer stream's watermark."""
        first_seen_df = (
            filter_not_null(customer_events_df, "customer_id")
            .groupBy("customer_id")
            .agg(F.min("landed_at").alias("arrived_at"))
        )
        new_customers_df = filter_new_rows(
            first_seen_df,
            self.arrivals.read_or_empty(first_seen_df.schema),
            ["customer_id"],
        )
        self.arrivals.append(
            new_customers_df,
            batch=batch,
            notes=(
                {_CUSTOMER_WATERMARK_KEY: max_landed_at.isoformat()}
                if max_landed_at
                else None
            ),
        )
        return datetime.fromisoformat(
            self.arrivals.version().notes.get(
                _CUSTOMER_WATERMARK_KEY, datetime.min.isoformat()
            )
        )

    def _unreleased(
        self, orders_df: DataFrame, min_landed_at: datetime | None
    ) -> DataFrame:
        """Drop already released records. ``released_at`` is never before ``landed_at``, so older files are skipped."""
        if min_landed_at is None or not self.released.exists():
            return orders_df
        recently_released_df = self.released.read().where(
            F.col("released_at") >= timestamp_ntz_lit(min_landed_at)
        )
        return filter_new_rows(orders_df, recently_released_df, ["record_id"])

    def _deadline(self) -> Column:
        return F.col("landed_at") + F.make_dt_interval(days=F.lit(self.patience_days))

    def _status(self, watermark: datetime) -> Column:
        """Return the record's status, or null while its customer can still arrive before the deadline."""
        arrived_at = F.col("arrived_at")
        return (
            F.when(arrived_at <= F.col("landed_at"), "ready")
            .when(arrived_at <= self._deadline(), "waited")
            .when(self._deadline() < timestamp_ntz_lit(watermark), "timed_out")
        )

    def _release(self, classified_df: DataFrame) -> DataFrame:
        is_timed_out = F.col("status") == "timed_out"
        released_at = F.when(is_timed_out, self._deadline()).otherwise(
            F.greatest("landed_at", "arrived_at")
        )
        return classified_df.select(
            "record_id",
            "order_id",
            "customer_id",
            "status",
            released_at.alias("released_at"),
        )
