"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.merge import filter_matching_keys
from tillhouse.retail import ORDERS
from tillhouse.sources.scratch import temporary_scratch
from tillhouse.sources.versioned_table import Batch, VersionedTable
from tillhouse.streaming.runner import StreamRunner


def stream_distinct(
    output: VersionedTable, rows: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Append each distinct row to ``output`` once, in the first micro-batch that contains it.

    Lateness is unbounded, so streaming ``dropDuplicates`` would keep a second copy of the whole output in its
    state store and shuffle all duplicates of a row to one task. Instead, partial aggregation removes duplicates
    before the shuffle, and the output table serves as the state. Identical rows share an output partition, so a
    batch reads only its own partitions. Within those, candidates are selected by hash and then compared by value.
    """
    columns = rows.columns

    def with_dedup_columns(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select(
            *columns,
            F.xxhash64(*columns).alias("_hash"),
            F.lit(is_stored).alias("_stored")
        )

    def append_new_rows(batch_df: DataFrame, batch: Batch) -> None:
        combined_df = incoming_df = with_dedup_columns(batch_df, False)
        with temporary_scratch(output.spark) as scratch:
            if output.exists():
                existing_df = with_dedup_columns(output.read_parts(batch_df), True)
                combined_df = incoming_df.unionByName(
                    filter_matching_keys(existing_df, incoming_df, ["_hash"], scratch)
                )
            deduplicated_df = combined_df.groupBy(*columns).agg(
                F.bool_or("_stored").alias("_stored")
            )
            output.append(
                deduplicated_df.where("NOT _stored").select(*columns), batch=batch
            )

    return runner.each_batch(rows, append_new_rows)


def stream_order_contents(
    output: VersionedTable, orders: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate orders by key and values, keeping corrections and dropping redeliveries with new audit columns."""
    return stream_distinct(
        output,
        filter_not_null(orders, ORDERS.key).select(ORDERS.key, *ORDERS.values),
        runner,
    )
