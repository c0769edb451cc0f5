"""Small loads read and rewrite only the affected partitions of a large table. All addresses are synthetic."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import at, day, delivered, collect_sorted
from tillhouse.plans.customers import customer_dimension
from tillhouse.plans.facts import fact_table
from tillhouse.plans.products import product_dimension
from tillhouse.plans.summaries import product_month_sales
from tillhouse.plans.warehouse import PartitionLayout
from tillhouse.sources.versioned_table import Batch
from tillhouse.streaming.dedup import stream_order_contents
from tillhouse.streaming.monitors import PriceJumpMonitor

IDS = range(60)


@pytest.fixture
def divided(warehouse):
    return replace(warehouse, key_span=10)


@contextmanager
def only_readable(parts, *tables):
    """Temporarily corrupt the Parquet data pages outside the given partitions so that reading those rows fails."""
    files = [
        file for table in tables for file in Path(table.path).glob("*/*/*.parquet")
    ]
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name.removeprefix("_part=") not in parts
    }
    assert len(backups) > len(files) / 2
    for file, content in backups.items():
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\xff"))
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def count_last_written_rows(table):
    version = table.version().number
    return table.read_changed_parts(version - 1, version)[1].count()


def orders(spark, ids, amount=1.0, landed=1):
    rows = [
        (order_id, at(f"2024-0{1 + order_id // 10}-15"), amount, day(landed))
        for order_id in ids
    ]
    return delivered(
        spark, "orders", "order_id order_date total_amount landed_at", *rows
    )


def products(spark, ids, price, updated_day):
    rows = [(product_id, "Lamp", price, day(updated_day)) for product_id in ids]
    return delivered(
        spark, "products", "product_id product_name price updated_at", *rows
    )


def test_partition_layout_is_persisted_and_cluster_independent(warehouse, divided):
    assert warehouse.layout == PartitionLayout("month", 100_000, 64)
    divided.save_layout()
    assert replace(warehouse, period="day").layout == PartitionLayout("day", 10, 64)
    with pytest.raises(ValueError, match="period"):
        replace(warehouse, period="fortnight").save_layout()


def test_single_order_upsert_rewrites_one_month_partition_by_default(spark, warehouse):
    fact = fact_table(warehouse)
    fact.create(orders(spark, IDS))
    fact.upsert(orders(spark, [25], 9.0), ["order_id"])
    assert (count_last_written_rows(fact), fact.row_count()) == (10, 60)


def test_scd1_merge_finds_matches_and_max_key_without_full_scan(spark, divided):
    dimension = customer_dimension(divided)
    dimension.merge(delivered(spark, "customers", "customer_id", *zip(IDS)))
    with only_readable(["2"], dimension.table):
        dimension.merge(
            delivered(spark, "customers", "customer_id city", (25, "Elm"), (75, "Oak"))
        )
    assert count_last_written_rows(dimension.table) == 11
    assert collect_sorted(
        dimension.table.read().where("city > ''"), "dim_customer_key", "city"
    ) == [(26, "Elm"), (61, "Oak")]


def test_scd2_merge_touches_only_affected_key_range(spark, divided):
    dimension = product_dimension(divided)
    dimension.merge(products(spark, IDS, 1.0, 1).union(products(spark, IDS, 2.0, 2)))
    with only_readable(["2", "open-2", "closed-2"], dimension.table, dimension.states):
        dimension.merge(products(spark, [25], 3.0, 3))
    assert (count_last_written_rows(dimension.table), dimension.table.row_count()) == (
        11,
        121,
    )


def test_summary_keeps_one_state_row_per_order_and_touches_only_affected_partitions(
    spark, divided
):
    summary = product_month_sales(divided)
    summary.apply(orders(spark, IDS), Batch("orders", 1))
    with only_readable(["2", "2024-03-01"], summary.counted, summary.table):
        summary.apply(orders(spark, [25], 9.0, landed=2), Batch("orders", 2))
    assert (
        count_last_written_rows(summary.counted),
        summary.counted.row_count(),
        count_last_written_rows(summary.table),
    ) == (10, 60, 1)
    assert collect_sorted(summary.read(), "revenue") == [(10.0,)] * 5 + [(18.0,)]


def test_price_monitor_touches_only_affected_key_range(spark, divided):
    monitor = PriceJumpMonitor(
        divided.gold("alerts"), divided.state("prices", divided.by_key("product_id"))
    )
    monitor.apply(products(spark, IDS, 1.0, 1), Batch("products", 1))
    with only_readable(["2"], monitor.accepted):
        monitor.apply(products(spark, [25], 2.0, 2), Batch("products", 2))
    assert count_last_written_rows(monitor.accepted) == 10 and collect_sorted(
        monitor.alerts.read(), "product_id"
    ) == [(25,)]


def test_deduplication_reads_only_month_partitions_in_batch(spark, warehouse):
    output = warehouse.silver("contents", warehouse.by_period())
    source = warehouse.silver_log("feed")

    def append_and_run(df):
        source.append(df)
        stream_order_contents(
            output, source.read_stream(), warehouse.runner("contents")
        ).awaitTermination()

    append_and_run(orders(spark, IDS))
    with only_readable(["2024-03-01"], output):
        append_and_run(orders(spark, [24], landed=2).union(orders(spark, [25], 9.0)))
    assert (count_last_written_rows(output), output.row_count()) == (1, 61)
