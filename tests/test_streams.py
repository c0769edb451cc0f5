"""Streaming job behavior with late data, restarts and failures. All addresses are synthetic."""

from functools import partial

import pytest

from tests.support import day, delivered, failing_commit, collect_sorted
from tillhouse.plans.customers import customer_dimension
from tillhouse.plans.facts import fact_table
from tillhouse.plans.products import product_dimension
from tillhouse.retail import PRODUCT_RULES
from tillhouse.sources.schemas import create_local_df
from tillhouse.streaming.dedup import stream_distinct
from tillhouse.streaming.history import stream_history
from tillhouse.streaming.monitors import PriceJumpMonitor, monitor_product_rules
from tillhouse.streaming.order_gate import OrderCustomerJoiner
from tillhouse.streaming.upserts import stream_customers, stream_orders


@pytest.fixture
def run(warehouse):
    """Append a batch to each source, start the job from its checkpoint and wait. A ``None`` batch appends nothing."""

    def append_and_run(start_query, *batches):
        sources = [
            warehouse.silver_log(f"feed_{index}") for index in range(len(batches))
        ]
        for source, df in zip(sources, batches, strict=True):
            if df is not None:
                source.append(df)
        start_query(
            *[source.read_stream() for source in sources], warehouse.runner("job")
        ).awaitTermination()

    return append_and_run


def test_late_or_invalid_customer_row_does_not_overwrite_current_record(
    spark, warehouse, run
):
    dimension = customer_dimension(warehouse)
    make_customers = partial(
        delivered, spark, "customers", "customer_id email updated_at"
    )
    start_query = partial(stream_customers, dimension)
    run(
        start_query,
        make_customers((5, "New@a.example", day(5)), (6, "old@a.example", day(1))),
    )
    run(
        start_query,
        make_customers(
            (5, "late@a.example", day(4)),
            (5, "", day(9)),
            (6, "new@a.example", day(2)),
            (1, "@", day(1)),
        ),
    )
    assert collect_sorted(
        dimension.table.read(), "dim_customer_key", "customer_id", "email"
    ) == [
        (1, 5, "new@a.example"),
        (2, 6, "new@a.example"),
        (3, 1, "@"),
    ]


def test_fact_keeps_latest_record_by_landed_at_regardless_of_arrival_order(
    spark, warehouse, run
):
    fact = fact_table(warehouse)
    products = warehouse.gold("products")
    regions = warehouse.gold("regions")
    products.create(delivered(spark, "products", "product_id brand", (7, "Acorn")))
    regions.create(delivered(spark, "regions", "region_id region_name", (3, "North")))
    make_orders = partial(
        delivered, spark, "orders", "order_id product_id region_id landed_at"
    )
    start_query = partial(stream_orders, fact, products, regions)
    run(start_query, make_orders((1, 7, 3, day(5)), (2, 7, 3, day(5))))
    with failing_commit(fact):
        run(start_query, make_orders((1, 8, 4, day(4)), (2, 8, None, day(6))))
    run(start_query, None)
    assert collect_sorted(fact.read(), "order_id", "brand", "region_name") == [
        (1, "Acorn", "North"),
        (2, None, None),
    ]


def test_emits_each_distinct_row_once_despite_hash_collisions(spark, warehouse, run):
    """Spark's hash functions skip nulls, so (null, 1) and (1, null) collide."""
    output = warehouse.silver("distinct_rows")
    run(
        partial(stream_distinct, output),
        create_local_df(spark, [(None, 1), (None, 1), (2, 2)], "a int, b int"),
    )
    run(
        partial(stream_distinct, output),
        create_local_df(spark, [(None, 1), (1, None), (2, 2), (2, 3)], "a int, b int"),
    )
    assert collect_sorted(output.read(1)) == [(None, 1), (2, 2)]
    assert collect_sorted(output.read_changed_parts(1, 2)[1]) == [(1, None), (2, 3)]


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, warehouse):
    output = warehouse.silver("distinct_rows")
    source = warehouse.silver_log("feed")
    for attempt in (1, 2):
        source.append(create_local_df(spark, [(attempt,)], "a int"))
        stream_distinct(
            output, source.read_stream(), warehouse.runner(f"attempt_{attempt}")
        ).awaitTermination()
    assert collect_sorted(output.read()) == [(1,), (2,)]


def test_running_streams_stage_valid_rows_and_count_rule_failures(
    spark, warehouse, tmp_path
):
    source = warehouse.silver_log("products")
    dimension = product_dimension(warehouse)
    source.append(
        delivered(
            spark,
            "products",
            "product_id product_name",
            (1, ""),
            (2, None),
            (None, None),
        )
    )
    runner = warehouse.runner("history", "100 milliseconds")
    staging_path = str(tmp_path / "stage")
    queries = stream_history(
        source.read_stream(), PRODUCT_RULES, staging_path, dimension, runner
    )
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert queries[0].recentProgress[0].observedMetrics["failed_rules"].asDict() == {
        "rule1": 1,
        "rule2": 2,
    }
    assert (
        collect_sorted(spark.read.parquet(staging_path), "product_id")
        == collect_sorted(dimension.table.read(), "product_id")
        == [(1,)]
    )


def test_rule_monitor_adds_late_rows_to_their_windows(spark, warehouse, run):
    metrics = warehouse.gold("windows")
    make_products = partial(
        delivered, spark, "products", "product_id product_name landed_at"
    )
    start_query = partial(monitor_product_rules, metrics, window_days=2)
    run(start_query, make_products(*[(1, "Lamp", day(10))] * 19))
    run(start_query, make_products((None, None, day(9))))
    assert collect_sorted(metrics.read()) == [
        (day(8), 1, 1, 1, 1, True),
        (day(9), 20, 1, 1, 1, False),
        (day(10), 19, 0, 0, 0, False),
    ]


def test_price_alert_is_emitted_exactly_once_after_failure_and_restart(
    spark, warehouse, run
):
    monitor = PriceJumpMonitor(warehouse.gold("alerts"), warehouse.state("prices"))
    make_products = partial(
        delivered, spark, "products", "record_id product_id price updated_at"
    )
    run(monitor.start, make_products((1, 1, 10.0, day(5)), (2, 2, 10.0, day(5))))
    with failing_commit(monitor.accepted):
        run(
            monitor.start,
            make_products(
                (3, 1, 99.0, day(4)),
                (4, 1, 12.0, day(6)),
                (4, 1, 12.0, day(6)),
                (5, 2, 1.0, day(1)),
            ),
        )
    run(monitor.start, make_products((6, 1, 14.39, day(7)), (7, 2, 8.0, day(7))))
    assert collect_sorted(
        monitor.alerts.read(), "record_id", "old_price", "new_price"
    ) == [(4, 10.0, 12.0), (7, 10.0, 8.0)]


def test_orders_are_buffered_for_lagging_customer_stream_across_failure(
    spark, warehouse, run
):
    joiner = OrderCustomerJoiner(
        warehouse.silver("released"),
        warehouse.state("held"),
        warehouse.state("arrivals"),
    )
    make_orders = partial(delivered, spark, "orders", "record_id customer_id landed_at")
    make_customers = partial(delivered, spark, "customers", "customer_id landed_at")
    initial_orders = [
        (1, 1, day(1)),
        (2, 2, day(2)),
        (3, 3, day(2)),
        (4, 1, day(20)),
        (5, None, day(20)),
    ]
    run(joiner.start, make_orders(*initial_orders), make_customers((1, day(1))))
    assert collect_sorted(joiner.held.read(), "record_id") == [(2,), (3,), (5,)]
    with failing_commit(joiner.held):
        run(
            joiner.start,
            make_orders(*initial_orders[3:]),
            make_customers((2, day(9)), (3, day(10))),
        )
    run(joiner.start, None, None)
    joiner.finish()
    assert collect_sorted(
        joiner.released.read(), "record_id", "status", "released_at"
    ) == [
        (1, "ready", day(1)),
        (2, "waited", day(9)),
        (3, "timed_out", day(9)),
        (4, "ready", day(20)),
        (5, "timed_out", day(27)),
    ]
