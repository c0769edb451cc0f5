"""Tests that loads above the broadcast threshold minimize shuffles and writes of wide rows. All data is synthetic."""

import re
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    day,
    get_physical_plan,
    collect_sorted,
    scans_of,
    session_with_conf,
)
from tillhouse.operators.joins import lookup_by_partition
from tillhouse.operators.merge import is_new, target_column, join_target
from tillhouse.plans import facts
from tillhouse.plans.customers import customer_dimension, load_customer_dimension
from tillhouse.plans.star import read_star
from tillhouse.reports import audits
from tillhouse.retail import get_current_orders
from tillhouse.session import MIN_SLICE_ROWS_KEY
from tillhouse.sources.exports import write_to_landing
from tillhouse.sources.scratch import Scratch

ORDER_COUNT = 3000


@pytest.fixture
def large(spark, warehouse):
    """Return a warehouse whose silver orders and customer dimension are too large to broadcast."""
    session = session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"})
    warehouse = replace(warehouse, spark=session)
    dim_customers = customers(session, 5000).selectExpr(
        "customer_id + 1 AS dim_customer_key", "*"
    )
    customer_dimension(warehouse).table.create(dim_customers)
    write_silver_orders(warehouse, orders(session))
    return warehouse


@pytest.fixture
def writes():
    """Record the path and DataFrame of every Parquet write."""
    original_write = DataFrameWriter.parquet
    recorded_writes = []

    def record_and_write(writer, path, **options):
        recorded_writes.append((path, writer._df))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield recorded_writes


def customers(spark, count):
    return spark.range(count).selectExpr(
        "id AS customer_id", "md5(string(id)) || '@shop.test' AS email"
    )


def orders(spark):
    return spark.range(ORDER_COUNT).selectExpr(
        "id AS record_id",
        "id AS order_id",
        "id * 2 AS customer_id",
        "id % 3 AS product_id",
        "make_timestamp_ntz(2024, int(1 + id % 3), 1, 0, 0, 0) AS order_date",
        "2 AS quantity",
        "double(id % 7) AS total_amount",
        "timestamp_ntz'2025-01-01' AS landed_at",
    )


def write_silver_orders(warehouse, df):
    derived_cols = (
        "total_amount / 2 AS unit_price",
        "monthname(order_date) AS month_name",
        "'Low' AS order_category",
    )
    warehouse.silver("orders").overwrite(df.selectExpr("*", *derived_cols))


def get_last_write(writes, table):
    return [df for path, df in writes if path.startswith(f"{table.path}/")][-1]


def find_shuffles_with_column(df, column):
    """Return the plan of each shuffle whose schema contains the column, including as a struct field."""

    def find_exchanges(node):
        if node.nodeName() == "Exchange" and re.search(
            rf"\b{column}:", node.schema().catalogString()
        ):
            yield node.toString()
        for index in range(node.children().size()):
            yield from find_exchanges(node.children().apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        find_exchanges(
            plan.executedPlan()
            if get_physical_plan(df).startswith("AdaptiveSparkPlan")
            else plan
        )
    )


def test_incremental_load_shuffles_only_prefiltered_orders_and_matches_full_load(
    large, writes
):
    facts.load_fact_increment(large)
    corrected_cols = {
        "record_id": F.col("record_id") + ORDER_COUNT,
        "quantity": F.lit(9),
    }
    source_df = orders(large.spark).union(
        orders(large.spark).where("order_id % 5 < 4").withColumns(corrected_cols)
    )
    write_silver_orders(large, source_df)
    load_customer_dimension(large, day(2), customers=customers(large.spark, 5500))
    facts.load_fact_increment(large)
    fact = facts.fact_table(large)
    order_shuffles = [
        plan
        for plan in find_shuffles_with_column(get_last_write(writes, fact), "quantity")
        if "(order_id" in plan[:50]
    ]
    assert order_shuffles and all("_bits" in plan for plan in order_shuffles)
    facts.load_fact(large)
    assert collect_sorted(fact.read(2)) == collect_sorted(fact.read(3))


def test_deduplication_shuffles_only_orders_with_multiple_versions(strained):
    scratch = Scratch(strained)
    corrections = (
        orders(strained)
        .where("order_id < 100")
        .withColumn("record_id", F.col("record_id") + ORDER_COUNT)
    )
    order_versions = scratch.store(
        orders(strained).union(corrections).union(corrections).coalesce(1)
    )
    latest_df = get_current_orders(order_versions, "record_id", scratch=scratch)
    assert collect_sorted(latest_df) == collect_sorted(
        get_current_orders(order_versions, "record_id")
    )
    partition_ids = [
        pid for (pid,) in latest_df.select(F.spark_partition_id()).collect()
    ]
    assert partition_ids.count(0) == ORDER_COUNT - 100


def test_merge_prunes_unused_target_columns_and_skips_rebalance(large, writes):
    table = customer_dimension(large).table
    ids = large.spark.range(4000, 6000).toDF("customer_id")
    joined_df = join_target(ids, table.read(), ["customer_id"]).select(
        is_new(), target_column("dim_customer_key")
    )
    assert not find_shuffles_with_column(joined_df, "email")
    assert (
        collect_sorted(joined_df)
        == [(False, key) for key in range(4001, 5001)] + [(True, None)] * 1000
    )
    load_customer_dimension(large, day(2), customers=customers(large.spark, 5500))
    assert (
        "REBALANCE" not in get_physical_plan(get_last_write(writes, table))
        and table.row_count() == 5500
    )


@pytest.mark.parametrize("loaded", ["order_id >= 0", "order_id >= 10"])
def test_fact_upsert_writes_rows_once_and_preserves_target_only_orders(
    large, writes, loaded
):
    all_orders = large.silver("orders").read()
    fact = facts.fact_table(large)
    first_df = all_orders.where("order_id < 2000")
    second_df = all_orders.where(loaded).withColumn("quantity", F.lit(9))
    facts.load_fact(large, first_df)
    writes.clear()
    facts.load_fact(large, second_df)
    wide_writes = [
        path
        for path, df in writes
        if df.sparkSession is large.spark and "quantity" in df.columns
    ]
    assert len(wide_writes) == 1
    expected = second_df.union(first_df.where(f"NOT ({loaded})"))
    assert collect_sorted(fact.read(), "order_id", "quantity") == collect_sorted(
        expected, "order_id", "quantity"
    )


def test_fact_load_counts_orders_and_shuffles_ids_once(large):
    large.spark.conf.set(MIN_SLICE_ROWS_KEY, "20")
    facts.load_fact(large)
    with scans_of(large.silver("orders")) as silver_scans, scans_of(
        facts.fact_table(large)
    ) as fact_scans:
        facts.load_fact(large)
    # Silver scans: counts, IDs, hot customer keys, single- and multi-version orders. Fact scans: IDs and row count.
    assert (len(silver_scans), len(fact_scans)) == (5, 2)


def test_reload_handles_duplicates_nulls_and_empty_input_and_preserves_target_only_rows(
    large,
):
    fact = facts.fact_table(large)
    source_df = orders(large.spark)

    def reload(df):
        write_silver_orders(large, df)
        report = facts.load_fact(large)
        return (
            report.row_count,
            report.rules[0].checked_count,
            report.rules[0].failed_count,
        )

    assert reload(source_df.where("order_id < 2000")) == (2000, 2000, 0)
    null_cols = dict.fromkeys(["customer_id", "order_date", "quantity"], F.lit(None))
    corrections = source_df.where("order_id < 100").withColumns(
        null_cols | {"record_id": F.col("record_id") + ORDER_COUNT}
    )
    null_id_df = source_df.where("order_id < 7").withColumn("order_id", F.lit(None))
    assert reload(
        source_df.union(corrections).union(corrections).union(null_id_df)
    ) == (3000, 3207, 7)
    assert collect_sorted(fact.read().where("quantity IS NULL"), "order_id") == list(
        zip(range(100))
    )
    assert reload(source_df.union(source_df).where("order_id >= 10")) == (3000, 5980, 0)
    assert collect_sorted(fact.read().where("quantity IS NULL"), "order_id") == list(
        zip(range(10))
    )
    fact.append(large.spark.sql("SELECT bigint(NULL) AS order_id"))
    assert reload(source_df.union(null_id_df)) == (3001, 3007, 7)
    assert reload(source_df.limit(0)) == (3001, 0, 0)


def test_category_dimension_uses_all_rows_and_maps_null_to_unknown_member(large):
    category = F.expr(
        "CASE record_id WHEN 0 THEN 'High' WHEN 1 THEN NULL ELSE 'Low' END"
    )
    df = (
        large.silver("orders")
        .read()
        .withColumns({"order_category": category, "order_id": F.nullifzero("order_id")})
    )
    facts.load_fact(large, df)
    assert collect_sorted(facts.category_dimension(large).table.read()) == [
        (1, "0"),
        (2, "High"),
        (3, "Low"),
    ]
    assert collect_sorted(
        facts.fact_table(large).read().groupBy("dim_category_key").count()
    ) == [(1, 1), (3, 2998)]


def test_upsert_preserves_rows_written_after_covered_version(large):
    table = large.state("orders")
    source_df = large.silver("orders").read()
    table.create(source_df)
    covered_version = table.version()
    table.append(large.spark.sql("SELECT -1L AS order_id"))
    table.upsert(source_df, ["order_id"], keys_from=source_df, covered=covered_version)
    assert table.row_count() == ORDER_COUNT + 1


def test_customer_lookup_and_period_partitioning_share_one_shuffle(large, writes):
    facts.load_fact(large)
    shuffles = find_shuffles_with_column(
        get_last_write(writes, facts.fact_table(large)), "dim_category_key"
    )
    assert len(shuffles) == 1 and "REBALANCE" not in shuffles[0]


def test_lookup_by_partition_matches_left_join_and_distributes_hot_key(strained):
    skewed_df = strained.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 1, nullif(id % 400, 7)) AS key"
    )
    dimension = strained.range(300).selectExpr("int(id) AS key", "-id AS name")
    result = lookup_by_partition(
        skewed_df, dimension, ["key"], F.lit("one part"), skewed_df
    )
    assert collect_sorted(result) == collect_sorted(
        skewed_df.join(dimension, "key", "left")
    )
    assert (
        len(
            {
                pid
                for key, *_, pid in result.select("*", F.spark_partition_id()).collect()
                if key == 1
            }
        )
        > 1
    )


def get_shuffle_partition_counts(spark, report_fn, megabytes):
    """Return (key, partition count) for each shuffle on an ID column, with the input size mocked to `megabytes`."""
    df = (
        orders(spark)
        .withColumn("region_id", F.lit(1))
        .withColumn("order_id", F.expr("record_id div 2"))
    )
    with patch(
        "tillhouse.operators.sizes._input_sizes", return_value=[megabytes << 20]
    ):
        plan = get_physical_plan(report_fn(Scratch(spark).store(df)))
    return sorted(
        (key, int(count))
        for key, count in re.findall(r"hashpartitioning\((\w+_id)#.*?, (\d+)\)", plan)
    )


@pytest.mark.parametrize(("megabytes", "tasks"), [(400, 100), (4000, 1000)])
def test_order_lineage_shuffle_partitions_scale_with_input_size(
    spark, megabytes, tasks
):
    assert get_shuffle_partition_counts(spark, audits.order_lineage, megabytes) == [
        ("order_id", tasks)
    ]


@pytest.mark.parametrize(("megabytes", "tasks"), [(400, 100), (4000, 1000)])
def test_reconciliation_shuffle_partitions_scale_with_input_size(
    spark, megabytes, tasks
):
    assert get_shuffle_partition_counts(spark, audits.reconcile_orders, megabytes) == [
        ("order_id", tasks),
        ("record_id", tasks),
    ]


def test_read_star_does_not_shuffle_emails_with_order_rows(large):
    products = large.spark.range(5000).selectExpr(
        "id AS product_id", "md5(string(id)) AS product_name"
    )
    large.gold("dim_products").create(products.withColumn("is_current", F.lit(True)))
    facts.load_fact(large)
    star = read_star(large, "order_id", "email", "product_name")
    assert (
        len(find_shuffles_with_column(star, "order_id")) == 2
        and len(find_shuffles_with_column(star, "email")) == 1
    )
    assert collect_sorted(star.agg(*map(F.count, star.columns))) == [
        (ORDER_COUNT, 2500, ORDER_COUNT)
    ]


def get_compression_codecs(df):
    return {file.split(".")[-2] for file in df.inputFiles()}


def test_versioned_tables_use_zstd_compression(large):
    assert (
        get_compression_codecs(large.silver("orders").read())
        == get_compression_codecs(customer_dimension(large).table.read())
        == {"zstd"}
    )


def test_landing_files_and_logs_use_zstd_compression(spark, warehouse):
    log = warehouse.silver_log("feed")
    source = warehouse.source("orders")
    log.append(orders(spark))
    write_to_landing(orders(spark), source)
    assert (
        get_compression_codecs(log.read())
        == get_compression_codecs(spark.read.parquet(source))
        == {"zstd"}
    )


def test_fact_shuffle_includes_unit_price_only_when_not_derivable(large, writes):
    price_overrides = F.expr(
        "CASE order_id WHEN 1 THEN 99D WHEN 2 THEN NULL ELSE unit_price END"
    )
    source_df = large.silver("orders").read().withColumn("unit_price", price_overrides)
    fact = facts.fact_table(large)
    facts.load_fact(large, source_df)
    (shuffle,) = find_shuffles_with_column(
        get_last_write(writes, fact), "dim_category_key"
    )
    assert "struct(unit_price" in shuffle.partition("Union")[0]
    columns = ("order_id", "unit_price", "month_name")
    assert collect_sorted(fact.read(), *columns) == collect_sorted(source_df, *columns)
