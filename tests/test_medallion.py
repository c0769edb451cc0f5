"""End-to-end tests of the medallion pipeline and its CLI. All names and addresses are synthetic."""

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import day, failing_commit, collect_sorted
from tillhouse.cli import main
from tillhouse.plans.customers import (
    CustomerLoadMode,
    customer_dimension,
    customer_history,
)
from tillhouse.plans.facts import fact_table, load_fact
from tillhouse.plans.lineage import column_lineage
from tillhouse.plans.medallion import (
    LoadOptions,
    Step,
    read_rule_log,
    read_run_log,
    run_medallion,
)
from tillhouse.plans.star import read_star
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.directory import all_queries
from tillhouse.queries.medallion import column_lineage_report
from tillhouse.session import run_concurrently

# Source columns as exported by a shop system: string IDs, plain dates and no audit timestamps.
COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "total_amount",
    ),
    "customers": ("customer_id", "first_name", "last_name", "email", "city", "state"),
    "products": ("product_id", "product_name", "category", "brand", "price"),
    "regions": ("region_id", "region"),
}
INITIAL_FILES = {
    "orders": [
        ("O1", "C1", "P1", date(2022, 5, 1), 2, 20.0),
        ("O2", "C0", "P1", date(2023, 5, 1), 1, 10.0),
    ],
    "customers": [("C1", "ann", "LEE", "Ann@Shop.example", "ash", "vale")],
    "products": [("P1", "Lamp", "Home", "Acorn", 10.0)],
    "regions": [("R1", "North")],
}
INCREMENTAL_FILES = {
    "orders": [
        ("O3", "C1", "P1", date(2024, 5, 1), 1, 1.0),
        ("O3", "C1", "P9", date(2024, 5, 1), 1, 15.0),
    ],
    "customers": [
        ("C0", "bo", "ek", "bo@b.example", "elm", "vale"),
        ("C1", "ann", "lee", "a@b.example", "oak", "x"),
    ],
    "products": [("P1", "Lamp", "Garden", "Acorn", 10.0)],
}


def write_source_files(warehouse, file_stem, rows_by_dataset, modified_at=None):
    for dataset, rows in rows_by_dataset.items():
        source_dir = Path(warehouse.source(dataset))
        source_dir.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(COLUMNS[dataset], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records), source_dir / f"{file_stem}.parquet"
        )
        if modified_at:
            os.utime(
                source_dir / f"{file_stem}.parquet", (modified_at.timestamp(),) * 2
            )


@pytest.mark.parametrize("incremental", [False, True])
def test_next_run_recovers_from_failed_fact_commit(warehouse, incremental):
    options = LoadOptions(
        track_product_changes=True,
        products_by_load_time=True,
        incremental_fact=incremental,
    )
    fact = fact_table(warehouse)
    customers = customer_dimension(warehouse).table
    write_source_files(warehouse, "first", INITIAL_FILES)
    run_medallion(warehouse, load_time=day(1).replace(year=2020), options=options)
    write_source_files(warehouse, "second", INCREMENTAL_FILES)
    with failing_commit(fact):
        run_medallion(warehouse, load_time=day(2), options=options)
    assert collect_sorted(fact.read(), "order_id", "dim_customer_key") == [
        ("O1", 1),
        ("O2", None),
    ]
    keys_after_failure = collect_sorted(
        customers.read(), "dim_customer_key", "customer_id"
    )

    reports = run_medallion(warehouse, load_time=day(2), options=options)
    assert (
        collect_sorted(customers.read(), "dim_customer_key", "customer_id")
        == keys_after_failure
        == [(1, "C1"), (2, "C0")]
    )
    assert collect_sorted(
        read_star(
            warehouse, "order_id", "full_name", "city", "category", "discounted_price"
        )
    ) == [
        ("O1", "Ann Lee", "Oak", "Garden", 9.0),
        ("O2", "Bo Ek", "Elm", "Garden", 9.0),
        ("O3", "Ann Lee", "Oak", None, None),
    ]
    point_in_time_df = read_star(
        warehouse, "order_id", "category", products_as_ordered=True
    )
    assert collect_sorted(point_in_time_df) == [
        ("O1", "Home"),
        ("O2", "Home"),
        ("O3", None),
    ]
    row_counts = {report.table: report.row_count for report in reports}
    assert (
        row_counts["bronze_orders"],
        row_counts["silver_products"],
        row_counts["dim_products"],
    ) == (4, 2, 2)
    assert (
        dict(
            collect_sorted(
                read_run_log(warehouse).where("run_no = 2"), "table_name", "row_count"
            )
        )
        == row_counts
    )
    written_order_ids = collect_sorted(fact.read_changed_parts(1, 2)[1], "order_id")
    assert written_order_ids == (
        [("O2",), ("O3",)] if incremental else [("O1",), ("O2",), ("O3",)]
    )
    assert collect_sorted(
        read_rule_log(warehouse).where("rule_name = 'rule2'"), "run_no", "checked_count"
    ) == [(1, 1), (2, 1)]


def test_restart_reuses_completed_job_results_and_next_run_reloads(warehouse):
    order = INITIAL_FILES["orders"][0]
    customer = INITIAL_FILES["customers"][0]
    rows_by_dataset = {
        "orders": [
            order,
            order,
            (None, *order[1:]),
            ("O2", None, None, None, None, None),
        ],
        "customers": [
            customer,
            customer,
            (None, *customer[1:]),
            ("C2", "", None, None, None, None),
        ],
    }
    tables = [
        warehouse.silver("orders"),
        warehouse.silver("customers"),
        customer_dimension(warehouse).table,
    ]
    write_source_files(warehouse, "first", rows_by_dataset)
    partial_run_reports = run_medallion(
        warehouse, rows_by_dataset, load_time=day(1), steps=set(Step) - {Step.FACT}
    )
    warehouse.spark.sql(f"DROP TABLE {tables[1].name}")

    assert (
        run_medallion(warehouse, rows_by_dataset, load_time=day(1))[:-1]
        == partial_run_reports
    )
    assert [table.version().number for table in tables] == [1, 1, 1]
    assert collect_sorted(warehouse.spark.table(tables[1].name), "customer_id") == [
        ("C1",)
    ]
    assert collect_sorted(
        fact_table(warehouse).read(), "order_id", "dim_customer_key"
    ) == [("O1", 1), ("O2", None)]
    rule_counts = collect_sorted(
        read_rule_log(warehouse), "rule_name", "checked_count", "failed_count"
    )
    assert rule_counts == [("customer_id", 4, 1), ("email", 2, 1), ("order_id", 4, 1)]

    run_medallion(
        warehouse, rows_by_dataset, load_time=day(1), steps=set(Step) - {Step.FACT}
    )
    assert [table.version().number for table in tables] == [2, 2, 2]


def test_restart_reruns_jobs_with_changed_files_tables_or_settings(warehouse):
    silver = warehouse.silver("customers")
    dimension = customer_dimension(warehouse).table

    def restart(load_day):
        run_medallion(
            warehouse,
            ["customers"],
            load_time=day(load_day),
            steps=set(Step) - {Step.FACT},
        )
        return silver.version().number, collect_sorted(
            dimension.read(), "customer_id", "update_date"
        )

    write_source_files(warehouse, "first", INITIAL_FILES)
    with failing_commit(dimension):
        restart(1)
    assert restart(1) == (1, [("C1", day(1))])
    assert restart(2) == (1, [("C1", day(2))])
    write_source_files(warehouse, "second", INCREMENTAL_FILES)
    assert restart(2) == (2, [("C0", day(2)), ("C1", day(2))])
    silver.overwrite(silver.read().limit(0))
    assert (
        restart(2) == (4, [("C0", day(2)), ("C1", day(2))]) and silver.row_count() == 2
    )


def test_incremental_fact_load_matches_full_refresh(warehouse):
    fact = fact_table(warehouse)
    options = LoadOptions(CustomerLoadMode.REFRESH, incremental_fact=True)

    def make_order(number, amount, quantity=1):
        return f"O{number}", f"C{number}", "P1", date(2024, number, 1), quantity, amount

    def make_customer(number, email):
        return f"C{number}", "ann", "lee", email, "ash", "vale"

    def load_and_get_written_ids(file_stem, modified_day, **rows_by_dataset):
        previous_version = fact.version().number
        write_source_files(warehouse, file_stem, rows_by_dataset, day(modified_day))
        run_medallion(warehouse, ["orders", "customers"], options=options)
        incremental_rows = collect_sorted(fact.read())
        load_fact(warehouse)
        assert incremental_rows == collect_sorted(fact.read())
        return [
            order_id
            for (order_id,) in collect_sorted(
                fact.read_changed_parts(previous_version, previous_version + 1)[1],
                "order_id",
            )
        ]

    write_source_files(warehouse, "oldest", {"orders": [make_order(1, 20.0)]}, day(10))
    initial_customers = [
        make_customer(1, "a@b.example"),
        make_customer(3, "c@d.example"),
    ]
    load_and_get_written_ids(
        "newest",
        20,
        orders=[make_order(2, 10.0), make_order(3, 30.0), make_order(4, 30.0)],
        customers=initial_customers,
    )
    late_orders = [make_order(5, 30.0), make_order(1, 20.0, quantity=2)]
    assert load_and_get_written_ids(
        "back-dated order and correction", 15, orders=late_orders
    ) == ["O1", "O5"]
    assert load_and_get_written_ids(
        "cut-offs move", 21, orders=[make_order(6, 1.0), make_order(7, 1.0)]
    ) == ["O2", "O6", "O7"]
    assert load_and_get_written_ids(
        "customer leaves", 22, customers=[make_customer(3, "invalid")]
    ) == ["O3"]


def test_customer_history_handles_late_records_failures_and_reruns(warehouse):
    history = customer_history(warehouse).table

    def run_pipeline(city=None, modified_day=None):
        if city:
            write_source_files(
                warehouse,
                city,
                {"customers": [("C1", "ann", "lee", "a@b.example", city, "vale")]},
                day(modified_day),
            )
        run_medallion(
            warehouse, ["customers"], options=LoadOptions(customer_history=True)
        )

    run_pipeline("oak", 9)
    with failing_commit(history):
        run_pipeline("ash", 5)
    for _ in range(2):
        run_pipeline()
    assert collect_sorted(history.read(), "city", "is_current") == [
        ("Ash", False),
        ("Oak", True),
    ]
    assert history.version().number == 2


def test_cli_loads_queries_checks_and_compacts(warehouse, capsys):
    def run_cli(*args):
        exit_code = main(
            [*args, "--root", warehouse.root, "--namespace", warehouse.namespace]
        )
        return exit_code, capsys.readouterr().out

    write_source_files(warehouse, "first", INITIAL_FILES)
    assert run_cli("ingest", "--datasets", "orders") == (
        0,
        "orders: 2 rows added, 2 in all\n",
    )
    assert "dim_" not in run_cli("run", "--steps", "bronze", "silver")[1]
    assert run_cli("run", "--steps", "dimensions", "fact")[1].splitlines() == [
        "dim_customers: 1 rows",
        "dim_products: 1 rows",
        "  rule2: 0 of 1 products dropped",
        "fact_orders: 2 rows",
        "  order_id: 0 of 2 orders dropped",
    ]
    assert (read_run_log(warehouse).count(), read_rule_log(warehouse).count()) == (
        11,
        5,
    )
    assert "Acorn" in run_cli("report", "customers")[1]
    assert (
        "|30.0 "
        in run_cli(
            "sql",
            f"SELECT sum(total_amount) FROM {warehouse.namespace}_gold.fact_orders",
        )[1]
    )
    assert run_cli("check")[0] == 0
    assert ("category", "category") in collect_sorted(
        column_lineage(warehouse), "gold_column", "bronze_column"
    )

    fact = fact_table(warehouse)
    fact.append(fact.read())
    exit_code, output = run_cli("check")
    assert exit_code == 1 and "one_row_per_order: 4 of 4 fail" in output
    assert run_cli("compact", "--most-writes", "1") == (0, f"{fact.path}\n")


def test_cli_replays_exports_and_runs_built_in_queries(
    spark, warehouse, odd_exports, capsys
):
    warehouse_args = ["--root", warehouse.root, "--namespace", warehouse.namespace]
    main(
        [
            "replay",
            *warehouse_args,
            "--exports",
            odd_exports,
            "--datasets",
            "regions",
            "--load-times",
            "2026-02-01",
        ]
    )
    main(
        [
            "query",
            "silver_regions",
            "--exports",
            odd_exports,
            "--output",
            f"{warehouse.root}/out",
        ]
    )
    assert (
        collect_sorted(spark.read.parquet(f"{warehouse.root}/out"))
        == collect_sorted(warehouse.silver("regions").read())
        != []
    )
    capsys.readouterr()
    main(["queries"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_lineage_traces_gold_columns_to_bronze(spark, odd_exports):
    lineage_df = column_lineage_report(spark, odd_exports)
    paths = collect_sorted(
        lineage_df,
        "gold_table",
        "gold_column",
        "silver_column",
        "bronze_table",
        "bronze_column",
    )

    def get_sources(table, column):
        return [path[2:] for path in paths if path[:2] == (f"gold.{table}", column)]

    assert get_sources("fact_orders", "unit_price") == [
        ("unit_price", "bronze.orders", "quantity"),
        ("unit_price", "bronze.orders", "total_amount"),
    ]
    assert get_sources("dim_customers", "domains") == [
        ("domains", "bronze.customers", "email")
    ]
    assert get_sources("dim_customers", "create_date") == [(None, None, None)]
    assert [path[1] for path in get_sources("fact_orders", "dim_customer_key")] == [
        "bronze.customers",
        "bronze.orders",
    ]
    emails = pq.read_table(f"{odd_exports}/raw_customers.parquet")["email"]
    email_counts = collect_sorted(
        lineage_df.where("gold_column = 'email'"), "bronze_rows", "bronze_filled"
    )
    assert email_counts == [(len(emails), len(emails) - emails.null_count)]


def test_bronze_changes_affect_exactly_the_gold_columns_in_lineage(spark):
    def build_warehouse(quantity, last_name, brand):
        warehouse = Warehouse.scratch(spark)
        rows_by_dataset = {
            "orders": [("O1", "C1", "P1", date(2024, 5, 1), quantity, 20.0)],
            "customers": [("C1", "ann", last_name, "a@b.example", "ash", "vale")],
            "products": [("P1", "Lamp", "Home", brand, 10.0)],
        }
        write_source_files(warehouse, "first", rows_by_dataset, day(1))
        run_medallion(warehouse, rows_by_dataset, load_time=day(2))
        return warehouse

    baseline, modified = run_concurrently(
        spark,
        lambda: build_warehouse(1, "lee", "Acorn"),
        lambda: build_warehouse(2, "ek", "Birch"),
    )
    changed_columns = set()
    for table in ("fact_orders", "dim_customers", "dim_products", "dim_order_category"):
        # record_id is derived from the source file path, which differs between the two warehouses.
        before, after = (
            warehouse.gold(table).read().drop("record_id").first().asDict()
            for warehouse in (baseline, modified)
        )
        changed_columns |= {
            (f"gold.{table}", column)
            for column in before
            if before[column] != after[column]
        }
    lineage_df = column_lineage(baseline)
    downstream_df = lineage_df.where(
        "bronze_column IN ('quantity', 'last_name', 'brand')"
    )
    assert (
        set(collect_sorted(downstream_df, "gold_table", "gold_column"))
        == changed_columns
        and len(changed_columns) == 5
    )
    assert collect_sorted(
        lineage_df.where("gold_column = 'valid_from'"), "bronze_column"
    ) == [("updated_at",)]


def test_lineage_reflects_load_options_and_rejects_unmapped_column(warehouse):
    write_source_files(warehouse, "first", INITIAL_FILES)
    run_medallion(
        warehouse, ["products"], options=LoadOptions(products_by_load_time=True)
    )
    assert collect_sorted(
        column_lineage(warehouse).where("gold_column = 'valid_from'"), "silver_column"
    ) == [(None,)]
    table = warehouse.gold("dim_products")
    table.overwrite(table.read().selectExpr("*", "1 AS loyalty"))
    with pytest.raises(LookupError, match="loyalty"):
        column_lineage(warehouse)
