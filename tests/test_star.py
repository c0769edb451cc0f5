"""Star schema integrity checks, repair and reports. All addresses are synthetic."""

from datetime import date

from tests.support import TABLE_SCHEMAS, at, day, delivered, collect_sorted
from tillhouse.plans.facts import fact_table
from tillhouse.plans.repair import StarSchema, repair_star
from tillhouse.plans.star import check_star
from tillhouse.reports.gold import customer_sales, region_sales
from tillhouse.sources.schemas import create_local_df

GOLD_TABLES = ("fact_orders", "dim_customers", "dim_products", "dim_order_category")
FACT = "order_id dim_customer_key dim_product_key dim_category_key"
VERSION_COLUMNS = "product_id valid_from valid_to is_current"


def table(spark, name, columns, *rows):
    schema = TABLE_SCHEMAS[f"star_{name}"]
    records = [
        dict(zip(columns.split(), row, strict=True), row_id=index)
        for index, row in enumerate(rows)
    ]
    return create_local_df(
        spark,
        [
            [row.get(field.split()[0]) for field in schema.split(", ")]
            for row in records
        ],
        schema,
    )


def create_corrupt_star(spark):
    orders = [
        (1, 10, 5, "Low"),
        (2, 10, 5, "Low"),
        (2, 20, 5, "High"),
        (3, 10, 5, "Low"),
        (4, 99, 6, None),
    ]
    fact = [
        (1, 1, 5, 1),
        (2, 1, 5, 1),
        (3, 1, 5, 1),
        (3, 1, 5, 1),
        (7, 50, 6, 9),
        (None, None, None, None),
    ]
    versions = [
        (5, day(1), day(9), True),
        (5, day(3), day(3), False),
        (5, day(3), day(4), None),
    ]
    return StarSchema(
        table(
            spark,
            "silver_orders",
            "order_id customer_id product_id order_category",
            *orders,
        ),
        table(spark, "fact_orders", FACT, *fact),
        table(
            spark,
            "dim_customers",
            "dim_customer_key customer_id city",
            (1, 10, "a"),
            (2, 10, "b"),
            (1, 20, "c"),
        ),
        table(spark, "dim_products", VERSION_COLUMNS, *versions),
        table(
            spark,
            "dim_categories",
            "dim_category_key order_category",
            (1, "Low"),
            (1, "Medium"),
            (2, "High"),
        ),
    )


def test_checks_detect_violations_and_in_place_repair_is_idempotent(spark, warehouse):
    orders, *gold_dfs = create_corrupt_star(spark)
    warehouse.silver("orders").create(orders)
    for name, df in zip(GOLD_TABLES, gold_dfs, strict=True):
        warehouse.gold(name).create(df)
    assert collect_sorted(check_star(warehouse)) == [
        ("category_keys_resolve", 5, 1),
        ("category_keys_unique", 3, 2),
        ("customer_keys_resolve", 5, 1),
        ("customer_keys_unique", 3, 2),
        ("one_row_per_customer", 3, 2),
        ("one_row_per_order", 6, 3),
        ("product_histories_unbroken", 1, 1),
        ("product_keys_resolve", 5, 1),
        ("silver_orders_reach_fact", 5, 1),
    ]

    snapshots = []
    for _ in range(2):
        repair = repair_star(
            warehouse,
            StarSchema(orders, *[warehouse.gold(name).read() for name in GOLD_TABLES]),
        )
        snapshots.append(
            [
                collect_sorted(output.read())
                for output in (*map(warehouse.gold, GOLD_TABLES), *repair[:2])
            ]
        )
    assert snapshots[0] == snapshots[1]
    fact, customers, products, _ = (warehouse.gold(name).read() for name in GOLD_TABLES)
    assert collect_sorted(fact, *FACT.split()) == [
        (1, 1, 5, 1),
        (2, 51, 5, 2),
        (3, 1, 5, 1),
        (4, None, None, None),
    ]
    assert collect_sorted(customers, "dim_customer_key", "customer_id", "city") == [
        (1, 10, "b"),
        (51, 20, "c"),
    ]
    assert collect_sorted(products, "row_id", "valid_to", "is_current") == [
        (0, day(3), False),
        (2, None, True),
    ]
    assert collect_sorted(repair.actions.read()) == [
        (2, "mended"),
        (3, "mended"),
        (4, "restored"),
    ]
    assert collect_sorted(repair.set_aside.read(), "order_id") == [(None,), (7,)]


def test_sales_reports_depend_only_on_star_schema_and_regions(spark, warehouse):
    q1_end = at("2024-03-31 23:59:59")
    q2_start = at("2024-04-01")
    sales = [
        (1, 5, 1, q1_end, 1, 0.1),
        (1, 5, 1, q2_start, 2, 0.2),
        (1, 6, 9, q2_start, None, 0.3),
        (1, None, 1, None, 1, 7.0),
        (2, 6, 1, q2_start, 1, -4.0),
        (None, 5, 1, q2_start, 1, 9.0),
    ]
    schema = "dim_customer_key long, dim_product_key long, region_id long, order_date timestamp_ntz, quantity int"
    fact_table(warehouse).create(
        create_local_df(spark, sales, f"{schema}, total_amount double")
    )
    customers = table(
        spark,
        "dim_customers",
        "dim_customer_key customer_id",
        (1, 10),
        (2, 20),
        (3, 30),
    )
    warehouse.gold("dim_customers").create(customers)
    brands = [(5, "Old", False), (5, "birch", True), (6, "Cedar", True)]
    warehouse.gold("dim_products").create(
        table(spark, "dim_products", "product_id brand is_current", *brands)
    )
    warehouse.silver("regions").create(
        delivered(spark, "regions", "region_id region_name", (1, "Old"), (1, "North"))
    )

    assert collect_sorted(customer_sales(warehouse).drop("email")) == [
        (10, 4, 2, 4, 7.6, q1_end, q2_start, "Cedar"),
        (20, 1, 1, 1, -4.0, q2_start, q2_start, "Cedar"),
        (30, 0, 0, 0, 0.0, None, None, None),
    ]
    assert collect_sorted(region_sales(warehouse)) == [
        (None, None, date(2024, 4, 1), 1, 0, 1, 0.0, 0.3, 0.0),
        (1, "North", None, 1, 0, 0, 0.0, 0.0, 7.0),
        (1, "North", date(2024, 1, 1), 1, 1, 0, 0.1, 0.0, 0.0),
        (1, "North", date(2024, 4, 1), 3, 1, 1, -4.0, 0.2, 9.0),
    ]
