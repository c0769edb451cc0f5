"""Test report edge cases on small inputs against hand-calculated results. All addresses are synthetic."""

from datetime import date, timedelta
from functools import partial

import pytest

from tests.support import at, day, delivered, collect_sorted
from tillhouse.models.elasticity import estimate_price_elasticity
from tillhouse.reports import audits, customers, history, products, sales
from tillhouse.sources.exports import build_delivery_schedule

ONE_MICROSECOND = timedelta(microseconds=1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def orders(spark):
    """Return a factory that builds one order per row, with sequential IDs starting at 1."""

    def make_orders(columns, *rows):
        return delivered(
            spark,
            "orders",
            f"order_id {columns}",
            *[(n, *row) for n, row in enumerate(rows, 1)],
        )

    return make_orders


@pytest.fixture
def catalogue(spark):
    """Return a factory that builds product records that pass the quality rules."""

    def make_products(columns, *rows):
        return delivered(
            spark,
            "products",
            f"product_name product_id {columns}",
            *[("Lamp", *row) for row in rows],
        )

    return make_products


@pytest.fixture
def people(spark):
    return partial(delivered, spark, "customers")


def test_regional_yoy_growth_requires_positive_prior_year_revenue(spark, orders):
    yearly_amounts = [(2020, 10.0), (2021, 15.0), (2023, -5.0), (2024, 5.0)]
    rows = [(1, at(f"{year}-06-01"), 7, amount) for year, amount in yearly_amounts]
    rows += [(9, None, 7, 1.0), (None, None, None, 2.0)]
    regions_df = delivered(spark, "regions", "region_id region_name", (1, "North"))
    report_df = sales.summarize_by_region_and_year(
        orders("region_id order_date customer_id total_amount", *rows), regions_df
    )
    assert collect_sorted(report_df.drop("region_name", "units")) == [
        (None, None, 2, 1, 3.0, None),
        (1, 2020, 1, 1, 10.0, None),
        (1, 2021, 1, 1, 15.0, 1.5),
        (1, 2023, 1, 1, -5.0, None),
        (1, 2024, 1, 1, 5.0, None),
    ]


def test_rollup_and_cube_distinguish_totals_from_null_groups(spark, orders, catalogue):
    orders_df = orders(
        "order_date total_amount", (day(1), 1.0), (day(2), None), (None, 4.0)
    )
    rollup_df = sales.build_calendar_rollup(orders_df).where(
        "level IN ('year', 'total')"
    )
    assert collect_sorted(rollup_df, "level", "year", "order_count", "avg_amount") == [
        ("total", None, 3, 2.5),
        ("year", None, 1, 4.0),
        ("year", 2024, 2, 1.0),
    ]
    cube_df = sales.build_sales_cube(
        orders_df, catalogue(""), delivered(spark, "regions", "region_id")
    ).where("totalled >= 6")
    assert collect_sorted(cube_df, "totalled", "year", "revenue") == [
        (6, None, 4.0),
        (6, 2024, 1.0),
        (7, None, 5.0),
    ]


def test_amount_at_threshold_falls_in_higher_category(orders):
    report_df = sales.summarize_by_order_category(
        orders("total_amount", (1.0,), (2.0,), (3.0,), (4.0,), (None,))
    )
    assert collect_sorted(report_df.drop("month_start")) == [
        ("High", 3, 7.0, 0.6),
        ("Low", 1, 1.0, 0.2),
        ("Medium", 1, 2.0, 0.2),
    ]


def test_tied_top_orders_share_a_rank(orders):
    orders_df = orders(
        "order_date total_amount",
        *[(day(1), amount) for amount in (5.0, 9.0, 5.0, 1.0, None)],
        (None, 99.0),
    )
    top_orders_df = sales.get_top_orders_per_year(orders_df, ranks=2)
    assert collect_sorted(top_orders_df, "order_id", "order_value_rank_year") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_rolling_totals_span_7_and_28_days_and_ytd_resets(orders):
    orders_df = orders(
        "region_id order_date total_amount",
        (1, at("2023-12-31"), 1.0),
        (1, day(1), 2.0),
    )
    trend_rows = collect_sorted(
        sales.compute_daily_trend(orders_df, date(2023, 12, 31), date(2024, 1, 29))
    )
    assert len(trend_rows) == 30
    assert [trend_rows[i][4:] for i in (0, 6, 7, 27, 28, 29)] == [
        (1.0, 1.0, 1.0),
        (3.0, 3.0, 2.0),
        (2.0, 3.0, 2.0),
        (0.0, 3.0, 2.0),
        (0.0, 2.0, 2.0),
        (0.0, 0.0, 2.0),
    ]


def test_tied_customers_rank_by_id_and_domains_count_non_buyers(orders, people):
    orders_df = orders(
        "customer_id total_amount", (2, 0.1), (2, 0.2), (1, 0.3), (9, 50.0)
    )
    customers_df = people(
        "customer_id email",
        (1, "A@x.example"),
        (2, "b@X.example"),
        (3, "c@y.example"),
        (9, "invalid"),
    )
    assert collect_sorted(
        customers.get_top_customers_by_revenue(orders_df, customers_df),
        "rank_no",
        "customer_id",
    ) == [(1, 1), (2, 2)]
    assert collect_sorted(
        customers.summarize_by_email_domain(orders_df, customers_df)
    ) == [("x.example", 2, 2, 3, 0.6), ("y.example", 1, 0, 0, 0.0)]


def test_cohorts_sequences_and_recency_use_calendar_days(orders):
    midnight = at("2024-02-01")
    rows = [
        (1, midnight - ONE_MICROSECOND, 1.0),
        (1, midnight, None),
        (1, midnight, 2.0),
        (2, day(1), 4.0),
        (2, None, 8.0),
    ]
    orders_df = orders("customer_id order_date total_amount", *rows)
    assert collect_sorted(customers.compute_cohort_retention(orders_df)) == [
        (JANUARY, 0, 2, 2, 1.0, 5.0),
        (JANUARY, 1, 2, 1, 0.5, 2.0),
    ]
    sequence_df = customers.build_order_sequence(orders_df).drop(
        "customer_id", "order_date"
    )
    assert collect_sorted(sequence_df) == [
        (1, 1, None, 1.0),
        (2, 2, 1, 1.0),
        (3, 3, 0, 3.0),
        (4, 1, None, 4.0),
    ]
    assert collect_sorted(customers.compute_rfm_segments(orders_df, FEBRUARY)) == [
        (1, 1, 1, 1.0, "Medium", "High", "Medium"),
        (2, 31, 1, 4.0, "High", "High", "High"),
    ]


def test_product_starting_at_80_or_95_percent_falls_in_next_abc_class(orders):
    orders_df = orders(
        "product_id total_amount",
        (1, 80.0),
        (3, 7.5),
        (2, 7.5),
        (4, 5.0),
        (5, -1.0),
        (None, 9.0),
    )
    assert collect_sorted(products.assign_abc_classes(orders_df).drop("revenue")) == [
        (1, 1, 0.8, "A"),
        (2, 2, 0.875, "B"),
        (3, 3, 0.95, "B"),
        (4, 4, 1.0, "C"),
    ]


def test_product_reports_handle_ties_unknown_products_and_half_cent_rounding(
    orders, catalogue
):
    rows = [
        (product_id, 1, day(1), units, 5.0)
        for product_id, units in ((2, 3), (1, 2), (9, 1))
    ]
    orders_df = orders("product_id region_id order_date quantity total_amount", *rows)
    products_df = catalogue("brand price", (1, "Acorn", 0.05), (2, None, 10.0))
    assert collect_sorted(
        products.get_top_per_region_and_quarter(orders_df, products_df, count=1),
        "product_id",
    ) == [(1,)]
    assert collect_sorted(
        products.summarize_by_brand_and_price_category(orders_df, products_df)
    ) == [
        (None, None, 0, 1, 1, 5.0),
        (None, "High", 1, 1, 3, 5.0),
        ("Acorn", "Medium", 1, 1, 2, 5.0),
    ]
    assert collect_sorted(
        products.compute_discount_cost_by_brand(orders_df, products_df)
    ) == [
        (None, "Yes", 3, 30.0, 27.0, 3.0),
        ("Acorn", "No", 2, 0.1, 0.1, 0.0),
    ]


def test_product_without_sales_in_period_is_dormant(orders, catalogue):
    rows = [
        (1, day(1), 1),
        (2, day(1) - ONE_MICROSECOND, 1),
        (3, at("2024-02-01"), 1),
        (4, day(5), -1),
    ]
    products_df = catalogue("", (1,), (2,), (3,), (4,))
    report_df = products.find_dormant_products(
        orders("product_id order_date quantity", *rows), products_df, JANUARY, FEBRUARY
    )
    assert collect_sorted(report_df, "product_id", "status") == [
        (2, "dormant"),
        (3, "never_sold"),
        (4, "never_sold"),
    ]


def test_price_change_windows_span_exactly_28_days(orders, catalogue):
    changed_at = at("2024-03-01")
    window = timedelta(days=28)
    order_times = [
        changed_at - window - ONE_MICROSECOND,
        changed_at - window,
        changed_at - ONE_MICROSECOND,
        changed_at,
        changed_at + window - ONE_MICROSECOND,
        changed_at + window,
    ]
    orders_df = orders(
        "product_id order_date quantity total_amount",
        *[(1, t, 2**n, 1.5) for n, t in enumerate(order_times)],
    )
    prices_df = catalogue(
        "price updated_at", (1, 5.0, day(1)), (1, None, day(9)), (1, 4.0, changed_at)
    )
    assert collect_sorted(
        history.compute_price_change_effect(orders_df, prices_df)
    ) == [(1, changed_at, 5.0, 4.0, 2 + 4, 8 + 16, 3.0, 3.0)]


def test_product_version_valid_from_is_inclusive(orders, catalogue):
    product_rows = [
        (1, 1.0, day(1), day(1)),
        (1, 9.0, day(4), day(4)),
        (1, 5.0, day(4), day(9)),
        (1, 5.0, day(6), day(6)),
    ]
    prices_df = catalogue("price updated_at landed_at", *product_rows)
    orders_df = orders(
        "product_id order_date",
        (1, day(1) - ONE_MICROSECOND),
        (1, day(4) - ONE_MICROSECOND),
        (1, day(4)),
        (1, None),
    )
    joined_df = history.join_orders_to_product_versions(orders_df, prices_df)
    assert collect_sorted(joined_df, "order_id", "list_price") == [
        (1, None),
        (2, 1.0),
        (3, 5.0),
        (4, None),
    ]
    assert collect_sorted(
        history.get_catalogue_as_of(prices_df, day(4)), "price", "known_price"
    ) == [(5.0, 9.0)]
    assert collect_sorted(history.build_product_change_log(prices_df)) == [
        (1, day(4), "price", "1.00", "5.00")
    ]
    assert collect_sorted(history.summarize_price_history(prices_df, day(5))) == [
        (1, 2, day(1), day(4), 1.0, 5.0, 2.0)
    ]
    snapshots_df = history.summarize_catalogue_by_month(
        prices_df, date(2023, 12, 1), FEBRUARY
    )
    assert collect_sorted(snapshots_df, "snapshot_date", "avg_price") == [
        (JANUARY, 1.0),
        (FEBRUARY, 5.0),
    ]


def test_customer_move_reattributes_state_sales_and_case_changes_are_ignored(
    orders, people
):
    customer_rows = [
        (1, "a@x.example", state, day(updated_day))
        for updated_day, state in ((2, "vale"), (3, "VALE"), (5, "moor"))
    ]
    customers_df = people("customer_id email state updated_at", *customer_rows)
    orders_df = orders(
        "customer_id order_date total_amount",
        (1, day(1), 1.0),
        (1, day(4), 2.0),
        (1, day(5), 4.0),
    )
    assert collect_sorted(
        history.compare_sales_by_historical_and_current_state(orders_df, customers_df)
    ) == [
        (None, 1, 0, 1.0, 0.0),
        ("Moor", 1, 3, 4.0, 7.0),
        ("Vale", 1, 0, 2.0, 0.0),
    ]
    assert collect_sorted(history.count_state_moves(customers_df)) == [
        (2024, "Vale", "Moor", 1, 1)
    ]


def test_price_exactly_three_times_median_is_not_an_outlier(orders):
    amounts = (0.99, 1.0, 3.0, 3.0, 9.0, 9.01)
    orders_df = orders(
        "product_id quantity total_amount",
        *[(1, 1, amount) for amount in amounts],
        (1, 0, 500.0),
    )
    assert collect_sorted(audits.find_price_outliers(orders_df)) == [
        (1, 1, 0.99, 3.0),
        (6, 1, 9.01, 3.0),
    ]


def test_reconciliation_and_lineage_account_for_all_source_rows(spark):
    rows = [(1, 7, 1.0, day(1))] * 2 + [
        (2, 7, 2.0, day(2)),
        (3, 7, 2.0, day(2)),
        (4, None, 8.0, day(1)),
    ]
    orders_df = delivered(
        spark, "orders", "record_id order_id total_amount landed_at", *rows
    )
    assert collect_sorted(audits.reconcile_orders(orders_df)) == [
        (None, 5, 1, 1, 2, 1, 14.0, 2.0, 12.0)
    ]
    assert collect_sorted(audits.order_lineage(orders_df)) == [
        (7, 1, day(1), 3, day(2), 4, 3, 2, 1)
    ]


def test_order_is_late_only_after_seven_days(orders):
    orders_df = orders(
        "order_date landed_at",
        *[(day(1), day(landed_day)) for landed_day in (1, 2, 8, 9)],
        (None, day(30)),
    )
    assert collect_sorted(audits.compute_arrival_lag(orders_df)) == [
        (JANUARY, 4, 1, 1, 8, 8)
    ]


def test_label_drifts_when_thresholds_cross_unchanged_price(catalogue):
    prices_df = catalogue(
        "price landed_at", (1, 1.0, day(1)), *[(n, 9.0, day(5)) for n in (2, 3, 4)]
    )
    assert collect_sorted(
        audits.find_price_label_drift(
            prices_df, build_delivery_schedule([day(3), day(9)])
        )
    ) == [(1, 1.0, "High", 1.0, "Low")]


def test_elasticity_is_minus_one_when_price_doubles_and_units_halve(orders, catalogue):
    product_rows = [
        (1, "Acorn", 1.0, day(1)),
        (1, "Acorn", 2.0, day(5)),
        (2, "Acorn", 50.0, day(1)),
    ]
    product_rows += [(3, "Birch", 1.0, day(1))]
    orders_df = orders(
        "product_id order_date quantity",
        (1, day(4), 8),
        (1, day(5), 4),
        (2, day(5), 99),
        (3, day(5), 1),
    )
    report_df = estimate_price_elasticity(
        orders_df, catalogue("brand price updated_at", *product_rows)
    )
    assert collect_sorted(report_df) == [("Acorn", 3, -1.0), ("Birch", 1, None)]
