"""Tests for row-level quality rules, constraints, profiling and rescued data repair."""

import pytest

from tests.support import delivered, collect_sorted
from tillhouse.operators import constraints, profile
from tillhouse.operators.rules import rule_metrics
from tillhouse.plans.quality import enforce_rules, repair_rescued_orders
from tillhouse.sources.schemas import create_empty_df, create_local_df

VERSION_SCHEMA = "key string, valid_from int, valid_to int, is_current boolean"


def test_rules_quarantine_invalid_rows_and_treat_null_as_failure(spark, warehouse):
    df = create_local_df(
        spark, [(1, 5), (1, 5), (None, 5), (2, None), (None, 0)], "id int, quantity int"
    )
    enforce_rules(
        warehouse, "lines", df, {"positive": "quantity > 0", "has_id": "id IS NOT NULL"}
    )
    assert collect_sorted(warehouse.silver("lines_clean").read()) == [(1, 5), (1, 5)]
    assert collect_sorted(warehouse.silver("lines_quarantine").read()) == [
        (None, 0, "has_id,positive"),
        (None, 5, "has_id"),
        (2, None, "positive"),
    ]
    metrics_df = warehouse.silver("lines_rule_metrics").read()
    assert collect_sorted(metrics_df) == [
        ("all", 2, 3),
        ("has_id", 3, 2),
        ("positive", 3, 2),
    ]


def test_rule_metrics_rejects_reserved_rule_name(spark):
    with pytest.raises(ValueError, match="all"):
        rule_metrics(spark.range(1), {"all": "id > 0"})


def test_constraints_count_duplicate_null_and_orphaned_keys(spark):
    df = create_local_df(spark, [(1,), (2,), (2,), (None,), (3,)], "key int")
    assert constraints.check_unique_key(df, "key").first() == (5, 3)
    assert constraints.check_foreign_key(
        df, create_local_df(spark, [(1,), (1,), (None,)], "key int"), "key"
    ).first() == (4, 3)


@pytest.mark.parametrize(
    "broken",
    [
        pytest.param([(1, 2, False), (3, None, True)], id="gap"),
        pytest.param([(1, 3, False), (2, None, True)], id="overlap"),
        pytest.param(
            [(1, 3, False), (2, 3, False), (3, None, True)], id="two end together"
        ),
        pytest.param([(1, None, True), (2, None, True)], id="two open"),
        pytest.param([(1, 2, False)], id="none open"),
        pytest.param([(1, None, False)], id="open but not current"),
        pytest.param([(2, 1, False), (1, None, True)], id="backwards"),
    ],
)
def test_continuity_check_detects_invalid_scd2_history(spark, broken):
    valid_rows = [
        ("sound", 1, 2, False),
        ("sound", 2, 5, False),
        ("sound", 5, None, True),
    ]
    versions_df = create_local_df(
        spark, valid_rows + [("broken", *version) for version in broken], VERSION_SCHEMA
    )
    assert constraints.check_history_continuity(versions_df, "key").first() == (2, 1)


def test_profile_counts_rows_and_non_nulls_and_summarises_measures(spark):
    result = profile.profile(
        create_local_df(
            spark, [(1, ""), (3, None), (None, None)], "n int, text string"
        ),
        ["n"],
    )
    assert (result.row_count, result.non_null_counts) == (3, {"n": 2, "text": 1})
    assert result.statistics["n"][1:] == pytest.approx((2, 2.0, 2**0.5, 1.0, 3.0))


def test_empty_table_profile_has_one_row_per_column(spark):
    empty_df = create_empty_df(spark, "n int, text string")
    assert collect_sorted(profile.null_counts(empty_df)) == [
        ("n", 0, 0, 0),
        ("text", 0, 0, 0),
    ]
    assert collect_sorted(profile.numeric_summary(empty_df, ["n"])) == [
        ("n", 0, None, None, None, None)
    ]
    assert collect_sorted(profile.text_summary(empty_df, ["text"])) == [
        ("text", 0, 0, 0, None, None, None)
    ]


def test_repair_writes_recovered_values_and_preserves_other_data(spark, warehouse):
    table = warehouse.silver("orders")
    columns = "order_id quantity total_amount _rescued_data"
    # The rescued JSON payloads, including the truncated one, are synthetic.
    rescued_json = '{"quantity":" 3 ","total_amount":"9.5"}'
    rows = (
        (1, None, None, rescued_json),
        (2, 7, None, rescued_json),
        (3, None, 1.0, rescued_json[:-1]),
        (4, None, None, None),
    )
    table.create(delivered(spark, "orders", columns, *rows))
    assert collect_sorted(
        repair_rescued_orders(table), "order_id", "recovered_count"
    ) == [(1, 2), (2, 1), (3, 0)]
    assert collect_sorted(table.read(), *columns.split()[:3]) == [
        (1, 3, 9.5),
        (2, 7, 9.5),
        (3, None, 1.0),
        (4, None, None),
    ]
