"""DuckDB SQL subqueries and expressions shared across queries."""

from collections.abc import Iterable

LOADS = """(VALUES
    (1, TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01'),
    (2, TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01'),
    (3, TIMESTAMP 'infinity', TIMESTAMP '2026-02-01')) loads(run_no, landed_before, load_time)"""
ROW_LOAD_NUMBER = "CASE WHEN landed_at < '2024-01-01' THEN 1 WHEN landed_at < '2025-01-01' THEN 2 ELSE 3 END"
LAST_LOAD = "TIMESTAMP '2026-02-01'"
MONTH_START = "date_trunc('month', order_date)::DATE"
UNITS = "coalesce(sum(quantity), 0)::BIGINT"
VALID_AT_ORDER = (
    "valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')"
)
ORDER_VALUE_COLUMNS = (
    "customer_id, product_id, region_id, order_date, quantity, total_amount"
)


def latest(table: str, key: str, order_by: str, where: str = "true") -> str:
    """Build a subquery for the latest row per non-null key, breaking ties by highest `record_id`."""
    return f"""(SELECT * FROM {table} WHERE {key} IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by} DESC, record_id DESC) = 1)"""


def latest_per_load(table: str, key: str) -> str:
    """Build a subquery for the most recently updated row per non-null key as of each load."""
    return f"""(SELECT * FROM {table} JOIN {LOADS} ON landed_at < landed_before WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_no, {key} ORDER BY updated_at DESC, record_id DESC) = 1)"""


def versions(
    source: str, key: str, tracked_columns: str, order_by: str = "updated_at"
) -> str:
    """Build a subquery for the SCD Type 2 history of the tracked columns."""
    return f"""(
        SELECT {key}, row_number() OVER in_time::INTEGER AS version_no, {tracked_columns}, {order_by} AS valid_from,
            lead({order_by}) OVER in_time AS valid_to, lead({order_by}) OVER in_time IS NULL AS is_current
        FROM (
            SELECT * FROM (
                SELECT * FROM {source} WHERE {key} IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY {key}, {order_by} ORDER BY record_id DESC) = 1)
            QUALIFY row({tracked_columns}) IS DISTINCT FROM lag(row({tracked_columns})) OVER (PARTITION BY {key} ORDER BY {order_by}))
        WINDOW in_time AS (PARTITION BY {key} ORDER BY {order_by}))"""


def cents(amount: str) -> str:
    return f"({amount}::DECIMAL(20, 2) * 100)::HUGEINT"


def money_sum(amount: str = "total_amount", where: str = "true") -> str:
    return f"coalesce(sum({cents(amount)}) FILTER ({where}), 0) / 100"


def apply_discount(price: str) -> str:
    return f"round({price}::DECIMAL(20, 2) * 0.90, 2)::DOUBLE"


def quantile(column: str, percentile: int) -> str:
    """Build an aggregate expression for the nearest-rank percentile of a column's non-null values."""
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    return f"({sorted_values})[(count({column}) * {percentile} + 99) // 100]"


def band(value: str, low: str = "low_cut", high: str = "high_cut") -> str:
    return f"CASE WHEN {value} < {low} THEN 'Low' WHEN {value} < {high} THEN 'Medium' ELSE 'High' END"


def quantile_band(column: str, table: str) -> str:
    """Build an expression that bins a column as Low, Medium or High at its 33rd and 66th percentiles in `table`."""
    return band(
        column,
        *[
            f"(SELECT {quantile(column, percentile)} FROM {table})"
            for percentile in (33, 66)
        ],
    )


def title_case(text: str) -> str:
    return f"array_to_string(list_transform(string_split({text}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def matching_condition_names(**conditions: str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {conditions[name]} THEN '{name}' END" for name in sorted(conditions)
    )
    return f"nullif(concat_ws(',', {case_exprs}), '')"


def parse_quantity(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *-?[0-9]{{1,9}} *') THEN trim({text})::INTEGER END"


def parse_amount(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *-?[0-9]{{1,12}}([.][0-9]{{1,2}})? *') THEN trim({text})::DOUBLE END"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


REVENUE = money_sum()
UNIT_CENTS = f"""sign(total_amount) * sign(quantity) * ((2 * abs({cents("total_amount")}) + abs(quantity::BIGINT))
    // nullif(2 * abs(quantity::BIGINT), 0))"""
ORDER_CATEGORY = quantile_band("total_amount", "raw_orders")
NORMALIZED_CUSTOMER_COLUMNS = f"""{title_case("first_name")} AS first_name, {title_case("last_name")} AS last_name,
    lower(email) AS email, {title_case("city")} AS city, {title_case("state")} AS state"""

ORDERS = latest("raw_orders", "order_id", "landed_at")
REGIONS = latest("raw_regions", "region_id", "landed_at")
VALID_PRODUCTS = "(SELECT * FROM raw_products WHERE product_id IS NOT NULL AND product_name IS NOT NULL)"
PRODUCTS = latest(VALID_PRODUCTS, "product_id", "updated_at")
PRODUCT_VERSIONS = versions(VALID_PRODUCTS, "product_id", "product_name, brand, price")
VALID_CUSTOMERS = f"""(SELECT customer_id, {NORMALIZED_CUSTOMER_COLUMNS}, updated_at, record_id, landed_at FROM raw_customers
    WHERE customer_id IS NOT NULL AND contains(email, '@'))"""
CUSTOMERS = f"""(
    SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
        string_split(email, '@')[2] AS domains, city, state
    FROM (SELECT customer_id, {NORMALIZED_CUSTOMER_COLUMNS} FROM {latest("raw_customers", "customer_id", "updated_at")})
    WHERE contains(email, '@'))"""
CUSTOMERS_PER_LOAD = latest_per_load("raw_customers", "customer_id")
PRODUCTS_PER_LOAD = latest_per_load("raw_products", "product_id")
PRICE_THRESHOLDS_PER_LOAD = f"""(
    SELECT run_no, {quantile("price", 33)} AS low_cut, {quantile("price", 66)} AS high_cut,
        {quantile("price", 75)} AS expensive_cut
    FROM raw_products JOIN {LOADS} ON landed_at < landed_before GROUP BY run_no)"""
LABELLED_PRODUCTS_PER_LOAD = f"""(
    SELECT *, {apply_discount("price")} AS discounted_price, {band("price")} AS price_category,
        if(price >= expensive_cut, 'Yes', 'No') AS is_expensive
    FROM {PRODUCTS_PER_LOAD} JOIN {PRICE_THRESHOLDS_PER_LOAD} USING (run_no))"""
