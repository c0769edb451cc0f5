"""Shared test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tillhouse.sources.files import Journal
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.versioned_table import VersionedTable

_METADATA_FIELDS = "_rescued_data string, landed_at timestamp_ntz"
_CUSTOMER_FIELDS = "customer_id bigint, first_name string, last_name string, email string, city string, state string"
_ORDER_ID_FIELDS = (
    "record_id bigint, order_id bigint, customer_id bigint, product_id bigint"
)
_MEASURE_FIELDS = "order_date timestamp_ntz, quantity int, total_amount double"
_PRODUCT_FIELDS = "record_id bigint, product_id bigint, product_name string, brand string, price double"

TABLE_SCHEMAS = {
    "raw_orders": f"{_ORDER_ID_FIELDS}, region_id bigint, order_date timestamp_ntz, quantity int, total_amount double, "
    f"{_METADATA_FIELDS}",
    "raw_customers": f"record_id bigint, {_CUSTOMER_FIELDS}, updated_at timestamp_ntz, {_METADATA_FIELDS}",
    "raw_products": f"{_PRODUCT_FIELDS}, updated_at timestamp_ntz, {_METADATA_FIELDS}",
    "raw_regions": f"record_id bigint, region_id bigint, region_name string, {_METADATA_FIELDS}",
    "reseller_orders": f"{_ORDER_ID_FIELDS}, order_date string, quantity string, total_amount string, channel string, "
    "gift_note string, landed_at timestamp_ntz",
    "reseller_products": f"{_PRODUCT_FIELDS}, category string, weight_kg double, updated_at timestamp_ntz, "
    "landed_at timestamp_ntz",
    "legacy_customers": f"dim_customer_key bigint, {_CUSTOMER_FIELDS}, create_date timestamp_ntz, update_date timestamp_ntz",
    "star_silver_orders": f"row_id bigint, order_id bigint, customer_id bigint, product_id bigint, {_MEASURE_FIELDS}, "
    "order_category string",
    "star_fact_orders": "row_id bigint, order_id bigint, dim_customer_key bigint, dim_product_key bigint, "
    f"dim_category_key bigint, {_MEASURE_FIELDS}",
    "star_dim_customers": f"row_id bigint, dim_customer_key bigint, {_CUSTOMER_FIELDS}",
    "star_dim_products": "row_id bigint, product_id bigint, product_name string, brand string, price double, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    "star_dim_categories": "row_id bigint, dim_category_key bigint, order_category string",
}
CHECK_WRITES_CONF = "tests.checkWrites"

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, day_of_month)


def delivered(
    spark: SparkSession, dataset: str, columns: str, *rows: Sequence
) -> DataFrame:
    """Build a raw DataFrame from values for the space-separated ``columns``, with default metadata and nulls elsewhere."""
    schema = TABLE_SCHEMAS[f"raw_{dataset}"]
    records = [
        {
            "record_id": record_id,
            "updated_at": day(1),
            "landed_at": day(1),
            **dict(zip(columns.split(), row, strict=True)),
        }
        for record_id, row in enumerate(rows, 1)
    ]
    field_names = [field.split()[0] for field in schema.split(", ")]
    return create_local_df(
        spark,
        [[record.get(name) for name in field_names] for record in records],
        schema,
    )


def session_with_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no cross or nested loop joins, Python UDFs or collect aggregates (except size-checked baskets)."""
    plan = get_physical_plan(df).replace("collect_set(item#", "")
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "collect_list",
        "collect_set",
    ):
        assert operator not in plan, f"the plan holds a {operator}"


@contextmanager
def checked_writes() -> Iterator[None]:
    """Run ``assert_scalable_plan`` before every Parquet write in sessions that set ``CHECK_WRITES_CONF``."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._spark.conf.get(CHECK_WRITES_CONF, None):
            assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


@contextmanager
def scans_of(table: VersionedTable) -> Iterator[list[str]]:
    """Capture the table's file scans from the plan of every collect, count and Parquet write in the block."""
    scans = []

    def patch_action(target_cls: type, method_name: str):
        original_method = getattr(target_cls, method_name)

        def capture_scans_and_call(instance, *args, **kwargs):
            plan = get_physical_plan(
                instance._df if target_cls is DataFrameWriter else instance
            )
            scans.extend(
                line
                for line in plan.splitlines()
                if "FileScan" in line and f"{table.path}/" in line
            )
            return original_method(instance, *args, **kwargs)

        return patch.object(target_cls, method_name, capture_scans_and_call)

    with patch_action(ClassicDataFrame, "collect"), patch_action(
        ClassicDataFrame, "count"
    ), patch_action(DataFrameWriter, "parquet"):
        yield scans


@contextmanager
def failing_commit(table: VersionedTable) -> Iterator[None]:
    """Simulate a job failure just before a write to the table commits, and assert that the block raises."""
    original_write = Journal.write

    def fail_for_table(journal: Journal, entry_number: int, entry: dict) -> None:
        if journal.folder.startswith(f"{table.path}/"):
            raise OSError("lost before the commit")
        original_write(journal, entry_number, entry)

    with patch.object(Journal, "write", fail_for_table), pytest.raises(
        Exception, match="lost before the commit"
    ):
        yield


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Doubles only break ties because their last digits may differ."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a small tolerance."""

    def values_match(a: object, b: object) -> bool:
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) if both_doubles else a == b
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``query`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_schema = list(zip(expected.columns, types, strict=True))
    assert (
        df.dtypes == expected_schema
    ), f"got columns {df.dtypes}, expected {expected_schema}"
    assert_same_rows(df.collect(), expected.fetchall())
