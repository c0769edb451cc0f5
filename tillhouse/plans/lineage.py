"""Column-level lineage that traces gold columns back to their silver and bronze sources.

Each job records the inputs of its derived columns, based on the definitions it just ran with. All other columns
are treated as pass-through. The records are resolved against the stored tables, so columns that a source adds
later appear automatically, and a column with unknown lineage raises an error instead of being silently omitted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null, union_with_label
from tillhouse.operators.profile import null_counts
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.files import list_names
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import materialize

_INGEST_JOB = "ingest"
_LAYERS = ("gold", "silver", "bronze")
_DISPLAY_COLUMNS = ("table", "column", "job", "rows", "filled")


def record_lineage(
    warehouse: Warehouse,
    table: str,
    job: str,
    source: str,
    derived: Mapping[str, Sequence[str]],
) -> None:
    """Record that ``job`` builds ``table`` from ``source`` (both ``layer.table``), and each derived column's inputs.

    An input is a source column, another derived column, or ``layer.table.column``. Columns used only to filter
    rows are not inputs, and a column without inputs is generated by the job itself.
    """

    def resolve_inputs(name: str) -> list[str]:
        return (
            [
                origin
                for dependency in derived[name]
                for origin in resolve_inputs(dependency)
            ]
            if name in derived
            else [name]
        )

    entry = {
        "job": job,
        "source": source,
        "derived": {name: resolve_inputs(name) for name in derived},
    }
    warehouse.journal(f"lineage/{table}").record(entry)


def column_lineage(warehouse: Warehouse) -> DataFrame:
    """Return one row per lineage path from a gold column to bronze. Layers upstream of a generated column are null.

    Each layer shows the table, column, job, row count and non-null count, which helps locate the layer where
    a column's values become null.
    """
    edges = materialize(_read_lineage_edges(warehouse))
    required_inputs = (
        filter_not_null(edges, "input_table")
        .select("input_table", "input_column")
        .toDF("table", "column")
    )
    if missing := required_inputs.join(edges, ["table", "column"], "anti").first():
        raise LookupError(
            f"No job has recorded how {missing['column']} is made, and {missing['table']} lacks it"
        )

    paths = edges.where(F.col("table").startswith("gold.")).alias("gold")
    for layer, upstream in zip(_LAYERS, _LAYERS[1:], strict=False):
        join_condition = [
            F.col(f"{layer}.input_{name}") == F.col(f"{upstream}.{name}")
            for name in ("table", "column")
        ]
        paths = paths.join(edges.alias(upstream), join_condition, "left")
    return paths.select(
        *[
            F.col(f"{layer}.{name}").alias(f"{layer}_{name}")
            for layer in _LAYERS
            for name in _DISPLAY_COLUMNS
        ]
    )


def _read_lineage_edges(warehouse: Warehouse) -> DataFrame:
    """Return one row per (table column, input column) pair."""
    spark = warehouse.spark
    recorded_tables = list_names(spark, warehouse.journal("lineage").folder)
    jobs = {
        table: warehouse.journal(f"lineage/{table}").latest()
        for table in recorded_tables
    }
    tables = sorted({*jobs, *(job["source"] for job in jobs.values())})
    column_stats = union_with_label(
        {table: null_counts(_read_table(warehouse, table)) for table in tables}, "table"
    ).drop("null_count")

    producers = [(table, job["job"], job["source"]) for table, job in jobs.items()]
    derived_columns = [
        (table, *column)
        for table, job in jobs.items()
        for column in job["derived"].items()
    ]
    table_qualifier = F.nullif(
        F.regexp_extract("input", r"^(\w+\.\w+)\.", 1), F.lit("")
    )
    return (
        column_stats.toDF("table", "column", "rows", "filled")
        .join(
            create_local_df(
                spark, producers, "table string, job string, source string"
            ),
            "table",
            "left",
        )
        .join(
            create_local_df(
                spark,
                derived_columns,
                "table string, column string, inputs array<string>",
            ),
            [*_DISPLAY_COLUMNS[:2]],
            "left",
        )
        .fillna({"job": _INGEST_JOB})
        .withColumn("input", F.explode_outer(F.coalesce("inputs", F.array("column"))))
        .select(
            *_DISPLAY_COLUMNS,
            F.when(F.isnotnull("input"), F.coalesce(table_qualifier, "source")).alias(
                "input_table"
            ),
            F.regexp_replace("input", r"^\w+\.\w+\.", "").alias("input_column"),
        )
    )


def _read_table(warehouse: Warehouse, table: str) -> DataFrame:
    match table.split("."):
        case ["bronze", name]:
            return warehouse.bronze(name).read()
        case ["silver", "products"]:
            return warehouse.silver_log("products").read()
        case ["silver", name]:
            return warehouse.silver(name).read()
        case [_, name]:
            return warehouse.gold(name).read()
