"""Register persisted tables in the Spark catalog so they can be queried with SQL."""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.files import escape_glob, qualify_path
from tillhouse.sources.schemas import quoted


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType, subdir: str = ""
) -> None:
    """Create or update the external table ``name`` at ``path`` or its ``subdir``, adding any new columns.

    Columns are added before the location changes and are null in old files, so readers see a consistent table.
    """
    path = qualify_path(spark, path)
    location = _quote_sql_string(posixpath.join(path, subdir))
    if not spark.catalog.tableExists(name):
        _ensure_schema(spark, name, path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
        return
    existing_cols = {column.lower() for column in spark.table(name).columns}
    new_cols = StructType(
        [field for field in schema if field.name.lower() not in existing_cols]
    )
    if new_cols.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_cols.toDDL()})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def register_view_over_folders(
    spark: SparkSession,
    name: str,
    path: str,
    subdirs: Sequence[str],
    schema: StructType,
    partition_aliases: Mapping[str, str],
) -> None:
    """Create or update the view ``name`` to read exactly the given subdirectories of ``path``.

    A view is used because altering it swaps the files and columns atomically in one catalog call, so
    readers see either the old table or the new one. ``partition_aliases`` maps partition directory keys to
    view column names, and filters on those columns use partition pruning.
    """
    path = qualify_path(spark, path)
    if subdirs:
        subdir_list = ",".join(map(escape_glob, subdirs))
        pattern = f"{escape_glob(path)}/{subdir_list if len(subdirs) == 1 else '{' + subdir_list + '}'}"
        columns = [
            *map(quoted, schema.names),
            *(f"{key} AS {quoted(alias)}" for key, alias in partition_aliases.items()),
        ]
        options = (
            f" WITH ('basePath' = {_quote_sql_string(path)})"
            if partition_aliases
            else ""
        )
        query = f"SELECT {', '.join(columns)} FROM parquet.{quoted(pattern)}{options}"
    else:
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        column_types |= dict.fromkeys(partition_aliases.values(), "string")
        null_exprs = (
            f"CAST(NULL AS {data_type}) {quoted(column)}"
            for column, data_type in column_types.items()
        )
        query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
    if not spark.catalog.tableExists(name):
        _ensure_schema(spark, name, path)
        spark.sql(f"CREATE VIEW {name} AS {query}")
    elif query not in spark.sql(f"SHOW CREATE TABLE {name}").collect()[0][0]:
        spark.sql(f"ALTER VIEW {name} AS {query}")


def _ensure_schema(spark: SparkSession, table_name: str, table_path: str) -> None:
    schema_name = table_name.rpartition(".")[0]
    if schema_name:
        location = posixpath.dirname(table_path.rstrip("/"))
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {_quote_sql_string(location)}"
        )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
