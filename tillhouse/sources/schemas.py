"""Schema persistence, schema evolution and alignment of DataFrames to an evolved schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.sources.files import Journal

# When files disagree on a new column's type, the one listed later is used because it best represents the others.
_TYPE_PREFERENCE = "string boolean byte short integer long float decimal double date timestamp timestamp_ntz".split()


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type differs from its stored type."""


def quoted(name: str) -> str:
    """Quote a column name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def widen(stored_schema: StructType | None, incoming_schema: StructType) -> StructType:
    """Return the stored schema with new incoming columns appended. Names are matched case-insensitively."""
    fields = {field.name.lower(): field for field in stored_schema or ()}
    for field in incoming_schema.toNullable():
        existing_field = fields.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        if existing_field.dataType != field.dataType:
            raise SchemaConflictError(
                f"Column {field.name} is stored as {existing_field.dataType.simpleString()} "
                f"but arrived as {field.dataType.simpleString()}"
            )
    return StructType(list(fields.values()))


def merge_schemas(
    stored_schema: StructType | None, incoming_schemas: Sequence[StructType]
) -> StructType:
    """Merge new columns into the stored schema, keeping stored types. Type resolution is independent of input order."""

    def type_precedence(field: StructField) -> tuple:
        type_name = field.dataType.typeName()
        return (
            _TYPE_PREFERENCE.index(type_name)
            if type_name in _TYPE_PREFERENCE
            else len(_TYPE_PREFERENCE)
        ), field.json()

    incoming_fields = [field for schema in incoming_schemas for field in schema]
    resolved = {
        field.name.lower(): field
        for field in [
            *sorted(incoming_fields, key=type_precedence),
            *(stored_schema or ()),
        ]
    }
    return widen(
        stored_schema,
        StructType([resolved[field.name.lower()] for field in incoming_fields]),
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns in order, filling missing columns with nulls."""
    if df.columns == schema.names:
        return df
    existing_cols = {name.lower() for name in df.columns}

    def column_or_null(field: StructField) -> Column:
        exists = field.name.lower() in existing_cols
        return F.col(quoted(field.name)) if exists else F.lit(None).cast(field.dataType)

    return df.select(*[column_or_null(field).alias(field.name) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a typed empty DataFrame. Spark optimizes away joins against it, so initial loads need no special case."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as job reports. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(pa.Table.from_pylist(records), struct_type)


@dataclass(frozen=True)
class SchemaStore:
    """Persists the schema of a Parquet directory so readers do not have to infer it from every file."""

    spark: SparkSession
    folder: str

    def current(self) -> StructType | None:
        journal = Journal(self.spark, self.folder)
        version = journal.last_number()
        return StructType.fromJson(journal.read(version)) if version else None

    def required(self) -> StructType:
        schema = self.current()
        if schema is None:
            raise FileNotFoundError(
                f"No schema is stored in {self.folder}; nothing has been loaded yet"
            )
        return schema

    def widen(self, incoming_schema: StructType) -> StructType:
        """Add any new incoming columns to the stored schema and return the result."""
        stored_schema = self.current()
        schema = widen(stored_schema, incoming_schema)
        if schema != stored_schema:
            journal = Journal(self.spark, self.folder)
            journal.write(journal.last_number() + 1, schema.jsonValue())
        return schema
