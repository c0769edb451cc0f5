"""Handle schema drift by conforming rows to a target schema without data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.parsing import parse_text
from tillhouse.functions.text import concat_matching_names
from tillhouse.sources.schemas import quoted

RESCUE_COLUMN = "_rescued_data"
RESCUED_NAMES = "rescued_columns"


def with_rescue_columns(schema: StructType) -> StructType:
    """Return the output schema of ``conform_to_schema`` for the given target schema."""
    rescue_fields = [
        StructField(name, StringType()) for name in (RESCUED_NAMES, RESCUE_COLUMN)
    ]
    return StructType(
        [field for field in schema if field.name != RESCUE_COLUMN] + rescue_fields
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to the schema's columns and types, moving nonconforming values to the rescue column.

    A value of a different type is converted if its string form is a plain literal of the target type.
    Otherwise the column is set to null and the raw string is rescued, as are values of columns missing from
    the schema. The rescue column is a JSON object mapping column names to raw strings, and
    ``rescued_columns`` lists those names. Data rescued by an upstream loader is kept unchanged, or nested
    as an extra field if the row has more values to rescue.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    prior_rescued = (
        F.col(RESCUE_COLUMN)
        if source_fields.pop(RESCUE_COLUMN, None)
        else F.lit(None).cast("string")
    )
    columns: list[Column] = []
    rescued_values: dict[str, Column] = {}
    for field in schema:
        if field.name == RESCUE_COLUMN:
            continue
        source_field = source_fields.pop(field.name.lower(), None)
        if source_field is None:
            value = F.lit(None).cast(field.dataType)
        elif source_field.dataType == field.dataType:
            value = F.col(quoted(source_field.name))
        else:
            value = parse_text(_cast_to_string(source_field), field.dataType)
            rescued_values[field.name] = F.when(
                value.isNull(), _cast_to_string(source_field)
            )
        columns.append(value.alias(field.name))
    rescued_values |= {
        extra_field.name: _cast_to_string(extra_field)
        for extra_field in source_fields.values()
    }

    rescued_names = concat_matching_names(
        {name: text.isNotNull() for name, text in rescued_values.items()}
    )
    payload = F.struct(
        *[rescued_values[name].alias(name) for name in sorted(rescued_values)],
        prior_rescued.alias(RESCUE_COLUMN)
    )
    rescued_json = F.when(
        rescued_names.isNotNull(), F.to_json(payload, {"ignoreNullFields": "true"})
    ).otherwise(prior_rescued)
    return df.select(
        *columns, rescued_names.alias(RESCUED_NAMES), rescued_json.alias(RESCUE_COLUMN)
    )


def rescued_text(name: str) -> Column:
    """Return the raw string that ``conform_to_schema`` rescued from a column, or null if there is none."""
    rescued_values = F.from_json(
        F.when(F.isnotnull(RESCUED_NAMES), F.col(RESCUE_COLUMN)), "map<string,string>"
    )
    return F.try_element_at(rescued_values, F.lit(name))


def _cast_to_string(field: StructField) -> Column:
    return F.col(quoted(field.name)).cast("string")
