"""Audit columns for sources that deliver only business columns.

Downstream layers distinguish versions of an order or customer by update time, landing time and record ID.
If a source lacks these columns, they are derived from file metadata: newer files take precedence over older
ones, and later rows take precedence within a file.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tillhouse.functions.dates import timestamp_ntz_lit

_AUDIT_COLUMN_TYPES = {
    "record_id": LongType(),
    "updated_at": TimestampNTZType(),
    "landed_at": TimestampNTZType(),
}


def with_audit_columns(df: DataFrame, audit_cols: Iterable[str]) -> DataFrame:
    """Add any missing ``audit_cols`` to a DataFrame read directly from files. Timestamps are in UTC."""
    missing_cols = _find_missing_audit_columns(df.schema, audit_cols)
    if not missing_cols:
        return df
    metadata = df.metadataColumn("_metadata")
    modified_at = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(metadata["file_modification_time"]),
        timestamp_ntz_lit(date(1970, 1, 1)),
    )
    record_id = (
        F.shiftrightunsigned(F.xxhash64(metadata["file_path"]), 2)
        + metadata["row_index"]
    )
    return df.select(
        "*",
        *[
            (record_id if name == "record_id" else modified_at).alias(name)
            for name in missing_cols
        ]
    )


def schema_with_audit_columns(
    schema: StructType, audit_cols: Iterable[str]
) -> StructType:
    """Return the output schema of ``with_audit_columns`` for files with the given schema."""
    return StructType(
        [
            *schema,
            *[
                StructField(name, _AUDIT_COLUMN_TYPES[name])
                for name in _find_missing_audit_columns(schema, audit_cols)
            ],
        ]
    )


def _find_missing_audit_columns(
    schema: StructType, audit_cols: Iterable[str]
) -> list[str]:
    existing_cols = {name.lower() for name in schema.names}
    return [name for name in audit_cols if name not in existing_cols]
