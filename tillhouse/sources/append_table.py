"""An append-only Parquet directory, which can therefore be used as a streaming source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.catalog import register_external_table
from tillhouse.sources.files import TABLE_CODEC, escape_glob
from tillhouse.sources.schemas import SchemaStore, align_to_schema, create_empty_df


@dataclass(frozen=True)
class AppendTable:
    """An append-only table at ``path``, registered as the external table ``name`` if one is given."""

    spark: SparkSession
    path: str
    name: str | None = None

    def exists(self) -> bool:
        return self._schemas.current() is not None

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schemas.required()).parquet(
            escape_glob(self.path)
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if the table does not exist yet."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def read_stream(self) -> DataFrame:
        return self.spark.readStream.schema(self._schemas.required()).parquet(
            escape_glob(self.path)
        )

    def row_count(self) -> int:
        return self.read().count() if self.exists() else 0

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files. New columns evolve the schema and are null in older rows."""
        schema = self._schemas.widen(df.schema)
        align_to_schema(df, schema).write.mode("append").parquet(
            self.path, compression=TABLE_CODEC
        )
        self.register()

    def register(self) -> None:
        """Register the table in the catalog if absent and add any new columns. Called automatically by ``append``."""
        if self.name:
            register_external_table(
                self.spark, self.name, self.path, self._schemas.required()
            )

    @property
    def _schemas(self) -> SchemaStore:
        return SchemaStore(self.spark, f"{self.path}/_schema")
