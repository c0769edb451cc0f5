"""Incremental, exactly-once ingestion of Parquet files into bronze, without data loss.

A Parquet stream fails on type changes and ignores new columns. This stream therefore carries only the paths of new
files, and each micro-batch reads those files with their own schemas, without reading any other file footers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.rescue import conform_to_schema, with_rescue_columns
from tillhouse.sources.files import escape_glob
from tillhouse.sources.schemas import SchemaStore, align_to_schema, merge_schemas
from tillhouse.sources.stamps import schema_with_audit_columns, with_audit_columns
from tillhouse.sources.versioned_table import Batch, VersionedTable
from tillhouse.streaming.runner import StreamRunner

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class SchemaEvolutionMode(StrEnum):
    """How to handle columns that are not in the stored schema.

    Existing column types never change. A value of another type is cast if it fits, or else goes to the rescue column.
    """

    WIDEN = "widen"
    """Add new columns to the schema."""
    RESCUE = "rescue"
    """Write the values of new columns to the rescue column."""


@dataclass(frozen=True)
class FileIngest:
    """Ingests files from ``source`` into the bronze folder ``target``; ``state`` holds the schema and checkpoint.

    The schema is inferred from the first files, unless one has been declared with ``schemas.widen``. ``drift`` may
    change between runs. Audit columns listed in ``stamps`` are added when a file lacks them.
    """

    spark: SparkSession
    source: str
    target: str
    state: str
    drift: SchemaEvolutionMode = SchemaEvolutionMode.WIDEN
    stamps: Sequence[str] = ()
    files_per_batch: int = 10_000

    @property
    def schemas(self) -> SchemaStore:
        return SchemaStore(self.spark, f"{self.state}/schema")

    @property
    def table(self) -> VersionedTable:
        """The append-only bronze table, with one version per micro-batch."""
        return VersionedTable(self.spark, self.target)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start ingesting unprocessed files. The query stops once caught up, unless an ``interval`` is given."""
        # By default Spark skips files more than a week older than the newest one, such as restored files.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="100000d"
        )
        files_df = (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(self.source)
            .select("path")
        )
        return StreamRunner(f"{self.state}/checkpoint", interval).each_batch(
            files_df, self._append
        )

    def run(self) -> None:
        """Ingest all new files and block until they are committed."""
        self.start().awaitTermination()

    def row_count(self) -> int:
        return self.table.row_count()

    def read(self) -> DataFrame:
        """Read all ingested rows. Columns added later are null in earlier rows."""
        schema = with_rescue_columns(self.schemas.required())
        return align_to_schema(self.table.read_or_empty(schema), schema)

    def _append(self, files_df: DataFrame, batch: Batch) -> None:
        # Collects at most files_per_batch paths. Spark lists some twice if another path contains a glob character.
        paths = sorted({escape_glob(row["path"]) for row in files_df.collect()})
        if not paths:
            return
        source_dfs = self._read_by_layout(paths)
        stored_schema = self.schemas.current()
        new_schemas = (
            [df.schema for df in source_dfs]
            if self.drift is SchemaEvolutionMode.WIDEN or stored_schema is None
            else []
        )
        schema = self.schemas.widen(
            schema_with_audit_columns(
                merge_schemas(stored_schema, new_schemas), self.stamps
            )
        )
        conformed_dfs = [
            conform_to_schema(with_audit_columns(df, self.stamps), schema)
            for df in source_dfs
        ]
        self.table.append(
            reduce(lambda left, right: left.unionByName(right), conformed_dfs),
            batch=batch,
        )

    def _read_by_layout(self, paths: Sequence[str]) -> list[DataFrame]:
        """Read the files in groups with compatible schemas, recursively bisecting any group that fails to merge."""
        try:
            return [
                self.spark.read.options(mergeSchema=True, basePath=self.source).parquet(
                    *paths
                )
            ]
        except Py4JJavaError as error:
            if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
                raise
        midpoint = len(paths) // 2
        return self._read_by_layout(paths[:midpoint]) + self._read_by_layout(
            paths[midpoint:]
        )
