"""Storage paths, partitioning and catalog names of the warehouse tables."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.profile import Profile
from tillhouse.retail import DATASETS
from tillhouse.sources.append_table import AppendTable
from tillhouse.sources.files import Journal
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.versioned_table import VersionedTable
from tillhouse.streaming.ingest import SchemaEvolutionMode, FileIngest
from tillhouse.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

PERIODS = ("year", "quarter", "month", "week", "day")


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. A load reads and rewrites only affected partitions, so larger tables need more of them.

    Fact tables are partitioned by date at ``period`` granularity, one of ``PERIODS``. Dimensions and job state are
    split into ranges of ``key_span`` consecutive ids, which are assigned round-robin to ``key_parts`` partitions.
    """

    period: str = "month"
    key_span: int = 100_000
    key_parts: int = 64

    def __post_init__(self) -> None:
        if self.period not in PERIODS or self.key_span < 1 or self.key_parts < 1:
            raise ValueError(
                f"The period must be one of {PERIODS} and the other settings positive, got {self}"
            )


@dataclass(frozen=True)
class Warehouse:
    """All layers under one storage ``root``::

        source/<dataset>                   landing zone for incoming files
        bronze/<dataset>                   raw rows, each file ingested exactly once
        silver/<table>, gold/<table>       registered in the catalog as <namespace>_<layer>.<table>
        state/                             checkpoints, stored schemas, job state and the run log

    ``period``, ``key_span`` and ``key_parts`` override the ``PartitionLayout``. A run persists it for later runs.
    """

    spark: SparkSession
    root: str
    namespace: str = "retail"
    drift: SchemaEvolutionMode = SchemaEvolutionMode.WIDEN
    source_root: str | None = None
    period: str | None = None
    key_span: int | None = None
    key_parts: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, **settings) -> "Warehouse":
        """Create an empty warehouse with a unique namespace in the shared checkpoint folder."""
        return cls(
            spark,
            create_scratch_folder(spark),
            f"scratch_{uuid.uuid4().hex[:12]}",
            **settings,
        )

    @cached_property
    def layout(self) -> PartitionLayout:
        """The persisted partition layout with this instance's overrides applied."""
        overrides = {
            name: value
            for name in asdict(PartitionLayout())
            if (value := getattr(self, name)) is not None
        }
        return replace(PartitionLayout(**self.journal("layout").latest()), **overrides)

    def save_layout(self) -> None:
        self.journal("layout").record(asdict(self.layout))

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.root}/state/{name}")

    def source(self, dataset: str) -> str:
        return f"{self.source_root or self.root + '/source'}/{dataset}"

    def bronze(self, dataset: str) -> FileIngest:
        target_path = f"{self.root}/bronze/{dataset}"
        state_path = f"{self.root}/state/ingest/{dataset}"
        metadata_columns = DATASETS[dataset].stamps if dataset in DATASETS else ()
        return FileIngest(
            self.spark,
            self.source(dataset),
            target_path,
            state_path,
            self.drift,
            metadata_columns,
        )

    def silver(self, name: str, partition_by: Column | None = None) -> VersionedTable:
        return VersionedTable(
            self.spark,
            *self._place("silver", name),
            partition_by,
            external=name in DATASETS,
        )

    def silver_log(self, name: str) -> AppendTable:
        """Return an append-only silver table that downstream jobs can read as a stream."""
        return AppendTable(self.spark, *self._place("silver", name))

    def gold(
        self,
        name: str,
        partition_by: Column | None = None,
        partition_name: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, *self._place("gold", name), partition_by, partition_name
        )

    def state(self, name: str, partition_by: Column | None = None) -> VersionedTable:
        """Return a job's internal state table, which is not registered in the catalog."""
        return VersionedTable(
            self.spark, f"{self.root}/state/{name}", None, partition_by
        )

    def runner(
        self, job_name: str, trigger_interval: str | None = None
    ) -> StreamRunner:
        return StreamRunner(
            f"{self.root}/state/checkpoints/{job_name}", trigger_interval
        )

    def read_by_name(self, table: VersionedTable | AppendTable) -> DataFrame:
        """Refresh the table's catalog entry, then read it through the catalog as SQL users do."""
        table.register()
        return self.spark.table(table.name)

    def by_period(self, date_column: str = "order_date") -> Column:
        day = F.col(date_column).cast("date")
        return day if self.layout.period == "day" else F.trunc(day, self.layout.period)

    def by_key(self, key_column: str) -> Column:
        """Return the partition expression for an id column. Non-numeric ids cannot form ranges, so they are hashed."""
        numeric_key = F.coalesce(
            F.col(key_column).try_cast("bigint"), F.xxhash64(key_column)
        )
        return F.pmod(
            F.call_function("div", numeric_key, F.lit(self.layout.key_span)),
            F.lit(self.layout.key_parts),
        )

    def versions_by_key(self, key_column: str) -> Column:
        """Like ``by_key``, but separate current and closed versions so that an update does not rewrite history."""
        return F.concat(
            F.when(F.col("is_current"), "open-").otherwise("closed-"),
            self.by_key(key_column),
        )

    def _place(self, layer: str, name: str) -> tuple[str, str]:
        return f"{self.root}/{layer}/{name}", f"{self.namespace}_{layer}.{name}"


class RuleCount(NamedTuple):
    """The number of rows that a data quality rule checked and dropped for a dataset in one run."""

    dataset: str
    rule_name: str
    checked_count: int
    failed_count: int


@dataclass(frozen=True)
class LoadReport:
    """The result of a load job: the table's row count, data quality rule counts and, for silver, the input profile."""

    table: str
    row_count: int
    input_profile: Profile | None = None
    rules: Sequence[RuleCount] = ()

    def logged(self) -> "LoadReport":
        log.info("%s", self)
        return self


def report_load(
    name: str,
    table: VersionedTable | AppendTable | FileIngest,
    input_profile: Profile | None = None,
    rules: Sequence[RuleCount] = (),
) -> LoadReport:
    """Count the table's rows, then log and return the load report."""
    return LoadReport(name, table.row_count(), input_profile, rules).logged()
