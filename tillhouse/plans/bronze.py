"""Bronze layer: run the same incremental ingestion for each dataset in a list."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rescue import RESCUE_COLUMN
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Delivery, write_to_landing
from tillhouse.streaming.ingest import FileIngest

log = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Bronze table counts after a run: rows added, total rows and total rows with rescued data."""

    dataset: str
    rows_added: int
    rows_total: int
    rescued_total: int


def land_delivery(
    warehouse: Warehouse, exports: Mapping[str, DataFrame], delivery: Delivery
) -> None:
    """Write one delivery of each dataset's export to its landing directory."""
    map_concurrently(
        warehouse.spark,
        exports,
        lambda name: write_to_landing(
            delivery.new_rows(exports[name]), warehouse.source(name)
        ),
    )


def ingest_datasets(
    warehouse: Warehouse, datasets: Iterable[str]
) -> list[IngestReport]:
    """Ingest new files for the given datasets concurrently and wait for all of them to finish."""
    return list(
        map_concurrently(
            warehouse.spark, datasets, partial(ingest_dataset, warehouse)
        ).values()
    )


def ingest_dataset(warehouse: Warehouse, dataset: str) -> IngestReport:
    """Ingest one dataset's new files, using its own stored schema, checkpoint and bronze directory."""
    ingest = warehouse.bronze(dataset)
    count_before = ingest.row_count()
    ingest.run()
    total_count, rescued_count = _count_total_and_rescued(ingest)
    report = IngestReport(
        dataset, total_count - count_before, total_count, rescued_count
    )
    log.info("%s", report)
    return report


def _count_total_and_rescued(ingest: FileIngest) -> tuple[int, int]:
    bronze_df = ingest.read()
    rescued_data = (
        F.col(RESCUE_COLUMN) if RESCUE_COLUMN in bronze_df.columns else F.lit(None)
    )
    return tuple(bronze_df.agg(F.count("*"), F.count(rescued_data)).first())
