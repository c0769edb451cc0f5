"""Load schedules that the built-in queries use to replay an export."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.plans.medallion import LoadOptions, replay_medallion
from tillhouse.plans.warehouse import Warehouse
from tillhouse.retail import DATASETS
from tillhouse.sources.exports import (
    Delivery,
    build_delivery_schedule,
    read_raw_datasets,
)

LAST_LOAD_TIME = datetime(2026, 2, 1)

# Three incremental loads: rows that landed before 2024, during 2024, and after 2024.
THREE_LOAD_SCHEDULE = build_delivery_schedule(
    [datetime(2024, 1, 1), datetime(2025, 1, 1), LAST_LOAD_TIME]
)

# Two incremental loads: rows that landed before 2025, then the remaining rows.
EARLY_LOAD, LATE_LOAD = build_delivery_schedule([datetime(2025, 1, 1), LAST_LOAD_TIME])

# A single full load.
(ONLY_LOAD,) = build_delivery_schedule([LAST_LOAD_TIME])


def build_warehouse(
    spark: SparkSession,
    folder: str,
    schedule: Sequence[Delivery],
    datasets: Sequence[str] = tuple(DATASETS),
    options: LoadOptions | None = None,
) -> Warehouse:
    """Create a scratch warehouse and run the scheduled loads on the exports in `folder`."""
    warehouse = Warehouse.scratch(spark)
    replay_medallion(
        warehouse, read_raw_datasets(spark, folder, datasets), schedule, options
    )
    return warehouse
