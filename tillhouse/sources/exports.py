"""Read source system exports and replay them in their original arrival order.

An export is the full history of a feed in one Parquet table. Replaying it batch by batch reproduces
what incremental jobs would have written had they run at the time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.session import map_concurrently
from tillhouse.sources.files import TABLE_CODEC


def read_export(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{export_dir}/{table}.parquet")


def read_raw(spark: SparkSession, export_dir: str, dataset: str) -> DataFrame:
    """Read the raw export of a dataset: ``orders``, ``customers``, ``products`` or ``regions``."""
    return read_export(spark, export_dir, f"raw_{dataset}")


def read_raw_datasets(
    spark: SparkSession, export_dir: str, datasets: Iterable[str]
) -> dict[str, DataFrame]:
    return map_concurrently(
        spark, datasets, lambda name: read_raw(spark, export_dir, name)
    )


def write_to_landing(df: DataFrame, landing_dir: str) -> None:
    """Append rows to a landing directory as new Parquet files."""
    df.write.mode("append").parquet(landing_dir, compression=TABLE_CODEC)


@dataclass(frozen=True)
class Delivery:
    """A batch of rows with ``landed_at`` in ``[start, end)``. ``None`` leaves that side unbounded."""

    number: int
    start: datetime | None
    end: datetime | None
    load_time: datetime

    def seen_rows(self, export_df: DataFrame) -> DataFrame:
        """Return all rows landed up to and including this batch."""
        return (
            export_df
            if self.end is None
            else export_df.where(F.col("landed_at") < timestamp_ntz_lit(self.end))
        )

    def new_rows(self, export_df: DataFrame) -> DataFrame:
        """Return only the rows landed in this batch."""
        landed_df = self.seen_rows(export_df)
        return (
            landed_df
            if self.start is None
            else landed_df.where(F.col("landed_at") >= timestamp_ntz_lit(self.start))
        )


def build_delivery_schedule(load_times: Sequence[datetime]) -> list[Delivery]:
    """Build one batch per load time, covering rows landed since the previous one. The last has no upper bound."""
    bounds = [None, *load_times[:-1], None]
    return [
        Delivery(index + 1, bounds[index], bounds[index + 1], load_time)
        for index, load_time in enumerate(load_times)
    ]
