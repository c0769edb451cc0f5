"""End-to-end medallion pipeline: source files through bronze and silver to the gold star schema.

Every step is idempotent, and every table is updated in a single commit or by appending missing rows, so an
interrupted run can be resumed by rerunning it. A restart reuses the overwritten silver tables and the customer
dimension that the run has already written, provided their inputs are unchanged.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans import silver
from tillhouse.plans.bronze import land_delivery
from tillhouse.plans.customers import (
    CustomerLoadMode,
    customer_dimension,
    load_customer_dimension,
    load_customer_history,
)
from tillhouse.plans.facts import load_fact, load_fact_increment
from tillhouse.plans.products import load_product_dimension
from tillhouse.plans.progress import Run
from tillhouse.plans.warehouse import LoadReport, Warehouse, report_load
from tillhouse.retail import DATASETS
from tillhouse.session import map_concurrently
from tillhouse.sources.exports import Delivery


class Step(StrEnum):
    """Pipeline steps in execution order. Each reads only the persisted output of earlier steps."""

    BRONZE = "bronze"
    SILVER = "silver"
    DIMENSIONS = "dimensions"
    FACT = "fact"


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading the gold tables. Keep the two product options consistent across runs."""

    customer_load: CustomerLoadMode = CustomerLoadMode.MERGE
    track_product_changes: bool = False
    """Propagate product changes to gold as new versions. By default each product is loaded only once."""
    products_by_load_time: bool = False
    """Date product versions by load time instead of the source's update time."""
    incremental_fact: bool = False
    """Write only changed orders. The result is the same, and unchanged partitions are not rewritten."""
    customer_history: bool = False
    """Keep every version of each customer in ``dim_customer_history``, alongside the type 1 dimension."""


def run_medallion(
    warehouse: Warehouse,
    datasets: Iterable[str] = tuple(DATASETS),
    *,
    load_time: datetime | None = None,
    options: LoadOptions | None = None,
    steps: Collection[Step] = tuple(Step),
) -> list[LoadReport]:
    """Process new files for the given datasets through all layers, and log row counts and rule failures.

    Datasets are loaded concurrently through the dimension step, and the fact table is loaded once all finish.
    Datasets other than the four retail ones are loaded to bronze only. ``load_time`` defaults to now, in UTC.
    A scheduler can run the ``steps`` individually; the final step completes and logs the run.
    """
    options = options or LoadOptions()
    load_time = load_time or datetime.now(UTC).replace(tzinfo=None)
    warehouse.save_layout()
    run_journal = warehouse.journal("runs")
    run_no = run_journal.last_number() + 1

    def load_dataset(dataset: str) -> list[LoadReport]:
        jobs = {
            Step.BRONZE: partial(_load_bronze, warehouse, dataset),
            Step.SILVER: partial(_load_silver, warehouse, dataset, run_no, options),
            Step.DIMENSIONS: partial(
                _load_dimensions, warehouse, dataset, run_no, load_time, options
            ),
        }
        return [
            report for step, job in jobs.items() if step in steps for report in job()
        ]

    reports_by_dataset = map_concurrently(warehouse.spark, datasets, load_dataset)
    reports = [
        report
        for dataset_reports in reports_by_dataset.values()
        for report in dataset_reports
    ]
    if Step.FACT in steps and "orders" in reports_by_dataset:
        reports.append(
            load_fact_increment(warehouse)
            if options.incremental_fact
            else load_fact(warehouse)
        )

    step_journal = warehouse.journal(f"run_steps/{run_no}")
    entry = _build_log_entry(step_journal.latest(), reports) | {
        "run_no": run_no,
        "load_time": load_time.isoformat(),
    }
    if Step.FACT in steps:
        run_journal.write(run_no, entry)
    else:
        step_journal.record(entry)
    return reports


def replay_medallion(
    warehouse: Warehouse,
    exports: Mapping[str, DataFrame],
    schedule: Iterable[Delivery],
    options: LoadOptions | None = None,
) -> list[LoadReport]:
    """Build a warehouse from exports by replaying the scheduled runs, and return the last run's reports."""
    reports = []
    for delivery in schedule:
        land_delivery(warehouse, exports, delivery)
        reports = run_medallion(
            warehouse, exports, load_time=delivery.load_time, options=options
        )
    return reports


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of each ``table_name`` after every completed run."""
    runs = _read_run_log(
        warehouse, "load_time timestamp_ntz, row_counts map<string,bigint>"
    )
    return runs.select(
        "run_no", "load_time", F.explode("row_counts").alias("table_name", "row_count")
    )


def read_rule_log(warehouse: Warehouse) -> DataFrame:
    """Return the checked and dropped row counts per ``dataset`` and rule for every completed run."""
    rule_count_type = "struct<dataset string, rule_name string, checked_count bigint, failed_count bigint>"
    runs = _read_run_log(warehouse, f"rule_counts map<string,array<{rule_count_type}>>")
    return runs.select("run_no", F.inline(F.flatten(F.map_values("rule_counts"))))


def _read_run_log(warehouse: Warehouse, columns_ddl: str) -> DataFrame:
    return warehouse.spark.read.schema(f"run_no int, {columns_ddl}").json(
        warehouse.journal("runs").folder
    )


def _build_log_entry(previous_entry: Mapping, reports: Sequence[LoadReport]) -> dict:
    """Merge ``reports`` into the run's per-table metrics. Rerunning a step overwrites its earlier metrics."""
    row_counts = {report.table: report.row_count for report in reports}
    rule_counts = {
        report.table: [rule._asdict() for rule in report.rules]
        for report in reports
        if report.rules
    }
    return {
        "row_counts": previous_entry.get("row_counts", {}) | row_counts,
        "rule_counts": previous_entry.get("rule_counts", {}) | rule_counts,
    }


def _load_bronze(warehouse: Warehouse, dataset: str) -> Iterator[LoadReport]:
    ingest = warehouse.bronze(dataset)
    ingest.run()
    yield report_load(f"bronze_{dataset}", ingest)


def _load_silver(
    warehouse: Warehouse, dataset: str, run_no: int, options: LoadOptions
) -> Iterator[LoadReport]:
    jobs = {
        "orders": silver.load_orders,
        "customers": silver.load_customers,
        "products": partial(
            silver.load_products,
            run_no=run_no,
            track_changes=options.track_product_changes,
        ),
        "regions": silver.load_regions,
    }
    bronze = warehouse.bronze(dataset)

    def run_job() -> LoadReport:
        return jobs[dataset](warehouse, bronze.read())

    if dataset == "products":
        # This table is append-only and unversioned, so the job itself determines which rows are missing.
        yield run_job()
    elif dataset in jobs:
        yield Run(warehouse, run_no).once(
            run_job, bronze.table, warehouse.silver(dataset), [bronze.schemas.current()]
        )


def _load_dimensions(
    warehouse: Warehouse,
    dataset: str,
    run_no: int,
    load_time: datetime,
    options: LoadOptions,
) -> Iterator[LoadReport]:
    match dataset:
        case "customers":
            yield Run(warehouse, run_no).once(
                partial(
                    load_customer_dimension, warehouse, load_time, options.customer_load
                ),
                source=warehouse.silver(dataset),
                target=customer_dimension(warehouse).table,
                settings=[load_time, options.customer_load, warehouse.layout],
            )
            if options.customer_history:
                yield load_customer_history(warehouse)
        case "products":
            yield load_product_dimension(
                warehouse, load_time, options.products_by_load_time, run_no
            )
