"""Load, check and query a layered retail warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.plans import upkeep
from tillhouse.plans.bronze import ingest_datasets
from tillhouse.plans.customers import CustomerLoadMode
from tillhouse.plans.lineage import column_lineage
from tillhouse.plans.medallion import (
    LoadOptions,
    Step,
    read_rule_log,
    read_run_log,
    replay_medallion,
    run_medallion,
)
from tillhouse.plans.star import check_star
from tillhouse.plans.warehouse import PERIODS, LoadReport, Warehouse
from tillhouse.queries.directory import all_queries
from tillhouse.reports.gold import customer_sales, region_sales
from tillhouse.retail import DATASETS
from tillhouse.session import get_job_session
from tillhouse.sources.exports import build_delivery_schedule, read_raw_datasets
from tillhouse.streaming.ingest import SchemaEvolutionMode

Arguments = argparse.Namespace

_REPORTS = {
    "customers": customer_sales,
    "regions": region_sales,
    "runs": read_run_log,
    "rules": read_rule_log,
    "lineage": column_lineage,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(
        logging.INFO if arguments.verbose else logging.WARNING
    )
    return arguments.command(arguments) or 0


def _run(arguments: Arguments) -> None:
    """Load new source files through the bronze, silver and gold layers."""
    reports = run_medallion(
        _create_warehouse(arguments),
        arguments.datasets,
        load_time=arguments.load_time,
        options=_build_load_options(arguments),
        steps=arguments.steps,
    )
    _print_row_counts(reports)


def _replay(arguments: Arguments) -> None:
    """Build a warehouse from exports by replaying a run at each given load time."""
    warehouse = _create_warehouse(arguments)
    exports = read_raw_datasets(warehouse.spark, arguments.exports, arguments.datasets)
    schedule = build_delivery_schedule(sorted(arguments.load_times))
    _print_row_counts(
        replay_medallion(warehouse, exports, schedule, _build_load_options(arguments))
    )


def _ingest(arguments: Arguments) -> None:
    """Ingest new source files into the bronze layer only."""
    for report in ingest_datasets(_create_warehouse(arguments), arguments.datasets):
        print(
            f"{report.dataset}: {report.rows_added} rows added, {report.rows_total} in all"
        )


def _check(arguments: Arguments) -> int:
    """Validate the keys and SCD histories of the gold star schema; exit with status 1 on any violation."""
    checks = check_star(_create_warehouse(arguments)).collect()
    for name, checked_count, violation_count in checks:
        print(f"{name}: {violation_count} of {checked_count} fail")
    return int(any(check["violations"] for check in checks))


def _sql(arguments: Arguments) -> None:
    """Run a SQL query on the silver and gold tables."""
    warehouse = _create_warehouse(arguments)
    upkeep.register_tables(warehouse)
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def _compact(arguments: Arguments) -> None:
    """Compact tables fragmented by many small loads and print their paths."""
    for path in upkeep.compact_tables(
        _create_warehouse(arguments), arguments.most_writes
    ):
        print(path)


def _report(arguments: Arguments) -> None:
    """Report on a loaded warehouse: sales from the gold star schema, run and rule logs, or column lineage."""
    _write_or_show(_REPORTS[arguments.name](_create_warehouse(arguments)), arguments)


def _query(arguments: Arguments) -> None:
    """Run a predefined query on a directory of exports."""
    _write_or_show(
        all_queries()[arguments.name](get_job_session(), arguments.exports), arguments
    )


def _queries(_: Arguments) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _create_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(
        get_job_session(),
        arguments.root,
        namespace=arguments.namespace,
        drift=arguments.drift,
        source_root=arguments.source_root,
        period=arguments.period,
        key_span=arguments.key_span,
        key_parts=arguments.key_parts,
    )


def _build_load_options(arguments: Arguments) -> LoadOptions:
    return LoadOptions(
        customer_load=arguments.customer_load,
        track_product_changes=arguments.track_product_changes,
        products_by_load_time=arguments.products_by_load_time,
        incremental_fact=arguments.incremental_fact,
        customer_history=arguments.customer_history,
    )


def _print_row_counts(reports: Iterable[LoadReport]) -> None:
    for report in reports:
        print(f"{report.table}: {report.row_count} rows")
        for rule in report.rules:
            print(
                f"  {rule.rule_name}: {rule.failed_count} of {rule.checked_count} {rule.dataset} dropped"
            )


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser, dataset_parser, load_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_parser.add_argument(
        "--root", required=True, help="the folder that holds all layers"
    )
    warehouse_parser.add_argument(
        "--source-root",
        help="the folder with a subfolder of files per data set (default: ROOT/source)",
    )
    warehouse_parser.add_argument(
        "--namespace", default="retail", help="the prefix of the catalog schemas"
    )
    warehouse_parser.add_argument(
        "--drift",
        type=SchemaEvolutionMode,
        choices=SchemaEvolutionMode,
        default=SchemaEvolutionMode.WIDEN,
        help="what becomes of new columns",
    )
    warehouse_parser.add_argument(
        "--period", choices=PERIODS, help="how finely facts are divided by date"
    )
    warehouse_parser.add_argument(
        "--key-span",
        type=int,
        help="how many consecutive ids share a part of a dimension",
    )
    warehouse_parser.add_argument(
        "--key-parts", type=int, help="how many parts a dimension has at most"
    )
    dataset_parser.add_argument(
        "--datasets", nargs="+", default=list(DATASETS), help="default: all four"
    )
    load_parser.add_argument(
        "--customer-load",
        type=CustomerLoadMode,
        choices=CustomerLoadMode,
        default="merge",
        help="how known customers are met",
    )
    load_parser.add_argument(
        "--track-product-changes",
        action="store_true",
        help="give changed products new versions",
    )
    load_parser.add_argument(
        "--products-by-load-time",
        action="store_true",
        help="date versions by the load that saw them",
    )
    load_parser.add_argument(
        "--incremental-fact",
        action="store_true",
        help="upsert only the orders that have changed",
    )
    load_parser.add_argument(
        "--customer-history",
        action="store_true",
        help="also keep every version of each customer",
    )
    output_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="log profiles, rule failures and model quality",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    exports_help = "the folder with raw_orders.parquet and the other exports"
    run_parser = add_command("run", _run, warehouse_parser, dataset_parser, load_parser)
    run_parser.add_argument(
        "--load-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    run_parser.add_argument(
        "--steps",
        nargs="+",
        type=Step,
        choices=Step,
        default=list(Step),
        help="default: all",
    )
    replay_parser = add_command(
        "replay", _replay, warehouse_parser, dataset_parser, load_parser
    )
    replay_parser.add_argument("--exports", required=True, help=exports_help)
    replay_parser.add_argument(
        "--load-times", required=True, nargs="+", type=datetime.fromisoformat
    )
    add_command("ingest", _ingest, warehouse_parser, dataset_parser)
    add_command("check", _check, warehouse_parser)
    add_command("sql", _sql, warehouse_parser, output_parser).add_argument("statement")
    add_command("compact", _compact, warehouse_parser).add_argument(
        "--most-writes", type=int, default=50
    )
    add_command("report", _report, warehouse_parser, output_parser).add_argument(
        "name", choices=_REPORTS
    )
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--exports", required=True, help=exports_help)
    add_command("queries", _queries)
    return parser
