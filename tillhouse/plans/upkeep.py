"""Table maintenance: catalog registration and compaction of small writes."""

from tillhouse.plans.facts import fact_table
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.files import list_names
from tillhouse.sources.versioned_table import VersionedTable


def register_tables(warehouse: Warehouse) -> None:
    """Register the silver and gold tables under the warehouse root in the catalog. No data is read or written."""
    for table in (*_list_versioned_tables(warehouse), warehouse.silver_log("products")):
        if table.exists():
            table.register()


def compact_tables(warehouse: Warehouse, max_writes: int = 50) -> list[str]:
    """Compact the tables that are fragmented across more than ``max_writes`` writes, and return their paths."""
    fragmented_tables = [
        table
        for table in _list_versioned_tables(warehouse)
        if table.version().write_count > max_writes
    ]
    run_concurrently(warehouse.spark, *[table.compact for table in fragmented_tables])
    return [table.path for table in fragmented_tables]


def _list_versioned_tables(warehouse: Warehouse) -> list[VersionedTable]:
    """List all tables in the silver, gold and state layers."""
    layers = {
        "silver": warehouse.silver,
        "gold": warehouse.gold,
        "state": warehouse.state,
    }
    tables = [
        layers[layer](name)
        for layer in layers
        for name in list_names(warehouse.spark, f"{warehouse.root}/{layer}")
    ]
    return list(
        {table.path: table for table in (*tables, fact_table(warehouse))}.values()
    )
