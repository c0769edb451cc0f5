"""Keep a derived table in sync with its append-only source log.

The table records the last applied log version in the same commit as its data. If a job fails between the
log write and the table write, the next load therefore reads exactly the rows that have not been applied.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.sources.versioned_table import CommitMetadata, VersionedTable

_APPLIED_THROUGH_KEY = "log_applied_through"


class Backlog(NamedTuple):
    """A log's ``pending`` rows and the commit metadata (``notes``) to write once they are applied.

    Compacting the log makes all its rows pending again, so applying them must be idempotent.
    """

    pending: DataFrame
    notes: CommitMetadata


def get_backlog(
    log_table: VersionedTable, derived_table: VersionedTable
) -> Backlog | None:
    """Return the ``log_table`` changes not yet applied to ``derived_table``, or ``None`` if it is up to date."""
    applied_version = derived_table.version().notes.get(_APPLIED_THROUGH_KEY, 0)
    latest_version = log_table.version().number
    if applied_version == latest_version:
        return None
    _, pending_df = log_table.read_changed_parts(applied_version, latest_version)
    return Backlog(pending_df, {_APPLIED_THROUGH_KEY: latest_version})
