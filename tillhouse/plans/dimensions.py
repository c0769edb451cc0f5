"""Slowly changing dimension (SCD) tables: type 1 overwrites a member's attributes, type 2 keeps full history."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.history import VALIDITY_COLUMNS, HistorySpec
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.merge import (
    is_new,
    target_column,
    filter_new_rows,
    join_target,
)
from tillhouse.operators.sizes import is_small_load
from tillhouse.sources.backlog import Backlog, get_backlog
from tillhouse.sources.schemas import align_to_schema, quoted, widen
from tillhouse.sources.scratch import temporary_scratch
from tillhouse.sources.versioned_table import Batch, CommitMetadata, VersionedTable

_HIGHEST_KEY = "highest_key"


@dataclass(frozen=True)
class Type1Dimension:
    """SCD type 1 dimension with one row per ``natural_key`` and a stable ``surrogate_key`` that is never reused.

    New members get consecutive surrogate keys above the high-water mark, in natural key order.
    Incoming rows must have unique, non-null natural keys. If the table is partitioned by natural key, a load
    reads and rewrites only the partitions that contain its members.
    """

    table: VersionedTable
    natural_key: str
    surrogate_key: str

    @property
    def derived_from(self) -> dict[str, Sequence[str]]:
        """Mapping from each column the dimension adds to its source columns."""
        return {self.surrogate_key: (self.natural_key,)}

    def adopt(
        self, members: DataFrame, max_reserved_key: int = 0, replace: bool = False
    ) -> None:
        """Create or ``replace`` the dimension from already keyed rows. New keys start above the reserved range."""
        max_used_key = members.agg(F.max(self.surrogate_key)).first()[0] or 0
        metadata = {
            _HIGHEST_KEY: max(max_used_key, max_reserved_key, self.highest_key())
        }
        if replace:
            self.table.overwrite(members, replace_schema=True, notes=metadata)
        else:
            self.table.create(members, metadata)

    def highest_key(self) -> int:
        """Return the highest surrogate key ever assigned, including to deleted members, or 0 if there is none.

        Each load saves this value in its commit metadata. The table is scanned only if that entry is missing.
        """
        version = self.table.version()
        if version.number and _HIGHEST_KEY not in version.notes:
            return self.table.read().agg(F.max(self.surrogate_key)).first()[0] or 0
        return version.notes.get(_HIGHEST_KEY, 0)

    def add_unseen(self, incoming: DataFrame) -> None:
        """Insert new members and leave existing ones unchanged."""
        with temporary_scratch(self.table.spark) as scratch:
            new_members = scratch.store(
                filter_new_rows(
                    incoming, self.table.read_parts(incoming), [self.natural_key]
                )
            )
            inserts, metadata = self._with_new_keys(new_members)
            if not metadata.items() <= self.table.version().notes.items():
                self.table.append(
                    inserts.select(self.surrogate_key, *new_members.columns),
                    notes=metadata,
                )

    def merge(
        self,
        incoming: DataFrame,
        *,
        on_insert: Mapping[str, Column] | None = None,
        on_update: Mapping[str, Column] | None = None,
        update_when: Column | None = None,
        replace: bool = False,
        batch: Batch | None = None,
    ) -> None:
        """Upsert the incoming members in a single commit.

        ``on_insert`` sets additional columns for new members. Existing members keep their values in those columns,
        and in any column missing from ``incoming``, unless ``on_update`` sets them. ``update_when`` restricts which
        existing members are updated. Both can reference the target row through ``operators.merge.target_column``.

        With ``replace``, the incoming members and their schema overwrite the whole dimension.
        """
        if replace and update_when is not None:
            raise ValueError(
                "A replacing load rewrites every member, so it takes no update condition"
            )
        if self.table.version().includes(batch):
            return
        changes = self._changes(
            incoming, on_insert or {}, on_update or {}, update_when, replace
        )
        with temporary_scratch(self.table.spark) as scratch:
            changes, is_insert = scratch.store(changes), F.isnull(self.surrogate_key)
            inserts, metadata = self._with_new_keys(changes.where(is_insert))
            updates = changes.where(~is_insert)
            upserts = updates.unionByName(inserts)
            if replace:
                self.table.overwrite(upserts, replace_schema=True, notes=metadata)
            else:
                # Large loads need no repartitioning: large input splits and range-based key assignment yield large files.
                with self.table.matching(
                    updates, [self.natural_key], same_part=True
                ) as outdated:
                    self.table.replace(
                        outdated,
                        upserts,
                        batch=batch,
                        notes=metadata,
                        regroup=is_small_load(changes),
                    )

    def _with_new_keys(
        self, new_members: DataFrame
    ) -> tuple[DataFrame, CommitMetadata]:
        """Assign the next surrogate keys and return the rows with commit metadata holding the new high-water mark."""
        max_key = self.highest_key()
        keyed_df = assign_surrogate_keys(
            new_members, self.surrogate_key, [self.natural_key], max_key
        )
        return keyed_df, {_HIGHEST_KEY: max_key + new_members.count()}

    def _changes(
        self,
        incoming: DataFrame,
        on_insert: Mapping[str, Column],
        on_update: Mapping[str, Column],
        update_when: Column | None,
        replace: bool,
    ) -> DataFrame:
        """Return the rows to upsert, with a null surrogate key for new members."""
        null_key = F.lit(None).cast("bigint").alias(self.surrogate_key)
        incoming_schema = (
            incoming.select(null_key, "*").withColumns(dict(on_insert)).schema
        )
        target = self.table.read_parts(incoming, incoming_schema)
        schema = widen(None if replace else target.schema, incoming_schema)

        def merge_column(name: str) -> Column:
            default = (
                F.col(quoted(name)) if name in incoming.columns else target_column(name)
            )
            return F.when(is_new(), on_insert.get(name, default)).otherwise(
                on_update.get(name, default)
            )

        joined = join_target(
            incoming, align_to_schema(target, schema), [self.natural_key]
        )
        if update_when is not None:
            joined = joined.where(is_new() | update_when)
        return joined.select(*[merge_column(name).alias(name) for name in schema.names])


@dataclass(frozen=True)
class Type2Dimension:
    """SCD type 2 dimension that stores validity intervals in ``table`` and handles arbitrarily late records.

    Change records are ordered per ``key`` by ``sequence`` and ``tie_breakers``. All other columns are tracked,
    including those the source adds later, except the ``untracked`` ones, which are not stored.

    ``states`` is a change log of every record received. The versions alone are not enough: a redelivered record
    that changed nothing starts a new version once a late-arriving record is inserted before it.

    The log can be partitioned by key, and the versions by key and ``is_current``. A merge then reads only the
    partitions for its keys, and rewrites closed versions only where a late-arriving record affects them.
    """

    table: VersionedTable
    states: VersionedTable
    key: str
    sequence: str
    tie_breakers: Sequence[str] = ()
    untracked: Sequence[str] = ()

    @property
    def derived_from(self) -> dict[str, Sequence[str]]:
        """Mapping from each column the dimension adds to its source columns."""
        return dict.fromkeys(VALIDITY_COLUMNS, (self.sequence,))

    def merge(
        self,
        incoming: DataFrame,
        batch: Batch | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append records to the change log, with ``notes`` as commit metadata, and apply them."""
        self.states.append(
            self._history_of(incoming).states(incoming), batch=batch, notes=notes
        )
        self.catch_up()

    def catch_up(self) -> None:
        """Apply pending change records, rebuilding each key's versions from its earliest pending record onward."""
        backlog = get_backlog(self.states, self.table)
        if backlog is None:
            self.table.register()
        elif self.table.exists():
            self._rebuild(backlog)
        else:
            self.table.create(self._versions(backlog.pending), backlog.notes)

    def _history_of(self, changes: DataFrame) -> HistorySpec:
        excluded = {self.key, self.sequence, *self.tie_breakers, *self.untracked}
        tracked = [name for name in changes.columns if name not in excluded]
        return HistorySpec(self.key, tracked, self.sequence, self.tie_breakers)

    def _versions(self, changes: DataFrame) -> DataFrame:
        return self._history_of(changes).versions(changes).drop("version_no")

    def _rebuild(self, backlog: Backlog) -> None:
        key = self.key
        sequence = F.col(self.sequence)
        start = F.col("_start")
        earliest_pending = backlog.pending.groupBy(key).agg(
            F.min(sequence).alias("_start")
        )
        is_current_values = F.explode(F.lit([True, False])).alias("is_current")
        versions = self.table.read_parts(backlog.pending.select(key, is_current_values))
        with temporary_scratch(self.table.spark) as scratch:
            # Also rebuild a version that ends exactly where a new record starts, since that record may extend it.
            outdated = scratch.store(
                lookup(versions.select(key, *VALIDITY_COLUMNS), earliest_pending, [key])
                .where(
                    start.isNotNull()
                    & (F.isnull("valid_to") | (F.col("valid_to") >= start))
                )
                .select(key, "valid_from", "is_current")
            )
            rebuild_starts = (
                earliest_pending.union(outdated.drop("is_current"))
                .groupBy(key)
                .agg(F.min(start).alias("_start"))
            )
            change_log = lookup(
                self.states.read_parts(backlog.pending), rebuild_starts, [key]
            ).where(sequence >= start)
            rebuilt = self._versions(scratch.store(change_log.drop("_start")))
            with self.table.matching(
                outdated, [key, "valid_from"], same_part=True
            ) as match:
                self.table.replace(match, rebuilt, notes=backlog.notes)
