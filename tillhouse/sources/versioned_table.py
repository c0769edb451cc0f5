"""Atomic overwrites and upserts on plain Parquet.

Every write goes to new folders and is committed by publishing a small JSON manifest that lists the table's
current folders. As a result, a failed job leaves the table unchanged, a table can be rewritten while it is being
read, and earlier versions stay readable. Concurrent writers are not supported.
"""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillhouse.operators.joins import join_on
from tillhouse.operators.key_filter import bloom_semi_join, bloom_anti_join
from tillhouse.operators.sizes import is_small_load
from tillhouse.sources.catalog import (
    register_view_over_folders,
    register_external_table,
)
from tillhouse.sources.files import TABLE_CODEC, Journal, escape_glob, list_names
from tillhouse.sources.schemas import align_to_schema, create_empty_df, widen
from tillhouse.sources.scratch import temporary_scratch

# Data folders are named _write=<id>/_part=<value>. _NULL_PART is Spark's placeholder for a null partition value.
_WRITE = "_write"
_PART = "_part"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_FOLDER = "empty"

CommitMetadata = Mapping[str, Any]


class Batch(NamedTuple):
    """Identifies one batch of a feed. Numbers increase within a feed, which lets a table detect replays."""

    feed: str
    number: int


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Version 0 represents a table that does not exist yet."""

    number: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)
    division: str = ""
    """The partition expression."""

    @property
    def write_count(self) -> int:
        """The number of distinct writes that this version's folders come from."""
        return len({folder.partition("/")[0] for folder in self.folders})

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.feed, -1) >= batch.number


class KeyMatch(NamedTuple):
    """A version's ``rows`` that match a source key, their ``folders``, and the unmatched rows there (``others``)."""

    version: Version
    rows: DataFrame
    folders: Sequence[str] = ()
    others: DataFrame | None = None


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A versioned Parquet table at ``path``, optionally registered in the catalog as ``name``.

    ``partition_by`` splits each write into folders. An upsert rewrites only the folders that contain a matching
    key, so partitioning that follows the update pattern (facts by date) keeps upserts cheap. Changing it triggers
    one full rewrite. If ``partition_name`` is set, the catalog exposes the partition column under that name.

    An ``external`` table is unpartitioned and always fully rewritten, so it is registered as an external table
    over its single current folder. All other tables are registered as views.

    Writes that take a ``batch`` are idempotent: a batch that is already committed is skipped. ``notes`` is
    metadata that is committed atomically with the rows and carried forward to later versions.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    partition_by: Column | None = None
    partition_name: str | None = None
    external: bool = False

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        number = self._journal.last_number() if number is None else number
        if number == 0:
            return Version()
        entry = self._journal.read(number)
        return Version(number, StructType.fromJson(entry.pop("schema")), **entry)

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. Later writes do not affect the result."""
        snapshot = self.version(version)
        if snapshot.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._scan(snapshot.folders, snapshot.schema)

    def read_or_empty(
        self, schema: StructType | str, version: int | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with ``schema`` if the table does not exist yet."""
        snapshot = self.version(version)
        return self._scan(snapshot.folders, snapshot.schema or schema)

    def read_parts(self, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Read at least the partitions that ``df`` maps to. Pruned partitions are not even listed.

        If the table does not exist yet, return an empty DataFrame with ``schema``, which defaults to ``df.schema``.
        """
        base = self.version()
        return self._scan(
            self._folders_for(df, base), base.schema or schema or df.schema
        )

    def read_changed_parts(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read two versions, skipping the folders they share, which are not needed to diff them."""
        before = self.version(old_version)
        after = self.version(new_version)
        shared = set(before.folders) & set(after.folders)
        return tuple(
            self._scan(
                [folder for folder in version.folders if folder not in shared],
                version.schema or after.schema,
            )
            for version in (before, after)
        )

    def row_count(self) -> int:
        return self.read().count() if self.exists() else 0

    def register(self) -> None:
        """Point the catalog entry at the latest version. Writes do this automatically."""
        self._register(self.version())

    def create(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Write the first version. Raises ``FileExistsError`` if the table already exists."""
        if self.exists():
            raise FileExistsError(f"There is already a table at {self.path}")
        self.overwrite(df, notes=notes)

    def overwrite(
        self,
        df: DataFrame,
        *,
        replace_schema: bool = False,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Replace all rows. Columns may be added; dropping one or changing its type requires ``replace_schema``."""
        base = self.version()
        schema = widen(None if replace_schema else base.schema, df.schema)
        self._publish(base, schema, self._write(schema, df), None, notes)

    def append(
        self,
        df: DataFrame,
        *,
        batch: Batch | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append rows, creating the table if it does not exist."""
        self.replace(
            KeyMatch(self.version(), df.limit(0)), df, batch=batch, notes=notes
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        nulls_match: bool = False,
        batch: Batch | None = None,
        keys_from: DataFrame | None = None,
        covered: Version | None = None,
        regroup: bool = True,
    ) -> None:
        """Upsert ``df``, which must have one row per key and is evaluated only once.

        This requires materializing ``df`` to scratch storage, unless ``keys_from`` supplies materialized rows with
        exactly the same keys (duplicates allowed). If those cover every key in the table, key matching is skipped too.
        Pass an already verified version as ``covered`` to skip the coverage check. See ``replace`` for ``regroup``.
        """
        if keys_from is not None and (
            full_match := self._covered_by(keys_from, keys, nulls_match, covered)
        ):
            self.replace(full_match, df, batch=batch, regroup=regroup)
            return
        with temporary_scratch(self.spark) as scratch:
            if keys_from is None and self.exists():
                df = scratch.store(df)
            source_df = df if keys_from is None else keys_from.select(*keys).distinct()
            with self.matching(source_df, keys, nulls_match) as match:
                self.replace(match, df, batch=batch, regroup=regroup)

    @contextmanager
    def matching(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        nulls_match: bool = False,
        same_part: bool = False,
    ) -> Iterator[KeyMatch]:
        """Find the target rows that match a key in ``source_df``, to read and ``replace`` them in a ``with`` block.

        ``source_df`` must have one row per key and may be evaluated more than once. As in SQL, null keys never
        match unless ``nulls_match`` is set. With ``same_part``, the caller guarantees that each match is in the
        same partition as its source row, so the other partitions can be pruned.

        Only key columns are compared, and only within the source's key range. Most keys in a large source are new,
        so the few that match are materialized. Spark can then broadcast them and rewrite the target rows without a
        shuffle. If there are too many to broadcast, only the rows that pass a Bloom filter on them are shuffled.
        """
        base = self.version()
        candidate_folders = (
            self._folders_for(source_df, base) if same_part else base.folders
        )
        if not candidate_folders:
            yield KeyMatch(
                base, create_empty_df(self.spark, base.schema or source_df.schema)
            )
            return
        with temporary_scratch(self.spark) as scratch:
            source_keys_df = source_df.select(*keys)
            target_keys_df = self._scan_with_folders(
                candidate_folders, [base.schema[key] for key in keys]
            )
            if not (same_part or nulls_match):
                target_keys_df = target_keys_df.where(
                    _build_key_range_filter(source_keys_df)
                )
            if is_small_load(source_keys_df):
                matched_keys_df = join_on(
                    target_keys_df, source_keys_df, keys, "semi", nulls_match
                )
            else:
                matched_keys_df = scratch.store(
                    join_on(
                        target_keys_df,
                        source_keys_df.hint("merge"),
                        keys,
                        "semi",
                        nulls_match,
                    )
                )
                source_keys_df = matched_keys_df.select(*keys)
            matched_counts = self._rows_per_folder(matched_keys_df, base)
            matched_folders = partial_folders = list(matched_counts)
            if needs_shuffle := bool(matched_folders) and not is_small_load(
                source_keys_df
            ):
                # A shuffle is unavoidable here, so exclude fully matched folders from the anti join.
                total_counts = self._rows_per_folder(
                    self._scan_with_folders(matched_folders, []), base
                )
                partial_folders = [
                    folder
                    for folder in matched_folders
                    if matched_counts[folder] < total_counts[folder]
                ]

            def filter_by_keys(folders: Sequence[str], how: str) -> DataFrame:
                target_df = self._scan(folders, base.schema)
                bloom_keys_df = source_keys_df.select(keys[0])
                if not (needs_shuffle and folders):
                    return align_to_schema(
                        join_on(target_df, source_keys_df, keys, how, nulls_match),
                        base.schema,
                    )
                joined_df = join_on(
                    bloom_semi_join(target_df, bloom_keys_df),
                    source_keys_df,
                    keys,
                    how,
                    nulls_match,
                )
                return align_to_schema(
                    (
                        joined_df.unionByName(bloom_anti_join(target_df, bloom_keys_df))
                        if how == "anti"
                        else joined_df
                    ),
                    base.schema,
                )

            yield KeyMatch(
                base,
                filter_by_keys(matched_folders, "semi"),
                matched_folders,
                filter_by_keys(partial_folders, "anti"),
            )

    def replace(
        self,
        match: KeyMatch,
        df: DataFrame,
        *,
        batch: Batch | None = None,
        notes: CommitMetadata | None = None,
        regroup: bool = True,
    ) -> None:
        """Delete the matched rows and insert ``df`` in one commit.

        ``regroup=False`` skips the rebalance before the write, which suits tasks that are large or span few partitions.
        Adding columns to a named table triggers one full rewrite, because its view needs them in every file.
        """
        base = match.version
        if base.includes(batch):
            self._register(base)
            return
        schema = widen(base.schema, df.schema)
        unchanged_folders = sorted(set(base.folders) - set(match.folders))
        retained_dfs = [] if match.others is None else [match.others]
        if unchanged_folders and (
            self.external
            or base.division != self._division
            or self.name
            and schema != base.schema
        ):
            retained_dfs.append(self._scan(unchanged_folders, base.schema))
            unchanged_folders = []
        self._publish(
            base,
            schema,
            unchanged_folders + self._write(schema, df, retained_dfs, regroup),
            batch,
            notes,
        )

    def compact(self) -> None:
        """Compact many small writes into one folder per partition. Rows stay in their existing partitions."""
        base = self.version()
        folders = self._write_placed(
            self._scan_with_folders(base.folders, base.schema).drop(_WRITE)
        )
        self._commit(replace(base, number=base.number + 1, folders=folders))

    @cached_property
    def _division(self) -> str:
        return "" if self.partition_by is None else str(self.partition_by)

    @cached_property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_versions")

    def _scan(
        self, folders: Sequence[str], schema: StructType | str, **options: str
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _scan_with_folders(
        self, folders: Sequence[str], fields: Sequence[StructField]
    ) -> DataFrame:
        partition_fields = [StructField(name, StringType()) for name in (_WRITE, _PART)]
        return self._scan(
            folders, StructType([*fields, *partition_fields]), basePath=self.path
        )

    def _covered_by(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        nulls_match: bool,
        covered: Version | None,
    ) -> KeyMatch | None:
        """Return a full-table match if ``source_df`` is large and contains every target key, otherwise ``None``."""
        base = self.version()
        if not base.folders or is_small_load(source_df):
            return None
        target_df = self._scan(base.folders, base.schema)
        source_keys_df = source_df.select(*keys).distinct().hint("merge")
        if base != covered and (
            source_df.count() < target_df.count()
            or join_on(target_df, source_keys_df, keys, "anti", nulls_match).count()
        ):
            return None
        return KeyMatch(base, target_df, base.folders)

    def _folders_for(self, df: DataFrame, version: Version) -> Sequence[str]:
        folder_partitions = {
            folder: unquote(folder.rpartition(f"{_PART}=")[2])
            for folder in version.folders
        }
        if (
            version.division != self._division
            or len(set(folder_partitions.values())) < 2
        ):
            return version.folders
        source_partitions = {
            value or _NULL_PART
            for (value,) in df.select(self.partition_by.cast("string"))
            .distinct()
            .collect()
        }
        return [
            folder
            for folder, partition in folder_partitions.items()
            if partition in source_partitions
        ]

    def _rows_per_folder(self, df: DataFrame, version: Version) -> dict[str, int]:
        folders = {unquote(folder): folder for folder in version.folders}
        counts = df.groupBy(_WRITE, _PART).count().collect()
        return {
            folders[f"{_WRITE}={write_id}/{_PART}={partition or _NULL_PART}"]: count
            for write_id, partition, count in counts
        }

    def _write(
        self,
        schema: StructType,
        df: DataFrame,
        retained_dfs: Sequence[DataFrame] = (),
        regroup: bool = True,
    ) -> list[str]:
        """Write new and retained rows to new folders, one per non-empty partition, and return the folder names."""

        def with_partition_column(input_df: DataFrame) -> DataFrame:
            return align_to_schema(input_df, schema).withColumn(
                _PART, F.lit(0) if self.partition_by is None else self.partition_by
            )

        # Each task writes one file per partition, so rebalance new rows. This also splits skewed partitions.
        df = (
            with_partition_column(df).hint("rebalance", _PART)
            if regroup and self.partition_by is not None
            else with_partition_column(df)
        )
        for retained_df in retained_dfs:
            df = df.unionByName(with_partition_column(retained_df))
        return self._write_placed(df)

    def _write_placed(self, df: DataFrame) -> list[str]:
        write_folder = f"{_WRITE}=w{secrets.token_hex(8)}"
        df.write.partitionBy(_PART).parquet(
            f"{self.path}/{write_folder}", compression=TABLE_CODEC
        )
        return [
            f"{write_folder}/{name}"
            for name in list_names(
                self.spark, f"{self.path}/{write_folder}", f"{_PART}=*"
            )
        ]

    def _publish(
        self,
        base: Version,
        schema: StructType,
        folders: Sequence[str],
        batch: Batch | None,
        notes: CommitMetadata | None,
    ) -> None:
        batches = {**base.batches, **({batch.feed: batch.number} if batch else {})}
        notes = {**base.notes, **(notes or {})}
        self._commit(
            Version(base.number + 1, schema, folders, batches, notes, self._division)
        )

    def _commit(self, version: Version) -> None:
        entry = {**vars(version), "schema": version.schema.jsonValue()}
        self._journal.write(entry.pop("number"), entry)
        self._register(version)

    def _register(self, version: Version) -> None:
        if not self.name or version.schema is None:
            return
        if self.external:
            (folder,) = version.folders or [_EMPTY_FOLDER]
            register_external_table(
                self.spark, self.name, self.path, version.schema, folder
            )
        else:
            register_view_over_folders(
                self.spark,
                self.name,
                self.path,
                version.folders,
                version.schema,
                self._shown_partition,
            )

    @property
    def _shown_partition(self) -> dict[str, str]:
        return {_PART: self.partition_name} if self.partition_name else {}


def _build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a min/max filter on the first key column so that Parquet can skip whole row groups."""
    key_field = keys_df.schema[0]
    if not isinstance(key_field.dataType, IntegralType | StringType):
        return F.lit(True)
    return F.col(key_field.name).between(
        *keys_df.agg(F.min(key_field.name), F.max(key_field.name)).first()
    )
