"""Table storage: commits, upserts, schema evolution, catalog registration and scratch space."""

import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    failing_commit,
    get_physical_plan,
    collect_sorted,
    session_with_conf,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.backlog import get_backlog
from tillhouse.sources.files import Journal
from tillhouse.sources.schemas import SchemaConflictError, create_local_df
from tillhouse.sources.scratch import get_scratch_root, temporary_scratch
from tillhouse.sources.versioned_table import Batch, VersionedTable


def items(spark, *rows):
    return create_local_df(spark, rows, "id int, shelf string")


def test_upsert_replaces_matched_rows_and_rewrites_only_their_partitions(
    any_session, tmp_path
):
    table = VersionedTable(any_session, str(tmp_path), partition_by=F.col("shelf"))
    table.create(
        items(
            any_session,
            (1, "a: 100%"),
            (2, "a: 100%"),
            (3, "b"),
            (4, None),
            (5, "007"),
            (None, "b"),
        )
    )
    unchanged_files = {file for file in table.read().inputFiles() if "_part=b" in file}
    table.upsert(
        items(any_session, (1, "c"), (4, "c"), (5, None), (6, "b"), (None, "c")), ["id"]
    )
    assert collect_sorted(table.read()) == [
        *[(None, "b"), (None, "c")],
        *[(1, "c"), (2, "a: 100%"), (3, "b"), (4, "c"), (5, None), (6, "b")],
    ]
    assert (
        set(table.read(1).inputFiles()) & set(table.read(2).inputFiles())
        == unchanged_files
        != set()
    )


def test_null_safe_upsert_is_idempotent(any_session, tmp_path):
    table = VersionedTable(any_session, str(tmp_path))
    table.upsert(items(any_session, (None, "a"), (1, "a")), ["id"])
    for _ in range(2):
        table.upsert(
            items(any_session, (None, "b"), (2, "b")), ["id"], nulls_match=True
        )
        assert collect_sorted(table.read()) == [(None, "b"), (1, "a"), (2, "b")]


def test_unmatched_rows_are_not_shuffled_when_large_load_is_mostly_inserts(
    spark, tmp_path
):
    session = session_with_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    table = VersionedTable(session, str(tmp_path))
    table.create(session.range(50_000))
    with table.matching(session.range(49_990, 99_000), ["id"]) as match:
        assert "hashpartitioning" not in get_physical_plan(match.others)
        assert (match.rows.count(), match.others.count()) == (10, 49_990)


def test_high_parallelism_does_not_create_many_small_files(spark, tmp_path):
    session = session_with_conf(spark, {"spark.sql.shuffle.partitions": "100"})
    table = VersionedTable(session, str(tmp_path), partition_by=F.col("id") % 3)
    table.create(session.range(6000, numPartitions=60))
    assert table.row_count() == 6000 and len(table.read().inputFiles()) <= 3 * 8


def test_replayed_batches_are_skipped_per_feed(spark, warehouse):
    table = warehouse.gold("items")
    for batch in (
        Batch("shop", 0),
        Batch("shop", 1),
        Batch("shop", 1),
        Batch("shop", 0),
        Batch("reseller", 0),
    ):
        table.append(items(spark, (batch.number, batch.feed)), batch=batch)
    assert collect_sorted(table.read()) == [(0, "reseller"), (0, "shop"), (1, "shop")]


def test_failed_write_leaves_table_and_catalog_entry_unchanged(spark, warehouse):
    table = warehouse.gold("items")
    table.create(items(spark, (1, "a")))
    with failing_commit(table):
        table.upsert(items(spark, (1, "b"), (2, "b")), ["id"])
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.name))
        == [(1, "a")]
    )


def test_concurrent_write_conflict_raises_instead_of_losing_rows(spark, warehouse):
    table = warehouse.gold("items")
    updates_df = items(spark, (1, "b"))
    table.create(items(spark, (1, "a")))
    with table.matching(updates_df, ["id"]) as match:
        table.append(items(spark, (2, "a")))
        with pytest.raises(FileExistsError):
            table.replace(match, updates_df)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "a")]


def test_self_overwrite_preserves_existing_reader_snapshot(spark, warehouse):
    table = warehouse.gold("items")
    table.create(items(spark, (1, "a")))
    snapshot_df = spark.table(table.name)
    new_schema_df = snapshot_df.select(
        F.col("id").cast("string"), F.lit(True).alias("sold")
    )
    with pytest.raises(SchemaConflictError, match="id"):
        table.overwrite(new_schema_df)
    table.overwrite(new_schema_df, replace_schema=True)
    assert collect_sorted(spark.table(table.name)) == [("1", True)]
    assert collect_sorted(snapshot_df) == collect_sorted(table.read(1)) == [(1, "a")]


def test_read_by_name_refreshes_stale_catalog_entry(spark, warehouse):
    table = warehouse.gold("items")
    table.create(items(spark, (1, "a")))
    VersionedTable(spark, table.path).overwrite(items(spark, (2, "b")))
    assert collect_sorted(warehouse.read_by_name(table)) == [(2, "b")]


def test_new_columns_evolve_table_and_catalog_schema(spark, warehouse):
    table = warehouse.gold("items", F.col("shelf"))
    table.create(items(spark, (1, "a"), (2, "b"), (3, "b")))
    table.upsert(items(spark, (2, "b")).withColumn("weight", F.lit(5)), ["id"])
    assert collect_sorted(spark.table(table.name)) == [
        (1, "a", None),
        (2, "b", 5),
        (3, "b", None),
    ]


def test_empty_table_exists_and_preserves_schema(spark, warehouse):
    table = warehouse.gold("items")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(items(spark))
    assert (
        spark.table(table.name).dtypes == [("id", "int"), ("shelf", "string")]
        and table.row_count() == 0
    )
    with pytest.raises(FileExistsError):
        table.create(items(spark))


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, warehouse):
    table = warehouse.silver_log("items")
    schema_dir = Path(table.path, "_schema")
    schema_dir.mkdir(parents=True)
    (schema_dir / "0000000001.json").write_text(
        '{"fields": ['
    )  # Intentionally truncated JSON.
    with pytest.raises(ValueError):
        table.read_or_empty(items(spark).schema)


def test_append_adds_columns_to_registered_table_without_rewriting_files(
    spark, warehouse
):
    table = warehouse.silver_log("items")
    table.append(items(spark, (1, "a")))
    original_files = set(table.read().inputFiles())
    table.append(items(spark, (2, "b")).select(F.lit(5).alias("weight"), "id"))
    assert collect_sorted(spark.table(table.name)) == [(1, "a", None), (2, None, 5)]
    assert original_files < set(table.read().inputFiles())
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"


@pytest.mark.parametrize("root", ["it's [a] {b,c} 100%", "relative"])
def test_table_path_can_be_relative_or_contain_special_characters(
    spark, warehouse, tmp_path, root
):
    path = (
        os.path.relpath(tmp_path / root) if root == "relative" else str(tmp_path / root)
    )
    table = replace(warehouse, root=path).gold("items", F.col("shelf"))
    table.create(items(spark, (1, "a"), (2, "b")))
    table.upsert(items(spark, (1, "c")), ["id"])
    assert collect_sorted(spark.table(table.name)) == [(1, "c"), (2, "b")]


def test_compaction_preserves_rows_and_partitions_without_partition_expression(
    spark, warehouse
):
    table = warehouse.gold("items", F.col("shelf"))
    for item_id in range(3):
        table.append(items(spark, (item_id, "007"), (item_id, None)))
    assert table.version().write_count == 3
    warehouse.gold("items").compact()
    assert table.version().write_count == 1 and collect_sorted(
        table.read()
    ) == collect_sorted(table.read(3))
    assert collect_sorted(table.read_parts(items(spark, (9, "007")))) == [
        (item_id, "007") for item_id in range(3)
    ]


def test_external_table_reflects_overwrites_and_survives_drop_table(spark, warehouse):
    table = warehouse.silver("regions")
    table.overwrite(items(spark))
    assert collect_sorted(spark.table(table.name)) == []
    table.overwrite(items(spark, (1, "a")))
    table.overwrite(spark.table(table.name).withColumn("weight", F.lit(5)))
    assert collect_sorted(spark.table(table.name)) == [(1, "a", 5)]
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted(warehouse.read_by_name(table)) == [(1, "a", 5)]
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
    table.append(items(spark, (2, "b")))
    assert collect_sorted(spark.table(table.name)) == [(1, "a", 5), (2, "b", None)]


def test_journal_finds_latest_entry_at_any_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    for entry_number in range(20):
        assert journal.last_number() == entry_number
        journal.write(entry_number + 1, {"after": entry_number})
    assert journal.read(20) == {"after": 19}


def test_backlog_contains_only_rows_not_committed_to_target(spark, warehouse):
    source = warehouse.state("log")
    target = warehouse.state("derived")
    source.append(items(spark, (1, "a")))
    target.create(items(spark), get_backlog(source, target).notes)
    assert get_backlog(source, target) is None
    source.append(items(spark, (2, "b")))
    source.append(items(spark, (3, "c")))
    assert collect_sorted(get_backlog(source, target).pending) == [(2, "b"), (3, "c")]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with temporary_scratch(spark) as scratch:
        (file_uri,) = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        file_path = Path(file_uri.removeprefix("file://"))
        assert file_path.exists() and file_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file_path.exists() and Path(get_scratch_root(spark)).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
