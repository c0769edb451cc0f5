"""Tests for bronze ingestion: exactly-once processing, schema drift and default metadata columns."""

import json
import os
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import at, failing_commit, collect_sorted
from tillhouse.streaming.ingest import SchemaEvolutionMode, FileIngest


@pytest.fixture
def ingest(spark, tmp_path):
    (tmp_path / "source").mkdir()
    return FileIngest(
        spark, *[str(tmp_path / name) for name in ("source", "bronze", "state")]
    )


def write_source_file(ingest, name, **columns):
    path = Path(ingest.source, f"{name}.parquet")
    pq.write_table(pa.table(columns), path)
    return path


@pytest.mark.parametrize("drift", SchemaEvolutionMode)
def test_ingests_each_file_exactly_once_across_restarts_and_batches(ingest, drift):
    ingest = replace(ingest, drift=drift, files_per_batch=1)
    write_source_file(ingest, "first", id=[1, 1, None])
    ingest.run()
    write_source_file(ingest, "second", id=[1])
    os.utime(write_source_file(ingest, "years old", id=[2]), (1e9, 1e9))
    for _ in range(2):
        ingest.run()
        assert collect_sorted(ingest.read(), "id") == [(None,), (1,), (1,), (1,), (2,)]


def test_streaming_ingest_picks_up_new_files(ingest):
    write_source_file(ingest, "first", id=[1])
    ingest.run()
    write_source_file(ingest, "second", id=[2], note=["new"])
    query = ingest.start(interval="100 milliseconds")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert collect_sorted(ingest.read(), "id", "note") == [(1, None), (2, "new")]


@pytest.mark.parametrize(
    ("drift", "added"),
    [
        (SchemaEvolutionMode.RESCUE, (2, "note", '{"note":"new"}')),
        (SchemaEvolutionMode.WIDEN, (2, "new", None, None)),
    ],
)
def test_new_column_is_added_to_schema_or_rescued(ingest, drift, added):
    write_source_file(ingest, "narrow", id=[1])
    ingest.run()
    initial_files = set(ingest.read().inputFiles())
    write_source_file(ingest, "wide", note=["new"], id=[2])
    replace(ingest, drift=drift).run()
    assert collect_sorted(ingest.read()) == [(1, *[None] * (len(added) - 1)), added]
    assert initial_files < set(ingest.read().inputFiles())


def test_handles_new_column_and_type_change_without_rereading_ingested_files(ingest):
    ingested_file = write_source_file(ingest, "typed", id=[1])
    ingest.run()
    ingested_file.write_text(
        "not Parquet"
    )  # Corrupted on purpose: reading this footer again would fail.
    write_source_file(ingest, "text", id=["2", "two"], note=["a", "b"])
    ingest.run()
    assert collect_sorted(ingest.read()) == [
        (None, "b", "id", '{"id":"two"}'),
        (1, None, None, None),
        (2, "a", None, None),
    ]


@pytest.mark.parametrize("names", ["abc", "cba"])
def test_initial_schema_resolves_type_conflicts_regardless_of_file_order(ingest, names):
    for name, ids in zip(
        names, (["1", "one"], pa.array([2], pa.int32()), [2**40]), strict=True
    ):
        write_source_file(ingest, name, id=ids)
    ingest.run()
    assert collect_sorted(ingest.read(), "id", "rescued_columns") == [
        (None, "id"),
        (1, None),
        (2, None),
        (2**40, None),
    ]


def test_declared_schema_overrides_inferred_schema(ingest):
    ingest.schemas.widen(StructType.fromDDL("id int"))
    write_source_file(ingest, "text", id=["7"])
    ingest.run()
    assert collect_sorted(ingest.read(), "id") == [(7,)]


def test_ingested_files_can_be_removed_from_source(ingest):
    file = write_source_file(ingest, "first", id=[1])
    ingest.run()
    file.unlink()
    ingest.run()
    assert collect_sorted(ingest.read(), "id") == [(1,)]


def test_glob_characters_in_file_names_do_not_cause_duplicates(ingest):
    for index, name in enumerate(["plain name", "copy [1]", "{a}", "what?"]):
        write_source_file(ingest, name, id=[index])
    ingest.run()
    assert collect_sorted(ingest.read(), "id") == [(0,), (1,), (2,), (3,)]


def test_rescue_mode_casts_compatible_values_and_rescues_the_rest(ingest):
    ingest = replace(ingest, drift=SchemaEvolutionMode.RESCUE)
    write_source_file(ingest, "typed", id=[1], quantity=[5])
    ingest.run()
    write_source_file(ingest, "text [1]", id=[2, 3], Quantity=[" 6 ", "6 pcs"])
    write_source_file(
        ingest,
        "wide",
        id=[4, 5],
        quantity=[7, 8],
        note=["gift", None],
        _rescued_data=["earlier", "kept"],
    )
    with failing_commit(ingest.table):
        ingest.run()
    ingest.run()
    rows = collect_sorted(ingest.read())
    assert [row[:2] for row in rows] == [(1, 5), (2, 6), (3, None), (4, 7), (5, 8)]
    assert [row[2] for row in rows] == [None, None, "quantity", "note", None]
    assert json.loads(rows[2][3]) == {"quantity": "6 pcs"}
    assert json.loads(rows[3][3]) == {"note": "gift", "_rescued_data": "earlier"}
    assert [rows[index][3] for index in (0, 1, 4)] == [None, None, "kept"]


@pytest.mark.parametrize(
    "drift", [SchemaEvolutionMode.WIDEN, SchemaEvolutionMode.RESCUE]
)
def test_derives_missing_metadata_columns_from_file_and_preserves_existing(
    strained, ingest, drift
):
    ingest = replace(
        ingest,
        spark=strained,
        drift=drift,
        stamps=("updated_at", "record_id", "landed_at"),
    )
    updated_at = at("2020-05-05")
    landed_at = at("2024-03-10 02:30")
    file = write_source_file(
        ingest, "bare", place=[1, 2, 3], updated_at=[updated_at] * 3
    )
    os.utime(file, (landed_at.replace(tzinfo=UTC).timestamp(),) * 2)
    ingest.run()
    rows = collect_sorted(
        ingest.read(), "record_id", "place", "updated_at", "landed_at"
    )
    assert [row[1:] for row in rows] == [
        (position, updated_at, landed_at) for position in (1, 2, 3)
    ]
    assert len({row[0] for row in rows}) == 3
