"""Checkpointing of completed jobs, so that a restarted run resumes without recomputing them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Row

from tillhouse.operators.profile import Profile
from tillhouse.plans.warehouse import LoadReport, RuleCount, Warehouse
from tillhouse.sources.versioned_table import VersionedTable


@dataclass(frozen=True)
class Run:
    """A single pipeline run. It keeps the same ``number`` across restarts until it completes."""

    warehouse: Warehouse
    number: int

    def once(
        self,
        job: Callable[[], LoadReport],
        source: VersionedTable,
        target: VersionedTable,
        settings: Sequence = (),
    ) -> LoadReport:
        """Run a job that loads ``target`` from ``source``, or return its saved report if it completed in this run.

        The job is rerun if either table has been written to since, or if its ``settings`` have changed.
        """
        journal = self.warehouse.journal(f"run_steps/{self.number}/{target.name}")
        # Capture the source state first, so rows that arrive during the job are never marked as loaded.
        inputs = {
            "source": _get_table_state(source),
            "settings": [str(setting) for setting in settings],
        }
        checkpoint = journal.latest()
        if checkpoint.get("inputs") == inputs and checkpoint[
            "target"
        ] == _get_table_state(target):
            target.register()
            return _deserialize_report(checkpoint["report"]).logged()
        report = job()
        journal.record(
            {
                "inputs": inputs,
                "target": _get_table_state(target),
                "report": _serialize_report(report),
            }
        )
        return report


def _get_table_state(table: VersionedTable) -> dict:
    """Return the version number and folders. The folders distinguish a recreated table with the same number."""
    version = table.version()
    return {"number": version.number, "folders": list(version.folders)}


def _serialize_report(report: LoadReport) -> dict:
    entry = {"table": report.table, "row_count": report.row_count}
    if report.rules:
        entry["rules"] = [rule._asdict() for rule in report.rules]
    if profile := report.input_profile:
        statistics = {name: row.asDict() for name, row in profile.statistics.items()}
        entry["input_profile"] = vars(profile) | {"statistics": statistics}
    return entry


def _deserialize_report(entry: Mapping) -> LoadReport:
    fields = dict(entry)
    if rules := entry.get("rules"):
        fields["rules"] = [RuleCount(**rule) for rule in rules]
    if profile := entry.get("input_profile"):
        statistics = {
            name: Row(**values) for name, values in profile["statistics"].items()
        }
        fields["input_profile"] = Profile(
            profile["row_count"], profile["non_null_counts"], statistics
        )
    return LoadReport(**fields)
