"""Change data capture: validate a stream of changes, stage it and merge it into an SCD type 2 dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.rules import Rules, fails_rule, filter_valid_rows, rule_metrics
from tillhouse.plans.dimensions import Type2Dimension
from tillhouse.sources.versioned_table import Batch, VersionedTable
from tillhouse.streaming.runner import StreamRunner


def stream_history(
    changes_df: DataFrame,
    rules: Rules,
    staging_path: str,
    dimension: Type2Dimension,
    runner: StreamRunner,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start and return two chained queries: one stages valid changes, and the other merges them into ``dimension``.

    ``staging_path`` persists the valid rows with their audit columns, so a replayed merge sees the same input.
    The staging query's progress reports expose failure counts per rule as the observed metric ``failed_rules``.
    """
    if rules:
        changes_df = changes_df.observe(
            "failed_rules",
            *[F.count_if(fails_rule(rules[name])).alias(name) for name in rules]
        )
    staging_query = runner.step("stage").into_folder(
        filter_valid_rows(changes_df, rules), staging_path
    )
    if runner.interval is None:
        staging_query.awaitTermination()
    staged_df = changes_df.sparkSession.readStream.schema(changes_df.schema).parquet(
        staging_path
    )
    return staging_query, runner.step("merge").each_batch(staged_df, dimension.merge)


def stream_rule_metrics(
    changes_df: DataFrame,
    rules: Rules,
    metrics: VersionedTable,
    run_no: int,
    runner: StreamRunner,
) -> StreamingQuery:
    """Append each batch's pass and fail counts per rule to ``metrics`` exactly once, unlike query progress reports."""

    def append_metrics(batch_df: DataFrame, batch: Batch) -> None:
        metrics.append(
            rule_metrics(batch_df, rules).withColumn("run_no", F.lit(run_no)),
            batch=batch,
        )

    return runner.step("rules").each_batch(changes_df, append_metrics)
