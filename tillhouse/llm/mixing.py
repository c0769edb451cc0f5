"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's sampling rate is its target share divided by its actual share. Each of its documents is replicated a
Poisson-distributed number of times with that mean, which both downsamples large sources and upsamples small ones.
Random draws are derived from a document hash, so no source is ever collected and task retries are deterministic.
Replication of a high-rate source is spread across many tasks, even if it has few input files.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    let,
    replicate_rows,
    deterministic_uniform,
    wrap_in_struct,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.schemas import create_local_df
from tillhouse.sources.scratch import materialize, temporary_scratch

_OUTPUT_COLUMNS = ("target_weight", "rate", "copies", "copy", "shuffle_key")
# Counts further from the mean than this multiple of (standard deviation + 1) are too rare for a 53-bit draw.
_POISSON_TAIL_WIDTH = 10


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    volume: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document replicated ``copies`` times, numbered by ``copy`` and sorted by ``shuffle_key``.

    In expectation, each ``source`` makes up its ``target_weight`` of the output size, which is ``volume`` times the
    input size. ``weights`` are normalized to sum to 1 over the sources present; sources without a weight are
    dropped. By default, a source's weight is its size raised to ``exponent``, which upweights small sources. A
    document's ``size`` defaults to its character count plus one for the end of the document.

    A null source is treated as its own source, and null text as empty. Rows with the same ID and text draw the same
    count and remain adjacent. The output is empty if there are no documents or none has any weight. Existing
    columns with the same name as an output column are replaced.
    """
    if volume < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and volume must not be negative")
    sized_df = wrap_in_struct(
        documents,
        _OUTPUT_COLUMNS,
        source=F.col("source").cast("string"),
        size=F.coalesce(F.length("text"), F.lit(0)) + 1 if size is None else size,
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    rates_df = _compute_sampling_rates(sized_df, weights, exponent, volume)
    with_rates_df = lookup(
        sized_df.drop("size"), rates_df, ["source"], nulls_match=True
    )
    with_counts_df = with_rates_df.withColumn(
        "copies", poisson_quantile(deterministic_uniform("draw"), F.col("rate"))
    )
    replicated_df = replicate_rows(
        with_counts_df, "copies", "copy", key="draw", expected="rate"
    )
    replicated_df = replicated_df.withColumn("shuffle_key", F.xxhash64("draw", "copy"))
    # The second sort key only mitigates skew: it spreads duplicate rows, which share a shuffle key, across tasks.
    shuffled_df = replicated_df.withColumn("origin", F.spark_partition_id()).orderBy(
        "shuffle_key", "origin"
    )
    return shuffled_df.select("row.*", *_OUTPUT_COLUMNS)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    Probabilities are computed relative to the lowest plausible count and normalized by their sum, because
    ``exp(-mean)`` underflows to 0 once the mean reaches several hundred.
    """
    tail_width = _POISSON_TAIL_WIDTH * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.floor(mean - tail_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + tail_width))

    def scan_cdf(threshold: Column) -> Column:
        """Sum the relative probabilities (``total``) and count the running sums at or below ``threshold`` (``stay``)."""

        def accumulate(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["next"]
            num_within_threshold = acc["stay"] + (total <= threshold).cast("int")
            next_mass = acc["next"] * mean / (count + 1)
            return F.struct(
                next_mass.alias("next"),
                total.alias("total"),
                num_within_threshold.alias("stay"),
            )

        initial_state = F.struct(
            F.lit(1.0).alias("next"), F.lit(0.0).alias("total"), F.lit(0).alias("stay")
        )
        return F.aggregate(counts, initial_state, accumulate)

    return (
        min_count + let(probability * scan_cdf(F.lit(0.0))["total"], scan_cdf)["stay"]
    )


def _compute_sampling_rates(
    sized_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    volume: float,
) -> DataFrame:
    """Materialize ``target_weight`` and ``rate`` per source, so Spark decides whether to broadcast from the actual size."""
    spark = sized_df.sparkSession
    with temporary_scratch(spark) as scratch:
        sources_df = scratch.store(
            sized_df.groupBy("source").agg(F.sum("size").cast("double").alias("size"))
        )
        if weights is None:
            sources_df = sources_df.withColumn("weight", F.pow("size", exponent))
        else:
            weight_rows = [(name, float(weight)) for name, weight in weights.items()]
            weights_df = create_local_df(
                spark, weight_rows, "source string, weight double"
            )
            sources_df = lookup(sources_df, weights_df, ["source"], nulls_match=True)
        total_size, total_weight = sources_df.agg(
            F.sum("size"), F.sum("weight")
        ).first()
        target_weight = F.coalesce(
            F.try_divide("weight", F.lit(total_weight)), F.lit(0.0)
        )
        rate = F.coalesce(
            F.try_divide(target_weight * volume * F.lit(total_size), "size"), F.lit(0.0)
        )
        return materialize(
            sources_df.select(
                "source", target_weight.alias("target_weight"), rate.alias("rate")
            )
        )
