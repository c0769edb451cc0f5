"""Named row-level data quality rules. A rule is a SQL condition; a row fails if it evaluates to false or null."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import concat_matching_names

Rules = Mapping[str, str]

ALL_RULES = "all"


def fails_rule(condition: str) -> Column:
    return ~F.coalesce(F.expr(condition), F.lit(False))


def fails_any_rule(rules: Rules) -> Column:
    return reduce(
        lambda acc, condition: acc | fails_rule(condition), rules.values(), F.lit(False)
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Supports streaming, and simple rules are pushed down to the scan."""
    return reduce(
        lambda valid_df, condition: valid_df.where(condition), rules.values(), df
    )


def failing(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with all columns plus the sorted rule names in ``failed_rules``."""
    failed_rules = concat_matching_names(
        {name: fails_rule(condition) for name, condition in rules.items()}
    )
    return df.where(fails_any_rule(rules)).withColumn("failed_rules", failed_rules)


def rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``passed_count`` and ``failed_count`` per ``rule_name`` and for ``all`` rules combined, in one pass."""
    if ALL_RULES in rules:
        raise ValueError(f"The rule name '{ALL_RULES}' is kept for the total")
    failures = {name: fails_rule(condition) for name, condition in rules.items()} | {
        ALL_RULES: fails_any_rule(rules)
    }
    metrics = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(~failed).alias("passed_count"),
            F.count_if(failed).alias("failed_count"),
        )
        for name, failed in failures.items()
    ]
    return df.agg(F.array(*metrics).alias("metrics")).select(F.inline("metrics"))
