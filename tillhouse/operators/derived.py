"""Derived columns that declare their inputs, so one definition provides both the values and their lineage."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DerivedColumn:
    """A column defined by ``compute``, which receives only the declared ``inputs``."""

    def __init__(self, compute: Callable[..., Column], *inputs: str):
        self.compute, self.inputs = compute, inputs


def with_derived_columns(
    df: DataFrame, columns: Mapping[str, DerivedColumn]
) -> DataFrame:
    return df.withColumns(
        {
            name: column.compute(*map(F.col, column.inputs))
            for name, column in columns.items()
        }
    )


def get_input_columns(columns: Mapping[str, DerivedColumn]) -> dict[str, Sequence[str]]:
    return {name: column.inputs for name, column in columns.items()}


def recompute_after_shuffle(
    df: DataFrame,
    columns: Mapping[str, DerivedColumn],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a shuffling ``transform``, recomputing the derived ``columns`` afterwards instead of shuffling them.

    Values that differ from their recomputed result are still shuffled, so no value changes. The transform must
    pass through the derived columns without reading them, and their inputs without modifying them.
    """
    dtypes = dict(df.dtypes)
    available = {
        name: column
        for name, column in columns.items()
        if {name, *column.inputs} <= dtypes.keys()
    }
    derived_exprs = {
        name: available[name].compute(*map(F.col, available[name].inputs))
        for name, dtype in with_derived_columns(df, available).dtypes
        if name in available and dtype == dtypes[name]
    }
    overrides = {
        name: F.when(~F.equal_null(name, expr), F.struct(name))
        for name, expr in derived_exprs.items()
    }
    restored = {
        name: F.when(F.isnull(name), expr).otherwise(F.col(name)[name])
        for name, expr in derived_exprs.items()
    }
    return transform(df.withColumns(overrides)).withColumns(restored)
