"""Column expressions for names and email addresses."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_email(email: Column) -> Column:
    """Return true if the string contains ``@``, and false otherwise, including for null."""
    return email.isNotNull() & email.contains("@")


def email_domain(email: Column) -> Column:
    """Return the text after the first ``@``, up to the next one or the end, or null if there is no ``@``."""
    return F.get(F.split(email, "@", 3), 1)


def normalize_email(email: Column) -> Column:
    """Trim and lowercase the address. Return null unless it has exactly one ``@`` with text on both sides."""
    address = F.lower(F.trim(email))
    return F.when(address.rlike(r"\A[^@]+@[^@]+\z"), address)


def full_name(first: Column, last: Column, skip_missing: bool = False) -> Column:
    """Join the first and last name with a space. Return null if either is null, unless ``skip_missing`` is set."""
    return (
        F.concat_ws(" ", first, last)
        if skip_missing
        else F.concat(first, F.lit(" "), last)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or null if there are none."""
    names = [F.when(conditions[name], F.lit(name)) for name in sorted(conditions)]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
