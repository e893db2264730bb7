"""Reject invalid rows with a reason instead of failing the job."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when


class ValidationResult(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def first_failure_reason(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if there is none."""
    return coalesce(
        *[when(condition, reason) for reason, condition in failure_conditions.items()]
    )


def split_valid(df: DataFrame) -> ValidationResult:
    """Split rows into valid (null ``reason``) and rejected (non-null ``reason``)."""
    return ValidationResult(
        df.where("reason IS NULL").drop("reason"), df.where("reason IS NOT NULL")
    )
