"""Row-level clinical formulas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, year

from nephra.rules import Item, ValueRange

# Mean rates this close to a threshold count as equal to it, so floating-point summation order cannot change an event.
_RATE_TOLERANCE = 1e-9


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def _in_range_sql(column: str, bounds: ValueRange) -> str:
    lower_op = ">=" if bounds.includes_low else ">"
    return f"({column} {lower_op} double('{bounds.low}') AND {column} <= double('{bounds.high}'))"


def in_range(column: str, bounds: ValueRange) -> Column:
    return expr(_in_range_sql(column, bounds))


def is_item(items: Iterable[Item]) -> Column:
    return col("itemid").isin([item.code for item in items])


def is_implausible(items: Iterable[Item]) -> Column:
    """Return whether ``valuenum`` is outside the plausible range for its ``itemid``. The result is never null."""
    out_of_range_sql = " OR ".join(
        f"itemid = {item.code} AND NOT {_in_range_sql('valuenum', item.plausible)}"
        for item in items
        if item.plausible
    )
    return expr(f"({out_of_range_sql or 'false'}) IS TRUE")


def mask_implausible(df: DataFrame, items: Iterable[Item]) -> DataFrame:
    """Set implausible ``valuenum`` values to null and flag them in ``was_masked``. No rows are dropped."""
    flagged_df = df.withColumn("was_masked", is_implausible(items))
    return flagged_df.withColumn("valuenum", expr("IF(was_masked, NULL, valuenum)"))


def item_name(items: Iterable[Item]) -> Column:
    """Map ``itemid`` to the item name, falling back to the code for unlisted items."""
    when_clauses = " ".join(f"WHEN {item.code} THEN '{item.name}'" for item in items)
    return expr(f"CASE itemid {when_clauses} ELSE string(itemid) END")


def age_at(time_col: str) -> Column:
    """Return the patient's age in the calendar year of ``time_col``, derived from the anchor age and year."""
    return col("anchor_age") + (year(time_col) - col("anchor_year"))


def is_male() -> Column:
    return col("gender") == "M"


def gender_group() -> Column:
    return when(is_male(), "M").otherwise("other")


def has_creatinine_rise(
    recent_min: Column, min_rise: Column | float, min_ratio: Column | float
) -> Column:
    """Return whether the rise of ``curr_scr`` over its recent minimum or ``baseline_scr`` indicates kidney injury.

    Values are compared as unrounded doubles, so 1.4 after 1.1 falls just short of a rise of 0.3.
    """
    current = col("curr_scr")
    return (current >= recent_min + min_rise) | (
        current >= col("baseline_scr") * min_ratio
    )


def is_oliguric(mean_rate: Column, threshold: float) -> Column:
    return mean_rate < threshold - _RATE_TOLERANCE


def is_anuric(mean_rate: Column) -> Column:
    return mean_rate <= _RATE_TOLERANCE
