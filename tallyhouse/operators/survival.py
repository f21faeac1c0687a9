"""Survival analysis for right-censored durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, product


def survival_curve(
    df: DataFrame, time_col: str, event_observed: Column, by: Sequence[str]
) -> DataFrame:
    """Compute the Kaplan-Meier estimate, with one row per group and observed time step.

    ``time_col`` is the step at which a row was last observed. The row counts as ``ended`` if
    ``event_observed`` is true and as censored (``cut_off``) if it is false. ``at_risk`` counts the
    rows that reached the step, and ``survival`` is the estimated probability of surviving past it.
    Use whole days or weeks as steps to keep each curve small.
    """
    step_counts = df.groupBy(*by, time_col).agg(
        count_if(event_observed).alias("ended"),
        count_if(~event_observed).alias("cut_off"),
    )
    group_window = Window.partitionBy(*by)
    at_risk = F.sum(col("ended") + col("cut_off")).over(
        group_window.orderBy(desc(time_col))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        group_window.orderBy(time_col)
    )
    return step_counts.withColumn("at_risk", at_risk).withColumn("survival", survival)
