"""Confidence intervals and significance tests for proportions."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, try_divide


def critical_z(confidence: float) -> float:
    """Return the two-sided critical z-value for a confidence level."""
    return NormalDist().inv_cdf((1 + confidence) / 2)


def wilson_interval(
    successes: Column, trials: Column, confidence: float
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval, which is reliable even for small samples."""
    z = critical_z(confidence)
    centre = successes + z**2 / 2
    margin = z * sqrt(successes * try_divide(trials - successes, trials) + z**2 / 4)
    return (centre - margin) / (trials + z**2), (centre + margin) / (trials + z**2)


def z_score_vs_rest(
    successes: Column, trials: Column, total_successes: Column, total_trials: Column
) -> Column:
    """Return the pooled two-proportion z-score of a group against all other groups combined.

    Returns null if there are no other groups or if all trials have the same outcome.
    """
    rest_trials = total_trials - trials
    p_pooled = try_divide(total_successes, total_trials)
    diff = try_divide(successes, trials) - try_divide(
        total_successes - successes, rest_trials
    )
    variance = (
        p_pooled
        * (1 - p_pooled)
        * try_divide(try_divide(total_trials, trials), rest_trials)
    )
    return try_divide(diff, sqrt(variance))
