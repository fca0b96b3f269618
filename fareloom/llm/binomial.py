"""Column expressions for the exact binomial CDF and the Clopper-Pearson upper confidence bound."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

from fareloom.llm.corpus import let

BISECTION_STEPS = 40
MAX_EXACT_FACTORIAL = 20


def upper_confidence_bound(successes: Column, trials: Column, alpha: Column) -> Column:
    """Return the Clopper-Pearson bound, which the true rate exceeds with probability <= ``alpha``.

    The bound is the rate at which P(X <= ``successes``) equals ``alpha``, or 1 with no trials.
    """

    def bisect_step(interval: Column, _: Column) -> Column:
        return let(
            (interval.low + interval.high) / 2,
            lambda rate: when(
                _lower_tail(successes, trials, rate) > alpha,
                _interval(rate, interval.high),
            ).otherwise(_interval(interval.low, rate)),
        )

    steps = sequence(lit(1), lit(BISECTION_STEPS))
    final_interval = aggregate(
        steps, _interval(successes / trials, lit(1.0)), bisect_step
    )
    return when(successes < trials, final_interval.high).otherwise(1.0)


def _interval(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _lower_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial CDF, P(X <= ``successes``), for a rate above the observed rate.

    For such rates, the terms decrease from the last one backwards and become negligible in double
    precision within ten standard deviations. They are summed by Horner's rule, as multiples of the
    last term.
    """
    log_last_term = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * log(rate)
        + (trials - successes) * log1p(-rate)
    )
    min_k = greatest(lit(0), successes - ceil(10 * sqrt(successes)))
    scaled_sum = aggregate(
        sequence(min_k, successes),
        lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return exp(log_last_term) * scaled_sum


def _log_factorial(n: Column) -> Column:
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + correction
    exact = log(factorial(n.cast("int")))
    return when(n <= MAX_EXACT_FACTORIAL, exact).otherwise(stirling)
