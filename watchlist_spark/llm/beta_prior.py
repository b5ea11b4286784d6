"""Empirical Bayes shrinkage of failure rates, using only SQL expressions."""

from pyspark.sql import DataFrame

# Bounds on the prior strength (its effective sample size, in trials).
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0


def estimate_global_rate(groups: DataFrame) -> float:
    """Estimate the pooled rate of ``failures`` over ``trials``, smoothed away from 0 and 1 by the Jeffreys prior."""
    return groups.selectExpr(
        "(coalesce(sum(failures), 0) + 0.5D) / (coalesce(sum(trials), 0) + 1)"
    ).first()[0]


def estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the beta prior's effective sample size by the method of moments.

    A beta-binomial failure count with n trials and mean rate m has variance n m (1 - m) (1 + (n - 1) r),
    where r is 1 / (strength + 1). Greater overdispersion across groups therefore gives a weaker prior.
    """
    binomial_variance = "trials * prior_rate * (1 - prior_rate)"
    excess_variance, scale = groups.selectExpr(
        f"sum(pow(failures - trials * prior_rate, 2) - {binomial_variance})",
        f"sum({binomial_variance} * (trials - 1))",
    ).first()
    if not scale or excess_variance <= 0:
        return MAX_STRENGTH
    return min(max(scale / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH)


def with_posterior_rate(groups: DataFrame, num_stddevs: float) -> DataFrame:
    """Add the posterior mean ``rate`` to rows with ``trials``, ``failures`` and ``prior_rate``.

    Also adds ``weight``, the posterior's effective sample size, and ``rate_low``, a lower bound
    ``num_stddevs`` standard deviations below the mean. The input is scanned twice.
    """
    strength = f"{estimate_prior_strength(groups)!r}D"
    weighted = groups.selectExpr("*", f"trials + {strength} AS weight")
    posterior = weighted.selectExpr(
        "*", f"(failures + {strength} * prior_rate) / weight AS rate"
    )
    stddev = "sqrt(rate * (1 - rate) / (weight + 1))"
    return posterior.selectExpr(
        "*", f"greatest(rate - {float(num_stddevs)!r}D * {stddev}, 0D) AS rate_low"
    )
