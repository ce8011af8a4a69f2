"""SQL expressions for probability distributions."""

from __future__ import annotations

# Probabilities and densities below this are reported as zero.
UNDERFLOW_THRESHOLD = 1e-12

# Beyond this many degrees of freedom, the t distribution changes by less than the rounding error
# in df / (df + t^2), which is very close to one.
_MAX_DEGREES_OF_FREEDOM = 100_000_000

# The regularised incomplete beta function of Apache Commons Math, which ships with Spark.
_REGULARIZED_BETA_SQL = "double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', {}))"


def two_sided_p_sql(t: str, df: str) -> str:
    """Build SQL for the two-sided p-value of a Student's t statistic; null if either input is null.

    This equals the upper tail probability of F(1, df) at t^2.
    """
    capped_dof = f"least(double({df}), {_MAX_DEGREES_OF_FREEDOM})"
    t_squared = f"pow({t}, 2)"
    # Switch formulas at |t| = 1 to keep the beta function's argument away from one.
    central_p = "1 - " + _REGULARIZED_BETA_SQL.format(
        f"{t_squared} / ({capped_dof} + {t_squared}), 0.5D, {capped_dof} / 2"
    )
    tail_p = _REGULARIZED_BETA_SQL.format(
        f"{capped_dof} / ({capped_dof} + {t_squared}), {capped_dof} / 2, 0.5D"
    )
    return f"if({df} > 0 and {t} is not null, if({t_squared} < 1, {central_p}, {tail_p}), null)"


def flush_to_zero_sql(value: str) -> str:
    """Build SQL that replaces a probability or density below `UNDERFLOW_THRESHOLD` with zero."""
    return f"if({value} < {UNDERFLOW_THRESHOLD}, 0D, {value})"
