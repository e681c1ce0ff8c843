"""SQL expressions for weighted aggregates and report number formats."""

from collections.abc import Sequence


def weighted_mean(value: str, weight: str) -> str:
    """Build an aggregate for the weighted mean of the non-null values."""
    return f"try_divide(sum({weight} * {value}), sum(if({value} IS NULL, 0, {weight})))"


def weighted_product_sum(a: str, b: str, weight: str) -> str:
    """Build an aggregate summing ``weight * (a - A) * (b - B)``, where A and B are weighted means.

    Spark has no weighted covariance, and ``sum(w*a*b) - sum(w)*A*B`` suffers catastrophic
    cancellation when values are close together. Since the terms ``w * (a - A)`` sum to zero, the
    result equals the row count times their unweighted covariance with ``b``, which Spark computes
    in a single, numerically stable pass.
    """
    return (
        f"(count({a}) * (covar_pop({weight} * {a}, {b})"
        f" - {weighted_mean(a, weight)} * covar_pop({weight}, {b})))"
    )


def sum_squared_deviations(value: str) -> str:
    """Build an aggregate summing squared deviations from the mean; exactly 0 for constant input."""
    return _zero_if_constant(value, f"regr_sxx({value}, {value})")


def weighted_sum_squared_deviations(value: str, weight: str) -> str:
    """Build the frequency-weighted version of :func:`sum_squared_deviations`."""
    return _zero_if_constant(
        value, f"abs({weighted_product_sum(value, value, weight)})"
    )


def sample_stddev(sum_of_squares: str, count: str) -> str:
    """Compute the sample standard deviation from a sum of squared deviations; null if count < 2."""
    return f"if({count} > 1, sqrt({sum_of_squares} / ({count} - 1)), NULL)"


def grain_name(keys: Sequence[str]) -> str:
    """Label a cube row with its grouping set, such as 'year_race', or 'all' for the grand total."""
    parts = [
        f"if(grouping({key}) = 0, '{key.removeprefix('data_')}', NULL)" for key in keys
    ]
    return f"if(grouping_id() = {2 ** len(keys) - 1}, 'all', concat_ws('_', {', '.join(parts)}))"


def percent(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total``; null if the total is zero."""
    return f"(try_divide({part}, {total}) * 100)"


def to_decimal(value: str, precision: int, scale: int = 1) -> str:
    """Cast to a decimal, rounding half away from zero; null on overflow."""
    return f"try_cast({value} AS decimal({precision}, {scale}))"


def to_float(value: str) -> str:
    """Cast to the nearest 32-bit float."""
    return f"float({value})"


def _zero_if_constant(value: str, sum_of_squares: str) -> str:
    # Merging partial means can introduce floating-point error even when all values are equal.
    return f"if(max({value}) - min({value}) = 0, 0, {sum_of_squares})"
