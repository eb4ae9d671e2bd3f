"""Fit annual seasonality and a linear trend per location using ordinary least squares."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.models.linear import seasonal_features, years_since_epoch
from gaugehouse.operators.daily import select_daily_series

# Maps each model term to the name of its coefficient column.
_TERM_COEFFICIENTS = {
    "years": "trend_per_year",
    "season_sin": "sin_coef",
    "season_cos": "cos_coef",
}


def fit_seasonal_trends(daily_df: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit `base_temp + trend_per_year * t + sin_coef * sin(2*pi*t) + cos_coef * cos(2*pi*t)` to the daily means.

    t is in years since 2022-01-01. Locations with fewer than `min_days` daily means are excluded. The
    covariances of the three terms form a 3x3 system that is solved with column expressions, so all
    locations are fitted in one aggregation.
    """
    series = select_daily_series(daily_df, "mean_temp").repartition("location_key")
    series = series.withColumns({"years": years_since_epoch(), **seasonal_features()})

    def covariance(a: str, b: str) -> Column:
        return F.covar_pop(*sorted([a, b]))

    slopes = _solve_linear_system(
        [[covariance(a, b) for b in _TERM_COEFFICIENTS] for a in _TERM_COEFFICIENTS],
        [covariance(a, "mean_temp") for a in _TERM_COEFFICIENTS],
    )
    coefficients_df = (
        series.groupBy("location_key")
        .agg(
            F.count("*").alias("days"),
            *(
                slope.alias(name)
                for slope, name in zip(slopes, _TERM_COEFFICIENTS.values())
            ),
            *(F.avg(name).alias(name) for name in ("mean_temp", *_TERM_COEFFICIENTS)),
        )
        .filter(F.col("days") >= min_days)
        .select(
            "location_key",
            "days",
            _subtract_fitted_terms().alias("base_temp"),
            *_TERM_COEFFICIENTS.values(),
        )
    )
    # Compute residuals in a separate pass: deriving them from the covariances loses precision on near-perfect fits.
    residual = _subtract_fitted_terms() - F.col("base_temp")
    return (
        series.join(coefficients_df, "location_key")
        .groupBy("location_key")
        .agg(
            *(F.max(name).alias(name) for name in coefficients_df.columns[1:]),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )


def _subtract_fitted_terms() -> Column:
    return F.col("mean_temp") - sum(
        F.col(term) * F.col(coefficient)
        for term, coefficient in _TERM_COEFFICIENTS.items()
    )


def _solve_linear_system(
    matrix: Sequence[Sequence[Column]], rhs: Sequence[Column]
) -> list[Column]:
    """Solve a symmetric 3x3 system using Cramer's rule. Returns nulls if the matrix is singular."""
    numerator_matrices = (
        [rhs if index == variable_index else row for index, row in enumerate(matrix)]
        for variable_index in range(3)
    )
    return [
        F.try_divide(_determinant(numerator), _determinant(matrix))
        for numerator in numerator_matrices
    ]


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
