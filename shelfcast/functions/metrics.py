"""Forecast errors and aggregate metrics, computed from ``predicted_units`` and ``units_sold``.

Metrics are split into partial sums and a final step, so that batch and streaming jobs share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent, safe_divide


def forecast_errors() -> dict[str, Column]:
    """Return the signed, absolute, squared and percent errors. Percent error is null unless the actual is positive."""
    error = F.col("predicted_units") - F.col("units_sold")
    return {
        "error": error,
        "abs_error": F.abs(error),
        "sq_error": error * error,
        "pct_error": percent(F.abs(error), F.col("units_sold")),
    }


def error_sums() -> list[Column]:
    """Return the partial aggregates used by ``error_metrics``. They are additive across groups and batches."""
    errors = forecast_errors()
    return [
        *[F.sum(error).alias(f"{name}_sum") for name, error in errors.items()],
        F.count(errors["pct_error"]).alias("n_positive"),
        F.count(errors["error"]).alias("n_obs"),
    ]


def error_metrics() -> list[Column]:
    """Compute ``rmse``, ``mae``, ``mape``, ``bias`` and ``n_obs`` from the ``error_sums`` columns."""
    n_obs = F.col("n_obs")
    return [
        F.sqrt(safe_divide(F.col("sq_error_sum"), n_obs)).alias("rmse"),
        safe_divide(F.col("abs_error_sum"), n_obs).alias("mae"),
        safe_divide(F.col("pct_error_sum"), F.col("n_positive")).alias("mape"),
        safe_divide(F.col("error_sum"), n_obs).alias("bias"),
        n_obs,
    ]


def rmse(prediction_col: str = "predicted_units") -> Column:
    """Return an aggregate expression for the root mean squared error of ``prediction_col``."""
    error = F.col(prediction_col) - F.col("units_sold")
    return F.sqrt(F.avg(error * error))


def days_ahead() -> Column:
    """Return the forecast horizon: the number of days from the training cutoff to the forecast date."""
    return F.datediff("forecast_date", "train_cutoff")
