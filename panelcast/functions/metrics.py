"""The five regression error metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-8


def metric_aggregates(actual: str = "actual", prediction: str = "prediction") -> list[Column]:
    """``n, mae, rmse, mape, smape, r2`` over the rows of a group.

    Rows must already have both values non-null.  R-squared is null under two
    rows; when the actuals are constant it is 1 for an exact fit, else 0.
    """
    a, p = F.col(actual), F.col(prediction)
    err = a - p
    abs_err = F.abs(err)
    mse = F.avg(err * err)
    var_a = F.var_pop(a)
    n = F.count(F.lit(1))
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(var_a == 0, F.when(F.max(abs_err) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(mse, var_a))
    )
    return [
        n.alias("n"),
        F.avg(abs_err).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(100.0) * F.avg(abs_err / F.greatest(F.abs(a), F.lit(EPS)))).alias("mape"),
        F.avg(F.lit(200.0) * abs_err / F.greatest(F.abs(a) + F.abs(p), F.lit(EPS))).alias("smape"),
        r2.alias("r2"),
    ]


def rmse_aggregate(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Root mean squared error of a group's rows."""
    err = F.col(actual) - F.col(prediction)
    return F.sqrt(F.avg(err * err)).alias("rmse")
