"""Global statistics over all products: quantile caps, z-score and IQR flags.

Each statistic is a one-row aggregate attached as a scalar subquery, so it
runs once, is broadcast as a value, and never routes rows through a single
unpartitioned window. Quantiles are exact (``percentile`` interpolates
linearly at position ``p * (count - 1)``); its state holds one entry per
distinct value, which for vote totals and review counts stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` usable as a column elsewhere."""
    return df.select(expr.alias("v")).scalar()


def cap_at_quantile(df: DataFrame, column: str, q: float = 0.99, out: str | None = None,
                    cap_column: str | None = None) -> DataFrame:
    """Clip ``column`` (as double, NULL as 0) at its ``q`` quantile over all rows."""
    out = out or column
    x = F.coalesce(F.col(column).cast("double"), F.lit(0.0))
    prepared = df.withColumn(out, x)
    cap = scalar(prepared, F.percentile(out, q))
    res = prepared.withColumn("_cap", cap).withColumn(out, F.least(F.col(out), F.col("_cap")))
    return res.withColumnRenamed("_cap", cap_column) if cap_column else res.drop("_cap")


def flag_zscore(df: DataFrame, column: str, out: str, threshold: float = 3.0) -> DataFrame:
    """``|x - mean| / population std > threshold``; FALSE for NULL x or zero spread."""
    stats = df.select(F.struct(F.avg(column).alias("m"), F.stddev_pop(column).alias("s")).alias("v"))
    st = stats.scalar()
    z = F.try_divide(F.abs(F.col(column) - st["m"]), st["s"])
    return df.withColumn(out, F.coalesce(z > F.lit(threshold), F.lit(False)))


def flag_iqr(df: DataFrame, column: str, out: str, multiplier: float = 1.5) -> DataFrame:
    """Strictly outside ``[q1 - k*IQR, q3 + k*IQR]``; a value on a fence is not flagged."""
    qs = scalar(df, F.percentile(F.col(column).cast("double"), F.array(F.lit(0.25), F.lit(0.75))))
    q1, q3 = qs[0], qs[1]
    iqr = q3 - q1
    x = F.col(column)
    flag = (x < q1 - F.lit(multiplier) * iqr) | (x > q3 + F.lit(multiplier) * iqr)
    return df.withColumn(out, F.coalesce(flag, F.lit(False)))


def flag_outliers(df: DataFrame, column: str, out: str, method: str = "zscore",
                  threshold: float = 3.0) -> DataFrame:
    """Dispatch by method; an unknown method flags nothing."""
    if method == "zscore":
        return flag_zscore(df, column, out, threshold)
    if method == "iqr":
        return flag_iqr(df, column, out)
    return df.withColumn(out, F.lit(False))
