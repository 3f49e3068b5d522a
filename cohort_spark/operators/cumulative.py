"""Running totals along an ordered key without a window over a whole partition.

A window ``partitionBy(g).orderBy(t)`` sends every row of group g to one task. Here the
order key is cut into fixed-width bins: bin totals (a small table) get an exclusive
prefix sum, and rows are summed inside their own bin only. The running total of a row
is its bin's offset plus its in-bin running sum, so the largest task holds one bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value_cols: list[str],
    bin_width: float,
    suffix: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>`` = sum of v over rows with order key <= this row's key (or >= when
    ``suffix``), within ``partition_cols``. Order keys must be distinct per partition."""
    b = F.floor(F.col(order_col) / F.lit(bin_width)).cast("long")
    d = df.withColumn("_bin", b)
    bins = d.groupBy(*partition_cols, "_bin").agg(*[F.sum(v).alias(f"_b_{v}") for v in value_cols])
    wb = Window.partitionBy(*partition_cols).orderBy("_bin")
    wall = Window.partitionBy(*partition_cols)
    bins = bins.select(
        *partition_cols, "_bin",
        *[F.coalesce(F.sum(f"_b_{v}").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_o_{v}")
          for v in value_cols],
        *[F.sum(f"_b_{v}").over(wall).alias(f"_t_{v}") for v in value_cols],
    )
    win = Window.partitionBy(*partition_cols, "_bin").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[F.sum(v).over(win).alias(f"_w_{v}") for v in value_cols])
    d = d.join(bins, [*partition_cols, "_bin"])
    for v in value_cols:
        inclusive = F.col(f"_o_{v}") + F.col(f"_w_{v}")
        if suffix:
            d = d.withColumn(prefix + v, F.col(f"_t_{v}") - inclusive + F.col(v))
        else:
            d = d.withColumn(prefix + v, inclusive)
    drop = ["_bin"] + [f"_{k}_{v}" for v in value_cols for k in ("o", "t", "w")]
    return d.drop(*drop)


def binned_lag(df: DataFrame, partition_cols: list[str], order_cols: list[str], value: str, bin_expr, out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row in (order_cols) order within
    ``partition_cols``, without a window over a whole partition.

    ``bin_expr`` must be non-decreasing in the order (e.g. the day of a timestamp that
    leads the order). Inside a bin the previous row comes from a window over the bin;
    the first row of a bin takes the last value of the nearest earlier non-empty bin,
    found with a window over the per-bin table (one row per partition key and bin)."""
    d = df.withColumn("_bin", bin_expr)
    w = Window.partitionBy(*partition_cols, "_bin").orderBy(*order_cols)
    d = d.withColumn("_lag_in", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = d.groupBy(*partition_cols, "_bin").agg(F.max_by(F.col(value), F.struct(*order_cols)).alias("_last"))
    wb = Window.partitionBy(*partition_cols).orderBy("_bin")
    last = last.select(*partition_cols, "_bin", F.lag("_last").over(wb).alias("_prev_bin"))
    d = d.join(last, [*partition_cols, "_bin"])
    return d.withColumn(out, F.when(F.col("_first"), F.col("_prev_bin")).otherwise(F.col("_lag_in"))).drop(
        "_bin", "_lag_in", "_first", "_prev_bin")
