"""Table profiling: shape, types, missing values, head, summary statistics,
value frequencies and correlations.

Each profile is one scan with one aggregate (or one distributed group-by), so
its cost is a single pass regardless of the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from credrisk.functions.numbers import present
from credrisk.functions.timestamps import parse_event_time
from credrisk.operators.quantiles import approximate_quantiles, exact_quantiles
from credrisk.session import checkpointed

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGRAL + _FLOATING + (T.DecimalType,))]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _value(df: DataFrame, c: str):
    """Numeric value as DOUBLE with NaN treated as missing."""
    v = F.col(c).cast("double")
    return present(v) if isinstance(df.schema[c].dataType, _FLOATING) else v


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: name, position, Spark SQL type name, and the
    table's row and column counts."""
    n = df.agg(F.count(F.lit(1)).alias("rows")).first()["rows"]
    spark = df.sparkSession
    return spark.createDataFrame(
        [(f.name, i, f.dataType.simpleString(), n, len(df.columns))
         for i, f in enumerate(df.schema.fields, start=1)],
        "column_name string, position int, data_type string, rows bigint, columns int")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows holding NULL (or NaN in a floating column)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = (c.isNull() | F.isnan(c)) if isinstance(f.dataType, _FLOATING) else c.isNull()
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column_name", "missing")


def head(df: DataFrame, order: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the stated order (a distributed top-n)."""
    return df.orderBy(*order).limit(n)


def describe(df: DataFrame, cols: list[str] | None = None, approximate: bool = False) -> DataFrame:
    """Per numeric column over values neither NULL nor NaN: count, mean,
    sample deviation, min, linearly interpolated quartiles and max.

    Moments and extremes come from one aggregate, the quartiles of all columns
    from one search or, if ``approximate``, from sketches.
    """
    cols = cols or numeric_columns(df)
    values = {c: _value(df, c) for c in cols}
    quantiles = approximate_quantiles if approximate else exact_quantiles
    quartiles = quantiles(df, values, [0.25, 0.5, 0.75])
    stats = [F.struct(F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                      F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                      *[F.lit(q).cast("double").alias(p) for q, p in zip(quartiles[c], ("p25", "p50", "p75"))],
                      F.max(v).alias("max")).alias(c) for c, v in values.items()]
    return df.agg(*stats).select(F.explode(F.array(*cols)).alias("s")).select("s.*")


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per (text column, non-null value) with its row count."""
    cols = cols or text_columns(df)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("kv")).select("kv.*")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))


def with_time_parts(df: DataFrame, time: str = "TransactionStartTime") -> DataFrame:
    ts = parse_event_time(F.col(time))
    return (df.withColumn("_ts", ts)
            .withColumn("Hour", F.hour("_ts")).withColumn("Day", F.dayofmonth("_ts"))
            .withColumn("Month", F.month("_ts")).drop("_ts"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over the rows where both
    are present (NaN counts as missing); NULL with fewer than two such rows or
    a constant column.

    Two passes: the column means, then per partition the pairwise sums of the
    mean-shifted values (small Gram-matrix products), added up across
    partitions by a group-by on the pair.  Shifting keeps large-magnitude
    columns (ids) from cancelling; each pair's own mean is restored exactly by
    the usual correction term.
    """
    k = len(cols)
    vals = df.select(*[_value(df, c).alias(f"_{i}") for i, c in enumerate(cols)])
    means = vals.agg(*[F.avg(f"_{i}").alias(f"_{i}") for i in range(k)]).first()
    shifted = vals.select(*[
        (F.col(f"_{i}") - F.lit(0.0 if means[f"_{i}"] is None else float(means[f"_{i}"]))).alias(f"_{i}")
        for i in range(k)])
    def pair_sums(frames):
        """Per partition: for every pair (i, j), the count of rows where both
        are present and the sums of x_i, x_i^2 and x_i * x_j over those rows,
        as (i, j, n, sx, sxx, sxy) rows; one small matrix product each."""
        import numpy as np
        import pandas as pd

        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for pdf in frames:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        i, j = np.indices((k, k))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": n.ravel(), "sx": sx.ravel(),
                            "sxx": sxx.ravel(), "sxy": sxy.ravel()})

    schema = "i int, j int, n double, sx double, sxx double, sxy double"
    sums = checkpointed(shifted.mapInPandas(pair_sums, schema)
                        .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ["n", "sx", "sxx", "sxy"]]))
    # Pair (i, j) needs x_i's and x_j's sums over the same rows: (i, j) and (j, i).
    other = sums.select(F.col("j").alias("i"), F.col("i").alias("j"),
                        F.col("sx").alias("sy"), F.col("sxx").alias("syy"))
    both = sums.join(other, ["i", "j"])
    n = F.col("n")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    # A column constant over the pair's rows leaves only rounding noise.
    varies_x = cxx > F.lit(1e-12) * F.col("sxx")
    varies_y = cyy > F.lit(1e-12) * F.col("syy")
    raw = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(cxx * cyy)))
    r = (F.when((n < 2) | ~varies_x | ~varies_y, F.lit(None).cast("double"))
         .when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(raw))
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(F.element_at(names, F.col("i") + 1).alias("a"),
                       F.element_at(names, F.col("j") + 1).alias("b"), r.alias("r"))


def distinct_keys(df: DataFrame, key: str = "CustomerId") -> DataFrame:
    """One row: distinct non-null keys, all rows, and rows with a NULL key.

    The distinct count is a two-level aggregate (by key, then global), so the
    key values are deduplicated in parallel rather than in one buffer.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count(key).alias("customers"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_customer_rows"),
    )


def approx_distinct_keys(df: DataFrame, key: str = "CustomerId", rsd: float = 0.005) -> DataFrame:
    """One row: a HyperLogLog++ estimate of distinct non-null keys (relative
    standard error ``rsd``)."""
    return df.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("customers"))
