"""Fitted column steps: median and mode filling, standard scaling, one-hot
encoding, and their composition into feature vectors.

Fitting numbers is a handful of global aggregates whose results are scalars (a
fill value, a mean, a deviation).  Applying them is a narrow projection with
those scalars as literals, which can be saved as a stock MLlib
``SQLTransformer`` for batch or streaming scoring.  Categories are looked up in
a table of their places.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from credrisk.functions.numbers import present
from credrisk.operators.quantiles import approximate_quantiles, exact_quantiles
from credrisk.session import checkpointed


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def value_of(df: DataFrame, c: str) -> Column:
    """A numeric column as DOUBLE with NaN treated as missing."""
    v = F.col(c).cast("double")
    return present(v) if _is_floating(df, c) else v


def double_literal(x: float) -> str:
    """SQL text of an exact DOUBLE literal."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def fit_medians(df: DataFrame, cols: list[str], approximate: bool = False) -> dict[str, float]:
    """Median of the non-missing values of each column, 0.0 when it has none.

    Exact medians interpolate between the two middle values of an even count.
    ``approximate`` uses a quantile sketch of bounded size instead.
    """
    quantiles = approximate_quantiles if approximate else exact_quantiles
    got = quantiles(df, {c: value_of(df, c) for c in cols}, [0.5])
    return {c: (0.0 if got[c][0] is None else got[c][0]) for c in cols}


@dataclass
class Scaling:
    """Per column: fill value, mean and divisor of the z-score."""

    fills: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    count: int = 0

    def z_expr(self, c: str, source: Column | None = None) -> Column:
        x = F.col(c).cast("double") if source is None else source
        if c in self.fills:
            x = F.coalesce(x, F.lit(self.fills[c]))
        return (x - F.lit(self.means[c])) / F.lit(self.scales[c])

    def sql_expr(self, c: str, source: str | None = None) -> str:
        x = f"CAST(`{source or c}` AS DOUBLE)"
        if c in self.fills:
            x = f"coalesce({x}, {double_literal(self.fills[c])})"
        return f"(({x} - {double_literal(self.means[c])}) / {double_literal(self.scales[c])})"

    def transformer(self, cols: list[str], keep: list[str]) -> SQLTransformer:
        """A saveable step selecting ``keep`` columns and the z-scores of ``cols``."""
        select = [f"`{k}`" for k in keep] + [f"{self.sql_expr(c)} AS `{c}`" for c in cols]
        return SQLTransformer(statement="SELECT " + ", ".join(select) + " FROM __THIS__")


def fit_moments(df: DataFrame, cols: list[str], fills: dict[str, float] | None = None) -> Scaling:
    """Mean and population deviation of each column (after filling when
    ``fills`` is given); the divisor is 1 when the column is constant."""
    fills = fills or {}
    exprs = {}
    for c in cols:
        v = value_of(df, c)
        exprs[c] = F.coalesce(v, F.lit(fills[c])) if c in fills else v
    aggs = []
    for c, v in exprs.items():
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}"),
                 F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("_rows")).first()
    sc = Scaling(fills=dict(fills), count=int(row["_rows"]))
    for c in cols:
        mean = row[f"m_{c}"]
        sd = row[f"s_{c}"]
        constant = row[f"lo_{c}"] is None or row[f"lo_{c}"] == row[f"hi_{c}"]
        sc.means[c] = 0.0 if mean is None else float(mean)
        sc.scales[c] = 1.0 if constant or not sd else float(sd)
    return sc


def fit_fill_and_scale(df: DataFrame, cols: list[str]) -> Scaling:
    """Median fill values, then mean and deviation of the filled columns."""
    return fit_moments(df, cols, fit_medians(df, cols))


def impute_median(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Replace missing values of ``cols`` by their medians (0 when a column
    has no value); the columns become DOUBLE."""
    fills = fit_medians(df, cols)
    return df.select(*keep, *[F.coalesce(value_of(df, c), F.lit(fills[c])).alias(c) for c in cols])


def median_fill_report(df: DataFrame, cols: list[str], approximate: bool = True) -> DataFrame:
    """One row per column: the fill value and how many missing values it replaces."""
    fills = fit_medians(df, cols, approximate=approximate)
    missing = df.agg(*[F.count_if(value_of(df, c).isNull()).alias(c) for c in cols]).first()
    spark = df.sparkSession
    rows = [(c, fills[c], int(missing[c])) for c in cols]
    return spark.createDataFrame(rows, "column_name string, fill_value double, filled bigint")


def standard_scale(df: DataFrame, cols: list[str], keep: list[str], suffix: str = "") -> DataFrame:
    """z = (x - mean) / population deviation per column (divisor 1 when
    constant); NULL stays NULL."""
    sc = fit_moments(df, cols)
    return df.select(*keep, *[sc.z_expr(c).alias(c + suffix) for c in cols])


def mode_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per category column: the most frequent non-null value (ties to the
    smallest in code-point order) and the number of NULL rows it would fill.

    Counting is a distributed aggregate on (column, value); only one row per
    column survives the second, bounded aggregate.
    """
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols
        ])).alias("_kv")
    ).select("_kv.*")
    counts = long.groupBy("column_name", "value").count()
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.when(F.col("value").isNotNull(),
                                 F.struct(-F.col("count"), F.col("value")))).alias("fill_value"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0))
        .cast("bigint").alias("filled"),
    )


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    return {r["column_name"]: r["fill_value"] for r in mode_report(df, cols).collect()}


@dataclass
class Levels:
    """The distinct non-null values of a category column, each with its place
    in code-point order."""

    places: DataFrame
    count: int

    def add_place(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """``df`` with the place of ``value`` as ``name``; NULL for unseen values.
        The levels fit into a row, so they are sent to the rows: a level that
        holds a third of these would otherwise fill one task."""
        places = F.broadcast(self.places.toDF("_level", name))
        return df.join(places, value == places["_level"], "left").drop("_level")

    def indicators(self, place: Column) -> Column:
        """ARRAY<INT> with 1 at ``place``; all zeros where it is NULL."""
        zeros = lambda count: F.array_repeat(F.lit(0), count)
        return F.when(place.isNull(), zeros(F.lit(self.count))).otherwise(
            F.concat(zeros(place), F.array(F.lit(1)), zeros(F.lit(self.count - 1) - place)))


def fit_levels(df: DataFrame, c: str) -> Levels:
    """The levels of a column.  Every encoded row has an entry for each of
    them, so there are never more than one task can put in order."""
    values = df.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("value")).distinct()
    places = checkpointed(values.select("value", (F.row_number().over(Window.orderBy("value")) - 1).alias("place")))
    return Levels(places, places.count())


def one_hot_encode(df: DataFrame, c: str, fit_on: DataFrame | None = None) -> DataFrame:
    """One row per distinct value of ``c``, NULL included, with its indicators."""
    levels = fit_levels(fit_on if fit_on is not None else df, c)
    null_row = df.sparkSession.range(1).select(F.lit(None).cast(df.schema[c].dataType).alias(c))
    values = df.where(F.col(c).isNotNull()).select(c).distinct().unionByName(null_row)
    return levels.add_place(values, F.col(c), "_place").select(c, levels.indicators(F.col("_place")).alias("indicators"))


@dataclass
class ColumnSteps:
    """Fitted numeric (median fill + scaling) and category (mode fill +
    one-hot) steps."""

    numeric: list[str]
    categorical: list[str]
    scaling: Scaling
    modes: dict[str, str | None]
    levels: dict[str, Levels]

    def apply(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns and the vector of all steps as ``features``."""
        parts = [F.array(*[self.scaling.z_expr(c) for c in self.numeric]).cast("array<double>")]
        for i, c in enumerate(self.categorical):
            df = self.levels[c].add_place(df, F.coalesce(F.col(c), F.lit(self.modes[c])), f"_place_{i}")
            parts.append(self.levels[c].indicators(F.col(f"_place_{i}")).cast("array<double>"))
        return df.select(*keep, F.concat(*parts).alias("features"))


def fit_column_steps(df: DataFrame, numeric: list[str], categorical: list[str]) -> ColumnSteps:
    scaling = fit_fill_and_scale(df, numeric)
    modes = fit_modes(df, categorical) if categorical else {}
    levels = {c: fit_levels(df, c) for c in categorical}
    return ColumnSteps(numeric, categorical, scaling, modes, levels)


def column_preprocessing(df: DataFrame, numeric: list[str], categorical: list[str],
                         keep: list[str]) -> DataFrame:
    """Numbers median-filled and standardized, categories mode-filled and
    one-hot encoded, concatenated in that order into ``features``."""
    return fit_column_steps(df, numeric, categorical).apply(df, keep)
