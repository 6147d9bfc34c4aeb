"""Column-level repairs and checks of the training handoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from credrisk.schemas import FEATURES, KEY, LABEL

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def columns_by_type(df: DataFrame) -> DataFrame:
    """One row per text or numeric column: column_name, kind, position."""
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        if isinstance(f.dataType, T.StringType):
            rows.append((f.name, "string", i))
        elif isinstance(f.dataType, _NUMERIC):
            rows.append((f.name, "numeric", i))
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string, position int")


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """The ``"string"`` or ``"numeric"`` columns of ``df``."""
    want = T.StringType if kind == "string" else _NUMERIC
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, want)])


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name, in first-occurrence order.

    Same-named columns cannot be told apart by name, so they are renamed by
    position first, then the first of each name is selected.
    """
    names = df.columns
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    seen, keep = set(), []
    for i, n in enumerate(names):
        if n not in seen:
            seen.add(n)
            keep.append(F.col(f"_c{i}").alias(n))
    return positional.select(*keep)


def resolve_label_suffix(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``df`` with one column ``label``, in the place of the first of the
    columns a repeated merge left: ``<label>_x``, else ``<label>_y``.  The
    earlier label wins even where it is NULL."""
    doubled = [f"{label}_x", f"{label}_y"]
    source = next((name for name in doubled if name in df.columns), label)
    return df.select(*[F.col(f"`{name}`").alias(label if name == source else name)
                       for name in df.columns if name == source or name not in doubled])


def select_training_columns(df: DataFrame, key: str = KEY, label: str = LABEL,
                            features: list[str] = FEATURES) -> DataFrame:
    """Key, the eight features and the label; a ``ValueError`` names those
    that ``df`` lacks."""
    wanted = [key, *features, label]
    if lacking := [name for name in wanted if name not in df.columns]:
        raise ValueError(f"the training table has no column {', '.join(lacking)}")
    return df.select(*wanted)


def complete_rows(df: DataFrame, label: str = LABEL, features: list[str] = FEATURES):
    """Split into rows usable for training (label and all features present,
    no NaN) and the rows set aside."""
    ok = F.col(label).isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return df.where(ok), df.where(~ok)
