"""Exact, reproducible stratified splitting, class weights and folds.

Row order within a class is the MD5 of ``'<seed>:<key>'``, then the key.  A
global rank under that order is computed without a window over a whole class:

* rows are counted per (class, key, salt), where the salt is a hash of the
  whole row, so a key holding a third of all rows is spread over many tasks;
* keys are ranked inside (class, hash-prefix bucket) windows, and the bucket
  offsets come from a table of at most ``classes * 16**prefix`` rows;
* each row gets its place from its key's start, its salt's offset inside the
  key and its number inside the (class, key, salt) group.

Rows that share a key tie under the order; which of them falls on each side
of a cut is arbitrary, but the number on each side is exact.

A split without ranks needs only the MD5 at which each class is cut.  It is
found from counts per hash prefix and the keys of one prefix, so rows stay where
they are.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

SALTS = 64
PREFIX = 3


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return {r[label]: r["count"] for r in df.groupBy(label).count().collect()}


def test_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(fraction * n), then the
    leftover units to the largest remainders, ties to the lower label."""
    small = [c for c, k in counts.items() if k < 2]
    if small:
        raise ValueError(f"classes {sorted(small)} have fewer than 2 rows; cannot stratify")
    n = sum(counts.values())
    share = Fraction(str(test_fraction))
    t = -((-n * share.numerator) // share.denominator)
    quotas = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _order(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))))


def ranked_rows(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """``df`` plus ``_rank``: the 0-based place of each row within its class."""
    cols = [F.col(c) for c in df.columns]
    rows = (
        df.withColumn("_h", _order(key, seed))
        .withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(SALTS)))
        .withColumn("_rh", F.xxhash64(F.lit(seed), *cols))
    )
    per_salt = rows.groupBy(label, key, "_h", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(label, key).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    per_salt = per_salt.withColumn("_salt_before", F.coalesce(F.sum("_n").over(by_key), F.lit(0)))

    keys = (per_salt.groupBy(label, key, "_h").agg(F.sum("_n").alias("_kn"))
            .withColumn("_bucket", F.substring("_h", 1, PREFIX)))
    in_bucket = Window.partitionBy(label, "_bucket").orderBy("_h", key).rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("_key_before", F.coalesce(F.sum("_kn").over(in_bucket), F.lit(0)))
    buckets = keys.groupBy(label, "_bucket").agg(F.sum("_kn").alias("_bn"))
    # At most classes * 16**PREFIX rows: a bounded table, safe to broadcast.
    in_class = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(label, "_bucket", F.coalesce(F.sum("_bn").over(in_class), F.lit(0)).alias("_bucket_before"))
    keys = keys.join(F.broadcast(buckets), [label, "_bucket"]).select(
        label, key, (F.col("_bucket_before") + F.col("_key_before")).alias("_key_start"))

    starts = per_salt.join(keys, [label, key]).select(
        label, key, "_salt", (F.col("_key_start") + F.col("_salt_before")).alias("_base"))
    within = Window.partitionBy(label, key, "_salt").orderBy("_rh")
    return (rows.join(starts, [label, key, "_salt"])
            .withColumn("_rank", F.col("_base") + F.row_number().over(within) - 1)
            .drop("_h", "_salt", "_rh", "_base"))


def _quota_col(label: str, quotas: dict[int, int] | dict[int, str]) -> Column:
    expr = None
    for c, q in quotas.items():
        expr = (F.when(F.col(label) == F.lit(c), F.lit(q)) if expr is None
                else expr.when(F.col(label) == F.lit(c), F.lit(q)))
    return expr


def _last_test_hashes(df: DataFrame, key: str, label: str, quotas: dict[int, int], seed: int) -> dict[int, str] | None:
    """The hash of the last test row of each class that has any; None where rows
    of one key fall on both sides of a cut."""
    hashed = df.select(label, _order(key, seed).alias("_h")).withColumn("_bucket", F.substring("_h", 1, PREFIX))
    # At most classes * 16**PREFIX rows.
    counts = hashed.groupBy(label, "_bucket").count().orderBy("_bucket").collect()
    before, cut = dict.fromkeys(quotas, 0), {}
    for c, bucket, n in counts:
        if c not in cut and before[c] + n >= quotas[c] > 0:
            cut[c] = bucket
        elif c not in cut:
            before[c] += n
    if not cut:
        return {}
    inside = F.lit(False)
    for c, bucket in cut.items():
        inside |= (F.col(label) == c) & (F.col("_bucket") == bucket)
    so_far = Window.partitionBy(label).orderBy("_h")
    places = hashed.where(inside).groupBy(label, "_h").count().withColumn("_end", F.sum("count").over(so_far))
    left = _quota_col(label, {c: quotas[c] - before[c] for c in cut})
    last = places.where(F.col("_end") >= left).groupBy(label).agg(
        F.min("_h").alias("_h"), (F.min("_end") == F.min(left)).alias("_whole")).collect()
    return {c: h for c, h, _ in last} if all(whole for *_, whole in last) else None


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2,
                     seed: int = 42, ranks: bool = True) -> DataFrame:
    """``df`` plus ``is_test`` and ``_train_rank`` (place among the class's
    training rows, NULL for test rows).  ``df`` is read three times (class
    counts, per-key counts, row ranks); persist it first when it is costly.
    ``ranks=False`` leaves ``_train_rank`` out, and then no row is moved unless
    those of one key must be divided."""
    quotas = test_quotas(class_counts(df, label), test_fraction)
    quota = _quota_col(label, quotas)
    last = None if ranks else _last_test_hashes(df, key, label, quotas, seed)
    if last is not None:
        ends = _quota_col(label, {c: last.get(c, "") for c in quotas})
        return df.withColumn("is_test", _order(key, seed) <= ends)
    ranked = ranked_rows(df, key, label, seed).withColumn("is_test", F.col("_rank") < quota)
    if ranks:
        ranked = ranked.withColumn("_train_rank", F.when(~F.col("is_test"), F.col("_rank") - quota))
    return ranked.drop("_rank")


def stratified_folds(split: DataFrame, folds: int = 3) -> DataFrame:
    """Training rows of a split with ``fold`` = training rank modulo ``folds``."""
    return (split.where(~F.col("is_test"))
            .withColumn("fold", F.pmod(F.col("_train_rank"), F.lit(folds)).cast("int")))


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """One row per class: rows and weight = n / (classes * rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n, k = int(totals["n"] or 0), int(totals["k"] or 0)
    return counts.select(label, "rows", (F.lit(float(n)) / (F.lit(k) * F.col("rows"))).alias("weight"))


def with_weights(train: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight to every training row (the class
    table has one row per class and is broadcast)."""
    w = balanced_weights(train, label).select(label, F.col("weight").alias(weight_col))
    return train.join(F.broadcast(w), label)
