"""Quantiles of many columns at once, without one task holding a column.

A quantile lies between the values at two ranks.  All ranks of all columns are
searched together: a quantile sketch gives two values close around each rank, every
value is placed among these bounds, and counts of the places show between which
bounds the rank lies.  Each round leaves about a thousandth of
the values; when few are left, they are sorted.  Only sketches, counts and the
values found reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Values that are left to sort for one rank.
FEW = 20_000
ACCURACY = 10_000


@dataclass
class Search:
    """A rank of a column, known to lie among ``left`` values between ``low``
    and ``high`` (both excluded), the first of which has the rank ``begin``."""

    name: str
    rank: int
    left: int
    begin: int = 0
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def inside(self) -> Column:
        x = F.col(self.name)
        kept = x.isNotNull()
        if self.low is not None:
            kept &= x > F.lit(self.low)
        return kept if self.high is None else kept & (x < F.lit(self.high))

    def ends(self, accuracy: int) -> list[float]:
        """Shares of the values left that lie safely before and after the rank."""
        place, margin = self.rank - self.begin, 2 * self.left / accuracy + 1
        return [max(0.0, (place - margin) / self.left), min(1.0, (place + margin + 1) / self.left)]

    def narrow(self, bounds: list[float], counts: list[int]) -> None:
        """Goes on at the bound, or between the two bounds, where the rank
        lies; ``counts`` are those of all values before, at and after each."""
        end = 0
        for place, count in enumerate(counts):
            if self.rank < end + count:
                at, between = divmod(place, 2)
                if between:
                    self.value = bounds[at]
                self.low = bounds[at - 1] if at else None
                self.high = bounds[at] if at < len(bounds) else None
                self.begin, self.left = end, count
                return
            end += count


def place_among(name: str, bounds: list[float]) -> Column:
    """Twice the number of rising ``bounds`` below the column's value, and one
    more if it equals the next; NULL for NULL."""
    sides = [f"WHEN {name} {sign} CAST('{bound!r}' AS DOUBLE) THEN {2 * i + more}"
             for i, bound in enumerate(bounds) for more, sign in enumerate("<=")]
    return F.expr(f"CASE WHEN {name} IS NULL THEN NULL {' '.join(sides)} ELSE {2 * len(bounds)} END")


def _quantiles(counts: dict[str, int], qs: list[float], values: dict[tuple[str, int], float]) -> dict[str, list[float | None]]:
    """Linear interpolation between the values at the ranks around (n - 1) q."""
    def at(name: str, q: float) -> float:
        place = (counts[name] - 1) * q
        a, b = values[name, math.floor(place)], values[name, math.ceil(place)]
        return a + (place - math.floor(place)) * (b - a)

    return {name: [at(name, q) if n else None for q in qs] for name, n in counts.items()}


def _ranks(counts: dict[str, int], qs: list[float]) -> list[tuple[str, int]]:
    return sorted({(name, side((n - 1) * q)) for name, n in counts.items() if n for q in qs
                   for side in (math.floor, math.ceil)})


def counted(df: DataFrame, exprs: dict[str, Column]) -> tuple[DataFrame, dict[str, int]]:
    """The named values as DOUBLE, and how many of each are not null."""
    values = df.select(*[e.cast("double").alias(name) for name, e in exprs.items()])
    return values, values.agg(*[F.count(name).alias(name) for name in exprs]).first().asDict()


def exact_quantiles(df: DataFrame, exprs: dict[str, Column], qs: list[float], few: int = FEW,
                    accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """Per named expression, the linearly interpolated quantiles ``qs`` of its
    non-null values (None when it has none)."""
    values, counts = counted(df, exprs)
    return _quantiles(counts, qs, values_at(values, counts, _ranks(counts, qs), few, accuracy))


def values_at(values: DataFrame, counts: dict[str, int], ranks: list[tuple[str, int]], few: int = FEW,
              accuracy: int = ACCURACY) -> dict[tuple[str, int], float]:
    """The values at ``ranks``, pairs of a column and a rank from 0 among its
    ``counts`` non-null values."""
    searches = [Search(name, rank, counts[name]) for name, rank in ranks]

    def groups(those: list[Search]) -> list[list[Search]]:
        """Ranks that are still sought among the same values."""
        together: dict[tuple, list[Search]] = {}
        for s in those:
            together.setdefault((s.name, s.low, s.high), []).append(s)
        return list(together.values())

    def held(group: list[Search]) -> Column:
        return F.when(group[0].inside(), F.col(group[0].name))

    while wide := groups([s for s in searches if s.value is None and s.left > few]):
        sketches = values.agg(*[F.percentile_approx(held(group), [end for s in group for end in s.ends(accuracy)], accuracy)
                                .alias(str(i)) for i, group in enumerate(wide)]).first()
        found: dict[str, set[float]] = {}
        for group, sketch in zip(wide, sketches):
            found.setdefault(group[0].name, set()).update(sketch)
        bounds = {name: sorted(own) for name, own in found.items()}
        reached = F.array(*[place_among(f"`{name}`", own) for name, own in bounds.items()])
        counted_at = {tuple(r[:2]): r[2] for r in values.select(F.posexplode(reached).alias("column", "place"))
                      .where("place is not null").groupBy("column", "place").count().collect()}
        for column, (name, own) in enumerate(bounds.items()):
            for s in (s for group in wide for s in group if s.name == name):
                s.narrow(own, [counted_at.get((column, place), 0) for place in range(2 * len(own) + 1)])
    if rest := groups([s for s in searches if s.value is None]):
        lists = values.agg(*[F.sort_array(F.collect_list(held(group))).alias(str(i)) for i, group in enumerate(rest)])
        picked = lists.select(*[F.array(*[F.get(str(i), F.lit(s.rank - s.begin)) for s in group]) for i, group in enumerate(rest)]).first()
        for group, own in zip(rest, picked):
            for s, value in zip(group, own):
                s.value = value
    return {(s.name, s.rank): float(s.value) for s in searches}


def approximate_quantiles(df: DataFrame, exprs: dict[str, Column], qs: list[float],
                          accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """As ``exact_quantiles``, with the values at each rank from one sketch per
    column; a rank may be off by its column's values divided by ``accuracy``."""
    values, counts = counted(df, exprs)
    ranks = _ranks(counts, qs)
    if not ranks:
        return {name: [None] * len(qs) for name in exprs}
    held = values.agg(*[F.percentile_approx(name, (rank + 0.5) / counts[name], accuracy).alias(str(i))
                        for i, (name, rank) in enumerate(ranks)]).first()
    return _quantiles(counts, qs, dict(zip(ranks, held)))
