"""Running sums over ordered rows of which one key may hold a very large part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sums_before(rows: DataFrame, keys: list[str], stretch: str, order: list[Column], names: list[str]) -> DataFrame:
    """Add `before_<name>`: the sum of each named column over the rows of a key that come earlier.

    `stretch` numbers ranges of rows in their order.  Only one row for each of
    them is ordered by `keys` as a whole.
    """
    earlier = Window.partitionBy(*keys, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*keys, stretch).agg(*[F.sum(n).alias(f"all_{n}") for n in names])
    ends = ends.select(*keys, stretch, *[F.coalesce(F.sum(f"all_{n}").over(whole), F.lit(0)).alias(f"carried_{n}") for n in names])
    inside = rows.withColumns({f"before_{n}": F.coalesce(F.sum(n).over(earlier), F.lit(0)) for n in names})
    joined = inside.join(ends, [*keys, stretch])
    return joined.withColumns({f"before_{n}": F.col(f"before_{n}") + F.col(f"carried_{n}") for n in names}).drop(*[f"carried_{n}" for n in names])
