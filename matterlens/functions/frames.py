"""DataFrame helpers that keep plans distributed.

* :func:`with_scalars` attaches a one-row aggregate to every row (a broadcast
  of one row, not a pairing of two large inputs).
* :func:`bucketed_row_number` numbers rows in order without moving a whole
  partition (or the whole table) into one task: rows are first split into
  buckets that follow the ordering, numbered inside each bucket, and shifted
  by the sizes of the buckets before them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``."""
    return df.join(F.broadcast(scalars), how="cross")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    if not keys:
        return left.join(right, how="cross")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        out = out.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
                         *[c for c in out.columns if c not in keys and not c.startswith("_r_")])
    return out.drop(*[f"_r_{k}" for k in keys])


def share(num: Column | str, den: Column | str, scale: float = 100.0) -> Column:
    """scale * num / den as an unrounded double; NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.lit(scale) * n / F.nullif(d, F.lit(0))


def bucketed_row_number(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    bucket: Column,
    out: str = "row_number",
) -> DataFrame:
    """``row_number()`` over ``partition_by`` ordered by ``order_by``, computed per bucket.

    ``bucket`` must not decrease along the ordering within a partition (for
    example the month of an ascending date, or a score band).  Each bucket is
    numbered in its own task and offset by the row counts of the earlier
    buckets, which form a small table of (partition, bucket) counts.
    """
    b = df.withColumn("_bucket", bucket)
    keys = [*partition_by, "_bucket"]
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)))
    joined = null_safe_join(local, offsets, keys)
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("int")).drop("_bucket", "_local", "_offset")


def bucketed_running_sum(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    bucket: Column,
    columns: list[str],
    suffix: str = "_cum",
) -> DataFrame:
    """Running sums of ``columns`` over ``partition_by`` in ``order_by`` order, per bucket.

    Like :func:`bucketed_row_number`, ``bucket`` must not decrease along the
    ordering.  Sums run inside each bucket and are shifted by the totals of
    the earlier buckets, so no task holds more than one bucket.  Rows that tie
    in ``order_by`` get different running sums; aggregate ties first.
    """
    b = df.withColumn("_bucket", bucket)
    keys = [*partition_by, "_bucket"]
    totals = b.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in columns])
    inside = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in columns])
    joined = null_safe_join(local, offsets, keys)
    return joined.select(
        *df.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"{c}{suffix}") for c in columns])
