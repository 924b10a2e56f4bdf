"""Row numbering inside groups too large for one task.

`Window.partitionBy(g).orderBy(o)` sends a whole group to one task. That is
right for bounded groups (one lead's attempts) but not for a hot group, such
as every attempt without a lead id. `sequence_in_buckets` numbers rows 1, 2, ...
per group without that bottleneck: rows are numbered within buckets that follow
the order, such as minutes, and the counts of earlier buckets are added. A
row's bucket depends on the row alone, so recomputed tasks agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_in_buckets(df: DataFrame, group_cols: list[str], bucket: Column,
                        order_cols: list, out_col: str) -> DataFrame:
    """Add `out_col` = 1-based position of each row within its group by order.

    `bucket` must never fall along the order. NULL groups and buckets count as
    values of their own. Rows equal in every ordering column take consecutive
    numbers in an arbitrary order.
    """
    keys = [*group_cols, "__bucket"]
    tagged = df.withColumn("__bucket", bucket)
    before = Window.partitionBy(*group_cols).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(keys)],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"__o{i}")) for i, c in enumerate(keys)])
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return (tagged.withColumn("__within", within).join(offsets, same)
            .withColumn(out_col, (F.col("__within") + F.col("__offset")).cast("int"))
            .drop("__bucket", "__within", "__offset", *[f"__o{i}" for i in range(len(keys))]))
