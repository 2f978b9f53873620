"""Exact interpolated quantiles per group without gathering a group's values.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer.  For continuous values in large groups this instead:

1. counts rows per (group, bucket of width ``width``), combined map-side;
2. runs cumulative counts over that small table to find, per group, the
   bucket holding each of the two order statistics the quantile needs
   (ranks floor and ceil of q (n - 1));
3. counts equal values of those buckets, ranks them and interpolates linearly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, group, value: str, q: float, *, width: float = 1.0,
                   out: str = "quantile") -> DataFrame:
    """Per group: the q-quantile of ``value``, as numpy/DuckDB ``linear`` interpolation."""
    group = list(group)
    c = F.col
    x = df.select(*group, c(value).alias("__v")).where(c("__v").isNotNull())
    x = x.withColumn("__b", F.floor(c("__v") / F.lit(width)))
    counts = x.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    wb = Window.partitionBy(*group).orderBy("__b")
    counts = counts.withColumns({
        "__before": F.coalesce(F.sum("__n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "__total": F.sum("__n").over(Window.partitionBy(*group)),
    })
    pos = F.lit(q) * (c("__total") - 1)
    ranks = counts.withColumns({"__pos": pos, "__lo": F.floor(pos), "__hi": F.ceil(pos)})
    want = ranks.where(((c("__lo") >= c("__before")) & (c("__lo") < c("__before") + c("__n")))
                       | ((c("__hi") >= c("__before")) & (c("__hi") < c("__before") + c("__n"))))
    want = want.select(*group, "__b", "__before", "__pos", "__lo", "__hi")
    # Only the values of at most two buckets per group are ranked, equal ones as one row.
    rows = x.join(want, [*group, "__b"], "inner").groupBy(*want.columns, "__v").agg(F.count(F.lit(1)).alias("__n"))
    upto = F.sum("__n").over(Window.partitionBy(*group, "__b").orderBy("__v"))
    rows = rows.withColumn("__end", c("__before") + upto)
    holds = lambda rank: (c(rank) < c("__end")) & (c(rank) >= c("__end") - c("__n"))
    agg = rows.groupBy(*group).agg(
        F.max(F.when(holds("__lo"), c("__v"))).alias("__vlo"),
        F.max(F.when(holds("__hi"), c("__v"))).alias("__vhi"),
        F.first("__pos").alias("__pos"), F.first("__lo").alias("__lo"))
    return agg.select(*group, (c("__vlo") + (c("__pos") - c("__lo")) * (c("__vhi") - c("__vlo"))).alias(out))
