"""Run numbering and step ordering over time-ordered points.

A trajectory is a maximal run of consecutive points (in time order within an
entity and day) that share a status.  The plain way to number runs is a
window over each (entity, day), but that puts a whole entity-day into one
task, and the fleet's default tracker id collects the rows of many devices.
Instead the scan works in two levels:

1. Each (entity, day) is cut into fixed time chunks.  A window over each
   chunk gives local run numbers, local positions and the previous point.
2. One summary row per chunk (first and last status, number of changes, row
   counts) is scanned per (entity, day) to turn local numbers into day-wide
   run numbers and steps and to hand the last point of a chunk to the first
   point of the next.  The summary is one row per chunk, and joining it back
   reuses the chunk partitioning of the points, so only the summary moves.

Identical rows (same entity, day and ordering values) are collapsed into one
row with a ``copies`` count before any shuffle, so a burst of re-sent fixes
is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import seconds_since_midnight

_CH = "__chunk"


def collapse_copies(df: DataFrame, columns, weight: str = "copies") -> DataFrame:
    """One row per distinct combination of ``columns`` with its row count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(weight))


def run_scan(df: DataFrame, keys, order, *, status: str = "status",
             weight: str = "copies", carry=("time", "longitude", "latitude"),
             before_run=(), chunk_seconds: int = 3600, busy: DataFrame | None = None) -> DataFrame:
    """Number status runs and steps of distinct points within each group.

    ``df`` has one row per distinct point with a ``weight`` count of copies;
    rows are ordered by ``order`` (its first column a timestamp) within
    ``keys``, and rows equal in ``order`` must be equal in status and
    ``carry``.  Adds ``run`` (from 1 per group, +1 at each status change),
    ``step`` (1-based position of the row's first copy within its run) and
    ``prev_<c>`` for each ``carry`` column: the value at the previous point of
    the same run, null at a run's first step.  ``before_<c>``, for the carried
    columns in ``before_run``, is the value at the previous point of any run.
    Rows with a null in ``keys`` or the time are left out.  ``busy`` divides
    chunks with too many rows for one task; see ``busy_chunks``.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    c = F.col
    time = order[0]
    wc = Window.partitionBy(*keys, _CH).orderBy(*order)
    upto = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    x = df.withColumn(_CH, F.floor(seconds_since_midnight(c(time)) / F.lit(chunk_seconds)))
    if busy is not None:
        part = F.size(F.filter("__begins", lambda begin: begin <= F.floor(seconds_since_midnight(c(time)))))
        x = x.join(busy, [*keys, _CH], "left").withColumn(
            _CH, c(_CH) * (1 << 20) + F.when(c("__begins").isNotNull(), part).otherwise(F.lit(0))).drop("__begins")
    # The join below needs these; asking here gives both of its sides one shared shuffle.
    for k in (*keys, _CH):
        x = x.where(c(k).isNotNull())
    x = x.withColumns({"__ps": F.lag(status).over(wc),
                       **{f"__p_{k}": F.lag(k).over(wc) for k in carry}})
    x = x.withColumns({
        "__first": c("__ps").isNull(),
        "__chg": F.coalesce(c(status) != c("__ps"), F.lit(False)),
    })
    x = x.withColumns({
        "__lrun": F.lit(1) + F.sum(c("__chg").cast("int")).over(upto),
        "__cm": F.sum(weight).over(upto) - c(weight),
    })
    x = x.withColumn("__scm", F.max(F.when(c("__first") | c("__chg"), c("__cm"))).over(upto))

    last = F.struct(c(status).alias("s"), *[c(k).alias(k) for k in carry])
    summary = x.groupBy(*keys, _CH).agg(
        F.max(F.when(c("__first"), c(status))).alias("__fs"),
        F.max_by(last, F.struct(*[c(o) for o in order])).alias("__last"),
        F.sum(c("__chg").cast("long")).alias("__nchg"),
        F.sum(weight).alias("__total"),
        F.max("__scm").alias("__lscm"),
    )
    wk = Window.partitionBy(*keys).orderBy(_CH)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    sofar = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("__prev", F.lag("__last").over(wk))
    summary = summary.withColumn(
        "__cont", F.coalesce(c("__prev.s") == c("__fs"), F.lit(False)))
    summary = summary.withColumns({
        "__started": c("__nchg") + F.when(c("__cont"), 0).otherwise(1),
        "__brk": (c("__nchg") > 0) | ~c("__cont"),
        "__tail": c("__total") - c("__lscm"),
    })
    summary = summary.withColumn(
        "__contrib", F.when(c("__brk"), c("__tail")).otherwise(c("__total")))
    summary = summary.withColumns({
        "__base": F.coalesce(F.sum("__started").over(before), F.lit(0)),
        "__cc": F.sum("__contrib").over(sofar),
    })
    summary = summary.withColumn(
        "__segbase", F.max(F.when(c("__brk"), c("__cc") - c("__contrib"))).over(sofar))
    summary = summary.withColumn("__cout", c("__cc") - c("__segbase"))
    summary = summary.withColumn(
        "__cin", F.when(c("__cont"), F.lag("__cout").over(wk)).otherwise(F.lit(0)))
    summary = summary.select(*keys, _CH, "__cont", "__base", "__cin", "__prev")

    y = x.join(summary, on=[*keys, _CH], how="inner")
    cont = c("__cont")
    first_run = c("__lrun") == 1
    out = y.withColumns({
        "run": (c("__base") + c("__lrun") - cont.cast("long")).cast("long"),
        "step": (c("__cm") - c("__scm") + 1
                 + F.when(first_run & cont, c("__cin")).otherwise(F.lit(0))).cast("long"),
        **{f"prev_{k}": F.when(c("__first"), F.when(cont, c(f"__prev.{k}")))
           .when(c("__chg"), F.lit(None))
           .otherwise(c(f"__p_{k}")) for k in carry},
        **{f"before_{k}": F.when(c("__first"), c(f"__prev.{k}")).otherwise(c(f"__p_{k}")) for k in before_run},
    })
    return out.drop(*[n for n in out.columns if n.startswith("__")])


def busy_chunks(df: DataFrame, keys, time: str, max_rows: int, *, chunk_seconds: int = 3600) -> DataFrame:
    """Where to cut time chunks that hold more than ``max_rows`` rows, from their rows per second.

    No part holds more than ``max_rows`` and one second's rows.  Chunks that are small enough have no row here.
    """
    c, keys = F.col, list(keys)
    second = F.floor(seconds_since_midnight(c(time)))
    x = df.select(*keys, second.alias("__second"), F.floor(second / chunk_seconds).alias(_CH))
    crowded = x.groupBy(*keys, _CH).agg(F.count(F.lit(1)).alias("__rows")).where(c("__rows") > max_rows)
    x = x.join(crowded, [*keys, _CH]).groupBy(*keys, _CH, "__second").agg(F.count(F.lit(1)).alias("__rows"))
    upto = Window.partitionBy(*keys, _CH).orderBy("__second")
    x = x.withColumn("__part", F.floor((F.sum("__rows").over(upto) - c("__rows")) / max_rows))
    x = x.groupBy(*keys, _CH, "__part").agg(F.min("__second").alias("__begin"))
    return x.groupBy(*keys, _CH).agg(F.array_sort(F.collect_list("__begin")).alias("__begins"))


def run_window(df: DataFrame, keys, order, *, status: str = "status",
               weight: str = "copies", carry=("time", "longitude", "latitude")) -> DataFrame:
    """The same result as :func:`run_scan` with one window per group.

    Simple and exact, but one group is one task; kept as the plain statement
    of the semantics that the chunked scan must reproduce.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    c = F.col
    w = Window.partitionBy(*keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = df.withColumn("__chg", F.coalesce(c(status) != F.lag(status).over(w), F.lit(False)))
    x = x.withColumns({
        "run": (F.lit(1) + F.sum(c("__chg").cast("long")).over(upto)).cast("long"),
        "__cm": F.sum(weight).over(upto) - c(weight),
        "__start": F.lag(status).over(w).isNull() | c("__chg"),
        **{f"__p_{k}": F.lag(k).over(w) for k in carry},
    })
    x = x.withColumn("__scm", F.max(F.when(c("__start"), c("__cm"))).over(upto))
    x = x.withColumns({
        "step": (c("__cm") - c("__scm") + 1).cast("long"),
        **{f"prev_{k}": F.when(~c("__start"), c(f"__p_{k}")) for k in carry},
    })
    return x.drop(*[n for n in x.columns if n.startswith("__")])


def expand_copies(df: DataFrame, weight: str = "copies",
                  zero=("distance", "duration", "speed"), *, block: int = 10_000) -> DataFrame:
    """One row per copy again: copies after the first take the next steps.

    A repeat sits at the same place and time as the point before it, so its
    step distance, duration and speed are 0.  Copies are expanded in blocks
    of ``block``, so no array grows with the number of repeats.
    """
    c = F.col
    k, b = "__copy", "__block"
    x = df.withColumn(b, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c(weight) - 1) / block))))
    x = x.withColumn(k, F.explode(F.sequence(c(b) * block, F.least(c(weight), (c(b) + 1) * block) - 1)))
    cols = {"step": c("step") + c(k)}
    for z in zero:
        if z in df.columns:
            cols[z] = F.when(c(k) == 0, c(z)).otherwise(F.lit(0.0))
    return x.withColumns(cols).drop(k, b, weight)
