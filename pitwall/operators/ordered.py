"""Skew-safe ordered scans: running totals, running minima, previous-row
values and row numbers over an ordered group.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task, which fails when one group (a test programme of millions of laps) holds a
large share of the data.  Here every group is split into chunks of its ordering
key.  Each chunk is scanned on its own, and a small per-chunk summary (count,
sum, minimum, last row) carries the state of earlier chunks, so work spreads
over chunks while the results stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T


def null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a non-NULL value and a NULL flag, so that plain
    equality on the pair is NULL-safe equality on the key.  Joins on plain
    columns keep the hash partitioning the later window needs."""
    cols, names = {}, []
    for i, k in enumerate(keys):
        dt = df.schema[k].dataType
        zero = F.lit("") if isinstance(dt, T.StringType) else F.lit(0).cast(dt)
        cols[f"_nk{i}"] = F.coalesce(F.col(k), zero)
        cols[f"_nn{i}"] = F.col(k).isNull()
        names += [f"_nk{i}", f"_nn{i}"]
    return df.withColumns(cols), names


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column, *,
                 total: str | None = None, minimum: str | None = None,
                 previous: Sequence[str] = (), number: bool = False, group_minimum: bool = False) -> DataFrame:
    """Add scan columns over rows of each ``keys`` group in ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a group (for
    example ``floor(lap_number / 1000)``).  Added columns:

    - ``_run_total``: sum of ``total`` over earlier rows and the row itself;
    - ``_min_before``: minimum of ``minimum`` over earlier rows, NULL for the first;
    - ``_group_min``: minimum of ``minimum`` over the whole group (``group_minimum``);
    - ``_prev_<c>``: column ``c`` of the previous row, NULL for the first;
    - ``_seq``: 1-based position of the row.

    The rows are shuffled once, by group and chunk.  Windows on that layout
    give each row its within-chunk values and each chunk its totals; the
    per-chunk summary (one row per chunk) is scanned per group and joined
    back on the same layout, so the input is read and shuffled only once.
    """
    d, nk = null_safe_keys(df.withColumn("_chunk", chunk), keys)
    part = nk + ["_chunk"]
    local = Window.partitionBy(*part).orderBy(*order)
    whole = Window.partitionBy(*part)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    cols = {"_l_n": F.row_number().over(local), "_c_n": F.count(F.lit(1)).over(whole)}
    if total:
        cols["_l_sum"] = F.sum(total).over(upto)
        cols["_c_sum"] = F.sum(total).over(whole)
    if minimum:
        cols["_l_min"] = F.min(minimum).over(before)
        cols["_c_min"] = F.min(minimum).over(whole)
    if previous:
        cols["_c_last"] = F.max_by(F.struct(*previous), F.struct(*order)).over(whole)
        for c in previous:
            cols[f"_l_prev_{c}"] = F.lag(c).over(local)
    scanned = d.withColumns(cols)

    chunk_cols = [c for c in ("_c_n", "_c_sum", "_c_min", "_c_last") if c in cols]
    summary = scanned.groupBy(*part).agg(*[F.first(c).alias(c) for c in chunk_cols])
    by_chunk = Window.partitionBy(*nk).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carried = {"_o_n": F.coalesce(F.sum("_c_n").over(earlier), F.lit(0))}
    if total:
        carried["_o_sum"] = F.coalesce(F.sum("_c_sum").over(earlier), F.lit(0))
    if minimum:
        carried["_o_min"] = F.min("_c_min").over(earlier)
        if group_minimum:
            carried["_group_min"] = F.min("_c_min").over(Window.partitionBy(*nk))
    if previous:
        carried["_o_last"] = F.lag("_c_last").over(by_chunk)
    summary = summary.select(*part, *[v.alias(k) for k, v in carried.items()])

    joined = scanned.join(summary, part, "inner")
    out = {}
    if number:
        out["_seq"] = F.col("_o_n") + F.col("_l_n")
    if total:
        out["_run_total"] = F.col("_o_sum") + F.col("_l_sum")
    if minimum:
        out["_min_before"] = F.least(F.col("_l_min"), F.col("_o_min"))
    for c in previous:
        out[f"_prev_{c}"] = F.when(F.col("_l_n") == 1, F.col("_o_last")[c]).otherwise(F.col(f"_l_prev_{c}"))
    helpers = [c for c in joined.columns if c.startswith(("_l_", "_c_", "_o_"))]
    return joined.withColumns(out).drop(*part, *helpers)


def with_group_aggregates(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Attach per-group aggregates to every row of the group.

    Unlike an unordered window over the group, the aggregate is computed with
    partial aggregation before the shuffle, and the join back lets adaptive
    execution split a group that holds a large share of the rows."""
    stats = df.groupBy(*keys).agg(*[v.alias(k) for k, v in aggs.items()])
    left, nk = null_safe_keys(df, keys)
    right, _ = null_safe_keys(stats, keys)
    return left.join(right.drop(*keys), nk, "inner").drop(*nk)


def segment_runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column, value: str) -> DataFrame:
    """Number the runs of equal ``value`` (NULL equal to NULL) along ``order``
    within each ``keys`` group, in one chunked pass.

    Adds ``_run`` (1-based run number in the group), ``_run_age`` (0-based
    position of the row within its run) and ``_pos`` (1-based position in the
    group).  Within a chunk, windows find changes of value and the last change
    so far; a per-chunk summary (rows, first and last value, changes, position
    of its last change) carries runs across chunk boundaries."""
    d, nk = null_safe_keys(df.withColumn("_chunk", chunk), keys)
    part = nk + ["_chunk"]
    local = Window.partitionBy(*part).orderBy(*order)
    whole = Window.partitionBy(*part)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    d = d.withColumns({"_l_n": F.row_number().over(local), "_l_prev": F.lag(value).over(local)})
    d = d.withColumn("_l_change", ((F.col("_l_n") > 1) & ~F.col("_l_prev").eqNullSafe(v)).cast("int"))
    d = d.withColumns({
        "_l_changes": F.sum("_l_change").over(upto),
        "_l_start": F.max(F.when(F.col("_l_change") == 1, F.col("_l_n"))).over(upto),
        "_c_n": F.count(F.lit(1)).over(whole),
        "_c_first": F.min_by(F.struct(v.alias("v")), F.col("_l_n")).over(whole),
        "_c_last": F.max_by(F.struct(v.alias("v")), F.col("_l_n")).over(whole),
        "_c_changes": F.sum("_l_change").over(whole),
        "_c_start": F.max(F.when(F.col("_l_change") == 1, F.col("_l_n"))).over(whole),
    })
    summary = d.groupBy(*part).agg(*[F.first(c).alias(c) for c in ("_c_n", "_c_first", "_c_last", "_c_changes", "_c_start")])
    by_chunk = Window.partitionBy(*nk).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumns({
        "_o_n": F.coalesce(F.sum("_c_n").over(earlier), F.lit(0)),
        "_boundary": F.coalesce((~F.lag("_c_last").over(by_chunk)["v"].eqNullSafe(F.col("_c_first")["v"]))
                                & F.lag("_c_last").over(by_chunk).isNotNull(), F.lit(False)).cast("int"),
    })
    summary = summary.withColumns({
        # changes before this chunk's rows, boundary change into this chunk included
        "_o_changes": F.coalesce(F.sum(F.col("_c_changes") + F.col("_boundary")).over(earlier), F.lit(0)) + F.col("_boundary"),
        # group position of the latest run start inside this chunk, if any
        "_c_start_pos": F.coalesce(F.col("_c_start") + F.col("_o_n"),
                                   F.when(F.col("_boundary") == 1, F.col("_o_n") + 1)),
    })
    summary = summary.withColumn("_o_start", F.coalesce(F.max("_c_start_pos").over(earlier), F.lit(1)))
    summary = summary.withColumn("_o_start", F.when(F.col("_boundary") == 1, F.col("_o_n") + 1).otherwise(F.col("_o_start")))
    summary = summary.select(*part, "_o_n", "_o_changes", "_o_start")
    joined = d.join(summary, part, "inner")
    pos = F.col("_o_n") + F.col("_l_n")
    start = F.coalesce(F.col("_o_n") + F.col("_l_start"), F.col("_o_start"))
    out = joined.withColumns({
        "_pos": pos,
        "_run": (F.lit(1) + F.col("_o_changes") + F.col("_l_changes")).cast("int"),
        "_run_age": (pos - start).cast("int"),
    })
    helpers = [c for c in out.columns if c.startswith(("_l_", "_c_", "_o_"))] + ["_boundary"]
    return out.drop(*part, *helpers)
