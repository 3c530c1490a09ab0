"""Delivery planning: each file's fate at its target directory, decided in file_id order.

Rules, per row in ascending ``file_id`` within a directory:

1. the directory is missing and may not be created -> ``failure``;
2. existing entries plus new names admitted earlier reach the row's quota -> ``failure``;
3. the name exists already, or was admitted earlier -> the row's conflict mode
   (``replace``, ``ignore``, or ``failure`` for ``fail``);
4. otherwise ``write``, admitting a new name.

The rule is sequential, but a directory can hold a large share of all rows, so it is
not run as a per-directory scan. The admitted count only grows, so for a quota ``v``
there is one threshold: the position of the ``(v - existing)``-th write. Rows with
quota ``v`` at or before it pass rule 2, later ones fail. Writes below the smallest
quota are simply the first occurrences of new names; each larger quota's threshold
follows from the smaller ones. So the plan is one top-k per directory and quota level
(a group limit that runs before the shuffle) plus joins and aggregates keyed by
directory and name. Quota levels are the distinct quotas of the configuration, a
handful of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filefeed.operators.listing import first_per_group
from filefeed.session import materialize

NO_QUOTA = 2**62  # stands for "unlimited" in comparisons
CONFLICT_ACTIONS = {"replace": "replace", "ignore": "ignore", "fail": "failure"}


def plan_deliveries(rows: DataFrame, existing: DataFrame, quota_levels: list[int]) -> DataFrame:
    """Decide ``action`` for every row.

    ``rows``: ``file_id, dir, filename, quota (int, null = unlimited), create_dirs,
    conflict`` plus any other columns (passed through). ``existing``: ``dir, filename``
    of entries already in the target directories (dirs normalised like ``rows.dir``).
    ``quota_levels``: every distinct non-null quota that occurs in ``rows``.
    """
    ex = existing.select("dir", "filename").distinct()
    ex_counts = ex.groupBy("dir").agg(F.count("*").alias("_e"))
    ex_flag = ex.withColumn("_in_existing", F.lit(True))

    r = (rows.withColumn("_q", F.coalesce(F.col("quota").cast("long"), F.lit(NO_QUOTA)))
         .join(ex_counts, "dir", "left")
         .join(ex_flag, ["dir", "filename"], "left")
         .withColumn("_dir_exists", F.col("_e").isNotNull())
         .withColumn("_e", F.coalesce("_e", F.lit(0)))
         .withColumn("_in_existing", F.coalesce("_in_existing", F.lit(False)))
         .withColumn("_live", F.col("_dir_exists") | F.coalesce(F.col("create_dirs"), F.lit(False))))
    r = materialize(r)

    # Rows that could write: live and new names. Per (dir, name) only the earliest row
    # of each quota matters, and of those only rows with a higher quota than every
    # earlier one: a later row with a smaller or equal quota fails whenever an
    # earlier one did.
    cand = (r.where(F.col("_live") & ~F.col("_in_existing"))
            .groupBy("dir", "filename", "_q").agg(F.min("file_id").alias("_pos")))
    wn = Window.partitionBy("dir", "filename").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    cand = (cand.withColumn("_prev_q", F.max("_q").over(wn))
            .where(F.col("_prev_q").isNull() | (F.col("_q") > F.col("_prev_q")))
            .drop("_prev_q"))
    cand = materialize(cand.join(ex_counts, "dir", "left").withColumn("_e", F.coalesce("_e", F.lit(0))))

    # A quota above every directory's existing entries plus candidate rows (an upper
    # bound on its new names, counted map-side) is never reached; skip such levels.
    reach = (cand.groupBy("dir", "_e").agg(F.count("*").alias("_n"))
             .agg(F.max(F.col("_e") + F.col("_n")).alias("m")).collect()[0]["m"]) or 0
    thresholds = None  # dir, _q, _t: position of the (q - e)-th write
    for v in sorted(q for q in set(quota_levels) if q <= reach):
        eligible = cand
        if thresholds is not None:
            eligible = eligible.join(thresholds, ["dir", "_q"], "left")
            ok = (F.col("_q") >= v) | (F.col("_pos") <= _threshold(F.col("_t"), F.col("_q"), F.col("_e")))
            eligible = eligible.where(ok).drop("_t")
        writes = eligible.groupBy("dir", "filename", "_e").agg(F.min("_pos").alias("_wpos"))
        kth = (first_per_group(writes, ["dir"], "_wpos", v, "_k")
               .where(F.col("_k") == F.lit(v) - F.col("_e"))
               .select("dir", F.lit(v).cast("long").alias("_q"), F.col("_wpos").alias("_t")))
        thresholds = materialize(kth if thresholds is None else thresholds.unionByName(kth))

    def passes(df: DataFrame, pos: str) -> DataFrame:
        # Existing entries alone can reach a quota, also where no row brings a new name.
        j = df.withColumn("_t", F.lit(None).cast("long")) if thresholds is None else df.join(thresholds, ["dir", "_q"], "left")
        return (j.withColumn("_pass", F.col(pos) <= _threshold(F.col("_t"), F.col("_q"), F.col("_e")))
                .drop("_t"))

    writers = (passes(cand, "_pos").where("_pass")
               .groupBy("dir", "filename").agg(F.min("_pos").alias("_writer")))
    decided = passes(r, "file_id").join(writers, ["dir", "filename"], "left")
    conflict = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in CONFLICT_ACTIONS.items() for x in kv]),
                                       F.col("conflict")), F.lit("failure"))
    action = (F.when(~F.col("_live"), "failure")
              .when(~F.col("_pass"), "failure")
              .when(F.col("_in_existing") | (F.col("_writer") < F.col("file_id")), conflict)
              .otherwise("write"))
    return decided.withColumn("action", action).drop(
        "_q", "_e", "_in_existing", "_dir_exists", "_live", "_pass", "_writer")


def _threshold(t, q, e):
    """Last position passing quota ``q``: none when ``q <= e``, all when never reached."""
    return (F.when(q >= NO_QUOTA, F.lit(NO_QUOTA))
            .when(q - e <= 0, F.lit(-1))
            .otherwise(F.coalesce(t, F.lit(NO_QUOTA))))
