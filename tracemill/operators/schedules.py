"""Load schedules: raw schedule points to evenly spaced user targets.

A schedule file is a list of ``(t_s, users)`` points. The load driver replays
it on a fixed step inferred from the first two points; holes are 0 users and
the last point in a slot wins. Runs are matched to their schedule to compare
planned users with the measured load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_STEP_S = 10


def _points(points: DataFrame) -> DataFrame:
    return points.where(F.col("t_s").isNotNull()).select(
        "schedule_file", "point_pos", F.col("t_s").cast("long").alias("t"), F.col("users")
    )


def inferred_steps(points: DataFrame) -> DataFrame:
    """Per file: point count, first and last time and the step from the first two points in time order.

    Only the two leading points per file are ranked; Spark pushes that limit
    below the shuffle, so a long schedule is never sorted whole.
    """
    p = _points(points)
    w = Window.partitionBy("schedule_file").orderBy("t", "point_pos")
    first_two = p.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 2)
    step = first_two.groupBy("schedule_file").agg(
        (F.max(F.when(F.col("r") == 2, F.col("t"))) - F.max(F.when(F.col("r") == 1, F.col("t")))).alias("gap")
    )
    extent = p.groupBy("schedule_file").agg(
        F.count(F.lit(1)).alias("points"), F.min("t").alias("first_t_s"), F.max("t").alias("last_t_s")
    )
    return extent.join(step, "schedule_file").select(
        "schedule_file",
        "points",
        "first_t_s",
        "last_t_s",
        F.when(F.col("gap").isNull(), F.lit(None)).otherwise(F.greatest(F.col("gap"), F.lit(1))).cast("int").alias("step_s"),
    )


def schedule_extent(points: DataFrame) -> DataFrame:
    """Point count, first and last time and inferred step per schedule file (step null for one point)."""
    return inferred_steps(points)


def regularize_schedule(points: DataFrame) -> DataFrame:
    """One row per file and slot ``0 .. floor(last t / step)`` with the users the driver replays.

    Times and users are truncated toward zero, negative users become 0, points
    missing either value are dropped, and the last point in time order wins
    its slot; empty slots get 0 users.
    """
    p = (
        points.where(F.col("t_s").isNotNull() & F.col("users").isNotNull())
        .select(
            "schedule_file",
            "point_pos",
            F.col("t_s").cast("long").alias("t"),
            F.greatest(F.col("users").cast("long"), F.lit(0)).cast("int").alias("u"),
        )
    )
    steps = inferred_steps(points.where(F.col("users").isNotNull())).select(
        "schedule_file", F.coalesce("step_s", F.lit(DEFAULT_STEP_S)).alias("step_s"), "last_t_s"
    )
    slotted = p.join(steps, "schedule_file").withColumn("slot", F.floor(F.col("t") / F.col("step_s")).cast("long"))
    winners = (
        slotted.where(F.col("slot") >= 0)
        .groupBy("schedule_file", "slot")
        .agg(F.max_by("u", F.struct("t", "point_pos")).alias("users"))
    )
    last_slot = F.floor(F.col("last_t_s") / F.col("step_s")).cast("long")
    spine = steps.where(last_slot >= 0).select(
        "schedule_file", "step_s", F.explode(F.sequence(F.lit(0).cast("long"), last_slot)).alias("slot")
    )
    j = spine.join(winners, ["schedule_file", "slot"], "left")
    return j.select(
        "schedule_file",
        F.col("slot").cast("int").alias("slot"),
        F.col("step_s").cast("int").alias("step_s"),
        (F.col("slot") * F.col("step_s")).cast("long").alias("t_s"),
        F.coalesce("users", F.lit(0)).cast("int").alias("users"),
    )


def users_at(moments: DataFrame, regular: DataFrame) -> DataFrame:
    """Add ``target_users``: what the schedule plans at ``elapsed_s``; the last slot holds after the schedule ends.

    ``moments`` has ``schedule_file``, ``elapsed_s`` and ``duration_s``; at or after the duration the target is null, and
    moments whose schedule is missing are left out. The lookup is an equi-join on the slot number, not a range join.
    """
    shape = regular.groupBy("schedule_file").agg(F.max("slot").alias("last_slot"), F.max("step_s").alias("step_s"))
    slot = F.least(F.floor(F.col("elapsed_s") / F.col("step_s")), F.col("last_slot")).cast("int")
    slotted = moments.join(shape, "schedule_file").withColumn("slot", slot).drop("last_slot", "step_s")
    planned = slotted.join(regular.select("schedule_file", "slot", "users"), ["schedule_file", "slot"], "left")
    target = F.when(F.col("elapsed_s") < F.col("duration_s"), F.col("users")).cast("int")
    return planned.withColumn("target_users", target).drop("slot", "users")


def run_target_users(catalog_with_schedule: DataFrame, regular: DataFrame) -> DataFrame:
    """Planned users at each minute of elapsed run time.

    ``catalog_with_schedule`` has ``run_id, schedule_file, inject_start_us,
    inject_end_us``. Minutes run from 0 to ``ceil(duration / 60)``; at or after
    the duration the target is null.
    """
    dur = ((F.col("inject_end_us") - F.col("inject_start_us")) / 1_000_000).cast("long")
    runs = catalog_with_schedule.select("run_id", "schedule_file", dur.alias("duration_s"))
    minute = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("duration_s") / 60.0).cast("long")))
    minutes = runs.select("*", minute.alias("k")).withColumn("elapsed_s", (F.col("k") * 60).cast("long"))
    return users_at(minutes, regular).select("run_id", "elapsed_s", "target_users")
