"""Order-sensitive questions about each user's events, answered slice by slice.

A user may have a large share of all events. So events are dealt out by user and hour, each hour
gives a small summary, and only the summaries of one user come together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_of(at: str) -> Column:
    """Hours since 1970 of a time, as a whole number."""
    return F.unix_date(F.to_date(at)) * 24 + F.hour(at)


def first_steps(events: DataFrame, user: str, at: str, tie: str, kind: str, steps: Sequence[str]) -> DataFrame:
    """How far each user got through `steps`: `user` and `reached`, the times of the steps taken.

    The first step is the user's first event of that kind, every further one the first of its kind
    later than the step before. Of events at one time, that with the greater `tie` is later. Users who
    took no step have an empty list; rows without user or time are left out; repeated rows change nothing.
    """
    known = events.where(F.col(user).isNotNull() & F.col(at).isNotNull())
    none = F.array().cast(f"array<{events.schema[at].dataType.simpleString()}>")
    step = F.array_position(F.lit(list(steps)), F.col(kind))
    rows = known.where(F.col(kind).isin(*steps)).select(user, at, tie, hour_of(at).alias("hour"), step.alias("step"))

    # From the last event of an hour to its first. Of events equal in time and tie the earlier step
    # comes first, so that none of them follows another.
    backwards = (
        Window.partitionBy(user, "hour")
        .orderBy(F.desc(at), F.desc(tie), "step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    names = [f"from_{number}" for number in range(1, len(steps) + 1)]
    for number in range(len(steps), 0, -1):
        chain = F.array(at)
        if number < len(steps):
            chain = F.concat(chain, F.coalesce(F.last(names[number], ignorenulls=True).over(backwards), none))
        rows = rows.withColumn(names[number - 1], F.when(F.col("step") == number, chain))

    # What an hour adds for a user who enters it with 0, 1, 2, ... steps taken.
    added = [
        F.coalesce(F.min_by(name, F.when(F.col("step") == number, F.struct(at, tie))), none)
        for number, name in enumerate(names, 1)
    ]
    hours = rows.groupBy(user, "hour").agg(F.array(*added).alias("added"))
    idle = known.select(user).distinct().select(user, F.lit(None).cast("int").alias("hour"), F.array(none).alias("added"))

    def take(reached: Column, hour: Column) -> Column:
        return F.concat(reached, F.coalesce(F.get(hour["added"], F.size(reached)), none))

    in_order = F.array_sort(F.collect_list(F.struct("hour", "added")))
    return hours.unionByName(idle).groupBy(user).agg(F.aggregate(in_order, none, take).alias("reached"))


def last_before(events: DataFrame, marks: DataFrame, user: str, at: str, tie: str) -> DataFrame:
    """The distinct `events` (user, at, tie) with `mark`, the same user's latest row of `marks` before each.

    `mark` is a struct of `at` and `tie`. It lies at an earlier time, however long ago; of several at that
    time it has the greatest `tie`. It is null if there is none, or if the event lacks user or time.
    """
    columns = [user, at, tie]
    placed = F.col(user).isNotNull() & F.col(at).isNotNull()
    mark = F.when(F.col("is_mark"), F.struct(at, tie))
    rows = (
        events.select(*columns, F.lit(False).alias("is_mark"))
        .unionByName(marks.select(*columns, F.lit(True).alias("is_mark")))
        .where(placed)
        .withColumns({"hour": hour_of(at), "mark": mark})
    )
    so_far = Window.partitionBy(user, "hour").orderBy(at, "is_mark", tie).rowsBetween(Window.unboundedPreceding, 0)
    earlier_hours = Window.partitionBy(user).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)

    within = rows.withColumn("mark", F.last("mark", ignorenulls=True).over(so_far)).where(~F.col("is_mark"))
    hours = rows.groupBy(user, "hour").agg(F.max("mark").alias("mark"))
    before = hours.select(user, "hour", F.last("mark", ignorenulls=True).over(earlier_hours).alias("earlier"))
    found = (
        within.dropDuplicates([*columns, "hour"])
        .join(before, [user, "hour"])
        .select(*columns, F.coalesce("mark", "earlier").alias("mark"))
    )
    unplaced = events.select(*columns).where(~placed).distinct()
    return found.unionByName(unplaced, allowMissingColumns=True)


def session_starts(events: DataFrame, user: str, at: str, gap: str) -> DataFrame:
    """`events` with `session_start`, the time at which the session of each began.

    A user's session begins at their first event, and at each that follows more than `gap` (such as
    '30 minutes') after the one before. Rows without user or time
    are left out; repeated rows change nothing.
    """
    pause = F.expr(f"INTERVAL {gap}")
    placed = events.where(F.col(user).isNotNull() & F.col(at).isNotNull()).withColumn("_hour", hour_of(at))
    in_hour = Window.partitionBy(user, "_hour").orderBy(at)
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.when(F.col(at) > F.lag(at).over(in_hour) + pause, F.col(at))
    rows = placed.withColumn("_begins", begins).withColumn("_begun", F.last("_begins", ignorenulls=True).over(so_far))

    # The session in which a user enters an hour depends only on what is known of the hours before.
    by_hour = Window.partitionBy(user).orderBy("_hour")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    new = F.when(F.coalesce(F.col("first") > F.lag("last").over(by_hour) + pause, F.lit(True)), F.col("first"))
    hours = (
        rows.groupBy(user, "_hour")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.max("_begins").alias("begun"))
        .withColumn("new", new)
        .withColumn("latest", F.coalesce("begun", "new"))
        .select(user, "_hour", F.coalesce("new", F.last("latest", ignorenulls=True).over(before)).alias("_entered"))
    )
    start = F.coalesce("_begun", "_entered").alias("session_start")
    return rows.join(hours, [user, "_hour"]).select(*events.columns, start)
