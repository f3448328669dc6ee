"""Jobs about what visitors do on the site, from the table `events`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.operators.sequences import first_steps, last_before
from profilelake.sources.tables import load

FUNNEL = ["signup", "view", "click", "purchase"]


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """When each user signed up, then first viewed, clicked and bought something, in this order.

    The times are null from the first step that the user did not reach.
    """
    reached = first_steps(load(spark, folder, "events"), "user_id", "ts", "event_id", "event_type", FUNNEL)
    return reached.select("user_id", *[F.get("reached", F.lit(i)).alias(f"{step}_at") for i, step in enumerate(FUNNEL)])


def last_error_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the last error its user met before it, to see how soon after a failure
    customers still buy."""
    events = load(spark, folder, "events")
    purchases, errors = (events.where(F.col("event_type") == kind) for kind in ("purchase", "error"))
    return last_before(purchases, errors, "user_id", "ts", "event_id").select(
        "event_id",
        "user_id",
        F.col("ts").alias("purchased_at"),
        F.col("mark.event_id").alias("error_event_id"),
        F.col("mark.ts").alias("error_at"),
    )
