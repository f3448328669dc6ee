"""Jobs over the shop's single orders and their lines, the tables `orders` and `lineitem`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelake.functions import exact_sum
from profilelake.sources.tables import load


def profiles_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of all customers with an order, as the exports would state them on the day of the latest order.

    Repeated lines count once. Lines are added up per order before they meet the orders, and both
    groupings fold in each task first, so that one customer's many orders do not meet in one task.
    """
    orders = load(spark, folder, "orders")
    returned = F.when(F.col("l_returnflag") == "R", F.col("l_quantity"))
    lines = (
        load(spark, folder, "lineitem")
        .distinct()
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(exact_sum("l_quantity").alias("items"), exact_sum(returned).alias("returns"))
    )
    today = F.lit(orders.agg(F.max(F.to_date("o_orderdate"))).first()[0]).cast("date")

    def days_since(date: Column) -> Column:
        return F.date_diff(today, F.to_date(date)).cast("bigint")

    return (
        orders.where("o_custkey IS NOT NULL")
        .join(lines, "o_orderkey", "left")
        .groupBy("o_custkey")
        .agg(
            days_since(F.min("o_orderdate")).alias("days_since_first_order"),
            days_since(F.max("o_orderdate")).alias("days_since_last_order"),
            F.count("*").alias("orders"),
            F.coalesce(exact_sum("items"), F.lit(0.0)).alias("items"),
            F.coalesce(exact_sum("returns"), F.lit(0.0)).alias("returns"),
            exact_sum("o_totalprice").alias("revenue"),
        )
        .withColumn("o_custkey", F.col("o_custkey").cast("string"))
        .withColumnRenamed("o_custkey", "customer_id")
    )
