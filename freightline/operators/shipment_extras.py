"""What others report about shipments: freight costs from the books and scores from clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightline.functions.dates import month_start
from freightline.operators.analytics import exact_sum


def costs_of_shipments(fact_shipments: DataFrame, entries: DataFrame) -> DataFrame:
    """Planned and actual freight cost of every loaded shipment; null where none is known.

    Of several entries the latest counts, then the one with the greater actual cost, then with the greater planned
    one. A cost that isn't a number is unknown.
    """
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    latest = F.max(F.struct("DateSaisie", known("CoutReel").alias("actual"), known("CoutPrevu").alias("planned")))
    costs = entries.where("ID_Shipment is not null").groupBy(F.col("ID_Shipment").alias("ShipmentID")).agg(latest.alias("entry"))
    return fact_shipments.select("ShipmentID").join(costs, "ShipmentID", "left").select(
        "ShipmentID", F.col("entry.planned").alias("PlannedFreightCost"), F.col("entry.actual").alias("ActualFreightCost")
    )


def freight_cost_accrual(fact_shipments: DataFrame, dim_freight: DataFrame, costs: DataFrame) -> DataFrame:
    """Freight cost per mode and month: what is booked, and an estimate for what is planned but not billed yet.

    An open shipment is expected to cost its planned amount times the ratio of actual to planned cost of its mode.
    """
    planned, actual = F.col("PlannedFreightCost"), F.col("ActualFreightCost")
    is_open = actual.isNull() & planned.isNotNull()
    both = actual.isNotNull() & planned.isNotNull()
    modes = F.broadcast(dim_freight.select("FreightTypeKey", "FreightTypeID"))  # a handful of modes
    shipments = fact_shipments.select("ShipmentID", "FreightTypeKey", month_start("ShipmentDate").alias("month"))
    monthly = (
        shipments.join(costs, "ShipmentID", "left")
        .join(modes, "FreightTypeKey", "left")
        .groupBy("FreightTypeID", "month")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.count(actual).alias("booked_count"),
            exact_sum(actual).alias("booked_cost"),
            F.count_if(is_open).alias("open_count"),
            exact_sum(F.when(is_open, planned)).alias("open_planned"),
            F.count_if(actual.isNull() & planned.isNull()).alias("unpriced_count"),
            exact_sum(F.when(both, actual)).alias("both_actual"),
            exact_sum(F.when(both, planned)).alias("both_planned"),
        )
    )
    ratios = monthly.groupBy(F.col("FreightTypeID").alias("mode")).agg(exact_sum("both_actual").alias("a"), exact_sum("both_planned").alias("p"))
    ratio = F.when(F.col("p") == 0, 1.0).otherwise(F.try_divide("a", "p"))
    return monthly.join(F.broadcast(ratios), F.col("FreightTypeID").eqNullSafe(F.col("mode"))).select(
        "FreightTypeID", "month", "shipment_count", "booked_count", "booked_cost", "open_count",
        (F.col("open_planned") * ratio).alias("accrued_cost"), "unpriced_count",
    )


def usable_ratings(ratings: DataFrame, fact_shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The score of each rated shipment, and the ratings set aside with a ``reason``.

    Of several scores the latest counts, then the greater.
    """
    loaded = fact_shipments.select(F.col("ShipmentID").alias("ID_Shipment"), F.lit(True).alias("loaded"))
    valid = F.coalesce(F.col("Note").between(1, 5), F.lit(False))
    reason = F.when(~valid, "score_out_of_range").when(F.col("loaded").isNull(), "unknown_shipment")
    judged = ratings.join(loaded, "ID_Shipment", "left").withColumn("reason", reason).drop("loaded")
    latest = F.max(F.struct("DateAvis", "Note"))["Note"].cast("double")
    scores = judged.where("reason is null").groupBy(F.col("ID_Shipment").alias("ShipmentID")).agg(latest.alias("CustomerSatisfactionScore"))
    return scores, judged.where("reason is not null")


def customer_satisfaction(fact_shipments: DataFrame, performance: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Mean score per customer, over all deliveries, those on time and late ones.

    Current customers whose names differ by case at most count as the one with the smallest code. Customers without
    a score are left out.
    """
    name = F.lower("CustomerName")
    first = dim_customer.where("IsCurrent").groupBy(name.alias("name")).agg(F.min("CustomerID").alias("first_id"))
    customers = dim_customer.select("CustomerKey", "CustomerID", name.alias("name")).join(first, "name", "left")
    customers = customers.select("CustomerKey", F.coalesce("first_id", "CustomerID").alias("CustomerID"))
    score, variance = F.col("CustomerSatisfactionScore"), F.col("DeliveryVariance")
    parts = {"scored": score, "on_time": F.when(variance <= 0, score), "late": F.when(variance > 0, score)}
    per_key = (
        fact_shipments.where("CustomerKey is not null").select("CustomerKey", F.col("ShipmentID").alias("ShipmentKey"))
        .join(performance, "ShipmentKey")
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("shipments"), *[f(c).alias(f"{k}_{n}") for k, c in parts.items() for n, f in (("count", F.count), ("sum", F.sum))])
    )
    mean = lambda k: F.try_divide(F.sum(f"{k}_sum"), F.sum(f"{k}_count"))
    return (
        per_key.join(customers, "CustomerKey")
        .groupBy("CustomerID")
        .agg(
            F.sum("shipments").alias("shipment_count"),
            F.sum("scored_count").alias("scored_count"),
            mean("scored").alias("avg_score"),
            mean("on_time").alias("on_time_avg_score"),
            mean("late").alias("late_avg_score"),
        )
        .where("scored_count > 0")
    )
