"""Customer, delivery and invoice analytics over the warehouse facts.

All aggregates are single-key or global ``groupBy`` plans, so Spark runs them as
partial (map-side) plus final aggregates. Money is summed as decimal and
returned as double, so a sum does not depend on how rows were partitioned.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.functions.dates import (
    OPEN_EXPIRY,
    DEFAULT_AS_OF,
    calendar_days,
    floor_days_elapsed,
    month_end,
    month_start,
    ts_lit,
    week_start_monday,
)
from freightline.functions.text import name_match_keys
from freightline.operators import quality as Q
from freightline.operators.history import as_of_join
from freightline.operators.joins import lookup_join
from freightline.operators.ranking import global_rank, rank_quartile
from freightline.session import cut_lineage

# Share of net revenue assumed to be cost when no cost column is supplied.
DEFAULT_COST_RATIO = 0.6
MONEY = "decimal(38,10)"


def exact_sum(c: str | Column) -> Column:
    """Sum of doubles as an exact decimal, null counting 0, returned as double. An amount too large for it fails."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(F.coalesce(col.cast(MONEY), F.lit(0).cast(MONEY))).cast("double")


def _money(*columns: str) -> list[Column]:
    """Exact sums that can be summed again; ``exact_sum`` of them gives the result."""
    return [F.sum(F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY))).alias(c) for c in columns]


def safe_ratio(num: Column, den: Column, when_zero: Column) -> Column:
    return F.when(den == 0, when_zero).otherwise(F.try_divide(num, den))


def sales(fact_invoices: DataFrame) -> DataFrame:
    return fact_invoices.where((F.col("InvoiceType") == "Sales") & F.col("CustomerKey").isNotNull())


def customer_ids(dim_customer: DataFrame) -> DataFrame:
    """CustomerKey -> CustomerID over all versions (keys are unique per version)."""
    return dim_customer.select("CustomerKey", "CustomerID")


# ---------------------------------------------------------------- profitability


def customer_profitability(
    fact_invoices: DataFrame, dim_customer: DataFrame, cost_ratio: float = DEFAULT_COST_RATIO
) -> DataFrame:
    """Per customer revenue, estimated cost, profit and margin from sales invoices."""
    per_customer = sales(fact_invoices).groupBy("CustomerKey").agg(
        exact_sum("TotalAmount").alias("TotalAmount"),
        exact_sum("NetAmount").alias("NetAmount"),
        F.count_distinct("InvoiceID").alias("InvoiceCount"),
    )
    cost = F.lit(cost_ratio) * F.col("NetAmount")
    profit = F.col("NetAmount") - F.col("EstimatedCost")
    return (
        per_customer.join(customer_ids(dim_customer), "CustomerKey", "left")
        .withColumn("EstimatedCost", cost)
        .withColumn("Profit", profit)
        .withColumn("MarginPct", safe_ratio(F.col("Profit"), F.col("NetAmount"), F.lit(0.0)))
        .select("CustomerKey", "CustomerID", "TotalAmount", "NetAmount", "EstimatedCost", "InvoiceCount", "Profit", "MarginPct")
    )


def top_customers(profitability: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the largest net revenue (ties by smaller CustomerID)."""
    top = profitability.orderBy(F.desc("NetAmount"), F.asc("CustomerID")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("NetAmount"), F.asc("CustomerID"))))
    return ranked.select(
        F.col("rank").cast("int"), "CustomerKey", "CustomerID", "NetAmount", "TotalAmount", "Profit", "MarginPct", "InvoiceCount"
    )


def shipment_value_by_customer(fact_shipments: DataFrame) -> DataFrame:
    return fact_shipments.groupBy("CustomerKey").agg(exact_sum("ShipmentValue").alias("ShipmentValueSum"))


def profitability_with_shipments(profitability: DataFrame, fact_shipments: DataFrame) -> DataFrame:
    """Profitability plus each customer's shipped goods value (0 without shipments)."""
    values = shipment_value_by_customer(fact_shipments)
    return profitability.join(values, "CustomerKey", "left").withColumn(
        "ShipmentValueSum", F.coalesce("ShipmentValueSum", F.lit(0.0))
    )


def profit_by_segment(profitability: DataFrame, segments: DataFrame) -> DataFrame:
    """Profit and net revenue per segment; a zero net revenue divides by 1 instead."""
    seg = segments.select("CustomerKey", "segment_kmeans")
    joined = profitability.join(seg, "CustomerKey", "left").withColumn(
        "segment_kmeans", F.coalesce("segment_kmeans", F.lit(0)).cast("int")
    )
    agg = joined.groupBy("segment_kmeans").agg(
        exact_sum("Profit").alias("Profit"), exact_sum("NetAmount").alias("NetAmount")
    )
    return agg.withColumn(
        "MarginPct", F.col("Profit") / F.when(F.col("NetAmount") == 0, F.lit(1.0)).otherwise(F.col("NetAmount"))
    )


# ---------------------------------------------------------------- RFM


def rfm_metrics(fact_invoices: DataFrame, dim_customer: DataFrame, snapshot: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency (whole days to ``snapshot``, 9999 if undated), frequency and monetary value."""
    per = fact_invoices.where(F.col("InvoiceType") == "Sales").groupBy("CustomerKey").agg(
        F.max("InvoiceDate").alias("_last"),
        F.count_distinct("InvoiceID").alias("Frequency"),
        exact_sum("NetAmount").alias("Monetary"),
    )
    recency = F.coalesce(floor_days_elapsed(F.col("_last"), ts_lit(snapshot)), F.lit(9999)).cast("long")
    return per.join(customer_ids(dim_customer), "CustomerKey", "left").select(
        "CustomerKey", "CustomerID", recency.alias("Recency"), F.col("Frequency").cast("long"), "Monetary"
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quartile scores 1-4 of the rank of each measure; recency reversed; RFM = 100R + 10F + M.

    Ranks are global (ties by CustomerID) but computed per range partition, so
    no window holds every customer in one task.
    """
    ranked = cut_lineage(metrics)
    n = ranked.count()
    for measure in ("Recency", "Frequency", "Monetary"):
        ranked = global_rank(ranked, [F.col(measure).asc_nulls_first(), F.col("CustomerID").asc_nulls_first()], f"_{measure}_rank")
    n_col = F.lit(n)
    r = (F.lit(5) - rank_quartile(F.col("_Recency_rank"), n_col)).cast("int")
    f = rank_quartile(F.col("_Frequency_rank"), n_col)
    m = rank_quartile(F.col("_Monetary_rank"), n_col)
    return ranked.select(
        "CustomerKey", "CustomerID", "Recency", "Frequency", "Monetary",
        r.alias("R_rank"), f.alias("F_rank"), m.alias("M_rank"),
        (r * 100 + f * 10 + m).cast("int").alias("RFM_Score"),
    )


# ---------------------------------------------------------------- delivery


def delivery_variance() -> Column:
    """Calendar days from planned to actual arrival of a fact row; null while in transit."""
    return calendar_days("PlannedArrivalDate", "ActualArrivalDate").cast("int")


def on_time_flag() -> Column:
    return F.when(delivery_variance() <= 0, 1).otherwise(0).cast("int")


def shipment_performance(fact_shipments: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Delivery variance in calendar days (actual - planned) and an on-time flag per shipment.

    ``scores`` is an optional ``(ShipmentID, CustomerSatisfactionScore)`` table.
    """
    perf = fact_shipments.select(
        F.col("ShipmentID").alias("ShipmentKey"),
        F.col("PlannedArrivalDate").alias("PlannedDeliveryDate"),
        F.col("ActualArrivalDate").alias("ActualDeliveryDate"),
        delivery_variance().alias("DeliveryVariance"),
        on_time_flag().alias("OnTimeDeliveryFlag"),
    )
    if scores is None:
        return perf.withColumn("CustomerSatisfactionScore", F.lit(None).cast("double"))
    s = scores.select(F.col("ShipmentID").alias("ShipmentKey"), F.col("CustomerSatisfactionScore").cast("double"))
    return perf.join(s, "ShipmentKey", "left")


def shipment_performance_check(performance: DataFrame) -> DataFrame:
    """One row per rule with its violations; ``passed`` iff no critical rule is violated."""
    score = F.col("CustomerSatisfactionScore")
    rules = [
        Q.Rule("null_key", Q.CRITICAL, F.count_if(F.col("ShipmentKey").isNull())),
        Q.duplicate_rule("ShipmentKey", Q.CRITICAL, "duplicate_key"),
        Q.Rule("flag_not_binary", Q.CRITICAL, F.count_if(~F.coalesce(F.col("OnTimeDeliveryFlag").isin(0, 1), F.lit(False)))),
        Q.Rule("score_out_of_range", Q.CRITICAL, F.count_if(~F.coalesce(score.between(1, 5), F.lit(False)))),
        Q.Rule("null_dates", Q.WARNING, F.count_if(F.col("PlannedDeliveryDate").isNull() | F.col("ActualDeliveryDate").isNull())),
        Q.Rule("null_variance", Q.WARNING, F.count_if(F.col("DeliveryVariance").isNull())),
        Q.Rule("variance_over_365", Q.WARNING, F.count_if(F.abs("DeliveryVariance") > 365)),
    ]
    report = Q.evaluate(performance, "ShipmentPerformanceMetrics", rules)
    failed = F.sum(F.when((F.col("severity") == Q.CRITICAL) & (F.col("violations") > 0), 1).otherwise(0)).over(Window.partitionBy())
    return report.select("rule", "severity", "violations", (failed == 0).alias("passed"))


def ontime_share(performance: DataFrame) -> DataFrame:
    flagged = performance.where(F.col("OnTimeDeliveryFlag").isNotNull())
    counts = flagged.groupBy("OnTimeDeliveryFlag").agg(F.count(F.lit(1)).alias("shipment_count"))
    total = F.sum("shipment_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("shipment_count") / total)


def payment_status_counts(fact_invoices: DataFrame) -> DataFrame:
    return (
        fact_invoices.where(F.col("PaymentStatus").isNotNull())
        .groupBy("PaymentStatus")
        .agg(F.count(F.lit(1)).alias("invoice_count"))
    )


def daily_shipments(fact_shipments: DataFrame) -> DataFrame:
    """Shipments per calendar day of ShipmentDate; days without shipments are absent."""
    return (
        fact_shipments.where(F.col("ShipmentDate").isNotNull())
        .groupBy(F.to_date("ShipmentDate").alias("date"))
        .agg(F.count(F.lit(1)).alias("shipment_count"))
    )


def monthly_invoices(fact_invoices: DataFrame) -> DataFrame:
    """Invoices per month (labelled by month end) from first to last month, empty months 0."""
    dated = fact_invoices.where(F.col("InvoiceDate").isNotNull()).withColumn("month_end", month_end("InvoiceDate"))
    counts = dated.groupBy("month_end").agg(F.count(F.lit(1)).alias("invoice_count"))
    spine = dated.agg(F.min("month_end").alias("_lo"), F.max("month_end").alias("_hi")).where(F.col("_lo").isNotNull())
    months = spine.select(
        F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select(F.last_day("_m").alias("month_end"))
    return months.join(counts, "month_end", "left").select(
        "month_end", F.coalesce("invoice_count", F.lit(0)).cast("long").alias("invoice_count")
    )


# ---------------------------------------------------------------- charts


def histogram(values: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram with all ``bins`` present; the last bin includes the maximum."""
    x = values.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    spark = values.sparkSession
    if stats is None or not stats["n"]:
        return spark.createDataFrame([], "bin int, bin_start double, bin_end double, count bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def density_curve(values: DataFrame, value_col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced x from min to max.

    Bandwidth is the sample standard deviation times n^(-1/5). Each distinct
    value contributes to every grid point; the contributions are generated per
    distinct value (``posexplode``) and summed by grid point, so the work is
    linear in the distinct values.
    """
    x = values.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = x.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).first()
    spark = values.sparkSession
    empty = spark.createDataFrame([], "point int, x double, density double")
    if stats is None or stats["n"] < 2 or stats["lo"] == stats["hi"]:
        return empty
    n, s, lo, hi = int(stats["n"]), float(stats["s"]), float(stats["lo"]), float(stats["hi"])
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    distinct = x.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.col("c") * F.exp(-F.pow(F.lit(lo) + j * F.lit(step) - F.col("x"), 2) / F.lit(2 * h * h)),
    )
    contrib = distinct.select(F.posexplode(grid).alias("j", "v"))
    summed = contrib.groupBy("j").agg(F.sum("v").alias("total"))
    return summed.select(
        (F.col("j") + 1).cast("int").alias("point"),
        (F.lit(lo) + F.col("j") * F.lit(step)).alias("x"),
        (F.col("total") * F.lit(norm)).alias("density"),
    )


# ---------------------------------------------------------------- reports


def with_performance(fact_shipments: DataFrame) -> DataFrame:
    """The fact with each shipment's delivery variance and on-time flag."""
    return fact_shipments.withColumns({"DeliveryVariance": delivery_variance(), "OnTimeDeliveryFlag": on_time_flag()})


def with_lane(fact_shipments: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Add (OriginLocationID, DestinationLocationID) from the two location keys."""
    o = dim_location.select(F.col("LocationKey").alias("OriginLocationKey"), F.col("LocationID").alias("OriginLocationID"))
    d = dim_location.select(
        F.col("LocationKey").alias("DestinationLocationKey"), F.col("LocationID").alias("DestinationLocationID")
    )
    return fact_shipments.join(F.broadcast(o), "OriginLocationKey", "left").join(F.broadcast(d), "DestinationLocationKey", "left")


def customer_scorecard(
    profitability: DataFrame, scores: DataFrame, fact_shipments: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    perf = with_performance(fact_shipments)
    ship = perf.groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.count_if("IsDelivered").alias("delivered_count"),
        F.count_if(F.col("OnTimeDeliveryFlag") == 1).alias("on_time_count"),
        F.avg("DeliveryVariance").alias("avg_delivery_variance"),
    )
    money = profitability.select("CustomerKey", "NetAmount", "Profit", "InvoiceCount")
    rfm = scores.select("CustomerKey", "RFM_Score")
    keys = money.select("CustomerKey").unionByName(ship.select("CustomerKey")).distinct()
    return (
        keys.join(money, "CustomerKey", "left")
        .join(rfm, "CustomerKey", "left")
        .join(ship, "CustomerKey", "left")
        .join(customer_ids(dim_customer), "CustomerKey", "left")
        .select(
            "CustomerID", "NetAmount", "Profit", "InvoiceCount", "RFM_Score",
            F.coalesce("shipment_count", F.lit(0)).cast("long").alias("shipment_count"),
            F.coalesce("delivered_count", F.lit(0)).cast("long").alias("delivered_count"),
            F.coalesce("on_time_count", F.lit(0)).cast("long").alias("on_time_count"),
            "avg_delivery_variance",
        )
    )


def lane_performance(fact_shipments: DataFrame, dim_location: DataFrame) -> DataFrame:
    lanes = with_lane(with_performance(fact_shipments), dim_location)
    return lanes.groupBy("OriginLocationID", "DestinationLocationID").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.count_if("IsDelivered").alias("delivered_count"),
        F.count_if(F.col("OnTimeDeliveryFlag") == 1).alias("on_time_count"),
        exact_sum("TotalWeight").alias("total_weight"),
        F.avg("DeliveryVariance").alias("avg_delivery_variance"),
    )


def lane_delay_by_mode(fact_shipments: DataFrame, dim_location: DataFrame, dim_freight: DataFrame) -> DataFrame:
    """Mean delivery variance per lane, freight mode and month, and its distance from the mode's mean that month."""
    late = fact_shipments.withColumn("_days", delivery_variance()).where(F.col("_days").isNotNull())
    keys = ["OriginLocationKey", "DestinationLocationKey", "FreightTypeKey"]
    sums = late.groupBy(*keys, month_start("ShipmentDate").alias("month")).agg(F.count(F.lit(1)).alias("_n"), F.sum("_days").alias("_days"))
    modes = dim_freight.select("FreightTypeKey", "FreightTypeID")
    lanes = with_lane(sums, dim_location).join(F.broadcast(modes), "FreightTypeKey", "left")
    lane = ["OriginLocationID", "DestinationLocationID", "FreightTypeID", "month"]
    lanes = lanes.groupBy(*lane).agg(F.sum("_n").alias("shipment_count"), F.sum("_days").alias("_days"))
    usual = lanes.groupBy(F.col("FreightTypeID").alias("_mode"), F.col("month").alias("_month")).agg(
        (F.sum("_days") / F.sum("shipment_count")).alias("mode_avg_variance")
    )
    same = F.col("FreightTypeID").eqNullSafe(F.col("_mode")) & F.col("month").eqNullSafe(F.col("_month"))
    average = F.col("_days") / F.col("shipment_count")
    return lanes.join(usual, same).select(
        *lane, "shipment_count", average.alias("avg_variance"), "mode_avg_variance", (average - F.col("mode_avg_variance")).alias("lane_effect")
    )


def freight_type_monthly(fact_shipments: DataFrame, dim_freight: DataFrame) -> DataFrame:
    ft = dim_freight.select("FreightTypeKey", "FreightTypeID")
    return (
        fact_shipments.join(F.broadcast(ft), "FreightTypeKey", "left")
        .groupBy("FreightTypeID", month_start("ShipmentDate").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            exact_sum("TotalWeight").alias("total_weight"),
            exact_sum("TotalVolume").alias("total_volume"),
            exact_sum("ShipmentValue").alias("total_value"),
        )
    )


def equipment_utilization(fact_shipments: DataFrame, dim_equipment: DataFrame) -> DataFrame:
    eq = dim_equipment.select("EquipmentKey", "EquipmentID", "EquipmentType")
    day = F.to_date("ShipmentDate")
    return (
        fact_shipments.join(eq, "EquipmentKey", "left")
        .groupBy("EquipmentID", "EquipmentType")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            exact_sum("TotalWeight").alias("total_weight"),
            F.count_distinct(day).alias("active_days"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )


def open_sales(fact_invoices: DataFrame) -> DataFrame:
    """Sales invoices not paid (2) and not cancelled (4)."""
    return fact_invoices.where(
        (F.col("InvoiceType") == "Sales") & ~F.coalesce(F.col("PaymentStatus").isin(2, 4), F.lit(False))
    )


def receivables_aging(fact_invoices: DataFrame, dim_customer: DataFrame, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    days = F.datediff(F.lit(as_of), F.to_date("PaymentDueDate"))
    bucket = (
        F.when(days <= 0, "current")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("90+")
    )
    per_key = open_sales(fact_invoices).groupBy("CustomerKey", bucket.alias("bucket"))
    return (
        per_key.agg(F.count(F.lit(1)).alias("n"), *_money("TotalAmount"))
        .join(customer_ids(dim_customer), "CustomerKey", "left")
        .groupBy("CustomerID", "bucket")
        .agg(F.sum("n").alias("invoice_count"), exact_sum("TotalAmount").alias("amount"))
    )


def cash_due_weekly(fact_invoices: DataFrame) -> DataFrame:
    return (
        open_sales(fact_invoices)
        .where(F.col("PaymentDueDate").isNotNull())
        .groupBy(week_start_monday("PaymentDueDate").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("invoice_count"), exact_sum("TotalAmount").alias("amount_due"))
    )


def supplier_scorecard(purchases: DataFrame, fact_invoices: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Spend, payment status mix and share of rows set aside per supplier name, spelling aside.

    Names are counted before they are matched, and invoices summed per surrogate key before they meet a name.
    """
    deleted = F.coalesce(F.col("IsDeleted") != 0, F.lit(False))
    rows = purchases.groupBy(F.col("Supplier").alias("name")).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(deleted).alias("_deleted"))
    known = dim_supplier.select("SupplierKey", "SupplierID", F.col("SupplierName").alias("name"), (F.col("ExpiryDate") == ts_lit(OPEN_EXPIRY)).alias("_current"))
    names = name_match_keys(rows.select("name").union(known.select("name")).distinct(), "name", "match_key")
    names = names.select(F.col("name").alias("_name"), F.coalesce("match_key", F.lit("")).alias("match_key"))

    def keyed(df: DataFrame) -> DataFrame:
        return df.join(names, F.col("name").eqNullSafe(F.col("_name")))

    source = keyed(rows).groupBy("match_key").agg(F.sum("_rows").alias("source_rows"), F.sum("_deleted").alias("deleted_rows"))
    suppliers = keyed(known)
    ids = suppliers.where("_current and match_key != ''").groupBy("match_key").agg(F.min("SupplierID").alias("SupplierID"))
    status = F.col("PaymentStatus")
    counts = {"validated_count": status == 1, "paid_count": status == 2, "pending_count": status == 3, "cancelled_count": status == 4}
    sums = (
        fact_invoices.where("InvoiceType = 'Purchase'")
        .groupBy("SupplierKey")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            *[F.sum(F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY))).alias(a) for c, a in (("TotalAmount", "total_amount"), ("NetAmount", "net_amount"))],
            *[F.count_if(is_).alias(name) for name, is_ in counts.items()],
        )
    )
    measures = [c for c in sums.columns if c != "SupplierKey"]
    spent = sums.join(suppliers.select("SupplierKey", "match_key"), "SupplierKey").groupBy("match_key").agg(*[F.sum(c).alias(c) for c in measures])
    card = source.join(ids, "match_key", "left").join(spent, "match_key", "left")
    unmatched = F.when(F.col("SupplierID").isNull(), F.col("source_rows") - F.col("deleted_rows")).otherwise(0)
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double" if c.endswith("amount") else "long")
    return card.select(
        "match_key", "SupplierID", "source_rows", "deleted_rows", unmatched.alias("unmatched_rows"),
        ((F.col("deleted_rows") + unmatched) / F.col("source_rows")).alias("set_aside_share"),
        *[number(c).alias(c) for c in measures],
        (number("invoice_count") - sum(number(c) for c in counts)).alias("other_count"),
    )


def supplier_monthly_spend(fact_invoices: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    sup = dim_supplier.select("SupplierKey", "SupplierID")
    per_key = fact_invoices.where(F.col("InvoiceType") == "Purchase").groupBy("SupplierKey", month_start("InvoiceDate").alias("month"))
    return (
        per_key.agg(F.count(F.lit(1)).alias("n"), *_money("TotalAmount", "TaxAmount", "NetAmount"))
        .join(sup, "SupplierKey", "left")
        .groupBy("SupplierID", "month")
        .agg(
            F.sum("n").alias("invoice_count"),
            exact_sum("TotalAmount").alias("total_amount"),
            exact_sum("TaxAmount").alias("tax_amount"),
            exact_sum("NetAmount").alias("net_amount"),
        )
    )


def customer_monthly_revenue(fact_invoices: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly net revenue per customer, its running total and the rank within the month.

    Equal revenues share the smallest of their numbers in the month's order.
    """
    monthly = (
        fact_invoices.where(F.col("InvoiceType") == "Sales")
        .groupBy("CustomerKey", month_start("InvoiceDate").alias("month"))
        .agg(*_money("NetAmount"))
        .join(customer_ids(dim_customer), "CustomerKey", "left")
        .groupBy("CustomerID", "month")
        .agg(F.sum("NetAmount").alias("_rev"))
    )
    running = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    numbered = global_rank(monthly, [F.desc("_rev"), F.col("CustomerID")], "_number", within=["month"])
    ranks = numbered.groupBy(F.col("month").alias("_m"), F.col("_rev").alias("_r")).agg(F.min("_number").alias("_rank"))
    same = F.col("month").eqNullSafe(F.col("_m")) & F.col("_rev").eqNullSafe(F.col("_r"))
    return numbered.join(ranks, same).select(
        "CustomerID",
        "month",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(running).cast("double").alias("cumulative_revenue"),
        F.col("_rank").cast("int").alias("month_rank"),
    )


def on_time_by_month(performance: DataFrame) -> DataFrame:
    delivered = performance.where(F.col("ActualDeliveryDate").isNotNull())
    agg = delivered.groupBy(month_start("ActualDeliveryDate").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_count"),
        F.count_if(F.col("OnTimeDeliveryFlag") == 1).alias("on_time_count"),
        F.avg("DeliveryVariance").alias("avg_delivery_variance"),
    )
    return agg.select(
        "month", "delivered_count", "on_time_count",
        (F.lit(100.0) * F.col("on_time_count") / F.col("delivered_count")).alias("on_time_pct"),
        "avg_delivery_variance",
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per key, the smallest value v with at least p * n values <= v, for each named p.

    Works on (key, value) counts, so a key with a third of all rows is reduced
    map-side before the shuffle; the window then runs over distinct values only.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_n"), F.col(value))).alias(name) for name, p in probs.items()]
    return cum.groupBy(*keys).agg(F.max("_n").alias("_n"), *aggs)


def lane_transit_quantiles(fact_shipments: DataFrame, dim_location: DataFrame) -> DataFrame:
    delivered = with_lane(fact_shipments.where(F.col("IsDelivered")), dim_location)
    q = exact_quantiles(
        delivered, ["OriginLocationID", "DestinationLocationID"], "DurationDays", {"median_days": 0.5, "p90_days": 0.9}
    )
    return q.select(
        "OriginLocationID", "DestinationLocationID", F.col("_n").cast("long").alias("delivered_count"),
        F.col("median_days").cast("int"), F.col("p90_days").cast("int"),
    )


def revenue_by_segment_as_invoiced(fact_invoices: DataFrame, dim_customer: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Yearly sales revenue by the segment and category that each customer had when invoiced.

    Customers of one name are one customer here, with the smallest of their IDs, since invoices are matched by name.
    ``customer_history`` holds the versions of customers; a later version leaves earlier years as they were.
    """
    daily = fact_invoices.where("InvoiceType = 'Sales'").groupBy("CustomerKey", "InvoiceDate").agg(F.count(F.lit(1)).alias("invoice_count"), *_money("NetAmount"))
    keyed = name_match_keys(dim_customer.select("CustomerKey", "CustomerID", "CustomerName", "IsCurrent"), "CustomerName")
    namesakes = keyed.where("IsCurrent and match_key != ''").groupBy("match_key").agg(F.min("CustomerID").alias("first_id"))
    ids = keyed.join(namesakes, "match_key", "left").select(F.col("CustomerKey").alias("_key"), F.coalesce("first_id", "CustomerID").alias("CustomerID"))
    named = lookup_join(daily, ids, ["CustomerKey"], ["_key"], "left")
    dated = as_of_join(named, customer_history, "CustomerID", "InvoiceDate", "EffectiveDate", ["CustomerSegment", "CustomerCategory"])
    per_customer = dated.groupBy(F.year("InvoiceDate").alias("year"), "CustomerSegment", "CustomerCategory", "CustomerID").agg(
        F.sum("invoice_count").alias("invoice_count"), *_money("NetAmount")
    )
    return per_customer.groupBy("year", "CustomerSegment", "CustomerCategory").agg(
        F.count("CustomerID").alias("customer_count"), F.sum("invoice_count").alias("invoice_count"), exact_sum("NetAmount").alias("net_amount")
    )
