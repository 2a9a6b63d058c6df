"""Analytics jobs over the warehouse facts; each takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.operators import analytics as A
from freightline.operators import quality as Q
from freightline.operators import shipment_extras as X
from freightline.plans.warehouse import Warehouse


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def customer_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, estimated cost (60% of net), profit and margin per customer from sales invoices."""
    wh = _wh(spark, source_dir)
    return A.customer_profitability(wh.table("FactInvoices"), wh.table("DimCustomer"))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the largest net revenue and the profit each brings."""
    return A.top_customers(customer_profitability(spark, source_dir), 10)


def customer_profitability_with_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer profitability with each customer's total shipped goods value."""
    wh = _wh(spark, source_dir)
    prof = A.customer_profitability(wh.table("FactInvoices"), wh.table("DimCustomer"))
    return A.profitability_with_shipments(prof, wh.table("FactShipments"))


def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer as of 2026-07-01."""
    wh = _wh(spark, source_dir)
    return A.rfm_metrics(wh.table("FactInvoices"), wh.table("DimCustomer"))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartile scores of recency, frequency and monetary rank, and the combined RFM score."""
    return A.rfm_scores(rfm_metrics(spark, source_dir))


def shipment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery variance against plan and an on-time flag per shipment, kept as a table of the warehouse."""
    wh = _wh(spark, source_dir)
    return wh.derived("analytics/shipment_performance", lambda: A.shipment_performance(wh.table("FactShipments")), ("FactShipments",))


def shipment_performance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality rules of the shipment performance table and whether it passes."""
    return A.shipment_performance_check(shipment_performance(spark, source_dir))


def ontime_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of shipments on time versus late."""
    return A.ontime_share(shipment_performance(spark, source_dir))


def payment_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices per payment status."""
    return A.payment_status_counts(_wh(spark, source_dir).table("FactInvoices"))


def daily_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments per day (days without shipments absent)."""
    return A.daily_shipments(_wh(spark, source_dir).table("FactShipments"))


def monthly_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices per month, empty months shown as zero."""
    return A.monthly_invoices(_wh(spark, source_dir).table("FactInvoices"))


def delivery_variance_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-bin histogram of delivery variance in days."""
    return A.histogram(shipment_performance(spark, source_dir), "DeliveryVariance", 30)


def invoice_gap_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty-bin histogram of net minus total amount per invoice."""
    fact = _wh(spark, source_dir).table("FactInvoices")
    gaps = fact.select((F.col("NetAmount") - F.col("TotalAmount")).alias("gap"))
    return A.histogram(gaps, "gap", 30)


def delivery_variance_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian density curve of delivery variance at 200 points."""
    return A.density_curve(shipment_performance(spark, source_dir), "DeliveryVariance", 200)


def customer_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit, RFM score and delivery performance per customer."""
    wh = _wh(spark, source_dir)
    prof = A.customer_profitability(wh.table("FactInvoices"), wh.table("DimCustomer"))
    scores = A.rfm_scores(A.rfm_metrics(wh.table("FactInvoices"), wh.table("DimCustomer")))
    return A.customer_scorecard(prof, scores, wh.table("FactShipments"), wh.table("DimCustomer"))


def lane_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and delivery performance per origin-destination lane."""
    wh = _wh(spark, source_dir)
    return A.lane_performance(wh.table("FactShipments"), wh.table("DimLocation"))


def lane_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay per lane, freight mode and month against the mode's average, to tell lane from season."""
    wh = _wh(spark, source_dir)
    return A.lane_delay_by_mode(wh.table("FactShipments"), wh.table("DimLocation"), wh.table("DimFreightType"))


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase spend, payment status mix and unusable rows per supplier name."""
    wh = _wh(spark, source_dir)
    return A.supplier_scorecard(wh.source("purchase_invoices"), wh.table("FactInvoices"), wh.table("DimSupplier"))


def freight_type_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipments, weight, volume and goods value per freight mode."""
    wh = _wh(spark, source_dir)
    return A.freight_type_monthly(wh.table("FactShipments"), wh.table("DimFreightType"))


def equipment_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, weight, active days and first and last use per piece of equipment."""
    wh = _wh(spark, source_dir)
    return A.equipment_utilization(wh.table("FactShipments"), wh.table("DimEquipment"))


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open sales receivables per customer by days past due at 2026-07-01."""
    wh = _wh(spark, source_dir)
    return A.receivables_aging(wh.table("FactInvoices"), wh.table("DimCustomer"))


def cash_due_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open sales invoice amounts by the week they fall due."""
    return A.cash_due_weekly(_wh(spark, source_dir).table("FactInvoices"))


def supplier_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchase spend per supplier."""
    wh = _wh(spark, source_dir)
    return A.supplier_monthly_spend(wh.table("FactInvoices"), wh.table("DimSupplier"))


def customer_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net revenue per customer with running total and in-month rank."""
    wh = _wh(spark, source_dir)
    return A.customer_monthly_revenue(wh.table("FactInvoices"), wh.table("DimCustomer"))


def on_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivered shipments, on-time deliveries and average delay."""
    return A.on_time_by_month(shipment_performance(spark, source_dir))


def lane_transit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of transit days per lane."""
    wh = _wh(spark, source_dir)
    return A.lane_transit_quantiles(wh.table("FactShipments"), wh.table("DimLocation"))


def _freight_costs(wh: Warehouse) -> DataFrame:
    return Q.freight_cost_analysis(X.costs_of_shipments(wh.table("FactShipments"), wh.source("freight_costs")))


def freight_cost_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned and actual freight cost of each shipment, and planned over actual cost as its efficiency."""
    return _freight_costs(_wh(spark, source_dir))


def freight_cost_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and negative freight costs, counted per rule."""
    return Q.freight_cost_check(freight_cost_analysis(spark, source_dir))


def freight_cost_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight cost per mode and month for closing the books: booked costs, and an estimate of those not billed yet."""
    wh = _wh(spark, source_dir)
    return X.freight_cost_accrual(wh.table("FactShipments"), wh.table("DimFreightType"), _freight_costs(wh))


def customer_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """How satisfied each customer is with on-time and with late deliveries.

    Keeps the scored performance table, the report of its rules and the ratings that could not be used.
    """
    wh = _wh(spark, source_dir)
    shipments = wh.table("FactShipments")
    scores, unusable = X.usable_ratings(wh.source("delivery_ratings"), shipments)
    wh.rebuild("rejects/delivery_ratings", lambda: unusable, ("FactShipments",))
    performance = wh.rebuild("analytics/scored_performance", lambda: A.shipment_performance(shipments, scores), ("FactShipments",))
    wh.rebuild("reports/scored_performance_quality", lambda: A.shipment_performance_check(performance), ("FactShipments",))
    return X.customer_satisfaction(shipments, performance, wh.table("DimCustomer"))
