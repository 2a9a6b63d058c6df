"""Laws of reports that set figures against each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightline.plans import report_jobs as R
from freightline.plans.warehouse import Warehouse


def test_lane_effects_cancel_out_within_a_mode_and_month(spark, tiny_dir):
    lanes = R.lane_delay_by_mode(spark, tiny_dir).cache()
    late = R.shipment_performance(spark, tiny_dir).where("DeliveryVariance is not null")
    assert lanes.agg(F.sum("shipment_count")).first()[0] == late.count()
    key = ["OriginLocationID", "DestinationLocationID", "FreightTypeID", "month"]
    assert lanes.select(key).distinct().count() == lanes.count()
    sums = lanes.groupBy("FreightTypeID", "month").agg(F.sum(F.col("lane_effect") * F.col("shipment_count")).alias("s"))
    assert sums.where("abs(s) > 1e-6").count() == 0
    total = lanes.agg(F.sum(F.col("avg_variance") * F.col("shipment_count"))).first()[0]
    assert total == pytest.approx(late.agg(F.sum("DeliveryVariance")).first()[0])


def test_supplier_scorecard_accounts_for_every_purchase_row(spark, tiny_dir):
    card = R.supplier_scorecard(spark, tiny_dir).cache()
    wh = Warehouse(spark, tiny_dir)
    assert card.agg(F.sum("source_rows")).first()[0] == wh.source("purchase_invoices").count()
    assert card.select("match_key").distinct().count() == card.count()
    parts = "validated_count + paid_count + pending_count + cancelled_count + other_count"
    assert card.where(f"{parts} != invoice_count or set_aside_share not between 0 and 1").count() == 0
    purchases = wh.table("FactInvoices").where("InvoiceType = 'Purchase'")
    assert card.agg(F.sum("invoice_count")).first()[0] == purchases.count()
    assert card.agg(F.sum("net_amount")).first()[0] == pytest.approx(purchases.agg(F.sum("NetAmount")).first()[0])
