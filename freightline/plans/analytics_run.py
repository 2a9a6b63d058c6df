"""The whole analytics run over the facts, with a JSON run summary.

Builds the feature tables, trains the four forests, runs both forecasts, the
segments, profitability and the chart tables, then writes one summary row
(time, row counts, model metrics, output tables) as JSON beside the warehouse.
Only the small metric tables (a handful of rows each) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.plans import forecast_jobs as FJ
from freightline.plans import ml_jobs as ML
from freightline.plans import report_jobs as R
from freightline.plans.warehouse import Warehouse

SUMMARY_SCHEMA = (
    "run_at string, shipment_rows bigint, invoice_rows bigint, customer_rows bigint, "
    "models array<struct<model:string, metrics:array<struct<name:string, value:double>>>>, "
    "outputs array<string>"
)


def _metrics(name: str, df: DataFrame) -> dict:
    rows = df.collect()
    if "metric" in df.columns:
        values = [{"name": r["metric"], "value": float(r["value"])} for r in rows]
    else:
        values = [{"name": f"{r['label']}:f1", "value": float(r["f1"])} for r in rows]
    return {"model": name, "metrics": values}


def analytics_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every analytics step on the warehouse of ``source_dir`` and return the run summary."""
    wh = Warehouse(spark, source_dir)
    run_at = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    ship = ML.shipment_features(spark, source_dir)
    inv = ML.invoice_features(spark, source_dir)
    models = [
        _metrics("delivery_variance_model", ML.delivery_variance_model(spark, source_dir)),
        _metrics("invoice_profit_model", ML.invoice_profit_model(spark, source_dir)),
        _metrics("ontime_model", ML.ontime_model(spark, source_dir)),
        _metrics("payment_status_model", ML.payment_status_model(spark, source_dir)),
    ]
    outputs = {
        "forecasts/shipment_forecast": FJ.shipment_forecast(spark, source_dir),
        "forecasts/invoice_forecast": FJ.invoice_forecast(spark, source_dir),
        "analytics/customer_segments": ML.customer_segments(spark, source_dir),
        "analytics/customer_profitability": R.customer_profitability(spark, source_dir),
        "analytics/top_customers": R.top_customers(spark, source_dir),
        "analytics/profit_by_segment": ML.profit_by_segment(spark, source_dir),
        "charts/ontime_share": R.ontime_share(spark, source_dir),
        "charts/payment_status_counts": R.payment_status_counts(spark, source_dir),
        "charts/delivery_variance_histogram": R.delivery_variance_histogram(spark, source_dir),
        "charts/invoice_gap_histogram": R.invoice_gap_histogram(spark, source_dir),
        "charts/delivery_variance_density": R.delivery_variance_density(spark, source_dir),
    }
    for name, df in outputs.items():
        if not name.startswith(("forecasts/", "analytics/customer_segments")):
            wh.rebuild(name, lambda df=df: df)
    summary = spark.createDataFrame(
        [(
            run_at,
            ship.count(),
            inv.count(),
            wh.table("DimCustomer").where("IsCurrent").count(),
            models,
            [f"{wh.root}/{n}" for n in ["features/shipment_features", "features/invoice_features", *outputs]],
        )],
        SUMMARY_SCHEMA,
    )
    summary.coalesce(1).write.mode("overwrite").json(f"{wh.root}/runs/{run_at}")
    return summary
