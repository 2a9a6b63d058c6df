"""Freight warehouse and analytics on Spark.

The package turns a freight forwarder's operational tables (partners, materials,
equipment, places, dossiers, shipment lines and invoices) into a star schema with
versioned dimensions and quarantined rejects, checks data quality, and computes
profitability, RFM segments, delivery performance, forest models and forecasts.

Every job is a DataFrame plan; Python code only runs inside Spark tasks where a
built-in function cannot express the rule (Unicode decomposition, the
Holt-Winters fit of one series).
"""

__version__ = "0.1.0"
