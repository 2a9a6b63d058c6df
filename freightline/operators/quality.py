"""Data-quality rules evaluated into report DataFrames.

A rule set is evaluated in one aggregate pass over the table: every rule is an
aggregate expression counting its violations. The report has one row per rule,
``(table_name, rule, severity, violations)``; ``critical`` rules stop a load,
``warning`` rules are reported only. Only the report (one row per rule) is ever
brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRITICAL = "critical"
WARNING = "warning"

REPORT_SCHEMA = "table_name string, rule string, severity string, violations bigint"


class DataQualityError(ValueError):
    """Raised when a critical rule has violations; the load writes nothing."""


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    violations: Column


def missing_columns_rule(df: DataFrame, required: Sequence[str]) -> Rule:
    missing = [c for c in required if c not in df.columns]
    return Rule("missing_columns", CRITICAL, F.lit(len(missing)).cast("long"))


def null_rule(column: str, severity: str = CRITICAL) -> Rule:
    return Rule(f"null_{column}", severity, F.count_if(F.col(column).isNull()))


def duplicate_rule(column: str, severity: str, name: str | None = None) -> Rule:
    """Rows beyond the first per key value (null keys count as one value)."""
    nulls = F.count_if(F.col(column).isNull())
    surplus = F.count(F.lit(1)) - F.count_distinct(F.col(column)) - F.when(nulls > 0, 1).otherwise(0)
    return Rule(name or f"duplicate_{column}", severity, surplus)


def repeated_rows_rule(column: str, severity: str = WARNING, name: str | None = None) -> Rule:
    """All rows whose key value occurs more than once; needs ``_key_count`` (see ``with_key_counts``)."""
    return Rule(name or f"repeated_{column}", severity, F.count_if(F.col(f"_cnt_{column}") > 1))


def with_key_counts(df: DataFrame, column: str) -> DataFrame:
    """Attach how often each row's key occurs, via an aggregate join (no window over a hot key)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(f"_cnt_{column}"))
    return df.join(counts, df[column].eqNullSafe(counts[column]), "left").drop(counts[column])


def evaluate(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One aggregate pass over ``df`` giving one report row per rule."""
    spark = df.sparkSession
    if not rules:
        return spark.createDataFrame([], REPORT_SCHEMA)
    counts = df.agg(*[r.violations.cast("long").alias(f"r{i}") for i, r in enumerate(rules)])
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.lit(r.severity).alias("severity"),
                F.col(f"r{i}").alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "rule", "severity", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )


def enforce(report: DataFrame) -> list:
    """Raise DataQualityError when a critical rule is violated; return the report rows."""
    rows = report.collect()
    failed = [r for r in rows if r["severity"] == CRITICAL and r["violations"] > 0]
    if failed:
        text = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in failed)
        raise DataQualityError(f"critical data-quality rules failed: {text}")
    return rows


def is_missing(field: T.StructField) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column in one pass: (table_name, column_name, null_count, rows)."""
    fields = list(df.schema.fields)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(f)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, f in enumerate(fields)]
    )
    return agg.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("long").alias("null_count"), "rows"
    )


def freight_cost_analysis(costs: DataFrame) -> DataFrame:
    """Planned versus actual freight cost per shipment with the efficiency ratio planned / actual.

    ``costs`` holds ``(ShipmentID, PlannedFreightCost, ActualFreightCost)``; a zero
    actual cost gives a null ratio.
    """
    return costs.select(
        "ShipmentID",
        F.col("PlannedFreightCost").cast("double").alias("PlannedFreightCost"),
        F.col("ActualFreightCost").cast("double").alias("ActualFreightCost"),
        F.try_divide(F.col("PlannedFreightCost").cast("double"), F.col("ActualFreightCost").cast("double")).alias(
            "CostEfficiencyRatio"
        ),
    )


def freight_cost_check(analysis: DataFrame) -> DataFrame:
    """Warnings on missing costs and ratios, negative costs and negative ratios."""
    rules = [
        Rule(f"null_{c}", WARNING, F.count_if(F.col(c).isNull() | F.isnan(c)))
        for c in ("PlannedFreightCost", "ActualFreightCost", "CostEfficiencyRatio")
    ] + [
        Rule("negative_planned_cost", WARNING, F.count_if(F.col("PlannedFreightCost") < 0)),
        Rule("negative_actual_cost", WARNING, F.count_if(F.col("ActualFreightCost") < 0)),
        Rule("negative_efficiency_ratio", WARNING, F.count_if(F.col("CostEfficiencyRatio") < 0)),
    ]
    return evaluate(analysis, "FreightCostAnalysis", rules)
