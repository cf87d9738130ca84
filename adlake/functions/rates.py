"""Ratio columns: a zero denominator gives 0, never NULL or an error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when the denominator is 0 or null."""
    d = denominator.cast("double")
    return (F.when(d.isNull() | (d == F.lit(0.0)), F.lit(0.0))
            .otherwise(numerator.cast("double") / d))


def rate_columns(impressions: Column, clicks: Column, conversions: Column,
                 cost: Column, revenue: Column) -> dict[str, Column]:
    """Click-through, conversion and return-on-spend rates, uncapped."""
    return {
        "ctr": safe_ratio(clicks, impressions),
        "cvr": safe_ratio(conversions, clicks),
        "roas": safe_ratio(revenue, cost),
    }


def with_rate_columns(df: DataFrame) -> DataFrame:
    """Replace ctr, cvr and roas with values recomputed from the row's own totals."""
    rates = rate_columns(F.col("impressions"), F.col("clicks"), F.col("conversions"),
                         F.col("cost"), F.col("revenue"))
    return df.withColumns(rates)


def ratio_sql(numerator: str, denominator: str) -> str:
    """The same ratio in reference SQL (DuckDB)."""
    return (f"CASE WHEN CAST({denominator} AS DOUBLE) = 0 THEN 0.0 "
            f"ELSE CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE) END")


SAFE_RATES_SQL = (f"{ratio_sql('clicks', 'impressions')} AS ctr, {ratio_sql('conversions', 'clicks')} AS cvr, "
                  f"{ratio_sql('revenue', 'cost')} AS roas")
