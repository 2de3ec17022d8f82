"""Category labels as ``when`` chains; a NULL input gives a NULL label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AQI health categories: upper bound of each band and its label, in order.
AQI_BANDS = [
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
]
AQI_TOP = "Hazardous"

# Reverse-flow severity labels: above 100 m3, above 10 m3, anything else above 0.
SEVERITY_CRITICAL = "CRÍTICO"
SEVERITY_HIGH = "ALTO"
SEVERITY_LOW = "BAJO"


def aqi_category(aqi: Column) -> Column:
    """Good 0-50, Moderate 51-100, ..., Very Unhealthy 201-300, Hazardous above 300."""
    expr = None
    for upper, label in AQI_BANDS:
        cond = aqi <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(aqi.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(AQI_TOP))


def backflow_severity(volume: Column) -> Column:
    """``CRÍTICO`` above 100, ``ALTO`` above 10, else ``BAJO`` (10.000 is BAJO, 100.000 ALTO)."""
    return (F.when(volume > 100, SEVERITY_CRITICAL)
            .when(volume > 10, SEVERITY_HIGH)
            .when(volume.isNotNull(), SEVERITY_LOW))
