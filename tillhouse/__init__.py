"""Tillhouse: a retail sales warehouse on Spark, from raw extracts to KPIs."""
