"""Order and customer analytics on PySpark: data cleaning, sales metrics, segments, cohorts and forecasts."""

__version__ = "0.1.0"
