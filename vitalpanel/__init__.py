"""Analysis and regression of life expectancy and death rates, on Apache Spark."""

__version__ = "0.2.0"
