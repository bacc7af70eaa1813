"""Data mining on PySpark: survey statistics, rating prediction, frequent itemsets and text clustering."""

__version__ = "0.1.0"
