"""Salary survey statistics, rating prediction and frequent itemset mining on Apache Spark."""

__version__ = "0.1.0"
