"""Retail demand forecasting on Apache Spark."""
