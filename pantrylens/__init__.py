"""Delivery, recipe, site activity and order analytics for a meal service, built on Apache Spark."""

__version__ = "0.1.0"
