"""Tillstone: a customer feature store for retail invoice lines, built on Spark."""

__version__ = "0.1.0"
