"""Pricewright: per-customer product price recommendations from wholesale invoice lines, built on Spark."""

__version__ = "0.1.0"
