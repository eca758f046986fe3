"""Labelled datasets, risk models and live alerts for acute kidney injury, built on PySpark."""

__version__ = "0.1.0"
