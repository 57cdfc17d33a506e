"""Spark jobs that identify bank customers at risk of missing a payment."""

__version__ = "0.1.0"
