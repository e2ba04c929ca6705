"""Muster: load, validate and report on hiring data with Spark."""

__version__ = "0.1.0"
