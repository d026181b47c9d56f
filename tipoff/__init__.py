"""Spark jobs that turn basketball exports into features, home-win models and reports."""

__version__ = "0.1.0"
