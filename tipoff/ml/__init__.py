"""Classifiers, cross-validation and feature search as ``pyspark.ml`` stages."""
