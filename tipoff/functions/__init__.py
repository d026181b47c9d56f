"""Scalar column expressions, all evaluated in the JVM."""
