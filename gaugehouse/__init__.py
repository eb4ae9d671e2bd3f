"""Gaugehouse: a warehouse for daily weather reports, built on Apache Spark."""
