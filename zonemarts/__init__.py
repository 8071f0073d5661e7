"""City-level data marts and analyses over a geo-tagged messaging log, built on Spark."""

__version__ = "0.1.0"
