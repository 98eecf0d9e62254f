"""Hashtag trend analytics on Apache Spark, for live tweet streams and for archives."""

__version__ = "0.1.0"
