"""Spark jobs for money-mule risk analytics on bank accounts and postings."""

__version__ = "0.1.0"
