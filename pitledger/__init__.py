"""Pitledger: Spark pipelines that turn manual haul-trip sheets into validated production tables."""

__version__ = "0.1.0"
