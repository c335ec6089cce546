"""Typed, keyed target tables for the marts, stored in Parquet or in a database."""
