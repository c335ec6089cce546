"""Helpers for inspecting Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final adaptive query execution (AQE) plan."""
    df.toArrow()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]
