"""Column expressions over documents: rows with a ``doc_id``, a ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitledger.llm.words import NON_SPACE_PATTERN, SPACE_PATTERN

# Composite key that distinguishes documents even when ids are null or duplicated.
KEY_COLUMNS = ("id_hash", "text_hash")


def key(*extra_columns: str) -> tuple[Column, Column]:
    """Build the :data:`KEY_COLUMNS` expressions, including ``extra_columns`` in the id hash."""
    return F.xxhash64("doc_id", *extra_columns).alias("id_hash"), F.xxhash64(
        "text"
    ).alias("text_hash")


def to_keyed_rows(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the key columns, nesting all input columns in a ``row`` struct to avoid name clashes."""
    return docs_df.select(F.struct("*").alias("row"), *key(*extra_columns))


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type for use in a DDL schema string."""
    return df.select(column).dtypes[0][1]


def utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(f"{NON_SPACE_PATTERN}+"))).cast(
        "bigint"
    )


def first_words(text: Column | str, max_words: Column) -> Column:
    """Truncate ``text`` after ``max_words`` words, preserving the original whitespace."""
    word_end_pattern = f"(?<={NON_SPACE_PATTERN})(?={SPACE_PATTERN})"
    return F.array_join(
        F.slice(F.split(text, word_end_pattern), 1, max_words.cast("int")), ""
    )
