"""String helpers for label normalisation, null markers and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and exporters. Matching is case- and whitespace-sensitive.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a field and its trailing comma. Possessive quantifiers keep it linear on very long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def label(text: Column) -> Column:
    """Trim spaces and convert to upper case. Tabs and non-breaking spaces are preserved."""
    return F.upper(F.trim(text))


def is_filled(cell: Column) -> Column:
    """Return true unless the cell is null, empty or a null marker."""
    return cell.isNotNull() & ~cell.isin("", *NULL_MARKERS)


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and null markers with null."""
    return F.when(is_filled(cell), cell)


def csv_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, preserving whitespace.

    ``from_csv`` is not used because it needs the field count up front, which varies by file.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)
