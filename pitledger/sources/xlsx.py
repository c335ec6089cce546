"""Parse a workbook's first sheet (ECMA-376) into cell strings using only the standard library."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Number format IDs that the standard defines as dates or times.
_BUILT_IN_DATE_FORMATS = {*range(14, 23), 45, 46, 47}

# Sections of a custom number format to ignore when detecting dates: "text", [colour] and \c.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')

_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_TIME_ALONE = re.compile(r"T?\d\d:")


def read_first_sheet(content: bytes) -> Iterator[tuple[int, list[str]]]:
    """Yield the 1-based row number and cell strings of each row in the first sheet.

    Empty cells and error cells become empty strings. Date cells are formatted as
    ``yyyy-MM-dd HH:mm:ss``, rounded to the nearest second.
    """
    with ZipFile(BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        row_number = 0
        for row in _iter_elements(archive, workbook.first_sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            yield row_number, workbook.row_texts(row)


class _Workbook:
    """Workbook metadata needed to decode cells: shared strings, date styles and the date epoch."""

    def __init__(self, archive: ZipFile):
        root = fromstring(archive.read("xl/workbook.xml"))
        parts = {}
        for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = part

        sheet = root.find("{*}sheets/{*}sheet")
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        self.first_sheet_part = parts[rel_id]
        self.value_tag = root.tag.removesuffix("workbook") + "v"
        self.strings = list(
            map(
                _extract_text, _iter_elements(archive, parts.get("sharedStrings"), "si")
            )
        )
        self.date_styles = _read_date_styles(archive, parts.get("styles"))
        properties = root.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def row_texts(self, row: Element) -> list[str]:
        values = []
        for cell in row:
            values += [""] * (_column_index(cell.get("r", "")) - len(values))
            values.append(self._cell_text(cell))
        return values

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(self.value_tag)
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.findall("{*}is")))
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "n" and cell.get("s", "0") in self.date_styles:
            return self._date_text(float(value))
        if cell_type == "d":
            return self._iso_date_text(value)
        return _unescape(value)

    def _iso_date_text(self, value: str) -> str:
        """Format an ISO 8601 cell. Time-only values use the epoch date, as in numeric cells."""
        iso_text = (
            f"{self.day_zero:%F}T{value.lstrip('T')}"
            if _TIME_ALONE.match(value)
            else value
        )
        try:
            timestamp = datetime.fromisoformat(iso_text)
            utc_timestamp = timestamp.replace(tzinfo=None) - (
                timestamp.utcoffset() or timedelta()
            )
        except (ValueError, OverflowError):
            return value
        return self._date_text((utc_timestamp - self.day_zero) / timedelta(days=1))

    def _date_text(self, days: float) -> str:
        try:
            return (self.day_zero + timedelta(seconds=round(days * 86400))).isoformat(
                " "
            )
        except OverflowError:
            return ""


def _iter_elements(archive: ZipFile, part: str | None, name: str) -> Iterator[Element]:
    """Stream a part's elements with the given tag name, clearing each after use to free memory."""
    if part is None:
        return
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith("}" + name):
                yield element
                element.clear()


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or joined rich text runs, excluding phonetic hints."""
    fragments = (
        child.text if child.tag.endswith("}t") else child.findtext("{*}t")
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )
    return "".join(map(_unescape, filter(None, fragments)))


def _unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes, combining UTF-16 surrogate pairs."""
    if "_x" not in text:
        return text
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _read_date_styles(archive: ZipFile, part: str | None) -> set[str]:
    if part is None:
        return set()
    styles = fromstring(archive.read(part))
    date_formats = _BUILT_IN_DATE_FORMATS | {
        int(custom_format.get("numFmtId"))
        for custom_format in styles.findall("{*}numFmts/{*}numFmt")
        if re.search(
            "[dmyhs]", _FORMAT_LITERAL.sub("", custom_format.get("formatCode")).lower()
        )
    }
    return {
        str(index)
        for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in date_formats
    }


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index: 0 for ``A7``, 26 for ``AA7``, -1 for no reference."""
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
