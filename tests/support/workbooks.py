"""Helpers for building xlsx workbooks in tests."""

from datetime import datetime, timedelta
from io import BytesIO
from xml.sax.saxutils import escape
from zipfile import ZipFile

from pitledger.schema import TRIP_COLUMNS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date format, 2 a custom date format and 3 a custom number format.
_STYLES = f"""<styleSheet {_MAIN_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="0.0&quot; bcm&quot;;[Red]0.0"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def trip_workbook(trips: list[dict], header=TRIP_COLUMNS) -> bytes:
    """Build a workbook with two title rows, an empty row and the header, followed by the trips."""
    records = [[row.get(name) for name in header] for row in trips]
    return workbook([["Haul trip log"], ["Volumes in bcm"], [], list(header), *records])


def workbook(rows: list[list], settings: str = "") -> bytes:
    """Build a workbook with the rows in its first sheet, stored after a scratch sheet in the zip.

    Each cell is a string, number, datetime, ``None``, or an (XML attributes, content) tuple.
    """
    shared_strings = {}
    sheets = {
        "sheet1": _render_sheet([["scratch"]] * 6, shared_strings),
        "sheet2": _render_sheet(rows, shared_strings),
    }
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    part_types = dict.fromkeys(sheets, "worksheet") | {
        "strings": "sharedStrings",
        "styles": "styles",
    }
    relationships_xml = "".join(
        f'<Relationship Id="{part}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{part}.xml"/>'
        for part, part_type in part_types.items()
    )
    parts = {
        "workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr {settings}/><sheets>'
        '<sheet name="Trips" r:id="sheet2"/><sheet name="Scratch" r:id="sheet1"/>'
        "</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "strings.xml": f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>",
        "styles.xml": _STYLES,
        **{f"{name}.xml": content for name, content in sheets.items()},
    }
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()


def _render_sheet(rows: list[list], shared_strings: dict[str, int]) -> str:
    def render_cells(row: list, row_number: int) -> str:
        return "".join(
            '<c r="{}{}" {}>{}</c>'.format(
                _to_column_letters(index),
                row_number,
                *_render_cell(value, shared_strings),
            )
            for index, value in enumerate(row)
            if value is not None
        )

    body = "".join(
        f'<row r="{n}">{render_cells(row, n)}</row>'
        for n, row in enumerate(rows, 1)
        if row
    )
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"


def _render_cell(value, shared_strings: dict[str, int]) -> tuple[str, str]:
    if isinstance(value, tuple):
        return value
    if isinstance(value, str):
        return (
            't="s"',
            f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
        )
    if isinstance(value, datetime):
        return 's="1"', f"<v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v>"
    return "", f"<v>{value}</v>"


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
