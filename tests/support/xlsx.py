"""A minimal XLSX reader and writer that share no code with the library under test."""

from __future__ import annotations

import io
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.dom.minidom import parseString
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style 0 is General and style 1 is a built-in date format. These custom formats start at index 2.
NUMBER_FORMATS = ["dd/mm/yyyy hh:mm", '#,##0" days";[Red]\\-#,##0', "0.00E+00"]


class RawXml(str):
    """Raw XML for a cell or row, written without escaping."""


def _render_cell(value) -> str:
    if isinstance(value, RawXml):
        return value
    if value is None:
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    if isinstance(value, str):
        return (
            f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        )
    if isinstance(value, date):
        return f'<c s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    return f"<c><v>{value}</v></c>"


def build_zip(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def build_workbook(
    sheets: dict[str, list],
    shared: str = "",
    epoch_1904: bool = False,
    main: str = MAIN_NAMESPACE,
) -> bytes:
    """Build an XLSX workbook from rows of Python values or `RawXml`."""

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        elements = (
            template.format(n, RELATIONSHIPS_NAMESPACE, *target)
            for n, target in enumerate(targets)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    def render_sheet(rows: list) -> str:
        body = "".join(
            (
                row
                if isinstance(row, RawXml)
                else f"<row>{''.join(map(_render_cell, row))}</row>"
            )
            for row in rows
        )
        return f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>'

    # Number the parts in reverse sheet order so that readers must resolve the relationships.
    part_names = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(code)}/>'
        for n, code in enumerate(NUMBER_FORMATS, 164)
    )
    styles_xml = "".join(
        f'<xf numFmtId="{n}"/>' for n in (0, 14, *range(164, 164 + len(NUMBER_FORMATS)))
    )
    other_parts = [("styles", "/xl/styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    return build_zip(
        {
            "_rels/.rels": render_relationships(
                [("officeDocument", "xl/workbook.xml")]
            ),
            "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">'
            f'<workbookPr date1904="{epoch_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": render_relationships(
                [("worksheet", name) for name in part_names] + other_parts
            ),
            "xl/styles.xml": f"<styleSheet><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>",
            "xl/sharedStrings.xml": f'<sst xmlns="{main}">{shared}</sst>',
            **{
                f"xl/{name}": render_sheet(rows)
                for name, rows in zip(part_names, sheets.values(), strict=True)
            },
        }
    )


def _text(node, tag: str) -> str:
    elements = (
        element
        for element in node.getElementsByTagName(tag)
        if element.parentNode.tagName != "rPh"
    )
    text = "".join(child.data for element in elements for child in element.childNodes)
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def read(content: bytes) -> dict[str, dict[tuple[int, int], tuple[str, object]]] | None:
    """Parse each sheet into a mapping of (row, column) to (cell type, value). Return None if the file is unreadable."""
    try:
        package = ZipFile(io.BytesIO(content))
        parts = {name: parseString(package.read(name)) for name in package.namelist()}
        workbook = parts["xl/workbook.xml"]
        styles = parts["xl/styles.xml"]
    except Exception:
        return None
    relationships = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName(
        "Relationship"
    )
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    shared_strings = [
        _text(element, "t")
        for element in parts.get("xl/sharedStrings.xml", workbook).getElementsByTagName(
            "si"
        )
    ]
    date_format_ids = {"14", "22"} | {
        custom_format.getAttribute("numFmtId")
        for custom_format in styles.getElementsByTagName("numFmt")
        if "yyyy" in custom_format.getAttribute("formatCode").lower()
    }
    (cell_styles,) = styles.getElementsByTagName("cellXfs")
    format_ids = [
        xf.getAttribute("numFmtId") for xf in cell_styles.getElementsByTagName("xf")
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook.toxml()
        else datetime(1899, 12, 30)
    )

    def parse_cell(cell) -> tuple[str, object]:
        raw_value = _text(cell, "v")
        match cell.getAttribute("t"):
            case "inlineStr":
                return "text", _text(cell, "t")
            case "s":
                return "text", shared_strings[int(raw_value)]
            case "str":
                return "text", raw_value
            case "b":
                return "boolean", raw_value == "1"
            case "e":
                return "error", raw_value
            case "d":
                return "date", datetime.fromisoformat(raw_value)
        if format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids:
            return "date", epoch + timedelta(seconds=round(Decimal(raw_value) * 86400))
        return "number", Decimal(raw_value)

    sheets = {}
    for sheet in workbook.getElementsByTagName("sheet"):
        cells = sheets.setdefault(sheet.getAttribute("name"), {})
        row_number = 0
        for row in parts[targets[sheet.getAttribute("r:id")]].getElementsByTagName(
            "row"
        ):
            row_number = int(row.getAttribute("r") or row_number + 1)
            column = 0
            for cell in row.getElementsByTagName("c"):
                column_letters = re.sub(r"\d", "", cell.getAttribute("r"))
                column = (
                    sum(
                        (ord(c) - 64) * 26**n
                        for n, c in enumerate(reversed(column_letters))
                    )
                    or column + 1
                )
                if cell.getElementsByTagName("v") or cell.getElementsByTagName("is"):
                    cells[row_number, column] = parse_cell(cell)
    return sheets


def headers(cells: dict) -> list[str]:
    return [
        value
        for (row, _), (cell_type, value) in sorted(cells.items())
        if row == 1 and cell_type == "text"
    ]


def data_rows(cells: dict) -> dict[int, dict[str, tuple[str, object]]]:
    """Return each data row's cells keyed by header, with ('blank', None) for empty cells."""
    columns = {}
    for (row, column), (cell_type, value) in sorted(cells.items()):
        if row == 1 and cell_type == "text":
            columns.setdefault(value, column)
    rows = sorted({row for row, _ in cells if row > 1})
    return {
        row: {
            name: cells.get((row, column_index), ("blank", None))
            for name, column_index in columns.items()
        }
        for row in rows
    }
