"""Parse one `.xlsx` file (ECMA-376) into raw cells. The cells are interpreted downstream in Spark."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import IO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from xml.parsers.expat import ParserCreate
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The ids of the standard's built-in date and time formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a format code that are not placeholders: quoted text, escaped or padding characters, colours, locales.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_HALF_SECOND = timedelta(milliseconds=500)

# A plain sheet, such as one in a report, has no row or cell references, formulas or rich text.
_PLAIN_HEAD = re.compile(
    rb'<worksheet xmlns="([\w:/.]+)">(?:<cols>(?:<col [^<>]*/>)*</cols>)?<sheetData>'
)
_CHARACTERS = r"[^<>\x00-\x08\x0b\x0c\x0e-\x1f\x{FFFE}\x{FFFF}]*"
_PLAIN_VALUE = (
    f'<v>{_CHARACTERS}</v>|<is><t( xml:space="preserve")?>{_CHARACTERS}</t></is>'
)
_PLAIN_ROWS = rf'^(<row>(<c/>|<c( s="\d+")?( t="\w+")?>({_PLAIN_VALUE})</c>)*</row>)*$'
# Literal cells: the raw text is the value, apart from a trailing zero in the second decimal place.
_LITERAL_TEXT = r'^<c t="inlineStr"><is>[^&\r_]*$'
_LITERAL_NUMBER = r'^<c( s="\d+")?><v>-?(\d+|(0|[1-9]\d{0,12})\.\d\d?)<'
_SMALL_SHEET_BYTES = 2**16
_BLOCK_BYTES = 2**21


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_row_elements(sheet: IO[bytes]) -> Iterator[Element]:
    """Stream row elements from a sheet's XML, removing them from the tree to bound memory use."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    while chunk := sheet.read(8_192):
        parser.feed(chunk)
        for rows in document.iterfind("*/{*}sheetData"):
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.iterfind("*/{*}sheetData/*")


def _extract_spans(xml: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the substrings between ascending pairs of start and end byte offsets."""
    offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(xml)
    )
    return segments.take(np.arange(1, len(segments), 2))


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


class Workbook:
    """Reader for a workbook's sheets. Invalid or truncated input raises on construction or during reading."""

    def __init__(self, content: bytes):
        self._zip = ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        root = self._part(workbook_path)
        relationships = self._links(workbook_path)
        parts = dict(relationships.values())
        namespace = root.tag.removesuffix("workbook")
        self._value_tag, self._inline_tag, self._text_tag = (
            namespace + tag for tag in ("v", "is", "t")
        )
        self.sheets = {
            _unescape(sheet.attrib["name"]): relationships[value][1]
            for sheet in root.find("{*}sheets")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904_epoch = any(
            node.get("date1904") in ("1", "true")
            for node in root.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._strings = [
            self._text(item) for item in self._part(parts.get("sharedStrings"))
        ]
        self._date_styles = self._find_date_styles(self._part(parts.get("styles")))

    def _part(self, name: str | None) -> Element:
        return fromstring(self._zip.read(name)) if name else Element("absent")

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as (type, target path), keyed by relationship id."""
        folder, name = posixpath.split(part)
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._part(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
        }

    @staticmethod
    def _find_date_styles(styles: Element) -> set[str]:
        is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_LITERAL.sub(
                "", custom_format.get("formatCode", "").lower()
            )
            is_date_format[custom_format.get("numFmtId")] = any(
                letter in placeholders for letter in "ymdhs"
            )
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if is_date_format.get(style.get("numFmtId"))
        }

    def _text(self, item: Element) -> str:
        """Return an item's plain text or concatenated rich-text runs, excluding phonetic hints."""
        text = item.findtext(self._text_tag, "")
        if not text or len(item) > 1:
            text += "".join(run.text or "" for run in item.iterfind("{*}r/{*}t"))
        return _unescape(text)

    def _date(self, raw_value: str, is_serial: bool) -> tuple[str, str]:
        try:
            if is_serial:
                days = float(raw_value)
                # Excel's 1900 date system incorrectly treats 1900 as a leap year.
                timestamp = self._epoch + timedelta(
                    days + (self._epoch.year < 1900 and 0 < days < 60)
                )
            else:
                timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
            return "date", (timestamp + _HALF_SECOND).isoformat(" ", "seconds")
        except (OverflowError, ValueError):
            return "error", "#VALUE!"

    def _value(self, cell: Element) -> tuple[str, str] | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._inline_tag)
            return None if item is None else ("text", self._text(item))
        raw_value = cell.findtext(self._value_tag)
        if cell_type == "str" and raw_value is not None:
            return "text", _unescape(raw_value)
        if not raw_value:
            return None
        if cell_type == "n":
            if cell.get("s", "0") in self._date_styles:
                return self._date(raw_value, is_serial=True)
            # Integers keep full precision; other numbers drop floating-point noise such as 1.0049999999999999.
            return "number", (
                raw_value
                if raw_value.lstrip("-").isdigit()
                else f"{Decimal(repr(float(raw_value))):f}"
            )
        if cell_type == "s":
            return "text", self._strings[int(raw_value)]
        if cell_type == "b":
            return "boolean", "true" if raw_value in ("1", "true") else "false"
        return (
            self._date(raw_value, is_serial=False)
            if cell_type == "d"
            else ("error", raw_value)
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, list[tuple[int, str, str]]]]:
        """Yield each non-empty row's number and the (column, kind, text) of its non-empty cells.

        Numbers use fixed-point notation, dates use `yyyy-MM-dd HH:mm:ss`, and formulas yield their cached result.
        """
        row_no = 0
        for row in _iter_row_elements(self._zip.open(self.sheets[sheet])):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = []
            for cell in row:
                cell_ref = cell.get("r")
                column_no = (
                    _parse_column_number(cell_ref) if cell_ref else column_no + 1
                )
                if value := self._value(cell):
                    cells.append((column_no, *value))
            if cells:
                yield row_no, cells

    def _plain_block(self, xml: bytes, namespace: str) -> pa.RecordBatch:
        """Extract cells from a block of plain rows numbered from 1. Each distinct non-literal cell is parsed once."""
        data = np.frombuffer(xml, np.uint8)
        tag_starts = np.flatnonzero(data == ord("<"))
        tag_ends = np.flatnonzero(data == ord(">"))
        tags = data[tag_starts + 1]
        rows = np.flatnonzero(tags == ord("r"))
        cells = np.cumsum(tags == ord("c"), dtype=np.int32)
        value_idx = np.flatnonzero((tags == ord("v")) | (tags == ord("t")))
        row_no = np.searchsorted(rows, value_idx)
        value_ends = tag_starts[value_idx + 1]
        depth = 1 + (tags[value_idx] == ord("t"))
        elements = _extract_spans(
            xml, tag_starts[value_idx - depth], tag_ends[value_idx + depth + 1] + 1
        )

        date_prefixes = [f'<c s="{style}"' for style in self._date_styles] + ["<c>"] * (
            "0" in self._date_styles
        )
        is_number = _matches(elements, _LITERAL_NUMBER) & ~_matches(
            elements, f"^({'|'.join(date_prefixes) or '$'})"
        )
        needs_parsing = pa.array(~is_number & ~_matches(elements, _LITERAL_TEXT))
        has_trailing_zero = (
            is_number
            & (data[value_ends - 3] == ord("."))
            & (data[value_ends - 1] == ord("0"))
        )
        columns = {
            "kind": pa.array(["text", "number"]).take(is_number.astype(np.int8)),
            "text": _extract_spans(
                xml, tag_ends[value_idx] + 1, value_ends - has_trailing_zero
            ),
        }
        non_literals = elements.filter(needs_parsing).dictionary_encode()
        distinct_cells = fromstring(
            f'<row xmlns="{namespace}">{"".join(non_literals.dictionary.to_pylist())}</row>'
        )
        parsed = [self._value(cell) or (None, None) for cell in distinct_cells]
        for index, name in enumerate(columns):
            replacements = pa.array(
                [value[index] for value in parsed], pa.string()
            ).take(non_literals.indices)
            columns[name] = pc.replace_with_mask(
                columns[name], needs_parsing, replacements
            )
        return pa.record_batch(
            {
                "row_no": row_no,
                "column_no": cells[value_idx] - cells[rows[row_no - 1]],
                **columns,
            }
        )

    def plain_cells(self, sheet: str) -> list[pa.RecordBatch] | None:
        """Return the same cells as `rows`, as `row_no`, `column_no`, `kind` and `text` in batches of whole rows.

        This vectorised fast path parses thousands of rows at once. It returns None unless the sheet is large and plain.
        """
        if self._zip.getinfo(self.sheets[sheet]).file_size <= _SMALL_SHEET_BYTES:
            return None
        stream = self._zip.open(self.sheets[sheet])
        buffer = stream.read(_SMALL_SHEET_BYTES)
        head_match = _PLAIN_HEAD.match(buffer)
        if not head_match or f"{{{head_match[1].decode()}}}v" != self._value_tag:
            return None
        blocks = []
        row_offset = 0
        buffer = buffer[head_match.end() :]
        while chunk := stream.read(_BLOCK_BYTES):
            rows, closing_tag, buffer = (buffer + chunk).rpartition(b"</row>")
            xml = rows + closing_tag
            if (
                len(buffer) > _BLOCK_BYTES
                or not _matches(pa.array([xml]).cast(pa.string()), _PLAIN_ROWS)[0]
            ):
                return None
            block = self._plain_block(xml, head_match[1].decode()).drop_null()
            blocks.append(
                block.set_column(0, "row_no", pc.add(block["row_no"], row_offset))
            )
            row_offset += xml.count(b"<row>")
        if buffer != b"</sheetData></worksheet>":
            return None
        ParserCreate().Parse(head_match[0] + buffer, True)
        return blocks

    def check(self, sheet: str) -> None:
        """Raise if a sheet's XML is truncated or malformed, without decoding its cells."""
        ParserCreate().ParseFile(self._zip.open(self.sheets[sheet]))
