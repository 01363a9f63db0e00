"""Tests for workbook ingestion, checked against a reference reader."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from tests.support import awkward, by_hand, xlsx
from tests.support.rows import as_multiset, make_df, read_records
from tests.support.xlsx import RawXml
from tillbook.schema import SALES
from tillbook.sources import landing, queries, workbooks, xlsx_reader
from tillbook.sources.xlsx_reader import Workbook


def test_reports_validation_status_per_workbook(spark, archive_dir):
    expected = []
    for book_id, name, _, _ in read_records(archive_dir, "libros"):
        book = by_hand.books(archive_dir)[book_id]
        if book is None:
            expected.append((book_id, name, "unreadable", None, None))
        else:
            missing = next(
                (sheet for sheet in by_hand.COLUMNS if sheet not in book), None
            )
            status = "missing_sheet" if missing else "valid"
            expected.append((book_id, name, status, missing, ", ".join(book)))
    assert as_multiset(queries.workbook_validate(spark, archive_dir)) == as_multiset(
        expected
    )


def test_reads_sheet_from_all_workbooks_containing_it(spark, archive_dir):
    expected = [
        (book_id, row_no, *row)
        for book_id, book in by_hand.books(archive_dir).items()
        for row_no, row in by_hand.parse_sheet_rows(book or {}, "ventas").items()
    ]
    assert as_multiset(queries.workbook_scan(spark, archive_dir)) == as_multiset(
        expected
    )


def test_lists_all_cells_with_types(spark, archive_dir):
    def to_value_columns(cell_type, value):
        if cell_type == "number":
            return None, float(value), None
        if cell_type == "date":
            return None, None, value
        return str(value).lower() if cell_type == "boolean" else value, None, None

    expected = [
        (book_id, sheet, *position, cell_type, *to_value_columns(cell_type, value))
        for book_id, book in by_hand.books(archive_dir).items()
        for sheet, cells in (book or {}).items()
        for position, (cell_type, value) in cells.items()
    ]
    assert as_multiset(queries.workbook_cells(spark, archive_dir)) == as_multiset(
        expected
    )


def test_types_are_inferred_from_all_cells(spark, archive_dir):
    types_by_column = defaultdict(list)
    for book in filter(None, by_hand.books(archive_dir).values()):
        for sheet, cells in book.items():
            rows = xlsx.data_rows(cells).values()
            for header in set(xlsx.headers(cells)):
                types_by_column[sheet, header] += [
                    by_hand.normalize_cell_type(*row[header]) for row in rows
                ]
    type_names = ["blank", "whole", "fraction", "date", "boolean", "text"]
    expected = [
        (
            *column,
            *[Counter(cell_types)[name] for name in type_names],
            by_hand.inferred_type(cell_types),
        )
        for column, cell_types in types_by_column.items()
    ]
    assert as_multiset(queries.schema_infer(spark, archive_dir)) == as_multiset(
        expected
    )


def test_detects_header_drift(spark, archive_dir):
    expected = []
    for book_id, book in by_hand.books(archive_dir).items():
        for sheet in set(book or {}) & set(by_hand.COLUMNS):
            declared, actual = by_hand.COLUMNS[sheet], xlsx.headers(book[sheet])
            missing = [name for name in declared if name not in actual]
            extra = [
                name
                for i, name in enumerate(actual)
                if name not in declared or name in actual[:i]
            ]
            indices = [actual.index(name) for name in declared if name in actual]
            if missing or extra or indices != sorted(indices):
                expected.append(
                    (
                        book_id,
                        sheet,
                        ", ".join(missing),
                        ", ".join(extra),
                        indices != sorted(indices),
                    )
                )
    assert as_multiset(
        queries.workbook_header_drift(spark, archive_dir)
    ) == as_multiset(expected)


def test_casts_edge_case_cells_to_schema_types(spark):
    decoded = workbooks.decode(
        make_df(spark, "contenido binary", [(awkward.EDGE_CASE_WORKBOOK,)])
    )
    assert sorted(
        map(
            tuple,
            workbooks.typed_rows(decoded, "ventas", SALES.schema, ["row_no"]).collect(),
        )
    ) == [
        (2, 9007199254740993, 2, 10, date(2023, 1, 1), None, Decimal("10.51")),
        (3, None, None, None, None, None, Decimal("7.00")),
        (9, 1, None, None, date(2023, 3, 4), None, None),
        (10, 100, None, None, date(2023, 5, 6), None, Decimal("1500.00")),
    ]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c s="1"><v>44927</v></c>', ("date", "2023-01-01 00:00:00")),
        ('<c s="2"><v>44927.999999999</v></c>', ("date", "2023-01-02 00:00:00")),
        ('<c s="1"><v>59</v></c>', ("date", "1900-02-28 00:00:00")),
        ('<c s="1"><v>61</v></c>', ("date", "1900-03-01 00:00:00")),
        ('<c s="1"><v>1e12</v></c>', ("error", "#VALUE!")),
        ('<c s="3"><v>44927</v></c>', ("number", "44927")),
        ("<c><v>1.0049999999999999</v></c>", ("number", "1.005")),
        ("<c><v>1E-7</v></c>", ("number", "0.0000001")),
        ('<c t="d"><v>2023-01-01T10:00:00.6Z</v></c>', ("date", "2023-01-01 10:00:01")),
        ('<c t="str"><v>_x005F_x0041_</v></c>', ("text", "_x0041_")),
    ],
)
@pytest.mark.parametrize(
    "main", [xlsx.MAIN_NAMESPACE, "http://purl.oclc.org/ooxml/spreadsheetml/main"]
)
def test_parses_cell_formats(cell, expected, main):
    book = Workbook(xlsx.build_workbook({"hoja": [[RawXml(cell)]]}, main=main))
    assert list(book.rows("hoja")) == [(1, [(1, *expected)])]


def test_scans_folder_recursively_and_names_files_by_relative_path(spark, tmp_path):
    folder = tmp_path / "buzón 1+1"
    contents = {
        "norte/cierre año 100%.XLSX": awkward.SIMPLE_WORKBOOK,
        "vacío.xlsx": b"",
        "_subiendo.xlsx": b"",
        "notas.txt": b"",
    }
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    results = workbooks.validate_workbooks(
        workbooks.decode(workbooks.read_workbooks(spark, folder))
    )
    assert dict(results.select("archivo", "status").collect()) == {
        "norte/cierre año 100%.XLSX": "valid",
        "vacío.xlsx": "unreadable",
    }


def test_distributed_listing_matches_driver_listing(spark, tmp_path, monkeypatch):
    for i in range(12):
        path = tmp_path / f"zona {i % 3}" / f"mes {i % 2}" / f"{i}.xlsx"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(i % 4))

    def summarize_listing():
        folder = landing.LandingFolder(spark, tmp_path, "xlsx")
        return (
            folder.fingerprint(),
            folder.largest_file,
            as_multiset(folder.empty_files().select("archivo")),
        )

    on_driver = summarize_listing()
    monkeypatch.setattr(landing, "_ENTRIES_LISTED_HERE", 2)
    assert summarize_listing() == on_driver
    assert on_driver[1:] == (
        3,
        as_multiset(
            [
                ("zona 0/mes 0/0.xlsx",),
                ("zona 1/mes 0/4.xlsx",),
                ("zona 2/mes 0/8.xlsx",),
            ]
        ),
    )


def test_unselected_sheets_are_checked_for_corruption_but_not_converted(spark):
    # The unconvertible cell and the unclosed row are synthetic test data.
    invalid_cell = [["a"], [RawXml("<c><v>x</v></c>")]]
    truncated = [["a"], *[[1]] * 2000, RawXml("<row>")]
    books = enumerate(
        xlsx.build_workbook({"ventas": [["a"], [1]], "otra": rows})
        for rows in (invalid_cell, truncated)
    )
    decoded = workbooks.decode(
        make_df(spark, "libro_id int, contenido binary", books), data_of=["ventas"]
    )
    assert [row.libro_id for row in decoded.filter("error IS NOT NULL").collect()] == [
        1
    ]


def test_accepts_single_file_path(spark, tmp_path):
    (tmp_path / "uno.xlsx").write_bytes(awkward.SIMPLE_WORKBOOK)
    (tmp_path / "otro.xlsx").write_bytes(b"")
    assert workbooks.read_workbooks(spark, tmp_path / "uno.xlsx").count() == 1


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        workbooks.read_workbooks(spark, tmp_path / "absent")


def build_large_workbook(*extra_rows) -> bytes:
    """Build a workbook with one large plain sheet of synthetic edge-case values of every type."""
    texts = ["ñ🙂", " a\nb ", "a\r\nb", "<&>", "_x000D_", "a_b", "", "=1", "1.50"]
    numbers = map(
        Decimal,
        [
            "0",
            "-0.00",
            "100",
            "100.00",
            "12.50",
            "0.05",
            "1.0",
            "1E+3",
            "9999999999999.99",
        ],
    )
    raw_cells = [
        RawXml(f"<c><v>{text}</v></c>")
        for text in ("", "007", "07.10", "1.0049999999999999", "9" * 20 + ".10")
    ]
    values = [
        *texts,
        *numbers,
        *raw_cells,
        None,
        True,
        date(2023, 1, 1),
        RawXml('<c s="3"><v>5.10</v></c>'),
    ]
    rows = [
        [values[(n + column) % len(values)] for column in range(n % 7)]
        for n in range(1_500)
    ]
    return xlsx.build_workbook(
        {"ventas": [["a", "b", None, "a", 5], *rows, *extra_rows]}
    )


def test_large_plain_sheet_is_parsed_in_blocks(monkeypatch):
    parse, parsed = Workbook._value, []
    monkeypatch.setattr(
        Workbook, "_value", lambda book, cell: parsed.append(cell) or parse(book, cell)
    )
    monkeypatch.setattr(xlsx_reader, "_BLOCK_BYTES", 20_000)
    book = Workbook(build_large_workbook())
    blocks = book.plain_cells("ventas")
    cells = [tuple(cell.values()) for block in blocks for cell in block.to_pylist()]
    assert len(blocks) > 1 and len(parsed) < len(cells) / 20
    assert cells == [
        (row_no, *cell) for row_no, row in book.rows("ventas") for cell in row
    ]


def test_fast_path_and_fallback_decode_identically(spark):
    def decode_with_rows(*extra_rows):
        return workbooks.decode(
            make_df(spark, "contenido binary", [(build_large_workbook(*extra_rows),)])
        ).collect()

    assert decode_with_rows() == decode_with_rows(RawXml('<row r="9999"/>'))
    # The malformed cells are synthetic test data.
    for cell in (
        "<c><v>1</c>",
        "<c><v>x</v></c>",
        '<c t="inlineStr"><is><t>&x;</t></is></c>',
    ):
        (record,) = decode_with_rows([RawXml(cell)])
        assert record.error
