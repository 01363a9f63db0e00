"""Row-by-row reference implementations of the jobs in pure Python."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache

from tests.support import xlsx
from tests.support.rows import read_records
from tillbook.schema import COLUMN_TYPES, TABLES

INVALID = object()
COLUMNS = {spec.name: spec.columns for spec in TABLES}
_TYPE_LIMITS = {
    "bigint": 2**63,
    "int": 2**31,
    "decimal(10,2)": 10**8,
    "decimal(12,2)": 10**10,
}


def parse_value(cell_type: str, value, column: str):
    """Cast a cell or CSV field to the column's data type, returning INVALID if the cast fails."""
    data_type = COLUMN_TYPES[column].simpleString()
    if cell_type in ("blank", "error"):
        return None
    if data_type == "string":
        return value if cell_type == "text" else INVALID
    if cell_type == "text":
        value = value.strip(" ")
        if not value:
            return None
        if re.fullmatch(r"[+-]?\d+(\.\d+)?", value, re.ASCII):
            cell_type, value = "number", Decimal(value)
        elif re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", value, re.ASCII):
            try:
                cell_type, value = "date", datetime(
                    *map(int, re.findall(r"\d+", value))
                )
            except ValueError:
                return INVALID
    if data_type == "date":
        return value.date() if cell_type == "date" else INVALID
    if cell_type != "number":
        return INVALID
    limit = _TYPE_LIMITS[data_type]
    if data_type.startswith("decimal"):
        rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=400))
        return rounded if abs(rounded) < limit else INVALID
    return int(value) if value == int(value) and -limit <= value < limit else INVALID


def nullify_invalid(values) -> tuple:
    return tuple(None if value is INVALID else value for value in values)


@cache
def books(data_dir: str) -> dict[int, dict | None]:
    """Parse the archived workbooks and return them keyed by ID, in arrival order."""
    records = sorted(
        read_records(data_dir, "libros"), key=lambda record: (record[2], record[0])
    )
    return {workbook_id: xlsx.read(content) for workbook_id, _, _, content in records}


def read_valid_workbooks(data_dir: str) -> dict[int, dict]:
    return {
        workbook_id: workbook
        for workbook_id, workbook in books(data_dir).items()
        if workbook and set(COLUMNS) <= set(workbook)
    }


def parse_sheet_rows(workbook: dict, table: str) -> dict[int, tuple]:
    return {
        row_number: nullify_invalid(
            parse_value(*cells.get(column, ("blank", None)), column)
            for column in COLUMNS[table]
        )
        for row_number, cells in xlsx.data_rows(workbook.get(table, {})).items()
    }


def read_workbook_rows(data_dir: str, table: str) -> list[tuple]:
    """Read a table's rows from the valid workbooks, in arrival order."""
    return [
        row
        for workbook in read_valid_workbooks(data_dir).values()
        for row in parse_sheet_rows(workbook, table).values()
    ]


def parse_csv_records(content: str, table: str) -> list[tuple | None]:
    """Parse CSV content into typed records, with None for each malformed record."""
    records = [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\N{BOM}"), newline="")
        )
        if record
    ]
    columns = COLUMNS[table]

    def parse_field(field: str, column: str):
        return parse_value("text" if field else "blank", field, column)

    return [
        (
            tuple(map(parse_field, record, columns))
            if len(record) == len(columns)
            else None
        )
        for record in records[1:]
    ]


def amount(rows, table: str) -> Decimal | None:
    column_index = {"productos": 2, "ventas": 5}.get(table)
    return column_index and sum(row[column_index] or 0 for row in rows)


def report_rows(customers, products, sales) -> list[tuple]:
    """Build the detailed report rows: sale ID, date, customer, product, quantity and amount."""
    customer_names = defaultdict(list)
    product_names = defaultdict(list)
    for names_by_id, table in ((customer_names, customers), (product_names, products)):
        for row_id, name, *_ in table:
            names_by_id[row_id].append(name)
    return [
        (sale_id, sale_date, customer, product, quantity, sale_amount)
        for sale_id, customer_id, product_id, sale_date, quantity, sale_amount in sales
        if None not in (sale_date, customer_id, product_id)
        for customer in customer_names[customer_id]
        for product in product_names[product_id]
    ]


def compute_kpis(customers, products, sales) -> list[tuple]:
    rows = report_rows(customers, products, sales)

    def get_top_by_revenue(column_index: int) -> tuple:
        totals = defaultdict(Decimal)
        for row in rows:
            if row[column_index] is not None:
                totals[row[column_index]] += row[5] or 0
        return min(
            totals.items(),
            key=lambda entry: (-entry[1], entry[0]),
            default=(None, None),
        )

    sale_dates = [sale[3] for sale in sales if sale[3]]
    return (
        [
            (
                amount(rows, "ventas"),
                *get_top_by_revenue(3),
                *get_top_by_revenue(2),
                len(rows),
                min(sale_dates),
                max(sale_dates),
            )
        ]
        if rows
        else []
    )


def read_tables(data_dir: str) -> list[list[tuple]]:
    return [read_records(data_dir, table) for table in COLUMNS]


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
        previous_row = row
    return previous_row[-1]


def normalize_cell_type(cell_type: str, value) -> str:
    if cell_type == "number":
        return "whole" if value == int(value) else "fraction"
    return "blank" if cell_type == "error" else cell_type


def inferred_type(cell_types) -> str:
    if set(cell_types) == {"whole"}:
        return "bigint"
    compatible_types = {
        "double": {"whole", "fraction"},
        "timestamp": {"date"},
        "boolean": {"boolean"},
    }
    return next(
        (
            data_type
            for data_type, allowed in compatible_types.items()
            if set(cell_types) - {"blank"} <= allowed
        ),
        "string",
    )
