"""Read any number of Excel workbooks as DataFrames.

Executors parse each file once (`decode`). Validation, header matching, casting and type inference are then
native Spark expressions over the raw cells, and only inference needs a shuffle. Workbooks are not
splittable, so parallelism comes from the number of files.

Row 1 of a sheet holds the headers, and every later non-empty row is a *data row*. Columns are matched
by exact header; if a header is duplicated, the leftmost column is used.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillbook.functions.conversion import parse_as_type
from tillbook.schema import ID, TABLES
from tillbook.sources.landing import LandingFolder
from tillbook.sources.xlsx_reader import Workbook

REQUIRED_SHEETS = [spec.name for spec in TABLES]

_DECODED_SCHEMA = """sheets array<string>, error string, sheet string, data_rows bigint, row_no int,
    cells array<struct<header: string, column_no: int, kind: string, text: string>>"""
_RECORDS_PER_BATCH = 2_000
_BYTES_PER_TASK = 32 * 2**20


def repartition_workbooks(
    df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Distribute workbooks evenly across partitions, by default one partition per core.

    A file scan packs the largest files into the same task. Parsing a byte costs about a hundred
    times more than shuffling it, so repartitioning first is worth the shuffle.
    """
    return df.repartition(
        num_partitions or df.sparkSession.sparkContext.defaultParallelism, "libro_id"
    )


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks in a landing folder as `libro_id`, `archivo`, `recibido` and `contenido`."""
    landing = LandingFolder(spark, folder, "xlsx")
    return repartition_workbooks(landing.read(), landing.task_count(_BYTES_PER_TASK))


def _build_data_records(
    cells: pa.RecordBatch, headers: dict[int, str], template: pa.StructArray
) -> pa.StructArray:
    """Build one record per data row from a `plain_cells` batch, copying other fields from the `template` record."""
    cells = cells.slice(np.searchsorted(cells["row_no"].to_numpy(), 2))
    row_no, starts = np.unique(cells["row_no"].to_numpy(), return_index=True)
    columns = cells["column_no"].dictionary_encode()
    header = pa.array(
        map(headers.get, columns.dictionary.to_pylist()), pa.string()
    ).take(columns.indices)
    list_type = template.type["cells"].type
    cell_structs = pa.StructArray.from_arrays(
        [header, *cells.columns[1:]], fields=list(list_type.value_type)
    )
    row_cells = pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(cells)), pa.int32()), cell_structs, list_type
    )
    *metadata, _, _ = template.take(np.zeros(len(row_no), np.int32)).flatten()
    return pa.StructArray.from_arrays(
        [*metadata, pa.array(row_no, pa.int32()), row_cells], fields=list(template.type)
    )


def _iter_records(
    content: bytes, data_of: Collection[str] | None, record_type: pa.DataType
) -> Iterator[tuple | pa.Array]:
    """Yield a file's records as tuples, or as Arrow arrays for the data rows of a plain sheet."""
    workbook = Workbook(content)
    sheets = list(workbook.sheets)
    yield sheets, None, None, None, None, None
    for sheet in sheets:
        is_selected = data_of is None or sheet in data_of
        if not is_selected:
            workbook.check(sheet)
        cell_batches = workbook.plain_cells(sheet) if is_selected else []
        headers, header_row, row_count = {}, [], 0 if is_selected else None
        for row_no, cells in islice(
            workbook.rows(sheet), None if cell_batches is None else 1
        ):
            if row_no == 1:
                leftmost = {
                    text: column
                    for column, kind, text in sorted(cells, reverse=True)
                    if kind == "text"
                }
                headers, header_row = {
                    column: text for text, column in leftmost.items()
                }, sorted(cells)
            elif cell_batches is None:
                row_count += 1
                yield sheets, None, sheet, None, row_no, [
                    (headers.get(cell[0]), *cell) for cell in cells
                ]
        for cells in cell_batches or []:
            records = _build_data_records(
                cells,
                headers,
                pa.array([{"sheets": sheets, "sheet": sheet}], record_type),
            )
            row_count += len(records)
            yield records
        yield sheets, None, sheet, row_count, 1, [
            (headers.get(cell[0]), *cell) for cell in header_row
        ]


def _batch_records(
    records: Iterator[tuple | pa.Array], record_type: pa.DataType
) -> Iterator[pa.Array]:
    for is_tuple, group in groupby(records, lambda record: isinstance(record, tuple)):
        if is_tuple:
            while chunk := list(islice(group, _RECORDS_PER_BATCH)):
                yield pa.array(chunk, record_type)
        else:
            yield from filter(len, group)


def _decode_workbook(
    content: bytes, data_of: Collection[str] | None, record_type: pa.DataType
) -> list[pa.Array]:
    """Decode a file, buffering all its records because corruption anywhere makes the whole file unreadable."""
    try:
        return list(
            _batch_records(_iter_records(content, data_of, record_type), record_type)
        )
    except MemoryError:
        raise
    except Exception as error:
        return [pa.array([{"error": f"{type(error).__name__}: {error}"}], record_type)]


def decode(
    workbooks_df: DataFrame, data_of: Collection[str] | None = None
) -> DataFrame:
    """Parse each row's `contenido` into three kinds of records, passing the other columns through:

    - one per file, with a null `sheet`, and an `error` if it is unreadable;
    - one per sheet, with `row_no` 1, the `cells` of that row and the number of `data_rows`;
    - one per data row.

    If `data_of` is given, unlisted sheets yield only their header row and are checked for well-formed XML.
    Every record of a readable file lists its `sheets`, so files can be validated without a join.
    """
    passthrough_schema = workbooks_df.drop("contenido").schema
    passthrough_columns = passthrough_schema.names
    decoded_schema = StructType.fromDDL(_DECODED_SCHEMA)
    record_type = to_arrow_type(decoded_schema)
    output_columns = passthrough_schema.names + decoded_schema.names

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch = batch.select(passthrough_columns)
            for index, content in enumerate(batch["contenido"]):
                for records in _decode_workbook(content.as_py(), data_of, record_type):
                    file_metadata = passthrough_batch.take(
                        pa.repeat(index, len(records))
                    )
                    yield pa.record_batch(
                        file_metadata.columns + records.flatten(), names=output_columns
                    )

    return workbooks_df.mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + decoded_schema.fields)
    )


def _first_missing_sheet() -> Column:
    return get(array_except(lit(REQUIRED_SHEETS), "sheets"), 0)


def is_valid() -> Column:
    """Return whether a decoded record comes from a readable workbook with the three required sheets."""
    return col("sheets").isNotNull() & _first_missing_sheet().isNull()


def status() -> Column:
    """Return the status of a decoded record's workbook: 'valid', 'missing_sheet' or 'unreadable'."""
    return (
        when(is_valid(), "valid")
        .when(isnull("sheets"), "unreadable")
        .otherwise("missing_sheet")
    )


def validate_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its validation status and failure details."""
    return decoded_df.where(col("sheet").isNull()).select(
        "libro_id",
        "archivo",
        status().alias("status"),
        _first_missing_sheet().alias("missing_sheet"),
        array_join("sheets", ", ").alias("sheets_found"),
        "error",
    )


def data_rows(decoded_df: DataFrame, sheet: str) -> DataFrame:
    return decoded_df.where((col("sheet") == sheet) & (col("row_no") > 1))


def get_cell_by_header(header: str) -> Column:
    """Return a decoded row's cell for `header`, or null if the cell is empty or the header is missing."""
    return get("cells", array_position("cells.header", header).cast("int") - 1)


def with_typed_columns(decoded_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace the `cells` of data rows with the columns of `schema`. Invalid values become null.

    Text cells can be parsed as any type. Otherwise, date columns accept only date cells and numeric columns
    only number cells.
    """

    def parse_field(field: StructField) -> Column:
        cell = col(field.name)
        expected_kind = {StringType: "text", DateType: "date"}.get(
            type(field.dataType), "number"
        )
        is_compatible = (col("row_no") > 1) & cell["kind"].isin("text", expected_kind)
        return parse_as_type(when(is_compatible, cell["text"]), field.dataType)

    cells_df = decoded_df.withColumns(
        {name: get_cell_by_header(name) for name in schema.names}
    ).drop("cells")
    return cells_df.withColumns({field.name: parse_field(field) for field in schema})


def typed_rows(
    decoded_df: DataFrame, sheet: str, schema: StructType, keep: Collection[str] = ()
) -> DataFrame:
    """Return a sheet's data rows with the `keep` columns followed by the typed columns of `schema`."""
    return with_typed_columns(data_rows(decoded_df, sheet), schema).select(
        *keep, *schema.names
    )


def typed_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, for loading sheets of any layout."""
    kind, text = col("kind"), col("text")
    return decoded_df.select("libro_id", "sheet", "row_no", inline("cells")).select(
        "libro_id",
        "sheet",
        "row_no",
        "column_no",
        kind,
        when(~kind.isin("number", "date"), text).alias("text_value"),
        when(kind == "number", text.try_cast("double")).alias("number_value"),
        when(kind == "date", text.try_cast("timestamp_ntz")).alias("date_value"),
    )


def is_whole_number() -> Column:
    """Return whether a cell, given as `kind` and `text` columns, holds a whole number."""
    return (col("kind") == "number") & col("text").rlike(r"\A-?[0-9]+(\.0+)?\z")


def infer_column_types(decoded_df: DataFrame) -> DataFrame:
    """Count cell kinds per sheet and header across all workbooks, and infer each column's type.

    A column is 'bigint' only if it has whole numbers and no blanks. Text that looks like a number or date
    stays text. `bigints` counts the whole numbers that fit in 64 bits.
    """
    kind = col("kind")
    is_data_row = col("row_no") > 1
    kind_predicates = {
        "wholes": is_whole_number(),
        "fractions": (kind == "number") & ~is_whole_number(),
        "dates": kind == "date",
        "booleans": kind == "boolean",
        "texts": kind == "text",
    }
    counts_df = (
        decoded_df.select("sheet", "row_no", "data_rows", inline("cells"))
        .where(col("header").isNotNull())
        .groupBy("sheet", col("header").alias("column_name"))
        .agg(
            F.sum("data_rows").alias("rows"),
            count_if(
                (kind == "number") & parse_as_type(col("text"), ID).isNotNull()
            ).alias("bigints"),
            *[
                count_if(is_data_row & predicate).alias(name)
                for name, predicate in kind_predicates.items()
            ],
        )
    )
    value_count = sum(map(col, kind_predicates))
    inferred_type = (
        when((col("wholes") == col("rows")) & (value_count > 0), "bigint")
        .when(col("wholes") + col("fractions") == value_count, "double")
        .when(col("dates") == value_count, "timestamp")
        .when(col("booleans") == value_count, "boolean")
        .otherwise("string")
    )
    blanks = col("rows") - value_count
    return counts_df.select(
        "sheet",
        "column_name",
        blanks.alias("blanks"),
        *kind_predicates,
        inferred_type.alias("inferred_type"),
        "bigints",
    )


def inferred_column(header: str, inferred_type: str) -> Column:
    """Return a decoded row's value for `header`, cast to a type from `infer_column_types`."""
    cell = get_cell_by_header(header)
    text = when(cell["kind"] != "error", cell["text"])
    if inferred_type == "bigint":
        return parse_as_type(text, ID).alias(header)
    return text.try_cast(
        "timestamp_ntz" if inferred_type == "timestamp" else inferred_type
    ).alias(header)


def inferred_rows(
    decoded_df: DataFrame, sheet: str, column_types: dict[str, str]
) -> DataFrame:
    """Return a sheet's data rows with one column per header in `column_types`."""
    return data_rows(decoded_df, sheet).select(
        [inferred_column(*column) for column in column_types.items()]
    )


def declared_columns() -> Column:
    """Return the declared columns of the target table for a decoded record's sheet."""
    return coalesce(
        *[when(col("sheet") == spec.name, lit(spec.columns)) for spec in TABLES]
    )


def detect_header_drift(decoded_df: DataFrame) -> DataFrame:
    """Return the required sheets with missing, undeclared, duplicate or reordered headers."""
    declared = col("declared")
    actual = col("found")

    def is_extra(cell: Column) -> Column:
        is_duplicate = cell["header"].isNull()
        return is_duplicate | ~array_contains(declared, cell["text"])

    diff_df = (
        decoded_df.where((col("row_no") == 1) & col("sheet").isin(REQUIRED_SHEETS))
        .withColumns(
            {
                "declared": declared_columns(),
                "found": F.filter("cells", lambda c: c["kind"] == "text"),
            }
        )
        .withColumns(
            {
                "missing": array_except(declared, actual["text"]),
                "extra": F.filter(actual, is_extra)["text"],
                "reordered": array_intersect(actual["text"], declared)
                != array_intersect(declared, actual["text"]),
            }
        )
    )
    return diff_df.where(
        (size("missing") + size("extra") > 0) | col("reordered")
    ).select(
        "libro_id",
        "sheet",
        array_join("missing", ", ").alias("missing_columns"),
        array_join("extra", ", ").alias("extra_columns"),
        "reordered",
    )
