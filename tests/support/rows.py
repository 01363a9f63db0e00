"""Helpers for building and comparing small test tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tillbook import schema
from tillbook.operators.star import Star

SCHEMAS = {
    **{spec.name: spec.schema for spec in schema.TABLES},
    **{f"{spec.name}_entrantes": spec.arriving_schema for spec in schema.TABLES},
    "libros": schema.WORKBOOK_ARCHIVE_SCHEMA,
    "archivos_csv": schema.CSV_ARCHIVE_SCHEMA,
    "filas_texto": schema.STAGED_TEXT_SCHEMA,
    "solicitudes": schema.REQUEST_SCHEMA,
}

_STRING_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def make_arrow_table(table_schema: StructType, records) -> pa.Table:
    """Build an Arrow table from records. Dates, timestamps and decimals may be given as strings."""

    def parse_value(field, value):
        parser = _STRING_PARSERS.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    rows = [
        {
            f.name: parse_value(f, value)
            for f, value in zip(table_schema, record, strict=True)
        }
        for record in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def make_df(spark, table_or_ddl: str, records) -> DataFrame:
    """Create a DataFrame using the schema of a known table or a DDL string."""
    table_schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(table_schema, records), table_schema)


def make_star(spark, customers, products, sales) -> Star:
    return Star(
        make_df(spark, "clientes", customers),
        make_df(spark, "productos", products),
        make_df(spark, "ventas", sales),
    )


def write_dataset(folder: Path, **tables) -> str:
    """Write the given records as Parquet tables and return the directory. All other tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(table_schema, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_records(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def as_multiset(rows) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Union the DataFrame with a branch whose tasks fail at execution time."""
    failing_predicate = assert_true(
        spark_partition_id() < 0, "made-up failure"
    ).isNull()
    return df.unionByName(df.coalesce(1).where(failing_predicate))


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))
