"""Schemas and constraints for the customer, product and sales tables.

Table and column names are in Spanish to match the branches' source files. Constraints are not enforced on
write: `tillbook.quality` validates them, and every report stays correct on data that violates them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(38, 2)

# Maximum string length for each column, in code points.
MAX_LENGTHS = {"nombre": 100, "email": 100, "categoria": 50}


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Ingestion metadata on every incoming row: batch id, row number within the batch and received timestamp.
ARRIVAL_SCHEMA = struct(lote_id=ID, fila=IntegerType(), recibido=TimestampNTZType())
ARRIVAL_KEY = ["lote_id", "fila"]
ARRIVAL_ORDER = ["recibido", "lote_id", "fila"]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. The first column is its primary key."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    amount: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def arriving_schema(self) -> StructType:
        """The schema of this table's daily batches."""
        return StructType(ARRIVAL_SCHEMA.fields + self.schema.fields)


CUSTOMERS = TableSpec(
    "clientes",
    struct(cliente_id=ID, nombre=TEXT, email=TEXT, direccion=TEXT),
    required=("nombre",),
    unique=("email",),
)
PRODUCTS = TableSpec(
    "productos",
    struct(producto_id=ID, nombre=TEXT, precio=PRICE, categoria=TEXT),
    required=("nombre", "precio"),
    amount="precio",
)
SALES = TableSpec(
    "ventas",
    struct(
        venta_id=ID,
        cliente_id=ID,
        producto_id=ID,
        fecha=DateType(),
        cantidad=IntegerType(),
        monto_total=AMOUNT,
    ),
    required=("fecha", "cantidad", "monto_total"),
    parents=(CUSTOMERS, PRODUCTS),
    amount="monto_total",
)

# In load order: sales come after the dimensions they reference.
TABLES = (CUSTOMERS, PRODUCTS, SALES)

# Columns with the same name have the same type across tables.
COLUMN_TYPES = {
    field.name: field.dataType
    for spec in (SALES, CUSTOMERS, PRODUCTS)
    for field in spec.schema
}

WORKBOOK_ARCHIVE_SCHEMA = struct(
    libro_id=ID, archivo=TEXT, recibido=TimestampNTZType(), contenido=BinaryType()
)
CSV_ARCHIVE_SCHEMA = struct(
    archivo_id=ID, hoja=TEXT, recibido=TimestampNTZType(), contenido=TEXT
)
STAGED_TEXT_SCHEMA = struct(fila_id=ID, hoja=TEXT, **dict.fromkeys(COLUMN_TYPES, TEXT))
REQUEST_SCHEMA = struct(
    solicitud_id=ID, fecha_inicio=DateType(), fecha_fin=DateType(), destinatario=TEXT
)
