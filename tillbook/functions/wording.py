"""Text templates for the sales report: file name, subject, console summary and email body.

The expressions read the columns of a headline KPI record (see `tillbook.operators.headline`).
"""

from __future__ import annotations

from datetime import datetime
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, concat, date_format, lit

from tillbook.functions.money import format_currency

# These templates keep the wording that report recipients are used to.
FILE_STEM_TEMPLATE = "reporte_ventas_{first}_{last}"
SUBJECT_TEMPLATE = "REPORTE VENTAS {first} al {last}"
PERIOD_TEMPLATE = "{first} al {last}"

SUMMARY_TEMPLATE = f"""
{"=" * 50}
{"REPORTE DE VENTAS - RESUMEN":^50}
{"=" * 50}

FECHA: {{generated}}
PERÍODO ANALIZADO: {{period}}

MÉTRICAS PRINCIPALES
--------------------
* TOTAL FACTURADO: {{total}}
* PRODUCTO DESTACADO: {{product}}
* CLIENTE DESTACADO: {{customer}}

{"=" * 50}
Total de ventas analizadas: {{count}}
{"=" * 50}"""

BODY_TEMPLATE = """
REPORTE DE VENTAS - RESUMEN
==========================

FECHA GENERACIÓN: {generated}
PERÍODO ANALIZADO: {period}

MÉTRICAS PRINCIPALES
--------------------
* TOTAL FACTURADO: {total}
* PRODUCTO DESTACADO: {product}
* CLIENTE DESTACADO: {customer}

TOTAL VENTAS ANALIZADAS: {count}

Se adjunta el reporte detallado en formato Excel.
"""

MISSING_NAME_LABEL = "(sin nombre)"

# Load status messages. A load is complete only if all three tables were loaded.
COMPLETE_LOAD = "CARGA COMPLETADA"
PARTIAL_LOAD = "CARGA PARCIAL"


def _render_template(template: str, **values: Column) -> Column:
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts += [lit(literal), values[field]] if field else [lit(literal)]
    return concat(*parts)


def _render_date_range(
    template: str, pattern: str, start_date: Column | str, end_date: Column | str
) -> Column:
    return _render_template(
        template,
        first=date_format(start_date, pattern),
        last=date_format(end_date, pattern),
    )


def file_stem(
    start_date: Column | str = "fecha_min", end_date: Column | str = "fecha_max"
) -> Column:
    """Build the report file name for a date range, without suffix or extension."""
    return _render_date_range(FILE_STEM_TEMPLATE, "yyyyMMdd", start_date, end_date)


def attachment_name() -> Column:
    return concat(file_stem(), lit(".xlsx")).alias("attachment")


def subject() -> Column:
    return _render_date_range(
        SUBJECT_TEMPLATE, "dd-MM-yyyy", "fecha_min", "fecha_max"
    ).alias("subject")


def format_period() -> Column:
    return _render_date_range(
        PERIOD_TEMPLATE, "dd/MM/yyyy", "fecha_min", "fecha_max"
    ).alias("period")


def _format_top_entry(name_col: str, amount_col: str) -> Column:
    text = _render_template(
        "{name} ({amount})", name=col(name_col), amount=format_currency(col(amount_col))
    )
    return coalesce(text, lit(MISSING_NAME_LABEL))


def _summary_fields(generated_at: datetime) -> dict[str, Column]:
    return {
        "generated": lit(f"{generated_at:%d/%m/%Y %H:%M}"),
        "period": format_period(),
        "total": format_currency(col("total")),
        "product": _format_top_entry("producto_top", "monto_producto"),
        "customer": _format_top_entry("cliente_top", "monto_cliente"),
        "count": col("total_registros").cast("string"),
    }


def summary_lines(generated_at: datetime) -> Column:
    """Render the console summary as an array of lines. A newline within a name does not split its element."""
    fields = _summary_fields(generated_at)
    return array(
        [_render_template(line, **fields) for line in SUMMARY_TEMPLATE.split("\n")]
    )


def body(generated_at: datetime) -> Column:
    return _render_template(BODY_TEMPLATE, **_summary_fields(generated_at)).alias(
        "body"
    )
