"""An edge-case dataset. All names, addresses and corrupt files are synthetic."""

from __future__ import annotations

from datetime import date

from tests.support.by_hand import COLUMNS
from tests.support.xlsx import RawXml, build_zip, build_workbook

LARGE_INT = 2**62

CUSTOMERS = [
    (1, "CLIENTE OCASIONAL", None, None),
    (2, "Ana", "ana@example.com", "Calle 1"),
    (3, "Ana", None, " calle 1 "),
    (4, "Zoe", " ANA@example.com", None),
    (5, "Ángel", "no tiene", "Calle 1"),
    (6, "", "no tiene", ""),
    (7, None, "", "Calle 7"),
    (8, "Luis", "luis@example.com", "Calle 8"),
    (8, "Luis", "luis@example.com", "Calle 8"),
    (9, "Lois", "nueve@example.com", "Calle 8"),
    (9, "Luisa 🙂", None, "Calle 8"),
    (10, '=1+1, "x" <&>\r\n\t\x01 _x0041_ \\ ', "x" * 101, "Calle 10"),
    (11, "🙂" * 100, "once@example.com", "Calle 11"),
    (12, "Sin compras", "", None),
    (-1, "Negativa\r", "nadie@example.com", None),
    (LARGE_INT, " Grande ", None, None),
    (None, "Nadie", "nadie@example.com", "Calle 1"),
]

PRODUCTS = [
    (10, "Yerba", "100.00", "Almacén"),
    (11, "Termo", "250.00", "Bazar"),
    (12, "Yerba", "50.00", "Almacén"),
    (13, "Bombilla", "0.25", None),
    (14, "Silla", "900.00", "Muebles"),
    (15, None, None, ""),
    (16, "Mesa", "10.00", "Bazar "),
    (16, "Mesa grande", "12.00", "c" * 51),
    (17, "Muestra", "0.00", "Muestras"),
    (17, "Muestra", "0.00", "Muestras"),
    (18, "Casa", "99999999.99", "Inmuebles"),
    (None, "Nada", "1.00", "Bazar"),
]

SALES = [
    (1, 2, 10, "2023-01-01", 2, "200.00"),
    (2, 3, 12, "2023-06-15", 6, "300.00"),
    (3, 4, 11, "2023-12-31", 2, "450.00"),
    (4, 5, 13, "2023-06-15", 2, "0.51"),
    (5, None, 10, "2021-12-30", 1, "100.00"),
    (6, 4, None, "2025-01-02", 1, "70.00"),
    (7, 4, 11, "2024-01-01", 1, "50.00"),
    (7, 4, 11, "2024-01-01", 1, "50.00"),
    (8, 4, 11, "2024-01-01", 1, "50.00"),
    (10, 9, 16, "2023-09-03", 3, "30.00"),
    (10, 8, 16, "2024-09-03", -1, "-10.01"),
    (12, 7, 15, "2023-02-28", None, "5.00"),
    (13, 6, 17, "2024-02-29", 1, None),
    (14, 99, 10, "2023-03-01", 1, "1000.00"),
    (15, 2, 99, "2023-03-01", 1, "20.00"),
    (16, 99, 99, None, 0, "0.00"),
    (17, 2, 10, None, 1, "20.00"),
    (18, 10, 13, "2022-12-31", 3, "0.00"),
    (19, -1, 13, "2024-11-30", 1, "-0.50"),
    (65535, 11, 10, "2024-12-01", 1, "100.00"),
    (65536, 11, 11, "2024-12-01", 1, "250.00"),
    (131071, 11, 12, "2024-10-01", 1, None),
    (131073, 2, 12, "2022-06-15", 1, "50.00"),
    (-5, 1, 10, "2023-07-15", 1, "100.00"),
    (LARGE_INT + 1, LARGE_INT, 18, "2023-07-15", 2**31 - 1, "9999999999.99"),
    (LARGE_INT + 3, LARGE_INT, 18, "2023-08-15", -(2**31), "-9999999999.99"),
    (None, 1, 11, "2023-07-15", 1, "250.00"),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
    *[
        (
            100 + 10 * day + product_id,
            2 + day % 2,
            product_id,
            f"2023-05-0{day}",
            1,
            "100.00",
        )
        for day in range(1, 8)
        for product_id in (10, 11, 12)[: 2 + (day > 2)]
    ],
]

INCOMING_CUSTOMERS = [
    (1, 1, "2025-01-02 10:00", 2, "Ana", "ana@example.com", "Calle 2"),
    (1, 2, "2025-01-02 10:00", 20, "Nueva", "nueva@example.com", None),
    (1, 2, "2025-01-02 10:00", 20, "Nueva", "nueva@example.com", None),
    (1, 3, "2025-01-02 10:00", 21, "Otra", "nueva@example.com", None),
    (1, 4, "2025-01-02 10:00", None, "Sin id", None, None),
    (2, 1, "2025-01-01 09:00", 22, None, "nueva@example.com", None),
    (2, 2, "2025-01-01 09:00", 2, "Antigua", None, None),
    (2, 3, "2025-01-01 09:00", 3, "Ana", None, " calle 1 "),
    (4, 1, "2025-02-04 00:00", 23, "Justa", "luis@example.com", None),
    (5, 1, "2025-02-04 00:00:01", 24, "Tardía", None, None),
    (5, 2, "2025-02-04 00:00:01", 8, "Luis", "luis@example.com", "Calle 8"),
    (5, 3, "2025-02-04 00:00:01", -1, "Negativa", "nadie@example.com", None),
    (5, 4, "2025-02-04 00:00:01", 25, "n" * 101, None, None),
]

INCOMING_PRODUCTS = [
    (2, 1, "2025-01-01 09:00", 10, "Yerba", "100.00", "Almacén"),
    (1, 1, "2025-01-02 10:00", 10, "Yerba", "999.00", "Almacén"),
    (1, 2, "2025-01-02 10:00", 10, "Yerba", "110.00", "Almacén"),
    (1, 3, "2025-01-02 10:00", 10, "Yerba", None, "Almacén"),
    (6, 1, "2025-01-03 00:00", 10, "Yerba", "110.00", "Almacén"),
    (7, 1, "2025-01-03 08:00", 10, "Yerba", "100.00", None),
    (4, 1, "2025-02-04 00:00", 10, "Yerba", "100.00", ""),
    (4, 2, "2025-02-04 00:00", 30, "Nuevo", "5.00", "Bazar"),
    (4, 2, "2025-02-04 00:00", 30, "Nuevo", "5.00", "Bazar"),
    (4, 3, "2025-02-04 00:00", 16, None, None, None),
    (4, 4, "2025-02-04 00:00", None, "Sin id", "1.00", None),
]

INCOMING_SALES = [
    (1, 1, "2025-01-02 10:00", 7, 4, 10, "2025-01-02", 1, "55.00"),
    (1, 1, "2025-01-02 10:00", 7, 4, 10, "2025-01-02", 1, "55.00"),
    (1, 2, "2025-01-02 10:00", None, 20, 10, "2024-12-26", 1, "1.00"),
    (1, 2, "2025-01-02 10:00", None, 20, 10, "2024-12-26", 1, "1.00"),
    (1, 3, "2025-01-02 10:00", 5, 2, 10, "2025-01-03", 1, "110.00"),
    (2, 1, "2025-01-01 09:00", 7, 4, 14, "2020-01-01", 9, "9000.00"),
    (2, 2, "2025-01-01 09:00", None, 21, 99, "2024-12-24", None, None),
    (2, 3, "2025-01-01 09:00", 900, 2, 14, "2025-01-01", 1, "900.00"),
    (3, 1, "2025-02-01 00:00", 900, 23, 30, "2025-02-05", 2, "10.00"),
    (3, 2, "2025-02-01 00:00", 901, 24, 30, "2025-02-04", 2, "10.00"),
    (3, 3, "2025-02-01 00:00", 13, None, None, None, None, None),
    (3, 4, "2025-02-01 00:00", 10, 9, 16, None, 1, "12.00"),
    (8, 1, "2025-09-07 00:30", 902, 9, 16, "2025-09-07", 1, "12.00"),
    (9, 1, "2025-09-07 05:59:59.5", 903, 8, 10, "2025-09-07", 1, "100.00"),
]

REQUESTS = [
    (1, "2023-01-01", "2023-12-31", "a@example.com"),
    (2, "2023-01-01", "2023-12-31", None),
    (3, None, None, "b@example.com"),
    (4, "2023-06-15", None, "b@example.com"),
    (5, None, "2023-02-28", "b@example.com"),
    (6, "2023-12-31", "2023-01-01", "b@example.com"),
    (7, "2019-01-01", "2019-12-31", "b@example.com"),
    (8, "2023-02-28", "2023-02-28", "b@example.com"),
    (9, "0001-01-01", "9999-12-31", "b@example.com"),
]

_RAW_VALUES = [
    *[
        None,
        "",
        "  ",
        " 7 ",
        "+7",
        "007",
        "7.0",
        "7.",
        ".5",
        "-0",
        "2.5",
        "1e2",
        "10,50",
        "NaN",
        "7\n",
        "\t7",
        "٧",
    ],
    *[
        "10.505",
        "-10.505",
        "99999999.994",
        "99999999.995",
        "2147483648",
        "9223372036854775808",
        "9" * 60,
    ],
    *[
        "0" * 60 + "7",
        "2023-02-30",
        "2024-02-29",
        "31/12/2023",
        "2023-1-1",
        "2023-01",
        "0000-01-01",
    ],
    *[
        "2023-01-01 23:59:59",
        "2023-01-01 25:00:00",
        "2023-01-01T10:00:00",
        "2023-01-01 aprox",
        "🙂" * 51,
        "x" * 101,
    ],
]
STAGING_ROWS = [
    (index, "ventas", *[text] * 11) for index, text in enumerate(_RAW_VALUES)
]


def build_shop_workbook(customers=(), products=(), sales=(), **options) -> bytes:
    """Build a workbook with customer, product and sales sheets, using the schema columns as headers."""
    rows_by_table = dict(zip(COLUMNS, (customers, products, sales), strict=True))
    return build_workbook(
        {table: [columns, *rows_by_table[table]] for table, columns in COLUMNS.items()},
        **options,
    )


SIMPLE_WORKBOOK = build_shop_workbook(
    [[2, "Ana", "ana@example.com", "Calle 1"], [50, "Eva", None, None]],
    [[10, "Yerba", 100, "Almacén"]],
    [[1, 2, 10, date(2023, 1, 1), 2, 200], [950, 50, 10, date(2023, 2, 1), 1, 100.5]],
)

EDGE_CASE_WORKBOOK = build_workbook(
    {
        "notas": [["nota", 5, "nota", True], ["libre", None, 1], [False]],
        "ventas": [
            [
                "monto_total",
                "fecha",
                "venta_id",
                "extra.`x`",
                "venta_id",
                "producto_id",
                "Fecha",
                "cliente_id",
            ],
            [
                10.505,
                RawXml('<c s="2"><v>43465.75</v></c>'),
                9007199254740993,
                1,
                5,
                " 10 ",
                1,
                "2.0",
            ],
            [
                RawXml('<c s="3"><f>A1</f><v>7</v></c>'),
                44927,
                RawXml('<c t="e"><v>#N/A</v></c>'),
                True,
                None,
                2.5,
            ],
            RawXml('<row r="7"><c r="A7" s="1"/></row>'),
            RawXml(
                '<row r="9"><c r="B9" t="d"><v>2023-03-04T05:06:07</v></c>'
                '<c><v>1</v></c><c r="AB9"><v>3</v></c></row>'
            ),
            [
                RawXml('<c s="4"><v>1.5E+3</v></c>'),
                "2023-05-06 07:08:09",
                RawXml("<c><v>1E+2</v></c>"),
                None,
                None,
                True,
            ],
        ],
        "productos": [COLUMNS["productos"]],
        "clientes": [
            ["cliente_id", RawXml('<c t="s"><v>0</v></c>'), "email "],
            [2, RawXml('<c t="s"><v>1</v></c>'), "x"],
            [None, RawXml('<c t="str"><f>A1</f><v>a_x000D_b</v></c>')],
            [51, 12345],
        ],
    },
    shared="<si><t>nombre</t></si><si><r><t>An</t></r><r><t>ita</t></r><rPh><t>hint</t></rPh></si>",
    epoch_1904=True,
)

_WORKBOOK_CONTENTS = [
    SIMPLE_WORKBOOK,
    EDGE_CASE_WORKBOOK,
    SIMPLE_WORKBOOK,
    build_workbook({"clientes": [COLUMNS["clientes"], [60, "Sola"]]}),
    build_workbook(
        {"clientes": [], "productos": [], "Ventas": [COLUMNS["ventas"], [1]]}
    ),
    build_workbook({"productos ": [], "ventas": [COLUMNS["ventas"], [960]]}),
    b"",
    SIMPLE_WORKBOOK[:400],
    b"caja;total\n1;2\n",
    build_zip({"leeme.txt": "no workbook"}),
    build_shop_workbook([[61, "Perdida"]], sales=[[970], RawXml("<row><c>")]),
]
WORKBOOKS = [
    (index - 1, "../_same name.xlsx", f"2025-01-{20 - index // 2} 08:00:00.25", content)
    for index, content in enumerate(_WORKBOOK_CONTENTS)
]

_SALES_HEADER = ",".join(COLUMNS["ventas"])
_CSV_CONTENTS = [
    (
        "clientes",
        '\N{BOM}a,b,c,d\r\n1,"Ana, ""A""",,"uno\r\ndos\ntres"\r\n\r\n2, b\\ ,"",\r\n#3,c,d,e\r\n4,c,d,e',
    ),
    (
        "clientes",
        'a,b,c,d\n\n1,too few\n1,2,3,4,too many\n""\n  \n,,,\n5,"a\r\nb",c,d\n5,"a\r\nb",c,d\n',
    ),
    ("productos", 'a,b,c,d\n1,Yerba,"10.505",x\n2,Termo,"10,50",x\n3,Mate, ,x\n'),
    (
        "ventas",
        f"{_SALES_HEADER}\r\n1,2,3,2023-01-01 10:00:00, 4 ,5\r\n{_SALES_HEADER}\r\n2,,,2023-02-30,1,\r\n",
    ),
    ("ventas", ""),
    ("ventas", _SALES_HEADER),
    ("Ventas", f"{_SALES_HEADER}\n1,2,3,2023-01-01,4,5\n"),
]
CSV_FILES = [
    (index, table, "2025-01-01 08:00", content)
    for index, (table, content) in enumerate(_CSV_CONTENTS)
]

TABLES = {
    "clientes": CUSTOMERS,
    "productos": PRODUCTS,
    "ventas": SALES,
    "clientes_entrantes": INCOMING_CUSTOMERS,
    "productos_entrantes": INCOMING_PRODUCTS,
    "ventas_entrantes": INCOMING_SALES,
    "libros": WORKBOOKS,
    "archivos_csv": CSV_FILES,
    "filas_texto": STAGING_ROWS,
    "solicitudes": REQUESTS,
}
