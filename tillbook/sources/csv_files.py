"""Read and write CSV files: comma-separated, UTF-8, with a header and RFC 4180 quoting.

Incoming files are read as text and split into records and fields with Spark's regex functions. Spark's CSV
parser cannot distinguish a quoted CR from a line ending, and a single very wide record fails the whole job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substr,
    when,
)
from pyspark.sql.types import StructType

from tillbook import files
from tillbook.frames import create_empty_df
from tillbook.functions.conversion import (
    parse_as_type,
    is_invalid_for_type,
    concat_matching_names,
)
from tillbook.operators.joins import join_aggregate
from tillbook.schema import TEXT, TableSpec, struct
from tillbook.scratch import materialize
from tillbook.sources.landing import LandingFolder, file_id
from tillbook.sources.published import Export

# Files up to this size are read whole. Larger files are split across tasks and read line by line.
LARGE_FILE_BYTES = 32 * 2**20

# An explicit lineSep stops Spark from normalizing line breaks inside quoted fields.
_DIALECT = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "columnPruning": False,
    "inputBufferSize": 2**16,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _strip_leading_bom_and_newlines(col_name: str) -> Column:
    return ltrim(col_name, lit("\N{BOM}\r\n"))


def _records_from_files(files_df: DataFrame) -> DataFrame:
    records = regexp_extract_all(
        _strip_leading_bom_and_newlines("value"), lit(_RECORD_PATTERN), 0
    )
    numbered_df = files_df.select(
        "archivo", posexplode(records).alias("number", "record")
    )
    return numbered_df.filter(col("number") > 0).drop("number")


def _with_file_running_sum(
    lines_df: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add a running sum of `value` over each file's lines, using per-block sums and offsets."""
    block_keys = ["archivo", "block"]
    block_offset = F.sum("own").over(
        Window.partitionBy("archivo").orderBy("block")
    ) - col("own")
    offsets_df = (
        lines_df.groupBy(block_keys)
        .agg(F.sum(value).alias("own"))
        .select(*block_keys, block_offset.alias("carried"))
    )
    running_sum = col("carried") + F.sum(value).over(
        Window.partitionBy(block_keys).orderBy("line")
    )
    return (
        lines_df.join(offsets_df, block_keys)
        .withColumn(output_col, running_sum)
        .drop("carried")
    )


def _records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Reassemble records from files read in blocks. Only files with multiline records are shuffled."""
    lines_df = materialize(lines_df.withColumn("line", monotonically_increasing_id()))
    quote_count = regexp_count("value", lit('"'))
    position = F.struct("block", "line")
    headers_df = (
        lines_df.filter(_strip_leading_bom_and_newlines("value") != "")
        .groupBy("archivo")
        .agg(
            F.min(position).alias("header"),
            bool_or(quote_count % 2 == 1).alias("has_breaks"),
        )
    )
    lines_df = join_aggregate(lines_df, materialize(headers_df), "archivo").withColumn(
        "is_data", position > col("header")
    )
    starts_record = ((col("quotes") - quote_count) % 2 == 0).cast("int")
    multiline_df = _with_file_running_sum(
        _with_file_running_sum(lines_df.filter("has_breaks"), quote_count, "quotes"),
        starts_record,
        "number",
    )
    sorted_lines = sort_array(collect_list(F.struct(position, "value")))["value"]
    reassembled_df = multiline_df.groupBy("archivo", "number").agg(
        array_join(sorted_lines, "\n").alias("value"),
        bool_and("is_data").alias("is_data"),
    )
    records_df = lines_df.filter(~col("has_breaks")).unionByName(
        reassembled_df, allowMissingColumns=True
    )
    return records_df.filter("is_data").select("archivo", col("value").alias("record"))


def _read_raw_records(landing: LandingFolder, spec: TableSpec) -> DataFrame:
    """Read the raw text of each `record` in a table's files, without its line ending."""
    if not files.exists(f"{landing.uri}/{spec.name}"):
        return create_empty_df(landing.spark, struct(archivo=TEXT, record=TEXT))

    def scan_files(large: bool) -> DataFrame:
        reader = landing.spark.read.options(**landing.scan_options)
        return (
            reader.text(landing.path(spec.name), wholetext=not large, lineSep="\n")
            .filter((col("_metadata.file_size") > LARGE_FILE_BYTES) == large)
            .select(
                "value",
                landing.relative_path(),
                col("_metadata.file_block_start").alias("block"),
            )
        )

    records_df = _records_from_files(scan_files(large=False))
    if landing.largest_file > LARGE_FILE_BYTES:
        records_df = records_df.unionByName(_records_from_lines(scan_files(large=True)))
    record = col("record")
    without_cr = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return records_df.filter(~record.isin("", "\r")).withColumn("record", without_cr)


def _split_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def read_records(landing: LandingFolder, spec: TableSpec) -> DataFrame:
    """Read all CSV records in a table's subfolder, applying the schema by position and adding source columns.

    `outcome` is 'malformed' if the field count is wrong, 'unfit' if a value is invalid for its column type
    (it becomes null and the column is listed in `unfit_columns`), and 'loaded' otherwise. `record` holds the raw
    text for the first two outcomes. Lines may end in LF or CRLF. Empty fields are null, quoted or not.
    """
    string_cols = {
        name: _unquote_field(get("fields", index))
        for index, name in enumerate(spec.columns)
    }
    invalid_col_names = concat_matching_names(
        {
            field.name: is_invalid_for_type(col(field.name), field.dataType)
            for field in spec.schema
        }
    )
    is_malformed = size("fields") != len(spec.columns)
    has_invalid_values = col("unfit_columns") != ""
    return (
        _read_raw_records(landing, spec)
        # Exploding a single-element array stops downstream filters from re-splitting the record for every field.
        .withColumn("fields", explode(array(_split_fields(col("record")))))
        .withColumns(string_cols)
        .withColumn("unfit_columns", when(~is_malformed, invalid_col_names))
        .select(
            file_id().alias("archivo_id"),
            "archivo",
            lit(spec.name).alias("hoja"),
            when(is_malformed, "malformed")
            .when(has_invalid_values, "unfit")
            .otherwise("loaded")
            .alias("outcome"),
            "unfit_columns",
            when(is_malformed | has_invalid_values, col("record")).alias("record"),
            *[
                parse_as_type(col(field.name), field.dataType).alias(field.name)
                for field in spec.schema
            ],
        )
    )


class CsvExport(Export):
    """A folder of CSV files. Each export atomically replaces the previous one.

    Nulls are written as empty fields and empty strings as `""`, so every value round-trips.
    """

    def write(self, rows: DataFrame) -> int:
        """Export rows and return the row count. Sort order is preserved across files in filename order."""
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.options(
            **_WRITE_OPTIONS
        )
        with self.draft() as staged_write:
            writer.csv(staged_write.uri, mode="append")
            return self._keep(staged_write, observation.get["rows"])

    def read(self, schema: StructType) -> DataFrame:
        """Read the current export, or return an empty DataFrame if there is none."""
        if not self.exists:
            return create_empty_df(self.spark, schema)
        # Without a sentinel nullValue, Spark also reads quoted empty strings as null.
        reader = self.spark.read.schema(schema).options(**_READ_OPTIONS)
        return reader.csv(files.literal(self.folder), nullValue=uuid.uuid4().hex)
