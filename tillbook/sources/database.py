"""Parallel JDBC reads and writes for SQL database tables.

Executors only write to staging tables. A single database transaction then copies the rows to the target,
so readers never see a partial load and a failed load changes nothing. Target tables are never dropped or
renamed, which preserves their primary keys, foreign keys, indexes and grants.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from tillbook import files
from tillbook.frames import create_empty_df
from tillbook.schema import MAX_LENGTHS, TableSpec
from tillbook.scratch import create_run_folder, is_local_mode
from tillbook.sources.tables import conform_to_schema

URL_VARIABLE = "TILLBOOK_JDBC_URL"
USER_VARIABLE = "TILLBOOK_JDBC_USER"
PASSWORD_VARIABLE = "TILLBOOK_JDBC_PASSWORD"
URL_SETTING = "spark.tillbook.jdbc.url"
CONNECTIONS_SETTING = "spark.tillbook.jdbc.connections"

_STAGING_ATTEMPTS = 3

# Tracks the named appends already committed to each table.
_LEDGER_TABLE = "tillbook_appends"
# Suffix for generated columns that exist only to make a unique constraint respect trailing spaces.
_EXACT_SUFFIX = " (exact)"

# SQLSTATE codes for a missing table in PostgreSQL, MySQL and Db2, and for a missing table or schema in Derby.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "42S02", "42704", "42X05", "42Y07"}


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection properties and read/write parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8
    batch_rows: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the session or environment, if any."""
        url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_VARIABLE)
        credentials = {
            "user": os.environ.get(USER_VARIABLE),
            "password": os.environ.get(PASSWORD_VARIABLE),
        }
        properties = {name: value for name, value in credentials.items() if value}
        num_connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.readers)))
        return (
            cls(spark, url, properties, num_connections, num_connections)
            if url
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database in a local session's JVM, for testing. It opens no port."""
        if not is_local_mode(spark):
            raise ValueError(
                f"executors cannot see an embedded database: set {URL_SETTING} or {URL_VARIABLE}"
            )
        folder = files.get_uri_path(create_run_folder(spark, "database"))
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/data;create=true")

    @classmethod
    def default(cls, spark: SparkSession) -> Database:
        """Return the configured database, falling back to a new embedded one."""
        return cls.configured(spark) or cls.embedded(spark)

    def _connect(self) -> closing:
        """Open a connection through the driver JVM, for statements Spark's JDBC source does not support."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @cached_property
    def _naming(self) -> tuple[str, int]:
        """The database's identifier quote character and maximum column name length."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            return (
                metadata.getIdentifierQuoteString(),
                metadata.getMaxColumnNameLength() or 128,
            )

    def _column_name(self, name: str) -> str:
        """Sanitize a column name: truncate it and add a hash if it is empty, too long or ends in whitespace."""
        if name.rstrip() == name and 0 < len(name.encode()) <= self._naming[1]:
            return name
        return f"{name[:12]}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"

    def _quote(self, *columns: str) -> str:
        quote = self._naming[0]
        return ", ".join(
            quote + self._column_name(column).replace(quote, quote * 2) + quote
            for column in columns
        )

    @property
    def _like_derby(self) -> bool:
        """Whether the dialect ignores trailing spaces in comparisons, uses CLOB for long text and lacks LIMIT."""
        return self.url.startswith(("jdbc:derby:", "jdbc:db2:"))

    def _column(self, column: StructField) -> str:
        text_type = "CLOB" if self._like_derby else "TEXT"
        type_overrides = {
            "STRING": text_type,
            "DOUBLE": "DOUBLE PRECISION",
            "TIMESTAMP_NTZ": "TIMESTAMP",
        }
        spark_type = column.dataType.simpleString().upper()
        return (
            f"{self._quote(column.name)} {type_overrides.get(spark_type, spark_type)}"
        )

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _numbers(self, query: str) -> list[int | None]:
        """Return the first row of a query result as integers, or an empty list if there are no rows."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(query)
            indices = (
                range(1, result_set.getMetaData().getColumnCount() + 1)
                if result_set.next()
                else ()
            )
            return [
                (
                    None
                    if result_set.getObject(index) is None
                    else result_set.getLong(index)
                )
                for index in indices
            ]

    def columns(self, table: str) -> list[str]:
        """Return a table's column names, or an empty list if it does not exist.

        Other errors propagate so they are not mistaken for an empty table.
        """
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            try:
                metadata = cursor.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                    return []
                raise
            names = [
                metadata.getColumnLabel(index + 1)
                for index in range(metadata.getColumnCount())
            ]
        return [name for name in names if not name.endswith(_EXACT_SUFFIX)]

    def has_table(self, table: str) -> bool:
        return bool(self.columns(table))

    def _spelling(self, spec: TableSpec) -> dict[str, str]:
        """Map declared columns to their database names, if present. Externally created tables may use uppercase."""
        existing_cols = self.columns(spec.name)
        name_lookup = {name.lower(): name for name in existing_cols} | {
            name: name for name in existing_cols
        }
        return {name: name_lookup[name] for name in spec.columns if name in name_lookup}

    def _respelled(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        column_mapping = self._spelling(spec)
        return df.toDF(*(column_mapping.get(name, name) for name in df.columns))

    def _has_primary_key(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            with closing(
                metadata.getPrimaryKeys(None, connection.getSchema(), stored_name)
            ) as keys:
                return keys.next()

    def value_counts(self, table: str, columns: list[str]) -> list[int]:
        """Return a table's row count, followed by the non-null count of each given column."""
        count_exprs = [
            f"COUNT(CASE WHEN {self._quote(name)} IS NOT NULL THEN 1 END)"
            for name in columns
        ]
        return self._numbers(
            f"SELECT {', '.join(['COUNT(*)', *count_exprs])} FROM {table}"
        )

    def _ranges(self, table: str, key: str) -> list[str]:
        """Build disjoint partition predicates covering all rows: null keys, plus key ranges of similar row count.

        Boundaries are found by paging through the key's index, so outlier keys do not skew the partitions.
        """
        (row_count,) = self._numbers(f"SELECT COUNT({key}) FROM {table}")
        offset, boundaries = max(-(-row_count // self.readers) - 1, 0), []
        limit_clause = (
            f"OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
            if self._like_derby
            else f"LIMIT 1 OFFSET {offset}"
        )
        for _ in range(self.readers - 1):
            seek_predicate = (
                f"{key} > {boundaries[-1]}" if boundaries else f"{key} IS NOT NULL"
            )
            boundaries += self._numbers(
                f"SELECT {key} FROM {table} WHERE {seek_predicate} ORDER BY {key} {limit_clause}"
            )
        if not boundaries:
            return ["1 = 1"]
        range_predicates = [
            f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(boundaries)
        ]
        return [
            f"{key} IS NULL",
            f"{key} <= {boundaries[0]}",
            *range_predicates,
            f"{key} > {boundaries[-1]}",
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, partitioned by key range. A missing table reads as empty.

        Filters and column pruning are pushed down to the database.
        """
        if not (
            quoted_cols := {
                name: self._quote(stored_name)
                for name, stored_name in self._spelling(spec).items()
            }
        ):
            return create_empty_df(self.spark, spec.schema)
        predicates = (
            self._ranges(spec.name, quoted_cols[spec.key])
            if spec.key in quoted_cols
            else ["1 = 1"]
        )
        subquery = (
            f"(SELECT {', '.join(quoted_cols.values())} FROM {spec.name}) declared"
        )
        properties = {"fetchsize": str(self.batch_rows), **self.properties}
        df = self.spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=properties
        )
        return conform_to_schema(df.toDF(*quoted_cols), spec)

    def create_with_rules(self, spec: TableSpec) -> None:
        """Create a table if it does not exist, with primary key, foreign key, not-null and unique constraints."""
        if self.has_table(spec.name):
            return
        definitions = []
        for column in spec.schema:
            column_ddl = self._column(column)
            if column.name in MAX_LENGTHS:
                # Derby measures length in UTF-16 code units, and a code point may need two.
                column_ddl = f"{self._quote(column.name)} VARCHAR({MAX_LENGTHS[column.name] * (1 + self._like_derby)})"
            definitions.append(
                f"{column_ddl} NOT NULL"
                if column.name in (spec.key, *spec.required)
                else column_ddl
            )
        for name in spec.unique:
            if self._like_derby:
                definitions.append(
                    f"{self._quote(name + _EXACT_SUFFIX)} GENERATED ALWAYS AS ({self._quote(name)} || '.')"
                )
            definitions.append(
                f"UNIQUE ({self._quote(name + _EXACT_SUFFIX if self._like_derby else name)})"
            )
        definitions.append(f"PRIMARY KEY ({self._quote(spec.key)})")
        definitions += [
            f"FOREIGN KEY ({self._quote(parent.key)}) REFERENCES {parent.name}"
            for parent in spec.parents
        ]
        self.execute(f"CREATE TABLE {spec.name} ({', '.join(definitions)})")

    @contextmanager
    def _staged(self, df: DataFrame, expected_count: int) -> Iterator[str]:
        """Write `df` to a new staging table with positional column names, yield its name and drop it on exit.

        A task lost after committing but before reporting success is retried and writes duplicate rows.
        The row count check detects this, and the write is retried with a new table.
        """
        positional_df = df.toDF(*map(str, range(len(df.columns))))
        writer = positional_df.repartition(self.writers).write.options(
            batchsize=self.batch_rows
        )
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex[:16]}"
            try:
                writer.jdbc(self.url, staging_table, properties=dict(self.properties))
                if self.value_counts(staging_table, []) == [expected_count]:
                    yield staging_table
                    return
            finally:
                if self.has_table(staging_table):
                    self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"the database did not receive exactly {expected_count} rows in {_STAGING_ATTEMPTS} attempts"
        )

    def _inserting(
        self, spec: TableSpec, df: DataFrame, staging_table: str
    ) -> list[str]:
        """Build the statements that insert staged rows, creating the target table or missing columns first."""
        insert_sql = f"INSERT INTO {spec.name} ({self._quote(*df.columns)}) SELECT * FROM {staging_table}"
        if existing_cols := self.columns(spec.name):
            new_cols = [
                column
                for column in df.schema
                if self._column_name(column.name) not in existing_cols
            ]
            return [
                *(
                    f"ALTER TABLE {spec.name} ADD COLUMN {self._column(column)}"
                    for column in new_cols
                ),
                insert_sql,
            ]
        create_sql = (
            f"CREATE TABLE {spec.name} ({', '.join(map(self._column, df.schema))})"
        )
        return [
            create_sql,
            insert_sql,
            f"CREATE INDEX {spec.name}_by_id ON {spec.name} ({self._quote(spec.key)})",
        ]

    def replace_together(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Overwrite the rows and columns of several tables, given in load order.

        Uses a single transaction, as required by the foreign keys between them.
        """
        with ExitStack() as stack:
            statements = [
                f"DELETE FROM {spec.name}"
                for spec in reversed(tables)
                if self.has_table(spec.name)
            ]
            for spec in tables:
                df = self._respelled(spec, tables[spec])
                statements += self._inserting(
                    spec, df, stack.enter_context(self._staged(df, df.count()))
                )
                obsolete_cols = set(self.columns(spec.name)) - set(
                    map(self._column_name, df.columns)
                )
                statements += [
                    f"ALTER TABLE {spec.name} DROP COLUMN {self._quote(name)}"
                    for name in obsolete_cols
                ]
            if self.has_table(_LEDGER_TABLE):
                statements += [
                    f"DELETE FROM {_LEDGER_TABLE} WHERE table_name = '{spec.name}'"
                    for spec in tables
                ]
            self.execute(*statements)

    def replace(self, spec: TableSpec, df: DataFrame) -> int:
        """Create or overwrite a table and return the number of rows written. Empty input is a no-op."""
        if row_count := df.count():
            self.replace_together({spec: df})
        return row_count

    def append(
        self, spec: TableSpec, df: DataFrame, idempotency_key: str | None = None
    ) -> int:
        """Append rows to a table, creating it if needed, and return the number of rows appended.

        If given, `idempotency_key` is recorded in the same transaction, so retries do not insert duplicates.
        """
        digest = (
            idempotency_key and hashlib.sha256(idempotency_key.encode()).hexdigest()
        )
        if digest and (ledger_row := self._appended_before(spec, digest)):
            return ledger_row[0]
        if row_count := df.count():
            ledger_inserts = (
                [
                    f"INSERT INTO {_LEDGER_TABLE} VALUES ('{spec.name}', '{digest}', {row_count})"
                ]
                if digest
                else []
            )
            with self._staged(df, row_count) as staging_table:
                self.execute(
                    *self._inserting(spec, self._respelled(spec, df), staging_table),
                    *ledger_inserts,
                )
        return row_count

    def _appended_before(self, spec: TableSpec, digest: str) -> list[int]:
        if not self.has_table(_LEDGER_TABLE):
            columns = "table_name VARCHAR(64) NOT NULL, digest CHAR(64) NOT NULL, appended BIGINT"
            self.execute(
                f"CREATE TABLE {_LEDGER_TABLE} ({columns}, PRIMARY KEY (table_name, digest))"
            )
        return self._numbers(
            f"SELECT appended FROM {_LEDGER_TABLE} WHERE table_name = '{spec.name}' AND digest = '{digest}'"
        )

    def _merging(
        self, spec: TableSpec, updates_df: DataFrame, staging_table: str
    ) -> list[str]:
        column_mapping = {
            self._quote(name): f"arrived.{self._quote(str(index))}"
            for index, name in enumerate(updates_df.columns)
        }
        key = self._quote(updates_df.columns[0])
        key_in_staging = (
            f"{key} IN (SELECT {column_mapping[key]} FROM {staging_table} arrived)"
        )
        if not self._has_primary_key(spec.name):
            deletes = (
                [f"DELETE FROM {spec.name} WHERE {key_in_staging}"]
                if self.has_table(spec.name)
                else []
            )
            return deletes + self._inserting(spec, updates_df, staging_table)
        # Foreign keys may reference these rows, so update them in place.
        join_condition = f"{column_mapping[key]} = {spec.name}.{key}"
        source_clause = f"FROM {staging_table} arrived WHERE {join_condition}"
        assignments = [
            f"{name} = (SELECT {source_col} {source_clause})"
            for name, source_col in column_mapping.items()
            if name != key
        ]
        return [
            f"UPDATE {spec.name} SET {', '.join(assignments)} WHERE {key_in_staging}",
            f"INSERT INTO {spec.name} ({', '.join(column_mapping)}) SELECT * FROM {staging_table} arrived "
            f"WHERE NOT EXISTS (SELECT 1 FROM {spec.name} WHERE {join_condition})",
        ]

    def upsert(self, spec: TableSpec, updates_df: DataFrame) -> int:
        """Upsert `updates_df`, which must have one row per key. Rows with other keys are left unchanged."""
        updates_df = self._respelled(spec, updates_df.select(spec.columns))
        if row_count := updates_df.count():
            with self._staged(updates_df, row_count) as staging_table:
                self.execute(
                    f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({self._quote('0')})"
                )
                self.execute(*self._merging(spec, updates_df, staging_table))
        return row_count
