"""Databases and typed tables in the session catalog.

Tables are external Parquet tables in a folder of this application under the shared folder;
every load replaces their contents, which this application wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.session import shared_path


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text``, with quotes and backslashes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str) -> None:
    """Create a database in the session catalog if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def create_table(spark: SparkSession, database: str, table: str, schema: StructType,
                 location: str | None = None) -> str:
    """Create ``database.table`` with the given columns and types if it does not exist."""
    create_database(spark, database)
    # By default each application gets its own table folder, so loading a table never replaces
    # files written by another run.
    app = spark.sparkContext.applicationId
    location = location or shared_path(spark, f"warehouse-{app}/{database}.db/{table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) "
              f"USING parquet LOCATION {sql_string(location)}")
    return f"`{database}`.`{table}`"


def load_overwrite(df: DataFrame, table: str) -> DataFrame:
    """Replace a table's contents with ``df`` (columns bound by position) and return the table."""
    df.write.insertInto(table, overwrite=True)
    return df.sparkSession.table(table)


def load_from_files(spark: SparkSession, table: str, path: str) -> None:
    """Replace a table's contents with Parquet files that are already written; columns are found
    by name and further ones are ignored. Nothing is copied or removed."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(path)}")
    spark.catalog.refreshTable(table)


def describe_tables(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per (table_name, column_name) with its 1-based ordinal and lower-case type."""
    rows = []
    for table in tables:
        schema = spark.table(f"`{database}`.`{table}`").schema
        for i, field in enumerate(schema.fields, start=1):
            rows.append((table, field.name, i, field.dataType.simpleString().lower()))
    out = StructType([StructField("table_name", StringType()), StructField("column_name", StringType()),
                      StructField("ordinal", IntegerType()), StructField("data_type", StringType())])
    return spark.createDataFrame(rows, out)
