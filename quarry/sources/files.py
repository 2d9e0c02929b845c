"""Readers for text, delimited, CSV and JSON files, and for Parquet tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def scan_text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line (``value``) of a text file or folder; optionally the source file."""
    df = spark.read.text(path)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file"), "value")
    return df


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and whole content."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))


def scan_glob(spark: SparkSession, folder: str, pattern: str, schema: StructType | str | None = None,
              fmt: str = "text", **options) -> DataFrame:
    """Only the files in ``folder`` whose name matches ``pattern``, read as one table."""
    reader = spark.read.format(fmt).option("pathGlobFilter", pattern)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(folder)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             header: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Quote-aware delimited text with an explicit schema (never inferred)."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("quote", '"').option("escape", '"').option("mode", mode).csv(path))


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str) -> DataFrame:
    """Plain split on a separator of one or more characters, with no quoting."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("mode", "PERMISSIVE").csv(path))


def scan_with_header(spark: SparkSession, path: str, schema: StructType | str,
                     sep: str = ",", quote: str = "", null: str = "\\N") -> DataFrame:
    """Typed text table whose first line is a header; fields are bound by position, and
    ``null`` reads as NULL. Without ``quote``, quotation marks are ordinary characters."""
    return (spark.read.schema(schema).option("sep", sep).option("header", True)
            .option("enforceSchema", True).option("quote", quote).option("escape", quote or "\\").option("nullValue", null)
            .option("multiLine", bool(quote)).option("mode", "PERMISSIVE").csv(path))


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the nested schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
