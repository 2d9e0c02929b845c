"""Writers whose output a later job can read back.

Each writer returns the written data read back from storage, so that a job's result is what
was stored and the computation before the write runs once. Writers never replace existing
files: the target folder must not exist yet.

Delimited text keeps tabs, newlines and carriage returns inside quoted values and tells the
empty string from NULL. NULL is written as ``\\N``; a text value of that form gets one more
backslash, which reading takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXT_OPTIONS = {
    "quote": '"', "escape": '"', "nullValue": "\\N", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _write(df: DataFrame, path: str, sep: str) -> None:
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    df = df.withColumns({c: F.when(F.col(c).rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), F.col(c)))
                         .otherwise(F.col(c)) for c in texts})
    (df.write.mode("errorifexists").options(**_TEXT_OPTIONS).option("sep", sep)
     .option("emptyValue", '""').csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Delimited text written by these sinks. Records may span lines (quoted newlines)."""
    df = (spark.read.schema(schema).options(**_TEXT_OPTIONS).option("sep", sep)
          .option("multiLine", True).csv(path))
    texts = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 2**31 - 1))
                           .otherwise(F.col(c)) for c in texts})


def sink_key_value(df: DataFrame, path: str, sep: str = "\t") -> DataFrame:
    """Flat fields as delimited text part files (one per partition), with no header.

    Text has no types, so the stored rows are read back with the frame's own schema."""
    schema = _ddl(df)
    _write(df, path, sep)
    return read_delimited(df.sparkSession, path, schema, sep)


def sink_single_file(df: DataFrame, path: str, order: list[Column | str] | None = None,
                     sep: str = "\t") -> DataFrame:
    """One delimited text file, optionally sorted; for reports small enough for one writer.

    Only the finished rows go to the one writer, which sorts them; the work before stays parallel.
    """
    schema = _ddl(df)
    out = df.repartition(1)
    _write(out.sortWithinPartitions(*order) if order else out, path, sep)
    back = read_delimited(df.sparkSession, path, schema, sep)
    return back.orderBy(*order) if order else back


def sink_text_lines(df: DataFrame, path: str) -> None:
    """A single string column as plain text lines."""
    df.write.mode("errorifexists").text(path)
