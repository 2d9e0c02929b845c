"""JSON column expressions for event lines.

Lines are parsed once into Spark's VARIANT type, which records the JSON type of every value, so
a field can be accepted only when it was written as a string (or an integer) without a Python
worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"


def parse_json_object(text: Column | str) -> Column:
    """The line as a VARIANT when it is one complete JSON object, else NULL. White space around it
    is allowed; an object that repeats a key is not accepted.

    The parser stops at the end of the first value. What follows it shows when the line is read
    again inside an array and inside an object: only a single value fits both."""
    c = F.col(text) if isinstance(text, str) else text
    v = F.try_parse_json(c)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    alone = (F.try_parse_json(F.concat(F.lit("["), c, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull())
    return F.when(is_object & alone, v)


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_string_field(obj: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else NULL."""
    f = _field(obj, name)
    return F.when(_json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def _written_as_integer(text: Column, name: str) -> Column:
    """True when the field's number has neither a point nor an exponent in the line (VARIANT
    stores 5.0 as it stores 5)."""
    return F.get_json_object(text, f"$.{name}").rlike(r"\A-?[0-9]+\z")


def json_string_or_integer_field(obj: Column, name: str, text: Column) -> Column:
    """A JSON string as written, or a JSON integer as its decimal text, else NULL. ``text`` is the
    line that ``obj`` was parsed from."""
    f = _field(obj, name)
    t = _json_type(f)
    return (F.when(t == "STRING", F.try_variant_get(f, "$", "string"))
            .when(t.rlike(_INTEGER_TYPES) & _written_as_integer(text, name), F.try_variant_get(f, "$", "decimal(38,0)").cast("string")))


def json_epoch_millis_field(obj: Column, name: str, text: Column) -> Column:
    """A JSON integer, or a JSON string of digits, as BIGINT epoch milliseconds, else NULL."""
    f = _field(obj, name)
    t = _json_type(f)
    s = F.try_variant_get(f, "$", "string")
    return (F.when(t.rlike(_INTEGER_TYPES) & _written_as_integer(text, name), F.try_variant_get(f, "$", "bigint"))
            .when((t == "STRING") & s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint")))
