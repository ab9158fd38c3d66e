"""Decoders from field text to the Spark types of Avro primitive fields.

Each decoder comes as a pair of expressions: the decoded ``value`` (null when
the text does not decode) and ``valid``.  Strict jobs turn an invalid value
into a task failure with :func:`strict`; quarantine and profiling jobs use
``valid`` directly.  All of it is built-in Spark SQL, so the decoders run in
whole-stage generated code.

Decoding rules:

* ``string``  the text unchanged (spaces, case, Unicode, empty kept).
* ``int`` / ``long``  optional ``+``/``-`` then ASCII digits, nothing else, in
  range.  Leading zeros are fine; padding, fractions and exponents are not.
  (Spark's own cast trims spaces, so a pattern guards it.)
* ``boolean``  true only for ``true`` in any ASCII letter case, everything
  else false (``yes``, ``1``, ``Y``, padded ``true``).  Never fails.
* ``double`` / ``float``  decimal or scientific notation, or NaN/Infinity,
  each with an optional sign; surrounding white space allowed.  The value is
  the nearest double or single-precision float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
BOOLEAN_TRUE = r"^(?i:true)\z"
# Java's notion of surrounding white space for number parsing: any char <= U+0020.
_WS = r"[\x00-\x20]*"
_NUMBER = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
DECIMAL_TEXT = rf"^{_WS}({_NUMBER}){_WS}\z"

# Avro primitive type -> Spark SQL type name.
SPARK_TYPE = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "boolean": "boolean",
    "float": "float",
    "double": "double",
}


def _integer(text: Column, spark_type: str) -> tuple[Column, Column]:
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(spark_type))
    return value, value.isNotNull()


def _floating(text: Column, spark_type: str) -> tuple[Column, Column]:
    # One regex evaluation: the extract is empty exactly when there is no match.
    core = F.nullif(F.regexp_extract(text, DECIMAL_TEXT, 1), F.lit(""))
    value = core.try_cast(spark_type)
    return value, value.isNotNull()


def decode_string(text: Column) -> tuple[Column, Column]:
    return text, F.lit(True)


def decode_int(text: Column) -> tuple[Column, Column]:
    return _integer(text, "int")


def decode_long(text: Column) -> tuple[Column, Column]:
    return _integer(text, "bigint")


def decode_boolean(text: Column) -> tuple[Column, Column]:
    return F.coalesce(text.rlike(BOOLEAN_TRUE), F.lit(False)), F.lit(True)


def decode_double(text: Column) -> tuple[Column, Column]:
    return _floating(text, "double")


def decode_float(text: Column) -> tuple[Column, Column]:
    return _floating(text, "float")


DECODERS = {
    "string": decode_string,
    "int": decode_int,
    "bigint": decode_long,
    "boolean": decode_boolean,
    "double": decode_double,
    "float": decode_float,
}


def decode(text: Column, spark_type: str, empty_as_null: bool = False) -> tuple[Column, Column]:
    """``(value, valid)`` for ``text`` decoded as ``spark_type``.

    With ``empty_as_null`` an empty text (or a missing field, null) decodes to
    null and counts as valid; this is how optional union branches and header
    feeds treat empty fields.
    """
    value, valid = DECODERS[spark_type](text)
    if empty_as_null:
        missing = text.isNull() | (text == "")
        value = F.when(~missing, value)
        valid = missing | valid
    return value, valid


def decode_union(text: Column, spark_type: str) -> tuple[Column, Column]:
    """Optional union field decoded by its resolved branch: empty text is null
    unless the branch is a string."""
    return decode(text, spark_type, empty_as_null=spark_type != "string")


def valid_as(text: Column, type_name: Column) -> Column:
    """Validity of ``text`` for a type given per row as a Spark type name
    (used where one plan serves feeds with different schemas)."""
    expr = F.lit(True)
    for name in ("int", "bigint", "double", "float"):
        expr = F.when(type_name == name, decode(text, name)[1]).otherwise(expr)
    return expr


def strict(value: Column, valid: Column, message: Column) -> Column:
    """``value`` when ``valid``, otherwise fail the task with ``message``."""
    return F.when(valid, value).otherwise(F.raise_error(message))
