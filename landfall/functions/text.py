"""Quote-aware splitting of delimited text into fields and records.

Everything here returns a Spark ``Column`` built from JVM-side expressions
(``regexp_extract_all``, ``transform``, ``array_join``), so the work runs inside
the executors with no Python in the data path.

Dialect: fields are separated by a one-character delimiter.  A field that
starts with ``"`` is quoted: it ends at the next quote that is not doubled,
``""`` stands for one quote, delimiters and line breaks inside are text, and
spaces or tabs after the closing quote are dropped.  Any other field runs to
the next delimiter and is taken literally.  Text that breaks these rules
(an unclosed quote, text after a closing quote) is malformed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
BOM = "﻿"


def _class_escape(ch: str) -> str:
    """Escape one character for use inside a regex character class."""
    return "\\" + ch if ch in "\\]^-[" else ch


def field_token_pattern(delimiter: str = "|") -> str:
    """Regex whose successive matches (group 1) are the raw fields of
    ``line + delimiter``; matching stops at the first malformed field."""
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"unsupported delimiter {delimiter!r}")
    d = _class_escape(delimiter)
    lit = re.escape(delimiter)
    return rf'\G("(?:[^"]++|"")*+"[ \t]*+|[^"{d}][^{d}]*+|){lit}'


def record_token_pattern(delimiter: str = "|") -> str:
    """Regex whose successive matches (group 1) are whole records of a file,
    each with its terminator (LF, CRLF or CR outside quotes)."""
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"unsupported delimiter {delimiter!r}")
    d = _class_escape(delimiter)
    lit = re.escape(delimiter)
    field = rf'(?:"(?:[^"]++|"")*+"[ \t]*+|[^"{d}\r\n][^{d}\r\n]*+|)'
    return rf"\G(?!\z)({field}(?:{lit}{field})*+(?:\r\n|\n|\r|\z))"


def raw_field_tokens(line: Column, delimiter: str = "|") -> Column:
    """Raw (still quoted) field tokens of ``line``; see :func:`fields_from_tokens`.

    A line without any quote character is a plain delimiter split (every
    field unquoted and literal), which skips the quote-aware pattern.
    """
    quoted = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(field_token_pattern(delimiter)), 1
    )
    plain = F.split(line, re.escape(delimiter), -1)
    return F.when(line.contains(QUOTE), quoted).otherwise(plain)


def unquote(token: Column) -> Column:
    """The value of one raw field token (scalar; runs in generated code)."""
    return _unquote(token)


def _unquote(token: Column) -> Column:
    trimmed = F.rtrim(token, F.lit(" \t"))
    inner = F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)
    return F.when(token.startswith(QUOTE), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
        token
    )


def checked_tokens(line: Column, tokens: Column, delimiter: str = "|") -> Column:
    """The raw tokens when they cover the whole line, else null (malformed)."""
    return F.when(F.array_join(tokens, delimiter) == line, tokens)


def fields_from_tokens(line: Column, tokens: Column, delimiter: str = "|") -> Column:
    """Field values from raw tokens; null when the tokens do not cover the
    whole line (the line is malformed)."""
    return F.when(
        F.array_join(tokens, delimiter) == line, F.transform(tokens, _unquote)
    )


def split_fields(line: Column, delimiter: str = "|") -> Column:
    """Variable-width ``array<string>`` of field values, null when malformed.

    Evaluates the split regex twice when used as one expression; DataFrame
    code should prefer :func:`landfall.operators.fields.with_fields`, which
    materialises the tokens once.
    """
    return fields_from_tokens(line, raw_field_tokens(line, delimiter), delimiter)


def needs_quoting(field: Column, delimiter: str = "|") -> Column:
    """True when a field must be quoted to survive a split: it holds the
    delimiter, a quote, CR or LF."""
    d = _class_escape(delimiter)
    return field.rlike(rf'["{d}\r\n]')


def quote_minimal(field: Column, delimiter: str = "|") -> Column:
    """The field as written by a minimal-quoting writer."""
    return F.when(
        needs_quoting(field, delimiter),
        F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(field)


def join_fields(fields: Column, delimiter: str = "|", quote: str = "minimal") -> Column:
    """One delimited line from an array of fields.

    ``quote="none"`` writes every field raw; ``"minimal"`` quotes exactly the
    fields that contain the delimiter, a quote, CR or LF, doubling inner
    quotes, so that :func:`split_fields` gives the same fields back.  A null
    element is written as an empty field.
    """
    if quote == "none":
        return F.array_join(fields, delimiter, "")
    if quote != "minimal":
        raise ValueError(f"quote must be 'minimal' or 'none', not {quote!r}")
    return F.array_join(
        F.transform(fields, lambda x: F.coalesce(quote_minimal(x, delimiter), F.lit(""))),
        delimiter,
    )


def strip_bom(text: Column) -> Column:
    """Text without one leading byte-order mark (U+FEFF)."""
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def raw_record_tokens(content: Column, delimiter: str = "|") -> Column:
    """Records of a whole file, each still carrying its terminator."""
    return F.regexp_extract_all(content, F.lit(record_token_pattern(delimiter)), 1)


def records_from_tokens(content: Column, tokens: Column) -> Column:
    """Records without terminators; null when the file cannot be cut (the
    tokens do not cover the whole content)."""

    def drop_terminator(t: Column) -> Column:
        n = F.length(t)
        return (
            F.when(t.endswith("\r\n"), F.substring(t, F.lit(1), n - 2))
            .when(t.endswith("\n") | t.endswith("\r"), F.substring(t, F.lit(1), n - 1))
            .otherwise(t)
        )

    return F.when(F.array_join(tokens, "") == content, F.transform(tokens, drop_terminator))


def split_lines(content: Column) -> Column:
    """Physical lines of a file: cut at LF, CRLF or lone CR, quotes ignored.

    A terminator at the very end starts no further line and an empty file has
    no lines.  The caller strips a byte-order mark first if wanted.
    """
    body = F.regexp_replace(content, r"(?:\r\n|\n|\r)\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"\r\n|\n|\r", -1)
    )
