"""Records that may span lines, cut from files held one line per row.

A quoted field may hold line breaks, so a record can continue over several
physical lines.  Rebuilding each file as one string and cutting it puts a
whole file in one task; this module finds the same records while every step
stays bounded by a chunk of a file or by one record.

At the start of every line the parser is either outside quotes (the line
starts a record) or inside a quoted field (the line continues one).  Each
line is parsed once for each of the two starting states.  For a file that
can be cut, a line's effect on the state is constant, identity or swap (a
starting state that makes the line malformed cannot occur on the file's
actual path), so the state at a line is the value after the last
constant-effect line, flipped once per swap since: window functions over
the lines of a chunk of the file, carried across the file's chunks by the
same rule over one summary row per chunk.  Records are then assembled by
grouping their line pieces, which is bounded by the record's size.

The result equals cutting the file rebuilt as its lines joined by LF
(:func:`landfall.operators.records.scan_files` then
:func:`landfall.operators.records.explode_records`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import _class_escape, strip_bom

CHUNK_BYTES = 1 << 20
OUT, IN, ERR = 0, 1, 2


def _patterns(delimiter: str) -> tuple[str, str]:
    d = _class_escape(delimiter)
    lit = re.escape(delimiter)
    field = rf'(?:"(?:[^"]++|"")*+"[ \t]*+|[^"{d}\r][^{d}\r]*+|)'
    open_field = r'"(?:[^"]++|"")*+\z'
    token = rf"\G(?!\z)((?:{field}{lit})*+(?:{open_field}|{field}(?:\r|\z)))"
    is_open = rf"^(?:{field}{lit})*+{open_field}"
    return token, is_open


def _parse(text: Column, delimiter: str) -> tuple[Column, Column]:
    """(tokens, end state) of one line read from a record start.  Tokens
    keep a trailing CR terminator; the end state is IN when the last token
    leaves a quoted field open, ERR when the line is malformed."""
    token, is_open = _patterns(delimiter)
    toks = F.regexp_extract_all(text, F.lit(token), 1)
    ok = F.array_join(toks, "") == text
    last = F.element_at(toks, -1)
    end = (
        F.when(~ok, F.lit(ERR))
        .when((F.size(toks) > 0) & last.rlike(is_open), F.lit(IN))
        .otherwise(F.lit(OUT))
    )
    return toks, end


def _apply(state: Column, end_out: Column, end_in: Column) -> Column:
    return F.when(state == OUT, end_out).when(state == IN, end_in).otherwise(F.lit(ERR))


def _effect(end_out: Column, end_in: Column) -> tuple[Column, Column, Column]:
    """(is_const, const_value, is_swap) of a transition on the error-free
    path: an ERR branch cannot be taken by a file that can be cut, so the
    other branch decides."""
    const = (end_out == end_in) | (end_out == ERR) | (end_in == ERR)
    value = F.when(end_out == ERR, end_in).otherwise(end_out)
    swap = (end_out == IN) & (end_in == OUT)
    return const, value, swap


def _with_state(df: DataFrame, part: list[str], order: str, const: str, value: str, swap: str,
                starts: dict[str, Column]) -> DataFrame:
    """Add, per start state S in ``starts``, the state before each row of a
    partition that starts in S: the value after the last constant effect
    before the row (else S), flipped once per swap since."""
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__sw", F.coalesce(F.sum(F.col(swap).cast("int")).over(before), F.lit(0)))
    df = df.withColumn("__cv", F.last(F.when(F.col(const), F.col(value)), ignorenulls=True).over(before))
    df = df.withColumn(
        "__cs", F.coalesce(F.last(F.when(F.col(const), F.col("__sw")), ignorenulls=True).over(before), F.lit(0))
    )
    flip = ((F.col("__sw") - F.col("__cs")) % 2) == 1
    for name, start in starts.items():
        base = F.coalesce(F.col("__cv"), start)
        df = df.withColumn(name, F.when(flip, F.lit(1) - base).otherwise(base))
    return df.drop("__sw", "__cv", "__cs")


def cut_line_records(
    lines: DataFrame, delimiter: str = "|", chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """``(records, bad_files)`` for files held as ``path, byte_offset, line``.

    ``records``: ``path, start_offset, idx, record`` for every record of
    every file that can be cut (``start_offset``/``idx`` locate the line and
    token where the record starts, so they order the records of a file).
    ``bad_files``: ``path, reason`` of files that cannot be cut (a malformed
    record, or a quoted field still open at the end of the file).
    """
    body = F.when(F.col("byte_offset") == 0, strip_bom(F.col("line"))).otherwise(F.col("line"))
    x = lines.select("path", "byte_offset", body.alias("t"))
    tok_o, end_o = _parse(F.col("t"), delimiter)
    tok_i, end_i = _parse(F.concat(F.lit('"'), F.col("t")), delimiter)
    x = x.select(
        "path",
        "byte_offset",
        F.floor(F.col("byte_offset") / chunk_bytes).alias("chunk"),
        (F.col("t") == "").alias("empty"),
        F.when(F.col("t") == "", F.array(F.lit(""))).otherwise(tok_o).alias("tok_o"),
        F.when(F.col("t") == "", F.lit(OUT)).otherwise(end_o).alias("end_o"),
        tok_i.alias("tok_i"),
        end_i.alias("end_i"),
    )
    const, value, swap = _effect(F.col("end_o"), F.col("end_i"))
    x = x.select("*", const.alias("const"), value.alias("cval"), swap.alias("swap"))

    # Within a chunk: the state before each line for either start state of
    # the chunk.
    x = _with_state(x, ["path", "chunk"], "byte_offset", "const", "cval", "swap",
                    {"s_if_out": F.lit(OUT), "s_if_in": F.lit(IN)})

    # One row per chunk: its effect for each start state, from its last line;
    # then the state each chunk starts in, by the same rule across chunks.
    after_o = _apply(F.col("s_if_out"), F.col("end_o"), F.col("end_i"))
    after_i = _apply(F.col("s_if_in"), F.col("end_o"), F.col("end_i"))
    chunks = x.groupBy("path", "chunk").agg(
        F.max(F.struct(F.col("byte_offset").alias("at"), after_o.alias("o"), after_i.alias("i"))).alias("last")
    )
    c_const, c_value, c_swap = _effect(F.col("last.o"), F.col("last.i"))
    chunks = chunks.select(
        "path", "chunk", c_const.alias("cc"), c_value.alias("cv"), c_swap.alias("cs"), F.col("last.at").alias("last_at")
    )
    chunks = _with_state(chunks, ["path"], "chunk", "cc", "cv", "cs", {"chunk_start": F.lit(OUT)})
    chunks = chunks.withColumn("file_last", F.max("last_at").over(Window.partitionBy("path")))
    x = x.join(chunks.select("path", "chunk", "chunk_start", "file_last"), ["path", "chunk"])
    x = x.withColumn(
        "state", F.when(F.col("chunk_start") == OUT, F.col("s_if_out")).otherwise(F.col("s_if_in"))
    )
    x = x.withColumn("after", _apply(F.col("state"), F.col("end_o"), F.col("end_i")))

    # A file can be cut when no line errs on its actual path and it does not
    # end inside a quoted field.
    per_file = x.groupBy("path").agg(
        F.max((F.col("after") == ERR).cast("int")).alias("err"),
        F.max(F.struct(F.col("byte_offset").alias("at"), F.col("after").alias("a")))["a"].alias("final"),
    )
    bad_files = per_file.where((F.col("err") == 1) | (F.col("final") != OUT)).select(
        "path",
        F.when(F.col("err") == 1, F.lit("malformed record"))
        .otherwise(F.lit("quoted field open at end of file"))
        .alias("reason"),
    )

    # Record pieces.  Outside quotes every token starts a record; inside, the
    # first token continues the open record, which started at the last token
    # of the nearest earlier line that started any record.
    toks = F.when(F.col("state") == OUT, F.col("tok_o")).otherwise(F.col("tok_i"))
    x = x.withColumn("toks", toks)
    first_new = F.when(F.col("state") == OUT, F.lit(0)).otherwise(F.lit(1))
    opener = F.when(
        F.size("toks") > first_new,
        F.struct(F.col("byte_offset").alias("o"), (F.size("toks") - 1).alias("k")),
    )
    x = x.withColumn("opener", opener)
    before = Window.partitionBy("path", "chunk").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("open_here", F.last("opener", ignorenulls=True).over(before))
    across = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = x.groupBy("path", "chunk").agg(F.max("opener").alias("o"))
    carry = carry.select("path", "chunk", F.last("o", ignorenulls=True).over(across).alias("open_before"))
    x = x.join(carry, ["path", "chunk"]).withColumn("opened", F.coalesce("open_here", "open_before"))

    # An empty last line is the file's final terminator, not a record.
    x = x.where(~(F.col("empty") & (F.col("state") == OUT) & (F.col("byte_offset") == F.col("file_last"))))
    n = F.size("toks")
    pieces = x.select(
        "path", "byte_offset", "state", "after", "opened", n.alias("n"), F.posexplode("toks").alias("k", "tok")
    )
    cont = (F.col("state") == IN) & (F.col("k") == 0)
    text = F.when(cont, F.substr("tok", F.lit(2))).otherwise(F.col("tok"))
    # A trailing CR ends a record, except in a token left open at the end of
    # its line, where it is text inside the quoted field.
    left_open = (F.col("k") == F.col("n") - 1) & (F.col("after") == IN)
    text = F.when(~left_open & text.endswith("\r"), F.regexp_replace(text, "\r\\z", "")).otherwise(text)
    key_o = F.when(cont, F.col("opened.o")).otherwise(F.col("byte_offset"))
    key_k = F.when(cont, F.col("opened.k")).otherwise(F.col("k"))
    pieces = pieces.select(
        "path", key_o.alias("start_offset"), key_k.alias("idx"), F.col("byte_offset").alias("at"), text.alias("text")
    )
    records = pieces.groupBy("path", "start_offset", "idx").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda p: p["text"]), "\n"
        ).alias("record")
    )
    records = records.join(bad_files.select("path"), "path", "left_anti")
    return records, bad_files
