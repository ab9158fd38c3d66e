"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one standalone statement over the landing tables registered
as views under their names (``feed_specs``, ``feed_lines``, ``feed_files``,
``deliveries``).  The test suite runs them with DuckDB and compares the
results with the Spark jobs as multisets.  The SQL restates the feed dialect
independently of the Spark code: RE2 patterns without anchoring tricks, with
a join-back check that the tokens cover the whole text.
"""

from __future__ import annotations

# A raw field of "line|": quoted (doubled quotes inside, spaces or tabs after
# the closing quote), unquoted (not starting with a quote) or empty.
_FIELD_RE = r'("(?:[^"]|"")*"[ \t]*|[^"|][^|]*|)\|'
_TAB = "chr(9)"


def split_sql(e: str) -> str:
    """Quote-aware split of the text expression ``e``; NULL when malformed."""
    toks = f"regexp_extract_all({e} || '|', '{_FIELD_RE}', 1)"
    unq = (
        f"list_transform({toks}, lambda t: CASE WHEN starts_with(t, '\"') THEN "
        f"replace(substr(rtrim(t, ' ' || {_TAB}), 2, length(rtrim(t, ' ' || {_TAB})) - 2), '\"\"', '\"') "
        f"ELSE t END)"
    )
    return f"(CASE WHEN array_to_string({toks}, '|') = {e} THEN {unq} END)"


_F = r'(?:"(?:[^"]|"")*"[ \t]*|[^"|\r\n][^|\r\n]*|)'
_F1 = r'(?:"(?:[^"]|"")*"[ \t]*|[^"|\r\n][^|\r\n]*)'
_RECORD_RE = (
    rf"({_F}(?:\|{_F})*(?:\r\n|\n|\r)|(?:{_F1}(?:\|{_F})*|{_F}(?:\|{_F})+)$)"
)


def bom_stripped(e: str) -> str:
    return f"(CASE WHEN starts_with({e}, chr(65279)) THEN substr({e}, 2) ELSE {e} END)"


def records_sql(e: str) -> str:
    """Records (terminators removed) of the file text ``e``; NULL when the
    file cannot be cut."""
    c = bom_stripped(e)
    toks = f"regexp_extract_all({c}, '{_RECORD_RE}', 1)"
    strip = f"list_transform({toks}, lambda t: regexp_replace(t, '(\\r\\n|\\n|\\r)$', ''))"
    return f"(CASE WHEN array_to_string({toks}, '') = {c} THEN {strip} END)"


EXPLODED = f"""exploded AS (
  SELECT path, feed, recs, CAST(len(recs) AS BIGINT) AS n
  FROM (SELECT path, feed, {records_sql('content')} AS recs FROM feed_files)
  WHERE recs IS NOT NULL),
records AS (
  SELECT path, feed, n, CAST(i - 1 AS BIGINT) AS pos, recs[i] AS record
  FROM exploded, range(1, CAST(n AS BIGINT) + 1) r(i))"""

_INT_RE = "^[+-]?[0-9]+$"
_NUM_RE = r"^[\x00-\x20]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[\x00-\x20]*$"


def int_sql(e: str, ty: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_matches({e}, '{_INT_RE}') THEN TRY_CAST({e} AS {ty}) END)"


def num_sql(e: str, ty: str = "DOUBLE") -> str:
    return f"(CASE WHEN regexp_matches({e}, '{_NUM_RE}') THEN TRY_CAST(trim({e}, chr(32) || chr(9) || chr(10) || chr(13)) AS {ty}) END)"


def bool_sql(e: str) -> str:
    return f"coalesce(lower({e}) = 'true' AND regexp_matches({e}, '^[A-Za-z]+$'), false)"


def nullif_empty(e: str) -> str:
    return f"NULLIF({e}, '')"


SPLIT_FIELDS = f"SELECT path, byte_offset, {split_sql('line')} AS fields FROM feed_lines"

_PARSED = f"parsed AS (SELECT path, byte_offset, feed, line, {split_sql('line')} AS f FROM feed_lines)"

KEEP_LAST_FIELDS = f"""WITH {_PARSED}
SELECT path, byte_offset, CAST(len(f) AS INTEGER) AS width,
       CASE WHEN len(f) >= 3 THEN list_slice(f, len(f) - 2, len(f)) END AS kept
FROM parsed WHERE f IS NOT NULL"""

KEEP_FIRST_FIELDS = f"""WITH {_PARSED}
SELECT path, byte_offset, CAST(len(f) AS INTEGER) AS width,
       CASE WHEN len(f) >= 3 THEN list_slice(f, 1, 3) END AS kept
FROM parsed WHERE f IS NOT NULL"""

JOIN_FIELDS_MINIMAL = f"""WITH {_PARSED}
SELECT path, byte_offset,
       array_to_string(list_transform(f, lambda x: CASE WHEN regexp_matches(x, '["|\\r\\n]')
           THEN '"' || replace(x, '"', '""') || '"' ELSE x END), '|') AS text
FROM parsed WHERE f IS NOT NULL"""

FIELD_WIDTH_PROFILE = f"""WITH {_PARSED}
SELECT path, feed, CAST(len(f) AS INTEGER) AS width, count(*) AS lines
FROM parsed GROUP BY path, feed, len(f)"""

_MARKER_DETAIL = """marker_detail AS (
  SELECT l.path, l.byte_offset, l.feed, l.line
  FROM feed_lines l JOIN feed_specs s ON l.feed = s.feed AND s.layout = 'marker'
  WHERE NOT coalesce(starts_with(l.line, s.header_prefix), false)
    AND NOT coalesce(starts_with(l.line, s.trailer_prefix), false))"""

DROP_MARKED = f"WITH {_MARKER_DETAIL} SELECT path, byte_offset, feed, line FROM marker_detail"

_HEADER_DATA = """header_lines AS (
  SELECT l.* FROM feed_lines l JOIN feed_specs s ON l.feed = s.feed AND s.layout = 'header'
  WHERE NOT regexp_matches(l.line, '^[ \\t\\n\\x0B\\f\\r]*$')),
header_data AS (
  SELECT path, byte_offset, feed, line FROM header_lines
  QUALIFY byte_offset <> min(byte_offset) OVER (PARTITION BY path))"""

SKIP_HEADER = f"WITH {_HEADER_DATA} SELECT path, byte_offset, feed, line FROM header_data"

SCAN_FILES = """SELECT path, first(feed) AS feed, string_agg(line, chr(10) ORDER BY byte_offset) AS content,
       count(*) AS lines
FROM feed_lines GROUP BY path"""

SCAN_LINES = f"""WITH c AS (SELECT path, {bom_stripped('content')} AS c FROM feed_files),
l AS (SELECT path, CASE WHEN c = '' THEN []::VARCHAR[]
                   ELSE string_split_regex(regexp_replace(c, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r') END AS ls
      FROM c)
SELECT path, CAST(i - 1 AS BIGINT) AS line_no, ls[i] AS line FROM l, range(1, len(ls) + 1) r(i)"""

EXPLODE_RECORDS = f"WITH {EXPLODED} SELECT path, pos, n, record FROM records"


def _trim_sql(use_h: bool, use_t: bool) -> str:
    h = "coalesce(s.header_lines, 0)" if use_h else "0"
    t = "coalesce(s.trailer_lines, 0)" if use_t else "0"
    return f"""WITH {EXPLODED}
SELECT r.path, r.pos, r.record
FROM records r JOIN feed_specs s ON r.feed = s.feed AND s.layout = 'positional' AND s.store = 'feed_files'
WHERE {h} + {t} >= r.n OR (r.pos >= {h} AND r.pos < r.n - {t})"""


TRIM_HEAD = _trim_sql(True, False)
TRIM_TAIL = _trim_sql(False, True)
TRIM_RECORDS = _trim_sql(True, True)

FILE_RECORD_COUNTS = f"""SELECT path, feed, CAST(len({records_sql('content')}) AS BIGINT) AS records,
       CAST(strlen(content) AS BIGINT) AS bytes,
       starts_with(content, chr(65279)) AS bom,
       contains(content, chr(13) || chr(10)) AS crlf,
       (content <> '' AND (ends_with(content, chr(10)) OR ends_with(content, chr(13)))) AS final_newline
FROM feed_files"""

_HEADER_PARSED = f"""{_HEADER_DATA},
hp AS (SELECT path, byte_offset, feed, line, {split_sql('line')} AS f FROM header_data)"""

DECODE_INT = f"""WITH {_HEADER_PARSED}
SELECT path, byte_offset, f[2] AS text, {int_sql('f[2]')} AS value, {int_sql('f[2]')} IS NOT NULL AS valid
FROM hp WHERE f IS NOT NULL AND len(f) >= 2"""

DECODE_DOUBLE = f"""WITH {_HEADER_PARSED}
SELECT path, byte_offset, f[3] AS text, {num_sql('f[3]')} AS value, {num_sql('f[3]')} IS NOT NULL AS valid
FROM hp WHERE f IS NOT NULL AND len(f) >= 3"""

DECODE_FLOAT = f"""WITH {_HEADER_PARSED}
SELECT path, byte_offset, f[4] AS text, {num_sql('f[4]', 'FLOAT')} AS value,
       {num_sql('f[4]', 'FLOAT')} IS NOT NULL AS valid
FROM hp WHERE f IS NOT NULL AND len(f) >= 4"""

DECODE_BOOLEAN = f"""WITH {_HEADER_PARSED}
SELECT path, byte_offset, f[5] AS text, {bool_sql('f[5]')} AS value
FROM hp WHERE f IS NOT NULL AND len(f) >= 5"""

DECODE_UNION = f"""WITH {_HEADER_PARSED}
SELECT path, byte_offset, f[6] AS battery_text,
       CASE WHEN f[6] <> '' THEN {int_sql('f[6]')} END AS battery,
       (f[6] = '' OR {int_sql('f[6]')} IS NOT NULL) AS battery_valid,
       f[7] AS site
FROM hp WHERE f IS NOT NULL AND len(f) >= 7"""

_MARKER_PARSED = f"""{_MARKER_DETAIL},
mp AS (SELECT path, byte_offset, feed, line, {split_sql('line')} AS f FROM marker_detail)"""

DECODE_STRING = f"""WITH {_MARKER_PARSED}
SELECT path, byte_offset, f[len(f) - 1] AS value FROM mp WHERE f IS NOT NULL AND len(f) >= 3"""

DECODE_LONG = f"""WITH {_MARKER_PARSED}
SELECT path, byte_offset, f[len(f)] AS text, {int_sql('f[len(f)]', 'BIGINT')} AS value,
       {int_sql('f[len(f)]', 'BIGINT')} IS NOT NULL AS valid
FROM mp WHERE f IS NOT NULL AND len(f) >= 3"""

LATE_DELIVERIES = """SELECT path, first(feed) AS feed, min(business_date) AS business_date,
       CAST(min(arrived_at) AS TIMESTAMP) AS first_arrived_at,
       CAST(floor((epoch_us(min(arrived_at)) - epoch_us(CAST(min(business_date) AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_late
FROM deliveries GROUP BY path
HAVING epoch_us(min(arrived_at)) - epoch_us(CAST(min(business_date) AS TIMESTAMP)) > 2 * 86400000000"""

RECONCILE_DELIVERIES = """WITH log AS (
  SELECT path, first(feed) AS feed, count(DISTINCT delivery_id) AS deliveries,
         arg_max(bytes, arrived_at) FILTER (WHERE bytes IS NOT NULL) AS reported
  FROM deliveries GROUP BY path),
ls AS (SELECT path, first(feed) AS feed, arg_max(byte_offset + strlen(line), byte_offset) AS size
       FROM feed_lines GROUP BY path),
fs AS (SELECT path, feed, CAST(strlen(content) AS BIGINT) AS size FROM feed_files),
paths AS (SELECT path FROM log UNION SELECT path FROM ls UNION SELECT path FROM fs)
SELECT p.path, coalesce(log.feed, fs.feed, ls.feed) AS feed,
       CAST(coalesce(log.deliveries, 0) AS BIGINT) AS deliveries,
       (ls.path IS NOT NULL OR fs.path IS NOT NULL) AS landed,
       CAST(coalesce(fs.size, ls.size) AS BIGINT) AS size,
       CAST(log.reported AS BIGINT) AS reported,
       CASE WHEN ls.path IS NULL AND fs.path IS NULL THEN 'not_landed'
            WHEN log.path IS NULL THEN 'not_logged'
            WHEN log.reported IS NULL THEN 'size_unknown'
            WHEN log.reported = coalesce(fs.size, ls.size)
              OR (fs.path IS NULL AND log.reported = ls.size + 1) THEN 'ok'
            ELSE 'size_mismatch' END AS status
FROM paths p LEFT JOIN log USING (path) LEFT JOIN ls USING (path) LEFT JOIN fs USING (path)"""

DUPLICATE_FILES = """WITH texts AS (
  SELECT path, feed, 'files' AS store, content AS text FROM feed_files
  UNION ALL
  SELECT path, first(feed), 'lines', string_agg(line, chr(10) ORDER BY byte_offset) FROM feed_lines GROUP BY path),
g AS (SELECT path, feed, min(path) OVER (PARTITION BY feed, store, text) AS same_as,
             count(*) OVER (PARTITION BY feed, store, text) AS k FROM texts)
SELECT path, feed, same_as FROM g WHERE k >= 2 AND path <> same_as"""


def _typed_marker(feed: str) -> str:
    return f"""WITH {_MARKER_PARSED}
SELECT f[len(f) - 2] AS account, f[len(f) - 1] AS message, {int_sql('f[len(f)]', 'BIGINT')} AS posted_s
FROM mp WHERE feed = '{feed}'"""


def _order_cols(f: str) -> str:
    return f"""{int_sql(f'{f}[1]', 'BIGINT')} AS order_key, {f}[2] AS status, {num_sql(f'{f}[3]')} AS total,
       {int_sql(f'{f}[4]')} AS units, {bool_sql(f'{f}[5]')} AS rush,
       CASE WHEN {f}[6] <> '' THEN {int_sql(f'{f}[6]', 'BIGINT')} END AS promo, {f}[7] AS note"""


def _typed_positional_files(feed: str, short_file: str = "keep") -> str:
    keep = "s.header_lines + s.trailer_lines >= r.n OR " if short_file == "keep" else ""
    return f"""WITH {EXPLODED},
kept AS (
  SELECT r.*, {split_sql('r.record')} AS f0, s.align
  FROM records r JOIN (SELECT feed, align, coalesce(header_lines, 0) AS header_lines,
                              coalesce(trailer_lines, 0) AS trailer_lines FROM feed_specs) s ON r.feed = s.feed
  WHERE r.feed = '{feed}' AND ({keep}(r.pos >= s.header_lines AND r.pos < r.n - s.trailer_lines
        AND s.header_lines + s.trailer_lines < r.n))),
al AS (SELECT CASE WHEN align = 'right' THEN list_slice(f0, len(f0) - 6, len(f0)) ELSE list_slice(f0, 1, 7) END AS f
       FROM kept)
SELECT {_order_cols('f')} FROM al"""


def _typed_positional_lines(feed: str, short_file: str = "keep") -> str:
    keep = "s.header_lines + s.trailer_lines >= r.n OR " if short_file == "keep" else ""
    return f"""WITH r AS (
  SELECT l.*, CAST(row_number() OVER (PARTITION BY path ORDER BY byte_offset) - 1 AS BIGINT) AS pos,
         count(*) OVER (PARTITION BY path) AS n
  FROM feed_lines l WHERE feed = '{feed}'),
kept AS (
  SELECT {split_sql('r.line')} AS f0, s.align FROM r JOIN (SELECT feed, align, coalesce(header_lines, 0) AS header_lines,
                              coalesce(trailer_lines, 0) AS trailer_lines FROM feed_specs) s ON r.feed = s.feed
  WHERE {keep}(r.pos >= s.header_lines AND r.pos < r.n - s.trailer_lines
        AND s.header_lines + s.trailer_lines < r.n)),
al AS (SELECT CASE WHEN align = 'right' THEN list_slice(f0, len(f0) - 6, len(f0)) ELSE list_slice(f0, 1, 7) END AS f
       FROM kept)
SELECT {_order_cols('f')} FROM al"""


def _typed_headered(feed: str) -> str:
    def g(i: int) -> str:
        return f"NULLIF(f[{i}], '')"

    return f"""WITH {_HEADER_PARSED}
SELECT {int_sql(g(1), 'BIGINT')} AS device_id, {int_sql(g(2))} AS seq, {num_sql(g(3))} AS reading,
       {num_sql(g(4), 'FLOAT')} AS ratio, CASE WHEN {g(5)} IS NOT NULL THEN {bool_sql(g(5))} END AS ok,
       {int_sql(g(6))} AS battery, {g(7)} AS site, {g(8)} AS note
FROM hp WHERE feed = '{feed}'"""


INGEST_MARKED = _typed_marker("posts_hub")
INGEST_POSITIONAL = _typed_positional_files("orders_f01")
INGEST_POSITIONAL_DROP_SHORT = _typed_positional_files("orders_f01", "drop")
INGEST_POSITIONAL_LINES = _typed_positional_lines("orders_b01")
APPLY_SCHEMA = _typed_positional_lines("orders_b01", "drop")
INGEST_HEADERED = _typed_headered("reads_m01")
INGEST_MARKED_TWICE = f"SELECT * FROM ({INGEST_MARKED}) UNION ALL SELECT * FROM ({INGEST_MARKED})"

_DELIVERED_DETAIL = f"""WITH {_MARKER_PARSED}
SELECT path, f[len(f) - 2] AS account, f[len(f) - 1] AS message, {int_sql('f[len(f)]', 'BIGINT')} AS posted_s
FROM mp WHERE feed = 'posts_r01' AND path IN (SELECT path FROM deliveries WHERE feed = 'posts_r01')"""

# Jobs whose results the SQL above states exactly, by job name.
BY_JOB = {
    "split_fields": SPLIT_FIELDS,
    "keep_last_fields": KEEP_LAST_FIELDS,
    "keep_first_fields": KEEP_FIRST_FIELDS,
    "join_fields": JOIN_FIELDS_MINIMAL,
    "field_width_profile": FIELD_WIDTH_PROFILE,
    "drop_marked": DROP_MARKED,
    "skip_header": SKIP_HEADER,
    "scan_files": SCAN_FILES,
    "scan_lines": SCAN_LINES,
    "explode_records": EXPLODE_RECORDS,
    "trim_head": TRIM_HEAD,
    "trim_tail": TRIM_TAIL,
    "trim_records": TRIM_RECORDS,
    "file_record_counts": FILE_RECORD_COUNTS,
    "decode_int": DECODE_INT,
    "decode_double": DECODE_DOUBLE,
    "decode_float": DECODE_FLOAT,
    "decode_boolean": DECODE_BOOLEAN,
    "decode_union": DECODE_UNION,
    "decode_string": DECODE_STRING,
    "decode_long": DECODE_LONG,
    "late_deliveries": LATE_DELIVERIES,
    "reconcile_deliveries": RECONCILE_DELIVERIES,
    "duplicate_files": DUPLICATE_FILES,
    "ingest_marked": INGEST_MARKED,
    "ingest_marked_records": INGEST_MARKED,
    "ingest_marked_skip_resends": INGEST_MARKED,
    "stream_ingest_marked": INGEST_MARKED,
    "ingest_positional": INGEST_POSITIONAL,
    "compact": INGEST_POSITIONAL,
    "stream_ingest_positional": INGEST_POSITIONAL,
    "ingest_positional_drop_short": INGEST_POSITIONAL_DROP_SHORT,
    "ingest_positional_lines": INGEST_POSITIONAL_LINES,
    "apply_schema": APPLY_SCHEMA,
    "ingest_headered": INGEST_HEADERED,
    "stream_ingest_headered": INGEST_HEADERED,
    "ingest_marked_append": INGEST_MARKED_TWICE,
    "write_avro": INGEST_MARKED_TWICE,
    "incremental_ingest_deliveries": _DELIVERED_DETAIL,
    "reload_redelivered_files": _DELIVERED_DETAIL,
}


def _tname(x: str) -> str:
    return f"(CASE WHEN json_type({x}) = 'OBJECT' THEN json_extract_string({x}, '$.type') ELSE json_extract_string({x}, '$') END)"


_B0 = _tname("json_extract(t, '$[0]')")
_B1 = _tname("json_extract(t, '$[1]')")
_RESOLVED = (
    f"(CASE WHEN json_type(t) = 'ARRAY' THEN (CASE WHEN json_array_length(t) >= 2 AND "
    f"{_B1} <> 'null' THEN {_B1} ELSE {_B0} END) ELSE {_tname('t')} END)"
)

SCHEMA_FIELDS_CTE = f"""sf0 AS (
  SELECT feed, layout, store, fld, CAST(pos - 1 AS INTEGER) AS position
  FROM (SELECT feed, layout, store, unnest(json_extract(schema_json, '$.fields[*]')) AS fld,
               generate_subscripts(json_extract(schema_json, '$.fields[*]'), 1) AS pos FROM feed_specs)),
sf1 AS (SELECT feed, layout, store, position, json_extract_string(fld, '$.name') AS name,
               json_extract(fld, '$.type') AS t FROM sf0),
schema_fields AS (
  SELECT feed, layout, store, position, name, json_type(t) = 'ARRAY' AS optional,
         CASE {_RESOLVED} WHEN 'string' THEN 'string' WHEN 'int' THEN 'int' WHEN 'long' THEN 'bigint'
              WHEN 'boolean' THEN 'boolean' WHEN 'float' THEN 'float' WHEN 'double' THEN 'double' END AS spark_type
  FROM sf1),
catalog AS (
  SELECT s.feed, count(f.name) > 0 AND count(f.name) = count(f.spark_type) AS supported,
         CAST(count(f.name) AS INTEGER) AS n,
         arg_min(f.name, f.position) FILTER (WHERE f.spark_type IS NULL) AS reason
  FROM feed_specs s LEFT JOIN schema_fields f USING (feed) GROUP BY s.feed)"""

CHECK_CATALOG_SCHEMAS = f"""WITH {SCHEMA_FIELDS_CTE}
SELECT feed, supported, CASE WHEN supported THEN n END AS field_count,
       CASE WHEN NOT supported THEN coalesce(reason, '<record>') END AS reason
FROM catalog"""

SCHEMA_FIELDS = f"""WITH {SCHEMA_FIELDS_CTE}
SELECT feed, position, name, spark_type, true AS nullable
FROM schema_fields WHERE feed IN (SELECT feed FROM catalog WHERE supported)"""

def _DECLARED(tr: str) -> str:
    last = f"list_extract({split_sql(tr)}, len({split_sql(tr)}))"
    return f"(CASE WHEN regexp_matches({last}, '^[0-9]+$') THEN TRY_CAST({last} AS BIGINT) END)"


def _verdict(trailer: str, declared: str, actual: str, cut_ok: str) -> str:
    return (
        f"CASE WHEN NOT {cut_ok} THEN 'unreadable' WHEN {trailer} IS NULL THEN 'missing' "
        f"WHEN {declared} IS NULL THEN 'unreadable' WHEN {declared} = {actual} THEN 'ok' ELSE 'mismatch' END"
    )


CHECK_TRAILER_COUNTS = f"""WITH m AS (
  SELECT l.path, l.feed,
         arg_max(l.line, l.byte_offset) FILTER (WHERE starts_with(l.line, s.trailer_prefix)) AS trailer,
         count(*) FILTER (WHERE NOT coalesce(starts_with(l.line, s.header_prefix), false)
                            AND NOT coalesce(starts_with(l.line, s.trailer_prefix), false)) AS actual
  FROM feed_lines l JOIN feed_specs s ON l.feed = s.feed AND s.layout = 'marker' GROUP BY l.path, l.feed),
md AS (SELECT *, {_DECLARED('trailer')} AS declared FROM m),
pl AS (
  SELECT l.path, l.feed, coalesce(any_value(s.header_lines), 0) AS h, any_value(s.trailer_lines) AS t,
         arg_max(l.line, l.byte_offset) AS trailer, count(*) AS n
  FROM feed_lines l JOIN feed_specs s ON l.feed = s.feed AND s.layout = 'positional'
       AND s.store = 'feed_lines' AND s.trailer_lines >= 1 GROUP BY l.path, l.feed),
pf0 AS (
  SELECT f.path, f.feed, coalesce(s.header_lines, 0) AS h, s.trailer_lines AS t, {records_sql('f.content')} AS recs
  FROM feed_files f JOIN feed_specs s ON f.feed = s.feed AND s.layout = 'positional'
       AND s.store = 'feed_files' AND s.trailer_lines >= 1),
pf AS (SELECT path, feed, h, t, recs IS NOT NULL AS ok, len(recs) AS n,
              CASE WHEN len(recs) >= 1 THEN recs[len(recs)] END AS trailer FROM pf0),
p AS (
  SELECT path, feed, h, t, true AS ok, n, trailer FROM pl UNION ALL SELECT * FROM pf),
pd AS (SELECT *, CASE WHEN ok THEN CAST(CASE WHEN n > h + t THEN n - h - t ELSE 0 END AS BIGINT) END AS actual,
              CASE WHEN ok THEN {_DECLARED('trailer')} END AS declared FROM p)
SELECT path, feed, declared, CAST(actual AS BIGINT) AS actual, {_verdict('trailer', 'declared', 'actual', 'true')} AS status FROM md
UNION ALL
SELECT path, feed, declared, actual, {_verdict('trailer', 'declared', 'actual', 'ok')} AS status FROM pd"""


def _valid_sql(t: str, ty: str) -> str:
    return {
        "int": f"{int_sql(t)} IS NOT NULL",
        "bigint": f"{int_sql(t, 'BIGINT')} IS NOT NULL",
        "double": f"{num_sql(t)} IS NOT NULL",
        "float": f"{num_sql(t, 'FLOAT')} IS NOT NULL",
    }.get(ty, "true")


def _valid_by_type(t: str, ty: str) -> str:
    return (
        f"(CASE {ty} WHEN 'int' THEN {_valid_sql(t, 'int')} WHEN 'bigint' THEN {_valid_sql(t, 'bigint')} "
        f"WHEN 'double' THEN {_valid_sql(t, 'double')} WHEN 'float' THEN {_valid_sql(t, 'float')} ELSE true END)"
    )


DECODE_ERROR_COUNTS = f"""WITH {SCHEMA_FIELDS_CTE}, {_HEADER_PARSED},
fl AS (SELECT feed, position, name, spark_type FROM schema_fields
       WHERE layout = 'header' AND feed IN (SELECT feed FROM catalog WHERE supported)),
per AS (SELECT fl.feed, fl.name AS field, fl.spark_type, hp.f[fl.position + 1] AS t
        FROM hp JOIN fl ON hp.feed = fl.feed WHERE hp.f IS NOT NULL),
counts AS (SELECT feed, field, count(*) FILTER (WHERE t <> '') AS present,
                  count(*) FILTER (WHERE t <> '' AND NOT {_valid_by_type('t', 'spark_type')}) AS invalid
           FROM per GROUP BY feed, field)
SELECT fl.feed, fl.name AS field, CAST(coalesce(c.present, 0) AS BIGINT) AS present,
       CAST(coalesce(c.invalid, 0) AS BIGINT) AS invalid
FROM fl LEFT JOIN counts c ON fl.feed = c.feed AND fl.name = c.field"""

_METER = ["device_id", "seq", "reading", "ratio", "ok", "battery", "site", "note"]

SCAN_DELIMITED = f"""WITH {_HEADER_PARSED}
SELECT path, byte_offset, {", ".join(f"NULLIF(f[{i + 1}], '') AS {n}" for i, n in enumerate(_METER))}
FROM hp"""


def _first_bad(checks: list[tuple[str, str]]) -> str:
    """CASE naming the first field whose check fails."""
    whens = " ".join(f"WHEN NOT ({c}) THEN '{n}'" for n, c in checks)
    return f"(CASE {whens} END)"


_POST_CHECKS = [("posted_s", _valid_sql("list_extract(f, len(f))", "bigint"))]

QUARANTINE_MARKED = f"""WITH {SCHEMA_FIELDS_CTE}, {_MARKER_PARSED},
c AS (SELECT path, byte_offset, feed, line,
             CASE WHEN f IS NULL THEN 'malformed' WHEN len(f) < 3 THEN 'too_narrow'
                  WHEN {_first_bad(_POST_CHECKS)} IS NOT NULL THEN 'bad_value' END AS reason,
             CASE WHEN f IS NOT NULL AND len(f) >= 3 THEN {_first_bad(_POST_CHECKS)} END AS field
      FROM mp WHERE feed IN (SELECT feed FROM catalog WHERE supported))
SELECT * FROM c WHERE reason IS NOT NULL"""

def _E(i: int) -> str:
    return f"NULLIF(f[{i}], '')"


_METER_CHECKS = [
    ("device_id", f"{_E(1)} IS NULL OR {_valid_sql(_E(1), 'bigint')}"),
    ("seq", f"{_E(2)} IS NULL OR {_valid_sql(_E(2), 'int')}"),
    ("reading", f"{_E(3)} IS NULL OR {_valid_sql(_E(3), 'double')}"),
    ("ratio", f"{_E(4)} IS NULL OR {_valid_sql(_E(4), 'float')}"),
    ("battery", f"{_E(6)} IS NULL OR {_valid_sql(_E(6), 'int')}"),
]

QUARANTINE_HEADERED = f"""WITH {_HEADER_PARSED},
c AS (SELECT path, byte_offset, feed, line,
             CASE WHEN f IS NULL THEN 'malformed' WHEN {_first_bad(_METER_CHECKS)} IS NOT NULL THEN 'bad_value' END AS reason,
             CASE WHEN f IS NOT NULL THEN {_first_bad(_METER_CHECKS)} END AS field
      FROM hp)
SELECT * FROM c WHERE reason IS NOT NULL"""

def _K(i: int) -> str:
    return f"k[{i}]"


_ORDER_CHECKS = [
    ("order_key", _valid_sql(_K(1), "bigint")),
    ("total", _valid_sql(_K(3), "double")),
    ("units", _valid_sql(_K(4), "int")),
    ("promo", f"{_K(6)} = '' OR {_valid_sql(_K(6), 'bigint')}"),
]

QUARANTINE_POSITIONAL = f"""WITH {SCHEMA_FIELDS_CTE},
ff AS (SELECT f.path, f.feed, f.content, coalesce(s.header_lines, 0) AS h, coalesce(s.trailer_lines, 0) AS t, s.align
       FROM feed_files f JOIN feed_specs s ON f.feed = s.feed AND s.layout = 'positional' AND s.store = 'feed_files'
       WHERE s.feed IN (SELECT feed FROM catalog WHERE supported)),
cut AS (SELECT path, feed, h, t, align, {records_sql('content')} AS recs FROM ff),
recs AS (SELECT path, feed, h, t, align, CAST(len(recs) AS BIGINT) AS n, CAST(i - 1 AS BIGINT) AS pos, recs[i] AS record
         FROM cut, range(1, len(recs) + 1) r(i) WHERE recs IS NOT NULL),
kept AS (SELECT *, {split_sql('record')} AS f FROM recs WHERE h + t >= n OR (pos >= h AND pos < n - t)),
al AS (SELECT *, CASE WHEN f IS NULL OR len(f) < 7 THEN NULL
                      WHEN align = 'right' THEN list_slice(f, len(f) - 6, len(f)) ELSE list_slice(f, 1, 7) END AS k
       FROM kept),
c AS (SELECT path, pos, feed, record,
             CASE WHEN f IS NULL THEN 'malformed' WHEN len(f) < 7 THEN 'too_narrow'
                  WHEN {_first_bad(_ORDER_CHECKS)} IS NOT NULL THEN 'bad_value' END AS reason,
             CASE WHEN k IS NOT NULL THEN {_first_bad(_ORDER_CHECKS)} END AS field
      FROM al)
SELECT * FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT path, CAST(NULL AS BIGINT), feed, CAST(NULL AS VARCHAR), 'unreadable_file', CAST(NULL AS VARCHAR)
FROM cut WHERE recs IS NULL"""

BY_JOB.update({
    "check_trailer_counts": CHECK_TRAILER_COUNTS,
    "stream_trailer_check": CHECK_TRAILER_COUNTS,
    "decode_error_counts": DECODE_ERROR_COUNTS,
    "scan_delimited": SCAN_DELIMITED,
    "stream_quarantine_marked": QUARANTINE_MARKED,
})

HEADER_SCHEMA_CHECK = f"""WITH {SCHEMA_FIELDS_CTE},
names AS (SELECT feed, list(lower(name) ORDER BY position) AS nm FROM schema_fields
          WHERE layout = 'header' AND feed IN (SELECT feed FROM catalog WHERE supported) GROUP BY feed),
nb AS (SELECT l.* FROM feed_lines l JOIN names USING (feed)
       WHERE NOT regexp_matches(l.line, '^[ \\t\\n\\x0B\\f\\r]*$')),
hd AS (SELECT path, feed, line FROM nb QUALIFY byte_offset = min(byte_offset) OVER (PARTITION BY path)),
hs AS (SELECT hd.path, hd.feed, {split_sql('hd.line')} AS header, names.nm FROM hd JOIN names USING (feed)),
cmp AS (SELECT path, feed, header,
               list_position(list_transform(range(1, greatest(len(coalesce(header, [])), len(nm)) + 1),
                             lambda i: coalesce(lower(trim(header[i])) = nm[i], false)), false) - 1 AS mm
        FROM hs)
SELECT path, feed, header, mm IS NULL AS matches, CAST(mm AS INTEGER) AS first_mismatch FROM cmp"""
BY_JOB["header_schema_check"] = HEADER_SCHEMA_CHECK

FEED_SCHEMA_DRIFT = f"""WITH l AS (
  SELECT * FROM feed_lines WHERE feed IN (SELECT feed FROM feed_specs WHERE layout = 'header')
  UNION ALL BY NAME
  SELECT * FROM change_lines WHERE feed IN (SELECT feed FROM feed_layouts WHERE layout = 'header')),
p AS (SELECT feed, path, byte_offset, line, {split_sql('line')} AS f, min(byte_offset) OVER (PARTITION BY path) AS h
      FROM l WHERE NOT regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]*$')),
files AS (SELECT feed, path, min(line) FILTER (WHERE byte_offset = h) AS header,
                 coalesce(list(DISTINCT len(f)) FILTER (WHERE byte_offset > h AND f IS NOT NULL), []) AS widths
          FROM p GROUP BY feed, path),
days AS (SELECT feed, TRY_CAST(split_part(path, '/', 3) AS DATE) AS business_date, header, count(*) AS files,
                list_sort(list_distinct(flatten(list(widths)))) AS data_widths
         FROM files GROUP BY ALL),
named AS (SELECT *, {split_sql('header')} AS names FROM days)
SELECT feed, business_date, header, files, CAST(len(names) AS INTEGER) AS width, data_widths,
       CASE WHEN names IS NOT NULL THEN min(business_date) OVER (
         PARTITION BY feed, list_transform(names, lambda x: lower(x))) END AS first_seen
FROM named"""
BY_JOB["feed_schema_drift"] = FEED_SCHEMA_DRIFT

_ALIGNED = "CASE WHEN f IS NULL OR len(f) < 7 THEN NULL WHEN align = 'right' THEN list_slice(f, len(f) - 6, len(f)) ELSE list_slice(f, 1, 7) END"

INGEST_CATALOG = f"""WITH {SCHEMA_FIELDS_CTE}, {_MARKER_PARSED}, {_HEADER_PARSED}, {EXPLODED},
mk AS (SELECT feed, (f IS NULL OR len(f) < 3 OR {_first_bad(_POST_CHECKS)} IS NOT NULL) AS bad FROM mp),
hd AS (SELECT feed, (f IS NULL OR {_first_bad(_METER_CHECKS)} IS NOT NULL) AS bad FROM hp),
pl AS (
  SELECT l.feed, l.line, s.align, coalesce(s.header_lines, 0) AS h, coalesce(s.trailer_lines, 0) AS t,
         row_number() OVER (PARTITION BY l.path ORDER BY l.byte_offset) - 1 AS pos,
         count(*) OVER (PARTITION BY l.path) AS n
  FROM feed_lines l JOIN feed_specs s ON l.feed = s.feed AND s.layout = 'positional' AND s.store = 'feed_lines'),
plk AS (SELECT feed, align, {split_sql('line')} AS f FROM pl WHERE h + t >= n OR (pos >= h AND pos < n - t)),
pfk AS (
  SELECT r.feed, s.align, {split_sql('r.record')} AS f
  FROM records r JOIN feed_specs s ON r.feed = s.feed AND s.layout = 'positional' AND s.store = 'feed_files'
  WHERE coalesce(s.header_lines, 0) + coalesce(s.trailer_lines, 0) >= r.n
     OR (r.pos >= coalesce(s.header_lines, 0) AND r.pos < r.n - coalesce(s.trailer_lines, 0))),
pos AS (SELECT feed, f, {_ALIGNED} AS k FROM (SELECT * FROM plk UNION ALL SELECT * FROM pfk)),
ps AS (SELECT feed, (f IS NULL OR len(f) < 7 OR {_first_bad(_ORDER_CHECKS)} IS NOT NULL) AS bad FROM pos),
uncut AS (SELECT f.feed, true AS bad FROM feed_files f JOIN feed_specs s ON f.feed = s.feed AND s.layout = 'positional'
          WHERE {records_sql('f.content')} IS NULL),
st AS (SELECT feed, count(*) FILTER (WHERE bad) AS bad, count(*) FILTER (WHERE NOT bad) AS good
       FROM (SELECT * FROM mk UNION ALL SELECT * FROM hd UNION ALL SELECT * FROM ps UNION ALL SELECT * FROM uncut)
       GROUP BY feed)
SELECT s.feed, s.layout,
       CASE WHEN c.supported AND coalesce(st.bad, 0) = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CAST(CASE WHEN c.supported AND coalesce(st.bad, 0) = 0 THEN coalesce(st.good, 0) END AS BIGINT) AS rows_written,
       CASE WHEN NOT c.supported THEN 'schema' WHEN coalesce(st.bad, 0) > 0 THEN 'data' END AS reason
FROM feed_specs s JOIN catalog c ON s.feed = c.feed LEFT JOIN st ON s.feed = st.feed"""

FEED_VOLUME_DAILY = f"""WITH logged AS (
  SELECT feed, business_date, count(DISTINCT path) AS files_logged FROM deliveries GROUP BY feed, business_date),
lf AS (SELECT path, first(feed) AS feed, count(*) AS lines, arg_max(byte_offset + strlen(line), byte_offset) AS bytes
       FROM feed_lines GROUP BY path),
wf AS (SELECT path, feed,
              CASE WHEN {bom_stripped('content')} = '' THEN 0
                   ELSE len(string_split_regex(regexp_replace({bom_stripped('content')}, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r')) END AS lines,
              strlen(content) AS bytes FROM feed_files),
landed AS (SELECT *, CAST(regexp_extract(path, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS business_date
           FROM (SELECT * FROM lf UNION ALL SELECT * FROM wf)),
daily AS (SELECT feed, business_date, count(*) AS files_landed, sum(lines) AS lines, sum(bytes) AS bytes
          FROM landed GROUP BY feed, business_date)
SELECT coalesce(l.feed, d.feed) AS feed, coalesce(l.business_date, d.business_date) AS business_date,
       CAST(coalesce(l.files_logged, 0) AS BIGINT) AS files_logged, CAST(coalesce(d.files_landed, 0) AS BIGINT) AS files_landed,
       CAST(coalesce(d.lines, 0) AS BIGINT) AS lines, CAST(coalesce(d.bytes, 0) AS BIGINT) AS bytes
FROM logged l FULL JOIN daily d ON l.feed = d.feed AND l.business_date = d.business_date"""
BY_JOB["feed_volume_daily"] = FEED_VOLUME_DAILY
