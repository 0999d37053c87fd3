"""Reference SQL for some of the named jobs, for DuckDB over the landing-zone tables.

Each constant states in plain SQL what the job of the same name returns, over views named
as the tables (datasets, drop_files, raw_rows, delta_log, launch_requests). The tests run
both and compare. Only jobs whose result is fully determined have one.
"""

# Current listing of each path, and the data files (and rows) of dataset accounts.
_ACCOUNTS_ROWS = """
WITH cur AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY path ORDER BY listed_ts DESC, file_id DESC) AS rn
    FROM drop_files d) WHERE rn = 1),
files AS (
  SELECT c.file_id, c.path FROM cur c JOIN datasets s ON c.dataset = s.dataset
  WHERE s.dataset = 'accounts' AND starts_with(c.path, s.source_path)
    AND length(c.path) > length(s.source_path)
    AND NOT regexp_matches(substr(c.path, length(s.source_path) + 1), '(^|/)[_.]')),
acc AS (SELECT r.*, f.path AS _source_file FROM raw_rows r JOIN files f USING (file_id))
"""

WHITESPACE_ANOMALIES_SQL = _ACCOUNTS_ROWS + r"""
SELECT 'name' AS "column",
  count(*) FILTER (WHERE regexp_matches(nullif(trim(name, ' '), ''),
                   '^[\t\n\r\x{00A0}]|[\t\n\r\x{00A0}]$'))::BIGINT AS anomalous FROM acc
UNION ALL
SELECT 'region',
  count(*) FILTER (WHERE regexp_matches(nullif(trim(region, ' '), ''),
                   '^[\t\n\r\x{00A0}]|[\t\n\r\x{00A0}]$'))::BIGINT FROM acc
"""

NUMERIC_SPECIAL_VALUES_SQL = _ACCOUNTS_ROWS + """
SELECT count(*)::BIGINT AS "rows",
  count(*) FILTER (WHERE amount IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE isnan(amount))::BIGINT AS nans,
  count(*) FILTER (WHERE amount = 0 AND signbit(amount))::BIGINT AS negative_zero,
  count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount))::BIGINT AS negatives,
  count(*) FILTER (WHERE amount > 1e9 AND NOT isnan(amount))::BIGINT AS huge
FROM acc
"""

TOP_KEYS_BY_ROWS_SQL = _ACCOUNTS_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, id) AS INTEGER) AS rank, id, n AS "rows",
  n / (SELECT count(*) FROM acc)::DOUBLE AS share
FROM (SELECT id, count(*)::BIGINT AS n FROM acc WHERE id IS NOT NULL GROUP BY id)
ORDER BY n DESC, id LIMIT 10
"""

DUPLICATE_KEY_REPORT_SQL = _ACCOUNTS_ROWS + """
SELECT id, count(*)::BIGINT AS "rows", count(DISTINCT _source_file)::BIGINT AS files,
  min(updated_ts) AS first_update, max(updated_ts) AS last_update
FROM acc WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

LAYER_COUNTS_SQL = _ACCOUNTS_ROWS + """
SELECT (count(DISTINCT id) + CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT
         AS silver_rows,
       (CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS dq_flagged
FROM acc
"""

LAYER_RECONCILIATION_SQL = _ACCOUNTS_ROWS + """
SELECT count(*)::BIGINT AS bronze_rows, s::BIGINT AS silver_rows, (count(*) - s)::BIGINT AS removed,
  count(*) FILTER (WHERE id = 42000042)::BIGINT AS hot_rows,
  count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_id_rows
FROM acc, (SELECT count(DISTINCT id) + CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0
                                           THEN 1 ELSE 0 END AS s FROM acc)
GROUP BY s
"""

LATE_ARRIVALS_SQL = """
SELECT file_id, dataset, path,
  CAST(floor((epoch_us(listed_ts) - epoch_us(modified_ts)) / 86400000000.0) AS INTEGER) AS lag_days
FROM drop_files
WHERE epoch_us(listed_ts) - epoch_us(modified_ts) >= 30 * 86400000000
"""

OVERWRITTEN_PATHS_SQL = """
SELECT path, any_value(dataset) AS dataset, count(*)::BIGINT AS listings,
  min(listed_ts) AS first_listed, max(listed_ts) AS last_listed,
  first(file_id ORDER BY listed_ts DESC, file_id DESC) AS current_file_id
FROM drop_files GROUP BY path HAVING count(*) >= 2
"""

LAUNCH_VALIDATION_SQL = """
SELECT request_id, reason IS NULL AS accepted, reason FROM (
  SELECT request_id,
    CASE WHEN files_found IS NULL OR files_found <= 0 THEN 'no_files'
         WHEN abfss_path IS NULL OR NOT starts_with(abfss_path, 'abfss://') THEN 'bad_scheme'
    END AS reason
  FROM launch_requests)
"""

SOURCE_INVENTORY_SQL = r"""
WITH ext AS (
  SELECT dataset, path, regexp_extract(path, '[^/]*$') AS seg FROM drop_files),
agg AS (
  SELECT dataset, count(DISTINCT path)::BIGINT AS n,
    list_sort(list_distinct(list(lower(regexp_extract(seg, '\.([^.]*)$', 1)))
                             FILTER (WHERE strpos(seg, '.') > 0))) AS exts
  FROM ext GROUP BY dataset)
SELECT d.dataset, coalesce(a.n, 0)::BIGINT AS files_found,
  coalesce(a.exts, []::VARCHAR[]) AS detected_formats, coalesce(a.n, 0) > 0 AS runnable
FROM datasets d LEFT JOIN agg a USING (dataset)
"""

RESOLVE_RUN_PARAMETERS_SQL = """
SELECT dataset,
  CASE WHEN checkpoint_root IS NULL OR checkpoint_root = ''
       THEN regexp_replace(source_path, '/+$', '') || '/_checkpoints' ELSE checkpoint_root END
    AS checkpoint_root,
  catalog || '.' || schema_prefix || '_bronze.' || table_name AS bronze_table,
  catalog || '.' || schema_prefix || '_silver.' || table_name AS silver_table,
  catalog || '.' || schema_prefix || '_gold.' || table_name || '_summary' AS gold_table,
  discovery_engine AS engine, write_mode AS mode
FROM datasets
"""

PRIMARY_KEY_PARSE_SQL = r"""
SELECT dataset, keys, len(keys) > 0 AS has_keys FROM (
  SELECT dataset,
    list_filter(list_transform(string_split(coalesce(primary_keys, ''), ','),
                               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                lambda x: x <> '') AS keys
  FROM datasets)
"""

DELTA_PROTOCOL_CHECK_SQL = """
WITH v AS (
  SELECT table_path, min(version) AS vmin, max(version) AS vmax,
         count(DISTINCT version) AS vn FROM delta_log GROUP BY table_path),
p AS (
  SELECT table_path, max(CAST(json_extract(line, '$.protocol.minReaderVersion') AS INTEGER)) AS rv
  FROM delta_log WHERE version = 0 AND json_extract(line, '$.protocol') IS NOT NULL
  GROUP BY table_path),
a AS (
  SELECT table_path, version, line_no,
    coalesce(json_extract_string(line, '$.add.path'),
             json_extract_string(line, '$.remove.path')) AS path,
    CASE WHEN json_extract(line, '$.add') IS NOT NULL THEN 'add'
         WHEN json_extract(line, '$.remove') IS NOT NULL THEN 'remove' END AS kind
  FROM delta_log),
last AS (
  SELECT table_path, path, first(kind ORDER BY version DESC, line_no DESC) AS k
  FROM a WHERE kind IS NOT NULL GROUP BY table_path, path),
live AS (SELECT table_path, count(*) AS n FROM last WHERE k = 'add' GROUP BY table_path),
r AS (
  SELECT v.table_path,
    CASE WHEN vmin <> 0 OR vn <> vmax - vmin + 1 THEN 'missing_versions'
         WHEN rv IS NULL OR rv > 1 THEN 'reader_version' END AS reason,
    coalesce(live.n, 0) AS n
  FROM v LEFT JOIN p USING (table_path) LEFT JOIN live USING (table_path))
SELECT table_path, reason IS NULL AS readable, reason,
  CAST(CASE WHEN reason IS NULL THEN n END AS BIGINT) AS live_files
FROM r
"""

# File columns of the accounts rows, and which of them are strings.
_PROFILE_COLUMNS = [
    ("id", False), ("name", True), ("region", True), ("amount", False), ("qty", False),
    ("priority", False), ("price", False), ("updated_ts", False), ("tags", False),
    ("address", False), ("_export_seq", False), ("note", True), ("fax", True),
]



def _profile_select(name: str, is_string: bool) -> str:
    q = f'"{name}"'
    blanks = f"count(*) FILTER (WHERE {q} IS NOT NULL AND trim({q}, ' ') = '')" if is_string else "0"
    return (
        f"""SELECT '{name}' AS "column", count(*)::BIGINT AS "rows", """
        f"count(*) FILTER (WHERE {q} IS NULL)::BIGINT AS nulls, ({blanks})::BIGINT AS blanks, "
        f"count(*) FILTER (WHERE {q} IS NULL) = count(*) AS all_null FROM acc"
    )


COLUMN_NULL_PROFILE_SQL = _ACCOUNTS_ROWS + "\nUNION ALL\n".join(
    _profile_select(name, is_string) for name, is_string in _PROFILE_COLUMNS
)


def _files_cte(dataset: str, before: str | None = None, pick: str = "current") -> str:
    """CTE `files` (file_id, path, modified_ts, listed_ts) of a dataset's data files.

    `pick` is 'current' (latest listing of each path) or 'first' (earliest); `before` keeps
    only listings made before that time.
    """
    order = "DESC" if pick == "current" else "ASC"
    cutoff = f"AND d.listed_ts < TIMESTAMPTZ '{before}+00'" if before else ""
    return f"""
listed AS (
  SELECT * FROM (
    SELECT d.*, row_number() OVER (PARTITION BY path ORDER BY listed_ts {order}, file_id {order}) AS rn
    FROM drop_files d WHERE d.dataset = '{dataset}' {cutoff}) WHERE rn = 1),
files AS (
  SELECT c.file_id, c.path, c.modified_ts, c.listed_ts FROM listed c JOIN datasets s ON c.dataset = s.dataset
  WHERE starts_with(c.path, s.source_path) AND length(c.path) > length(s.source_path)
    AND NOT regexp_matches(substr(c.path, length(s.source_path) + 1), '(^|/)[_.]'))"""


LINEAGE_COLUMNS_SQL = "WITH" + _files_cte("accounts") + """
SELECT f.path AS _source_file, count(*)::BIGINT AS "rows", 1::BIGINT AS run_ids, 1::BIGINT AS load_times
FROM raw_rows r JOIN files f USING (file_id) GROUP BY f.path
"""

SINK_FULL_REFRESH_SQL = "WITH" + _files_cte("accounts") + """
SELECT f.path AS _source_file, count(*)::BIGINT AS "rows", 1::BIGINT AS runs
FROM raw_rows r JOIN files f USING (file_id) GROUP BY f.path
"""

BATCH_INCREMENTAL_RERUN_SQL = "WITH" + _files_cte("accounts") + """
SELECT f.path AS _source_file, (2 * count(*))::BIGINT AS bronze_rows, 2::BIGINT AS bronze_runs
FROM raw_rows r JOIN files f USING (file_id) GROUP BY f.path
"""

SINK_APPEND_SQL = (
    "WITH first_load AS (WITH" + _files_cte("accounts", before="2026-02-15 00:00:00") + """
  SELECT f.path AS _source_file, 1 AS load, count(*)::BIGINT AS "rows"
  FROM raw_rows r JOIN files f USING (file_id) GROUP BY f.path),
second_load AS (WITH""" + _files_cte("accounts") + """
  SELECT f.path AS _source_file, 2 AS load, count(*)::BIGINT AS "rows"
  FROM raw_rows r JOIN files f USING (file_id) GROUP BY f.path)
SELECT _source_file, CAST(load AS INTEGER) AS load, "rows" FROM first_load
UNION ALL SELECT _source_file, CAST(load AS INTEGER), "rows" FROM second_load
"""
)

FILE_QUALITY_REPORT_SQL = "WITH" + _files_cte("accounts") + """,
acc AS (SELECT r.*, f.path AS _source_file FROM raw_rows r JOIN files f USING (file_id)),
dist AS (
  SELECT _source_file, count(*) AS d FROM (
    SELECT DISTINCT _source_file, id, name, region, amount, qty, priority, price, updated_ts,
                    tags, address, _export_seq, note, fax FROM acc) GROUP BY _source_file)
SELECT a._source_file, count(*)::BIGINT AS "rows",
  count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
  count(*) FILTER (WHERE name IS NOT NULL AND trim(name, ' ') = '')::BIGINT AS blank_names,
  (count(*) - any_value(d))::BIGINT AS repeated_rows
FROM acc a JOIN dist USING (_source_file) GROUP BY a._source_file
"""

KEY_CONFLICTS_SQL = "WITH" + _files_cte("accounts") + """,
acc AS (
  SELECT id, nullif(trim(name, ' '), '') AS name, nullif(trim(region, ' '), '') AS region,
    amount, qty, priority, price, updated_ts, tags, address,
    nullif(trim(note, ' '), '') AS note, nullif(trim(fax, ' '), '') AS fax
  FROM raw_rows r JOIN files f USING (file_id) WHERE id IS NOT NULL),
versions AS (
  SELECT id, count(*) AS n FROM acc
  GROUP BY id, name, region, amount, qty, priority, price, updated_ts, tags, address, note, fax)
SELECT id, sum(n)::BIGINT AS "rows", count(*)::BIGINT AS versions
FROM versions GROUP BY id HAVING count(*) >= 2
"""

SCAN_PARQUET_SQL = "WITH" + _files_cte("finance_daily") + """
SELECT r.* EXCLUDE (file_id, line_no),
  CAST(regexp_extract(f.path, '/year=([^/]*)/', 1) AS INTEGER) AS year,
  CAST(regexp_extract(f.path, '/month=([^/]*)/', 1) AS INTEGER) AS month,
  CAST(regexp_extract(f.path, '/day=([^/]*)/', 1) AS INTEGER) AS day
FROM raw_rows r JOIN files f USING (file_id)
"""

STREAM_LATE_FILES_SQL = "WITH" + _files_cte("accounts", pick="first") + """
SELECT f.path AS _source_file, f.modified_ts, f.listed_ts,
  (SELECT count(*) FROM raw_rows r WHERE r.file_id = f.file_id)::BIGINT AS "rows"
FROM files f
WHERE epoch_us(f.listed_ts) - epoch_us(f.modified_ts) >= 30 * 86400000000
"""

STREAM_RESTART_RESUME_SQL = "WITH" + _files_cte("accounts", pick="first") + """
SELECT f.path AS _source_file, count(*)::BIGINT AS bronze_rows
FROM raw_rows r JOIN files f USING (file_id) GROUP BY f.path
"""

STREAM_REPLAY_IDEMPOTENT_SQL = "WITH" + _files_cte("orders", pick="first") + r"""
SELECT f.path AS _source_file, count(*)::BIGINT AS bronze_rows
FROM json_lines j JOIN files f USING (file_id)
WHERE NOT regexp_matches(j.line, '^\s*$') GROUP BY f.path
"""

STREAM_CHECKPOINT_APPEND_SQL = "WITH" + _files_cte("orders", pick="first") + r"""
SELECT f.path AS _source_file,
  CAST(CASE WHEN any_value(f.listed_ts) < TIMESTAMPTZ '2026-02-15 00:00:00+00'
            THEN 1 ELSE 2 END AS INTEGER) AS load,
  count(*)::BIGINT AS "rows"
FROM json_lines j JOIN files f USING (file_id)
WHERE NOT regexp_matches(j.line, '^\s*$') GROUP BY f.path
"""

BRONZE_MIXED_FOLDER_SQL = "WITH" + _files_cte("partner_mix") + r"""
SELECT f.path AS _source_file, lower(regexp_extract(f.path, '\.([^./]*)$', 1)) AS file_format,
  lower(regexp_extract(f.path, '\.([^./]*)$', 1)) = 'parquet' AS loaded,
  CASE WHEN lower(regexp_extract(f.path, '\.([^./]*)$', 1)) = 'parquet'
       THEN (SELECT count(*) FROM raw_rows r WHERE r.file_id = f.file_id) ELSE 0 END::BIGINT AS "rows"
FROM files f
"""

SILVER_SURVIVOR_ORDER_SQL = (
    "WITH first_ids AS (WITH" + _files_cte("accounts", before="2026-02-15 00:00:00") + """
  SELECT DISTINCT r.id FROM raw_rows r JOIN files f USING (file_id)),
second_ids AS (WITH""" + _files_cte("accounts") + """
  SELECT DISTINCT r.id FROM raw_rows r JOIN files f USING (file_id))
SELECT * FROM (
  SELECT CAST(2 AS INTEGER) AS load, count(*)::BIGINT AS keys FROM second_ids
  UNION ALL
  SELECT CAST(1 AS INTEGER), count(*)::BIGINT FROM first_ids a
  WHERE NOT EXISTS (SELECT 1 FROM second_ids b WHERE b.id IS NOT DISTINCT FROM a.id))
WHERE keys > 0
"""
)

# File columns of the Parquet content, in order, and the string ones among them.
_FILE_COLUMNS = [name for name, _ in _PROFILE_COLUMNS]
_STRING_COLUMNS = {name for name, is_string in _PROFILE_COLUMNS if is_string}


def _cleaned(expr_for_string) -> str:
    return ", ".join(
        expr_for_string(f'"{c}"') + f' AS "{c}"' if c in _STRING_COLUMNS else f'"{c}"'
        for c in _FILE_COLUMNS
    )


TRIM_STRINGS_SQL = _ACCOUNTS_ROWS + "SELECT " + _cleaned(lambda c: f"trim({c}, ' ')") + " FROM acc"

BLANK_TO_NULL_SQL = (
    _ACCOUNTS_ROWS + "SELECT " + _cleaned(lambda c: f"nullif(trim({c}, ' '), '')") + " FROM acc"
)

# fax is retired and never holds a value, so cleaning leaves it empty and it is dropped
DROP_NULL_COLUMNS_SQL = (
    _ACCOUNTS_ROWS
    + "SELECT * EXCLUDE (fax) FROM (SELECT "
    + _cleaned(lambda c: f"nullif(trim({c}, ' '), '')")
    + " FROM acc)"
)

_LIVE_FILES = """
v AS (
  SELECT table_path, min(version) AS vmin, max(version) AS vmax,
         count(DISTINCT version) AS vn FROM delta_log GROUP BY table_path),
p AS (
  SELECT table_path, max(CAST(json_extract(line, '$.protocol.minReaderVersion') AS INTEGER)) AS rv
  FROM delta_log WHERE version = 0 AND json_extract(line, '$.protocol') IS NOT NULL
  GROUP BY table_path),
readable AS (
  SELECT v.table_path FROM v LEFT JOIN p USING (table_path)
  WHERE vmin = 0 AND vn = vmax - vmin + 1 AND rv IS NOT NULL AND rv <= 1),
a AS (
  SELECT table_path, version, line_no,
    coalesce(json_extract_string(line, '$.add.path'),
             json_extract_string(line, '$.remove.path')) AS path,
    CASE WHEN json_extract(line, '$.add') IS NOT NULL THEN 'add'
         WHEN json_extract(line, '$.remove') IS NOT NULL THEN 'remove' END AS kind
  FROM delta_log),
live AS (
  SELECT table_path, table_path || '/' || path AS full_path FROM a JOIN readable USING (table_path)
  WHERE kind IS NOT NULL
  GROUP BY table_path, path HAVING first(kind ORDER BY version DESC, line_no DESC) = 'add'),
cur AS (
  SELECT * FROM drop_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_ts DESC, file_id DESC) = 1),
snapshot AS (
  SELECT l.table_path, r.* EXCLUDE (file_id, line_no)
  FROM live l JOIN cur c ON c.path = l.full_path JOIN raw_rows r ON r.file_id = c.file_id)
"""

SCAN_DELTA_SQL = "WITH" + _LIVE_FILES + "SELECT * FROM snapshot"

# amount_total is a sum of doubles: compare it to about 12 significant digits, since the
# order of addition changes the last ones
GOLD_LEDGER_TABLES_SQL = "WITH" + _LIVE_FILES + """
SELECT t.table_path, count(s.table_path)::BIGINT AS "rows", count(DISTINCT s.id)::BIGINT AS ids,
  sum(s.amount)::DOUBLE AS amount_total, max(s.updated_ts) AS last_update
FROM readable t LEFT JOIN snapshot s USING (table_path) GROUP BY t.table_path
"""

CSV_HEADER_GROUPS_SQL = r"""
WITH cur AS (
  SELECT * FROM drop_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_ts DESC, file_id DESC) = 1),
files AS (
  SELECT c.file_id, c.dataset, c.listed_ts FROM cur c JOIN datasets s USING (dataset)
  WHERE starts_with(c.path, s.source_path) AND length(c.path) > length(s.source_path)
    AND NOT regexp_matches(substr(c.path, length(s.source_path) + 1), '(^|/)[_.]')),
headers AS (
  SELECT file_id, regexp_replace(line, '\r$', '') AS header FROM csv_lines WHERE line_no = 1)
SELECT f.dataset, h.header, count(DISTINCT f.file_id)::BIGINT AS files,
  min(f.listed_ts) AS first_listed, lower(regexp_replace(h.header, '^\x{FEFF}', '')) AS normalized
FROM headers h JOIN files f USING (file_id) GROUP BY f.dataset, h.header
"""

DQ_CHECK_COUNTS_SQL = _ACCOUNTS_ROWS + """,
silver AS (
  SELECT count(DISTINCT id) AS keyed,
         CASE WHEN count(*) FILTER (WHERE id IS NULL) > 0 THEN 1 ELSE 0 END AS null_group,
         CASE WHEN count(*) FILTER (WHERE id = 42000042) > 0 THEN 1 ELSE 0 END AS hot
  FROM acc),
checks AS (
  SELECT 'silver_rows' AS "check", keyed + null_group AS actual, 0 AS expected FROM silver
  UNION ALL SELECT 'dq_flagged', null_group, 1 FROM silver
  UNION ALL SELECT 'hot_account', hot, 1 FROM silver
  UNION ALL SELECT 'complete_rows', keyed, 0 FROM silver)
SELECT "check", actual::BIGINT AS actual, expected::BIGINT AS expected, actual = expected AS passed
FROM checks
"""

# A JSON line counts as one object when it parses and is shaped `{...}`; blank lines are
# no record at all.
_JSON_OBJECT = (
    "(json_valid(line) AND starts_with(ltrim(line), '{') AND ends_with(rtrim(line), '}'))"
)

JSON_CORRUPT_RECORDS_SQL = r"""
WITH cur AS (
  SELECT * FROM drop_files WHERE dataset IN ('orders', 'sensor_feed')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY listed_ts DESC, file_id DESC) = 1),
files AS (
  SELECT c.file_id, c.path FROM cur c JOIN datasets s USING (dataset)
  WHERE starts_with(c.path, s.source_path) AND length(c.path) > length(s.source_path)
    AND NOT regexp_matches(substr(c.path, length(s.source_path) + 1), '(^|/)[_.]'))
SELECT f.path AS _source_file,
  count(*) FILTER (WHERE NOT """ + _JSON_OBJECT + r""")::BIGINT AS corrupt_lines,
  count(*)::BIGINT AS total_lines
FROM json_lines j JOIN files f USING (file_id)
WHERE NOT regexp_matches(line, '^\s*$')
GROUP BY f.path HAVING count(*) FILTER (WHERE NOT """ + _JSON_OBJECT + """) > 0
"""

STREAM_SCHEMA_EVOLUTION_SQL = "WITH" + _files_cte("orders", pick="first") + r"""
SELECT f.path AS _source_file, count(*)::BIGINT AS "rows",
  count(*) FILTER (WHERE CASE WHEN """ + _JSON_OBJECT + """
                   THEN json_extract_string(line, '$.coupon') END IS NOT NULL)::BIGINT AS with_coupon
FROM json_lines j JOIN files f USING (file_id)
WHERE NOT regexp_matches(j.line, '^\\s*$') GROUP BY f.path
"""

ACCOUNT_REGION_HISTORY_SQL = _ACCOUNTS_ROWS + """,
one AS (
  SELECT a.id, a.updated_ts, nullif(trim(a.region, ' '), '') AS region
  FROM acc a JOIN drop_files d USING (file_id)
  WHERE a.id IS NOT NULL AND a.updated_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id, a.updated_ts
                             ORDER BY d.listed_ts DESC, a.file_id DESC, a.line_no DESC) = 1),
starts AS (
  SELECT * FROM one
  WINDOW w AS (PARTITION BY id ORDER BY updated_ts)
  QUALIFY row_number() OVER w = 1 OR region IS DISTINCT FROM lag(region) OVER w)
SELECT id, region, updated_ts AS valid_from,
  lead(updated_ts) OVER (PARTITION BY id ORDER BY updated_ts) AS valid_to,
  lead(updated_ts) OVER (PARTITION BY id ORDER BY updated_ts) IS NULL AS is_current
FROM starts
"""

BRONZE_PARTITION_RECOVERY_SQL = " UNION ALL ".join(
    f"SELECT {load} AS load, n AS rows_written, n AS rows_recovered, true AS recovered FROM ("
    + "WITH" + _files_cte("accounts", before)
    + "SELECT count(*)::BIGINT AS n FROM raw_rows r JOIN files f USING (file_id)) WHERE n > 0"
    for load, before in ((1, "2026-02-15 00:00:00"), (2, None))
)
