"""The reports restated as plain SQL over the raw tables (DuckDB dialect).

Each constant computes the same result as the report function of the same
name, from tables registered as views under their own names. The tests run
both and compare. The log parse is written once (``PARSED_LOG``) and reused
as a common table expression.
"""

from __future__ import annotations

_STRING_FIELDS = ("device", "deviceType", "os", "event", "net", "channel", "uid",
                  "ip", "version", "province", "city")
_INT_FIELDS = {"nu": 32, "nu2": 32, "time": 64}
_EVENT_COLUMNS = ("device", "deviceType", "os", "event", "net", "channel", "uid",
                  "nu", "nu2", "ip", "time", "version", "province", "city",
                  "product_category", "product_name")


def _int_expr(name: str, bits: int) -> str:
    t = f"json_type(js, '$.{name}')"
    s = f"json_extract_string(js, '$.{name}')"
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    raw = (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 0 "
           f"WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS HUGEINT) "
           f"WHEN {t} = 'VARCHAR' THEN CASE WHEN {s} = '' THEN 0 "
           f"WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS HUGEINT) END END")
    return f"CASE WHEN ({raw}) BETWEEN {lo} AND {hi} THEN ({raw}) END"


def _parsed_log() -> str:
    checks = ["json_type(js) = 'OBJECT'",
              "coalesce(json_type(js, '$.product'), 'NULL') IN ('NULL', 'OBJECT')"]
    cols = []
    for f in _STRING_FIELDS:
        checks.append(f"coalesce(json_type(js, '$.{f}'), 'NULL') IN ('NULL', 'VARCHAR')")
        cols.append(f"json_extract_string(js, '$.{f}') AS \"{f}\"")
    for p in ("category", "name"):
        checks.append(
            f"coalesce(json_type(js, '$.product.{p}'), 'NULL') IN ('NULL', 'VARCHAR')")
        cols.append(f"json_extract_string(js, '$.product.{p}') AS product_{p}")
    for f, bits in _INT_FIELDS.items():
        checks.append(f"({_int_expr(f, bits)}) IS NOT NULL")
        cols.append(f"CAST({_int_expr(f, bits)} AS {'INTEGER' if bits == 32 else 'BIGINT'}) AS \"{f}\"")
    status = ("CASE WHEN value IS NULL OR t = '' OR t = 'null' THEN 'blank' "
              f"WHEN js IS NOT NULL AND {' AND '.join(checks)} THEN 'ok' ELSE 'bad' END")
    sel = ", ".join(f"CASE WHEN status = 'ok' THEN \"{c}\" END AS \"{c}\""
                    for c in _EVENT_COLUMNS)
    return f"""
parsed_raw AS (
  SELECT file_name, line_no, arrived_at, value, t,
         CASE WHEN json_valid(t) THEN t END AS js
  FROM (SELECT *, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM app_log_lines) l
),
parsed_typed AS (
  SELECT file_name, line_no, arrived_at, value, {status} AS status, {", ".join(cols)}
  FROM parsed_raw
),
parsed AS (
  SELECT file_name, line_no, arrived_at, value, status, {sel} FROM parsed_typed
),
ok AS (SELECT * FROM parsed WHERE status = 'ok'),
startup AS (SELECT * FROM ok WHERE event = 'startup')"""


PARSED_LOG = _parsed_log()

_EVENT_LIST = ", ".join(f'"{c}"' for c in _EVENT_COLUMNS)


def _with(body: str, extra: str = "") -> str:
    return f"WITH {PARSED_LOG}{extra}\n{body}"


# The feed parse: field 2 of the comma split decides.
FEED_PARSED = """
feed AS (
  SELECT batch_id, line_no, value,
         string_split(value, ',')[1] AS province,
         string_split(value, ',')[2] AS nu_text
  FROM province_lines
),
feed_typed AS (
  SELECT batch_id, line_no, value, province,
         CASE WHEN regexp_full_match(nu_text, '[+-]?[0-9]+')
               AND TRY_CAST(nu_text AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(nu_text AS INTEGER) END AS nu
  FROM feed
),
feed_good AS (SELECT batch_id, line_no, province, nu FROM feed_typed WHERE nu IS NOT NULL),
feed_counts AS (SELECT province, nu, count(*) AS counts FROM feed_good GROUP BY province, nu)"""

# Current reply per address with the fields it gives.
REPLY_LOOKUP = """
replies AS (
  SELECT request_id, ip, status, body, fetched_at,
         trim(body, ' ' || chr(9) || chr(13) || chr(10)) AS b
  FROM geo_replies
),
reply_fields AS (
  SELECT request_id, ip, status, fetched_at,
         coalesce(status = 200 AND json_valid(b) AND json_type(CASE WHEN json_valid(b) THEN b END) = 'OBJECT', false) AS ok,
         CASE WHEN json_valid(b) THEN b END AS jb
  FROM replies
),
reply_values AS (
  SELECT request_id, ip, status, fetched_at, ok,
    CASE WHEN ok THEN CASE WHEN coalesce(json_type(jb, '$.province'), 'NULL') = 'NULL' THEN NULL
         WHEN json_type(jb, '$.province') = 'VARCHAR' THEN json_extract_string(jb, '$.province')
         ELSE CAST(json_extract(jb, '$.province') AS VARCHAR) END END AS province,
    CASE WHEN ok THEN CASE WHEN coalesce(json_type(jb, '$.city'), 'NULL') = 'NULL' THEN NULL
         WHEN json_type(jb, '$.city') = 'VARCHAR' THEN json_extract_string(jb, '$.city')
         ELSE CAST(json_extract(jb, '$.city') AS VARCHAR) END END AS city
  FROM reply_fields
),
reply_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM reply_values) WHERE rn = 1
),
by_reply AS (
  SELECT s.*, r.ok AS r_ok, r.province AS r_province, r.city AS r_city,
         CASE WHEN coalesce(r.ok, false) THEN r.province ELSE s.province END AS g_province,
         CASE WHEN coalesce(r.ok, false) THEN r.city ELSE s.city END AS g_city
  FROM startup s LEFT JOIN reply_latest r ON s.ip = r.ip
)"""

# Range winner per startup row (narrowest, then smallest id).
RANGE_LOOKUP = """
numbered AS (
  SELECT *, row_number() OVER () AS rid,
    CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})')
          AND CAST(regexp_extract(ip, '^([0-9]+)', 1) AS INTEGER) <= 255
          AND CAST(regexp_extract(ip, '^[0-9]+\\.([0-9]+)', 1) AS INTEGER) <= 255
          AND CAST(regexp_extract(ip, '^[0-9]+\\.[0-9]+\\.([0-9]+)', 1) AS INTEGER) <= 255
          AND CAST(regexp_extract(ip, '([0-9]+)$', 1) AS INTEGER) <= 255
         THEN CAST(regexp_extract(ip, '^([0-9]+)', 1) AS BIGINT) * 16777216
            + CAST(regexp_extract(ip, '^[0-9]+\\.([0-9]+)', 1) AS BIGINT) * 65536
            + CAST(regexp_extract(ip, '^[0-9]+\\.[0-9]+\\.([0-9]+)', 1) AS BIGINT) * 256
            + CAST(regexp_extract(ip, '([0-9]+)$', 1) AS BIGINT) END AS ip_num
  FROM startup
),
matches AS (
  SELECT n.rid, r.range_id, r.province, r.city,
         row_number() OVER (PARTITION BY n.rid ORDER BY r.ip_hi - r.ip_lo, r.range_id) AS rn
  FROM numbered n JOIN ip_ranges r
    ON n.ip_num BETWEEN r.ip_lo AND r.ip_hi AND r.ip_lo <= r.ip_hi
),
by_range AS (
  SELECT n.*, m.range_id,
         CASE WHEN m.range_id IS NOT NULL THEN m.province ELSE n.province END AS x_province,
         CASE WHEN m.range_id IS NOT NULL THEN m.city ELSE n.city END AS x_city
  FROM numbered n LEFT JOIN (SELECT * FROM matches WHERE rn = 1) m USING (rid)
)"""

ORACLES: dict[str, str] = {
    "parse_access_json": _with(f"SELECT file_name, line_no, status, {_EVENT_LIST} FROM parsed"),
    "drop_malformed": _with(f"SELECT file_name, line_no, {_EVENT_LIST} FROM ok"),
    "rejected_lines": _with("SELECT file_name, line_no, value FROM parsed WHERE status = 'bad'"),
    "filter_startup": _with(f"SELECT file_name, line_no, {_EVENT_LIST} FROM startup"),
    "project_count_tuple": _with("SELECT os, nu, 1 AS one FROM startup"),
    "count_by_nu": _with("SELECT nu, count(*) AS counts FROM startup GROUP BY nu"),
    "count_by_os_nu": _with("SELECT os, nu, count(*) AS counts FROM startup GROUP BY os, nu"),
    "count_by_version_nu": _with(
        "SELECT version, nu, count(*) AS counts FROM ok GROUP BY version, nu"),
    "count_by_event_nu": _with("SELECT event, nu, count(*) AS counts FROM ok GROUP BY event, nu"),
    "count_by_channel_nu": _with(
        "SELECT channel, nu, count(*) AS counts FROM startup GROUP BY channel, nu"),
    "count_by_os_nu_daily": _with(
        "SELECT CAST(to_timestamp(floor(time / 1000)) AT TIME ZONE 'UTC' AS DATE) AS event_date,"
        " os, nu, count(*) AS counts FROM startup GROUP BY ALL"),
    "running_count": _with(
        "SELECT file_name, line_no, os, nu, row_number() OVER "
        "(PARTITION BY os, nu ORDER BY arrived_at, file_name, line_no) AS counts FROM startup"),
    "version_running_feed": _with(
        "SELECT '(' || coalesce(version, 'null') || ',' || CAST(nu AS VARCHAR) || ','"
        " || CAST(k AS VARCHAR) || ')' AS line FROM (SELECT version, nu, count(*) AS n FROM ok"
        " GROUP BY version, nu) g, generate_series(1, g.n) AS s(k)"),
    "new_user_running_feed": _with(
        "SELECT '(' || CAST(nu AS VARCHAR) || ',' || CAST(k AS VARCHAR) || ')' AS line"
        " FROM (SELECT nu, count(*) AS n FROM startup GROUP BY nu) g,"
        " generate_series(1, g.n) AS s(k)"),
    "top_uids_by_lines": _with(
        "SELECT CAST(row_number() OVER (ORDER BY lines DESC, uid) AS INTEGER) AS rank, uid, lines,"
        " lines / (SELECT count(*) FROM ok) AS share FROM (SELECT uid, count(*) AS lines FROM ok"
        " WHERE uid IS NOT NULL GROUP BY uid) ORDER BY lines DESC, uid LIMIT 10"),
    "top_versions_by_events": _with(
        "SELECT CAST(row_number() OVER (ORDER BY events DESC, version) AS INTEGER) AS rank,"
        " version, events FROM (SELECT version, count(*) AS events FROM ok"
        " WHERE version IS NOT NULL GROUP BY version) ORDER BY events DESC, version LIMIT 10"),
    "new_user_share_by_os": _with(
        "SELECT os, count(*) AS startups, count(*) FILTER (WHERE nu = 1) AS new_startups,"
        " count(*) FILTER (WHERE nu = 1) / count(*) AS share FROM startup GROUP BY os"),
    "format_access_record": _with(
        "SELECT file_name, line_no, 'Access{device=''' || coalesce(device, 'null')"
        " || ''', deviceType=''' || coalesce(deviceType, 'null') || ''', os=''' || coalesce(os, 'null')"
        " || ''', event=''' || coalesce(event, 'null') || ''', net=''' || coalesce(net, 'null')"
        " || ''', channel=''' || coalesce(channel, 'null') || ''', uid=''' || coalesce(uid, 'null')"
        " || ''', nu=' || nu || ', nu2=' || nu2 || ', ip=''' || coalesce(ip, 'null')"
        " || ''', time=' || time || ', version=''' || coalesce(version, 'null')"
        " || ''', province=''' || coalesce(province, 'null') || ''', city=''' || coalesce(city, 'null')"
        " || ''', product=' || CASE WHEN coalesce(json_type(t, '$.product'), 'NULL') = 'OBJECT'"
        " THEN 'Product{category=''' || coalesce(product_category, 'null') || ''', name='''"
        " || coalesce(product_name, 'null') || '''}' ELSE 'null' END || '}' AS text"
        " FROM ok JOIN (SELECT DISTINCT file_name, line_no, trim(value, ' ' || chr(9) || chr(13)"
        " || chr(10)) AS t FROM app_log_lines) USING (file_name, line_no)"),
    "dedupe_log_lines": "SELECT DISTINCT file_name, line_no, arrived_at AT TIME ZONE 'UTC'"
                        " AS arrived_at, value FROM app_log_lines",
    "repeated_line_report": (
        "SELECT file_name, line_no, count(*) AS copies FROM app_log_lines"
        " GROUP BY file_name, line_no HAVING count(*) >= 2"),
    "line_quality_by_file": _with(
        "SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE status = 'ok') AS ok,"
        " count(*) FILTER (WHERE status = 'blank') AS blank,"
        " count(*) FILTER (WHERE status = 'bad') AS bad,"
        " count(*) - count(DISTINCT line_no) AS copies,"
        " min(arrived_at) AT TIME ZONE 'UTC' AS arrived_at"
        " FROM parsed GROUP BY file_name"),
    "late_line_report": _with(
        "SELECT event_date, arrival_date, count(*) AS events,"
        " CAST(arrival_date - event_date AS INTEGER) AS lag_days FROM (SELECT"
        " CAST(to_timestamp(floor(time / 1000)) AT TIME ZONE 'UTC' AS DATE) AS event_date,"
        " CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date FROM ok) GROUP BY ALL"),
    "kv_entries": _with(
        "SELECT 'HASH_NAME' AS hash_name, coalesce(os, 'null') || '_' || CAST(nu AS VARCHAR)"
        " AS field, CAST(count(*) AS VARCHAR) AS value FROM startup GROUP BY os, nu"),
    "kv_hash_stale_fields": _with(
        "SELECT hash_name, field, value FROM kv_hash_snapshot WHERE hash_name = 'HASH_NAME'"
        " AND field NOT IN (SELECT coalesce(os, 'null') || '_' || CAST(nu AS VARCHAR)"
        " FROM startup)"),
    "sink_text": _with(
        "SELECT '(' || coalesce(os, 'null') || ',' || CAST(nu AS VARCHAR) || ','"
        " || CAST(count(*) AS VARCHAR) || ')' AS line FROM startup GROUP BY os, nu"),
    "sink_kv_hash": _with(
        "SELECT hash_name, field, value FROM kv_hash_snapshot WHERE (hash_name, field) NOT IN"
        " (SELECT ('HASH_NAME', coalesce(os, 'null') || '_' || CAST(nu AS VARCHAR)) FROM startup)"
        " UNION ALL SELECT 'HASH_NAME', coalesce(os, 'null') || '_' || CAST(nu AS VARCHAR),"
        " CAST(count(*) AS VARCHAR) FROM startup GROUP BY os, nu"),
    "parse_delimited": f"WITH {FEED_PARSED}\nSELECT batch_id, line_no, province, nu FROM feed_good",
    "rejected_delimited_lines": f"WITH {FEED_PARSED}\n"
        "SELECT batch_id, line_no, value FROM feed_typed WHERE nu IS NULL",
    "count_csv_by_province_nu": f"WITH {FEED_PARSED}\nSELECT province, nu, counts FROM feed_counts",
    "sink_sql_upsert": f"WITH {FEED_PARSED}\n"
        "SELECT t.province, t.nu, coalesce(f.counts, t.counts) AS counts"
        " FROM province_counts_table t LEFT JOIN feed_counts f"
        " ON t.province IS NOT DISTINCT FROM f.province AND t.nu = f.nu"
        " UNION ALL SELECT f.province, f.nu, f.counts FROM feed_counts f"
        " WHERE NOT EXISTS (SELECT 1 FROM province_counts_table t"
        " WHERE t.province IS NOT DISTINCT FROM f.province AND t.nu = f.nu)",
    "sink_reconcile": f"WITH {FEED_PARSED},\n"
        "stored AS (SELECT province, nu, max(counts) AS table_counts, count(*) AS table_rows"
        " FROM province_counts_table GROUP BY province, nu)\n"
        "SELECT coalesce(s.province, f.province) AS province, coalesce(s.nu, f.nu) AS nu,"
        " s.table_counts, coalesce(s.table_rows, 0) AS table_rows, f.counts AS feed_counts"
        " FROM stored s FULL JOIN feed_counts f"
        " ON s.province IS NOT DISTINCT FROM f.province AND s.nu = f.nu"
        " WHERE coalesce(s.table_rows, 0) <> 1 OR s.table_counts IS DISTINCT FROM f.counts",
    "geo_reply_fields": f"WITH {REPLY_LOOKUP.split('reply_latest AS')[0].rstrip().rstrip(',')}\n"
        "SELECT request_id, ip, ok, province, city FROM reply_values",
    "geo_reply_latest": _with(
        "SELECT ip, request_id, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at, ok,"
        " province, city FROM reply_latest",
        "," + REPLY_LOOKUP),
    "geo_lookup_enrich": _with(
        "SELECT file_name, line_no, ip, nu, g_province AS province, g_city AS city FROM by_reply",
        "," + REPLY_LOOKUP),
    "count_by_province_nu": _with(
        "SELECT g_province AS province, nu, count(*) AS counts FROM by_reply GROUP BY ALL",
        "," + REPLY_LOOKUP),
    "geo_lookup_backlog": _with(
        "SELECT ip, count(*) AS events, min(time) AS first_time FROM startup"
        " WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM geo_replies) GROUP BY ip"),
    "geo_range_enrich": _with(
        "SELECT file_name, line_no, ip, nu, range_id, x_province AS province, x_city AS city"
        " FROM by_range", "," + RANGE_LOOKUP),
    "count_by_province_nu_from_ranges": _with(
        "SELECT x_province AS province, nu, count(*) AS counts FROM by_range GROUP BY ALL",
        "," + RANGE_LOOKUP),
    "geo_range_misses": _with(
        "SELECT ip, ip_num IS NOT NULL AS valid, count(*) AS events FROM by_range"
        " WHERE range_id IS NULL GROUP BY ip, ip_num IS NOT NULL", "," + RANGE_LOOKUP),
    "ipv4_to_bigint": _with(
        "SELECT DISTINCT ip, ip_num FROM (SELECT ip, CASE WHEN regexp_full_match(ip,"
        " '([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})') AND"
        " list_bool_and(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER) <= 255))"
        " THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)),"
        " lambda a, b: a * 256 + b) END AS ip_num FROM ok WHERE ip IS NOT NULL)"),
    "geo_source_disagreements": _with(
        "SELECT r.ip, r.g_province AS reply_province, r.g_city AS reply_city,"
        " x.x_province AS range_province, x.x_city AS range_city, count(*) AS events"
        " FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no, ip ORDER BY 1) AS k"
        " FROM by_reply) r JOIN (SELECT *, row_number() OVER (PARTITION BY file_name, line_no, ip"
        " ORDER BY 1) AS k FROM by_range) x ON r.file_name = x.file_name AND r.line_no = x.line_no"
        " AND r.k = x.k WHERE r.g_province IS DISTINCT FROM x.x_province"
        " OR r.g_city IS DISTINCT FROM x.x_city GROUP BY ALL",
        "," + REPLY_LOOKUP + "," + RANGE_LOOKUP),
    "ip_range_overlaps": (
        "SELECT a.range_id AS range_id_a, b.range_id AS range_id_b,"
        " greatest(a.ip_lo, b.ip_lo) AS overlap_lo, least(a.ip_hi, b.ip_hi) AS overlap_hi,"
        " 'overlap' AS problem FROM ip_ranges a JOIN ip_ranges b ON a.range_id < b.range_id"
        " AND a.ip_lo <= a.ip_hi AND b.ip_lo <= b.ip_hi AND a.ip_lo <= b.ip_hi AND b.ip_lo <= a.ip_hi"
        " UNION ALL SELECT range_id, NULL, NULL, NULL, 'inverted' FROM ip_ranges"
        " WHERE ip_lo > ip_hi"),
    "ip_range_coalesce": (
        "WITH v AS (SELECT * FROM ip_ranges WHERE ip_lo <= ip_hi),"
        " s AS (SELECT *, CASE WHEN ip_lo > max(ip_hi) OVER (PARTITION BY province, city"
        " ORDER BY ip_lo, ip_hi, range_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1"
        " OR max(ip_hi) OVER (PARTITION BY province, city ORDER BY ip_lo, ip_hi, range_id"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL THEN 1 ELSE 0 END AS new FROM v),"
        " r AS (SELECT *, sum(new) OVER (PARTITION BY province, city ORDER BY ip_lo, ip_hi, range_id)"
        " AS run FROM s)"
        " SELECT province, city, min(ip_lo) AS ip_lo, max(ip_hi) AS ip_hi, count(*) AS ranges"
        " FROM r GROUP BY province, city, run"),
}

# End-to-end jobs end with the same totals as the reports they publish.
ORACLES["job_new_user_report"] = ORACLES["count_by_nu"]
ORACLES["job_version_report"] = ORACLES["count_by_version_nu"]
ORACLES["job_os_report"] = ORACLES["sink_kv_hash"]
ORACLES["job_live_province_report"] = ORACLES["sink_sql_upsert"]
ORACLES["job_geo_enriched_feed"] = ORACLES["format_access_record"].replace(
    "FROM ok JOIN", "FROM (SELECT * EXCLUDE (province, city), g_province AS province,"
    " g_city AS city FROM by_reply) ok JOIN").replace(
    f"WITH {PARSED_LOG}", f"WITH {PARSED_LOG},{REPLY_LOOKUP}")
ORACLES["job_log_to_table"] = _with(
    f"SELECT file_name, line_no, {_EVENT_LIST},"
    " CAST(to_timestamp(floor(time / 1000)) AT TIME ZONE 'UTC' AS DATE) AS event_date FROM ok")
ORACLES["job_all_reports_one_pass"] = _with(
    "SELECT 'nu' AS report, NULL AS dim, nu, count(*) AS counts FROM startup GROUP BY nu"
    " UNION ALL SELECT 'os', os, nu, count(*) FROM startup GROUP BY os, nu"
    " UNION ALL SELECT 'version', version, nu, count(*) FROM ok GROUP BY version, nu")


def _upsert_after(totals_cte: str) -> str:
    return (f"{totals_cte}\nSELECT t.province, t.nu, coalesce(f.counts, t.counts) AS counts"
            " FROM province_counts_table t LEFT JOIN totals f"
            " ON t.province IS NOT DISTINCT FROM f.province AND t.nu = f.nu"
            " UNION ALL SELECT f.province, f.nu, f.counts FROM totals f"
            " WHERE NOT EXISTS (SELECT 1 FROM province_counts_table t"
            " WHERE t.province IS NOT DISTINCT FROM f.province AND t.nu = f.nu)")


ORACLES["job_province_report"] = _upsert_after(
    f"WITH {PARSED_LOG},{REPLY_LOOKUP},\ntotals AS (SELECT g_province AS province, nu,"
    " count(*) AS counts FROM by_reply GROUP BY ALL)")
ORACLES["job_province_report_from_ranges"] = _upsert_after(
    f"WITH {PARSED_LOG},{RANGE_LOOKUP},\ntotals AS (SELECT x_province AS province, nu,"
    " count(*) AS counts FROM by_range GROUP BY ALL)")

# The incremental daily table ends equal to the daily report.
ORACLES["job_daily_os_report_incremental"] = ORACLES["count_by_os_nu_daily"]

# Exact distinct counts the approximate reports are held to (within 5%, or
# 1% for groups under 1,000).
EXACT_DISTINCT = {
    "approx_distinct_users_by_os_nu": _with(
        "SELECT os, nu, CAST(count(DISTINCT uid) AS DOUBLE) AS users_est FROM startup"
        " GROUP BY os, nu"),
    "approx_distinct_ips_by_province": _with(
        "SELECT x_province AS province, CAST(count(DISTINCT ip) AS DOUBLE) AS ips_est"
        " FROM by_range GROUP BY ALL", "," + RANGE_LOOKUP),
}

# Request addresses use the reports' default endpoint.
_ENDPOINT = "https://geo.example.invalid/v3/ip"
_URL = f"'{_ENDPOINT}?ip=' || replace(url_encode(ip), '%20', '+') || '&output=json'"
ORACLES["geo_request_urls"] = _with(
    f"SELECT ip, {_URL} AS url FROM (SELECT DISTINCT ip FROM startup WHERE ip IS NOT NULL)")
ORACLES["job_geo_reply_backfill"] = _with(
    f"SELECT ip, count(*) AS events, {_URL} AS url FROM startup"
    " WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM geo_replies) GROUP BY ip")

ORACLES["sql_table_stale_rows"] = (
    f"WITH {FEED_PARSED}\nSELECT t.province, t.nu, t.counts FROM province_counts_table t"
    " WHERE NOT EXISTS (SELECT 1 FROM feed_counts f"
    " WHERE t.province IS NOT DISTINCT FROM f.province AND t.nu = f.nu)")
ORACLES["new_user_share_daily"] = _with(
    "SELECT CAST(to_timestamp(floor(time / 1000)) AT TIME ZONE 'UTC' AS DATE) AS event_date,"
    " count(*) AS startups, count(*) FILTER (WHERE nu = 1) AS new_startups,"
    " count(*) FILTER (WHERE nu = 1) / count(*) AS share FROM startup GROUP BY 1")
ORACLES["job_product_conversion"] = _with(
    "SELECT product_category, nu, count(*) AS browses,"
    " count(*) FILTER (WHERE converts) AS converted, count(*) FILTER (WHERE converts) / count(*) AS share\n"
    "FROM (SELECT b.*, EXISTS (SELECT 1 FROM lines p WHERE p.event = 'purchase' AND p.uid = b.uid"
    " AND p.product_category = b.product_category AND p.time - b.time BETWEEN 1 AND 604800000) AS converts"
    " FROM lines b WHERE b.event = 'browse') GROUP BY product_category, nu",
    ",\nlines AS (SELECT DISTINCT file_name, line_no, uid, product_category, nu, time, event FROM ok"
    " WHERE uid IS NOT NULL AND product_category IS NOT NULL AND time >= 1)")
ORACLES["job_user_profiles"] = _with(
    "SELECT uid, min(time) AS first_at, max(time) AS last_at, count(*) AS events, "
    + ", ".join(f'last("{c}" ORDER BY time, file_name, line_no) FILTER (WHERE "{c}" IS NOT NULL) AS "{c}"'
                for c in ("deviceType", "os", "version", "channel"))
    + " FROM lines GROUP BY uid",
    ",\nlines AS (SELECT DISTINCT * FROM ok WHERE uid IS NOT NULL AND time >= 1)")
