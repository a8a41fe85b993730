"""Every report against its SQL restatement, on the sample tables."""

import pytest

from accesslens.plans import feed_reports, geo_reports, incremental, jobs, log_reports, profiles, user_reports
from accesslens.plans.oracle_sql import ORACLES
from oracle_compare import compare

REPORTS = {
    "parse_access_json": log_reports.parse_access_json,
    "drop_malformed": log_reports.drop_malformed,
    "rejected_lines": log_reports.rejected_lines,
    "filter_startup": log_reports.filter_startup,
    "project_count_tuple": log_reports.project_count_tuple,
    "count_by_nu": log_reports.count_by_nu,
    "count_by_os_nu": log_reports.count_by_os_nu,
    "count_by_version_nu": log_reports.count_by_version_nu,
    "count_by_event_nu": log_reports.count_by_event_nu,
    "count_by_channel_nu": log_reports.count_by_channel_nu,
    "count_by_os_nu_daily": log_reports.count_by_os_nu_daily,
    "running_count": log_reports.running_count,
    "version_running_feed": log_reports.version_running_feed,
    "new_user_running_feed": log_reports.new_user_running_feed,
    "top_uids_by_lines": log_reports.top_uids_by_lines,
    "top_versions_by_events": log_reports.top_versions_by_events,
    "new_user_share_by_os": log_reports.new_user_share_by_os,
    "format_access_record": log_reports.format_access_record,
    "dedupe_log_lines": log_reports.dedupe_log_lines,
    "repeated_line_report": log_reports.repeated_line_report,
    "line_quality_by_file": log_reports.line_quality_by_file,
    "late_line_report": log_reports.late_line_report,
    "parse_delimited": feed_reports.parse_delimited_dropping,
    "rejected_delimited_lines": feed_reports.rejected_delimited_lines,
    "count_csv_by_province_nu": feed_reports.count_csv_by_province_nu,
    "sink_reconcile": feed_reports.sink_reconcile,
    "sql_table_stale_rows": feed_reports.sql_table_stale_rows,
    "new_user_share_daily": log_reports.new_user_share_daily,
    "geo_reply_fields": geo_reports.geo_reply_fields,
    "geo_reply_latest": geo_reports.geo_reply_latest,
    "geo_lookup_enrich": geo_reports.geo_lookup_enrich,
    "count_by_province_nu": geo_reports.count_by_province_nu,
    "geo_lookup_backlog": geo_reports.geo_lookup_backlog,
    "geo_request_urls": geo_reports.geo_request_urls,
    "job_geo_reply_backfill": geo_reports.job_geo_reply_backfill,
    "ipv4_to_bigint": geo_reports.ipv4_to_bigint_report,
    "geo_range_enrich": geo_reports.geo_range_enrich,
    "count_by_province_nu_from_ranges": geo_reports.count_by_province_nu_from_ranges,
    "geo_range_misses": geo_reports.geo_range_misses,
    "geo_source_disagreements": geo_reports.geo_source_disagreements,
    "ip_range_overlaps": geo_reports.ip_range_overlaps,
    "ip_range_coalesce": geo_reports.ip_range_coalesce,
    "kv_entries": jobs.kv_entries,
    "kv_hash_stale_fields": jobs.kv_hash_stale_fields,
    "sink_text": jobs.sink_text,
    "sink_kv_hash": jobs.sink_kv_hash,
    "sink_sql_upsert": jobs.sink_sql_upsert,
    "job_province_report_from_ranges": jobs.job_province_report_from_ranges,
    "job_geo_enriched_feed": jobs.job_geo_enriched_feed,
    "job_log_to_table": jobs.job_log_to_table,
    "job_all_reports_one_pass": jobs.job_all_reports_one_pass,
    "job_daily_os_report_incremental": incremental.job_daily_os_report_incremental,
    "job_product_conversion": user_reports.job_product_conversion,
    "job_user_profiles": profiles.job_user_profiles,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    compare(REPORTS[name](spark, data_dir), data_dir, ORACLES[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn", [
    ("approx_distinct_users_by_os_nu", log_reports.approx_distinct_users_by_os_nu),
    ("approx_distinct_ips_by_province", geo_reports.approx_distinct_ips_by_province),
])
def test_distinct_estimates_within_bounds(spark, data_root, folder, name, fn):
    from accesslens.plans.oracle_sql import EXACT_DISTINCT
    from oracle_compare import duckdb_rows
    data_dir = f"{data_root}/{folder}"
    _, exact = duckdb_rows(data_dir, EXACT_DISTINCT[name])
    truth = {tuple(r[:-1]): r[-1] for r in exact}
    got = {tuple(r[:-1]): r[-1] for r in fn(spark, data_dir).collect()}
    assert set(got) == set(truth)
    for key, n in truth.items():
        bound = 0.01 if n < 1000 else 0.05
        assert abs(got[key] - n) <= bound * max(n, 1), (key, got[key], n)
