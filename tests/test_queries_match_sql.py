"""Each query against its DuckDB statement over the same input tables."""

import pytest

from livebeat.plans import (analytics, files, geodata, history, ingest, loads, quality, reports, requests, rollup_jobs,
                            )
from livebeat.plans.oracle import ORACLE_SQL
from tests.frames import compare, data_dir, duck

QUERIES = {
    "logs_to_events": ingest.logs_to_events_job,
    "quarantine_bad_lines": ingest.quarantine_job,
    "split_log_lines": quality.split_log_lines_view,
    "beacon_fields": quality.beacon_fields_view,
    "align_heartbeats": quality.align_heartbeats_view,
    "geolocate_addresses": quality.geolocate_addresses_view,
    "build_ip_ranges": geodata.build_ip_ranges,
    "derive_city_coordinates": geodata.derive_city_coordinates,
    "load_country_coordinates": geodata.load_country_coordinates,
    "parse_quality_by_file": quality.parse_quality_by_file,
    "find_repeated_lines": quality.find_repeated_lines,
    "late_lines_by_file": quality.late_lines_by_file,
    "host_traffic_by_minute": quality.host_traffic_by_minute,
    "rollup_entry_10s": rollup_jobs.rollup_entry_10s,
    "rollup_entry_hourly": rollup_jobs.rollup_entry_hourly,
    "rollup_location_10s": rollup_jobs.rollup_location_10s,
    "rollup_referrer_hourly": rollup_jobs.rollup_referrer_hourly,
    "rollup_partner_hourly": rollup_jobs.rollup_partner_hourly,
    "rollup_partner_10s": rollup_jobs.rollup_partner_10s,
    "rollup_entry_hourly_peak": rollup_jobs.rollup_entry_hourly_peak,
    "rollup_partner_entries": rollup_jobs.rollup_partner_entries,
    "partner_country_hourly": rollup_jobs.partner_country_hourly,
    "entry_partner_conflicts": rollup_jobs.entry_partner_conflicts,
    "run_aggregation_cycle": rollup_jobs.run_aggregation_cycle,
    "entry_daily_summary": analytics.entry_daily_summary,
    "top_entries_by_hour": analytics.top_entries_by_hour,
    "top_referrers_by_partner": analytics.top_referrers_by_partner,
    "country_audience_share": analytics.country_audience_share,
    "buffering_by_location": analytics.buffering_by_location,
    "dvr_share_by_entry": analytics.dvr_share_by_entry,
    "partner_viewing_daily": analytics.partner_viewing_daily,
    "partner_hourly_peak": analytics.partner_hourly_peak,
    "exact_unique_viewers": analytics.exact_unique_viewers,
    "viewer_sessions": analytics.viewer_sessions,
    "session_length_by_entry": analytics.session_length_by_entry,
    "exits_after_buffering": analytics.exits_after_buffering,
    "report_entry_total_stored": history.report_entry_total_stored,
    "audit_stored_rollup": history.audit_stored_rollup,
    "withdraw_log_files": history.withdraw_log_files,
    "report_entry_total_live": reports.report_entry_total_live,
    "report_entry_total_past": reports.report_entry_total_past,
    "report_partner_total_live": reports.report_partner_total_live,
    "report_partner_total_past": reports.report_partner_total_past,
    "report_entry_timeline": reports.report_entry_timeline,
    "report_entry_timeline_string": reports.report_entry_timeline_string,
    "report_entry_geo_timeline": reports.report_entry_geo_timeline,
    "report_referrer_total": reports.report_referrer_total,
    "report_live_entries": reports.report_live_entries,
    "range_peaks": reports.range_peaks_query,
    "register_log_files": files.register_log_files,
    "pending_files": files.pending_files,
    "extend_file_ledger": files.extend_file_ledger,
    "prune_file_ledger": files.prune_file_ledger,
    "expire_archived_logs": files.expire_archived_logs,
    "load_new_files": loads.load_new_files,
    "validate_report_requests": requests.validate_report_requests,
}
# Slow multi-cycle jobs are checked at the smallest scale only.
SMALL_ONLY = {"incremental_cycles_by_hour": loads.incremental_cycles_by_hour}


@pytest.fixture(scope="module")
def con001():
    return duck(data_dir("sf0.01"))


@pytest.fixture(scope="module")
def con0001():
    return duck(data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_at_sf001(spark, con001, name):
    problems = compare(QUERIES[name](spark, data_dir("sf0.01")), con001, ORACLE_SQL[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(SMALL_ONLY))
def test_matches_sql_at_sf0001(spark, con0001, name):
    problems = compare(SMALL_ONLY[name](spark, data_dir("sf0.001")), con0001, ORACLE_SQL[name])
    assert not problems, "\n".join(problems)


def test_conflicting_country_coordinates_fail(spark):
    with pytest.raises(ValueError):
        geodata.load_country_coordinates(spark, data_dir("odd")).collect()


def test_every_sql_statement_has_a_query():
    streamed = {k for k in ORACLE_SQL if k.startswith("stream_")}
    assert set(ORACLE_SQL) - streamed == set(QUERIES) | set(SMALL_ONLY)
