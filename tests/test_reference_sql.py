"""Each job against its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from comparison import assert_same

from radarline.config import DEFAULT_AS_OF, DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF
from radarline.plans import audits, events, fleet, history, reports, sites, trends, weekly
from radarline.plans import reference_sql as R
from radarline.sources import incremental, ingest

AS_OF = DEFAULT_AS_OF.isoformat()
SPAN = {"first": DEFAULT_FIRST_AS_OF.isoformat(), "last": DEFAULT_LAST_AS_OF.isoformat(), "step": 7}
PREV = {"first": (DEFAULT_AS_OF - dt.timedelta(days=7)).isoformat(), "last": AS_OF, "step": 7}

CASES = [
    (weekly.weekly_violations_job, R.WEEKLY_VIOLATIONS, {"as_of": AS_OF}),
    (weekly.weekly_violation_detail_job, R.WEEKLY_VIOLATION_DETAIL, {"as_of": AS_OF}),
    (weekly.weekly_top_drivers_job, R.WEEKLY_TOP_DRIVERS, {"as_of": AS_OF}),
    (sites.site_recipient_directory_job, R.SITE_RECIPIENT_DIRECTORY, {}),
    (sites.site_address_first_seen_job, R.SITE_ADDRESS_FIRST_SEEN, {}),
    (sites.site_weekly_detail_job, R.SITE_WEEKLY_DETAIL, {"as_of": AS_OF}),
    (sites.site_top_drivers_job, R.SITE_TOP_DRIVERS, {"as_of": AS_OF}),
    (events.session_interval_join_job, R.SESSION_INTERVAL_JOIN, {}),
    (events.driver_attribution_job, R.DRIVER_ATTRIBUTION, {}),
    (events.speeding_classification_job, R.SPEEDING_CLASSIFICATION, {}),
    (events.heavy_category_list_job, R.HEAVY_CATEGORY_LIST, {}),
    (events.event_calendar_labels_job, R.EVENT_CALENDAR_LABELS, {}),
    (events.attribution_conflicts_job, R.ATTRIBUTION_CONFLICTS, {}),
    (events.unmatched_events_by_plate_job, R.UNMATCHED_EVENTS_BY_PLATE, {}),
    (history.all_violations_job, R.ALL_VIOLATIONS, {}),
    (history.weekly_site_summary_job, R.WEEKLY_SITE_SUMMARY, {}),
    (history.driver_weekly_history_job, R.DRIVER_WEEKLY_HISTORY, {}),
    (history.rolling_28_day_counts_job, R.ROLLING_28_DAY_COUNTS, {}),
    (history.reoffence_after_gap_job, R.REOFFENCE_AFTER_GAP, {}),
    (history.exceedance_by_driver_job, R.EXCEEDANCE_BY_DRIVER, {"as_of": AS_OF}),
    (history.violation_time_band_counts_job, R.VIOLATION_TIME_BAND_COUNTS, {"as_of": AS_OF}),
    (history.state_city_rollup_job, R.STATE_CITY_ROLLUP, {"as_of": AS_OF}),
    (history.top_locations_job, R.TOP_LOCATIONS, {"as_of": AS_OF}),
    (history.manager_weekly_rollup_job, R.MANAGER_WEEKLY_ROLLUP, {}),
    (history.cost_centre_monthly_job, R.COST_CENTRE_MONTHLY, {}),
    (history.monthly_top_drivers_job, R.MONTHLY_TOP_DRIVERS, {}),
    (history.cross_site_drivers_job, R.CROSS_SITE_DRIVERS, {"as_of": AS_OF}),
    (history.speed_histogram_by_category_job, R.SPEED_HISTOGRAM_BY_CATEGORY, {}),
    (audits.unattributed_violations_job, R.UNATTRIBUTED_VIOLATIONS, {"as_of": AS_OF}),
    (audits.overlapping_sessions_job, R.OVERLAPPING_SESSIONS, {}),
    (audits.category_audit_job, R.CATEGORY_AUDIT, {}),
    (audits.recipient_coverage_audit_job, R.RECIPIENT_COVERAGE_AUDIT, {"as_of": AS_OF}),
    (audits.contact_address_quality_job, R.CONTACT_ADDRESS_QUALITY, {}),
    (audits.namesake_report_job, R.NAMESAKE_REPORT, {}),
    (audits.ibutton_name_conflicts_job, R.IBUTTON_NAME_CONFLICTS, {}),
    (audits.duplicate_event_audit_job, R.DUPLICATE_EVENT_AUDIT, {}),
    (audits.site_name_reconciliation_job, R.SITE_NAME_RECONCILIATION, {}),
    (audits.category_backfill_from_history_job, R.CATEGORY_BACKFILL_FROM_HISTORY, {}),
    (audits.plate_driver_counts_job, R.PLATE_DRIVER_COUNTS, {}),
    (trends.weekly_top_drivers_history_job, R.WEEKLY_TOP_DRIVERS_HISTORY, SPAN),
    (trends.rank_movement_job, R.RANK_MOVEMENT, PREV),
    (trends.repeat_offenders_job, R.REPEAT_OFFENDERS, SPAN),
    (trends.late_arrival_audit_job, R.LATE_ARRIVAL_AUDIT, SPAN),
    (trends.report_restatement_job, R.REPORT_RESTATEMENT, {"as_of": AS_OF}),
    (ingest.ingest_speed_events_job, R.INGEST_SPEED_EVENTS, {}),
    (ingest.speed_events_quarantine_job, R.SPEED_EVENTS_QUARANTINE, {}),
    (ingest.ingest_driver_sessions_job, R.INGEST_DRIVER_SESSIONS, {}),
    (ingest.driver_sessions_quarantine_job, R.DRIVER_SESSIONS_QUARANTINE, {}),
    (ingest.ingest_site_contacts_job, R.INGEST_SITE_CONTACTS, {}),
    (incremental.incremental_event_load_job, R.INCREMENTAL_EVENT_LOAD, {}),
    (reports.export_weekly_detail_job, R.EXPORT_WEEKLY_DETAIL, {"as_of": AS_OF}),
    (reports.export_site_detail_job, R.EXPORT_SITE_DETAIL, {"as_of": AS_OF}),
    (reports.recipient_split_job, R.RECIPIENT_SPLIT, {}),
    (reports.render_ranking_html_job, R.RENDER_RANKING_HTML, {"as_of": AS_OF}),
    (reports.render_report_body_job, R.RENDER_REPORT_BODY, {"as_of": AS_OF}),
    (reports.weekly_global_report_job, R.WEEKLY_GLOBAL_REPORT, {"as_of": AS_OF}),
    (reports.weekly_site_reports_job, R.WEEKLY_SITE_REPORTS, {"as_of": AS_OF}),
    (reports.weekly_report_run_job, R.WEEKLY_REPORT_RUN, {"as_of": AS_OF}),
    (reports.message_recipients_job, R.MESSAGE_RECIPIENTS, {"as_of": AS_OF}),
    (reports.recipient_digest_job, R.RECIPIENT_DIGEST, {"as_of": AS_OF}),
    (fleet.driver_hours_job, R.DRIVER_HOURS, {}),
    (fleet.exposure_rate_job, R.EXPOSURE_RATE, {}),
    (fleet.speeding_episodes_job, R.SPEEDING_EPISODES, {}),
    (fleet.approx_heavy_plates_job, R.APPROX_HEAVY_PLATES, {"as_of": AS_OF}),
]


@pytest.mark.parametrize("job,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql, params):
    assert_same(job(spark, sf_dir), sf_dir, R.fill(sql, **params))


ODD_CASES = [c for c in CASES if c[0] in (
    weekly.weekly_violations_job, weekly.weekly_top_drivers_job, sites.site_recipient_directory_job,
    sites.site_top_drivers_job, events.driver_attribution_job, history.all_violations_job,
    audits.overlapping_sessions_job, audits.contact_address_quality_job, fleet.speeding_episodes_job,
    fleet.driver_hours_job)]


@pytest.mark.parametrize("job,sql,params", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, params):
    assert_same(job(spark, odd_dir), odd_dir, R.fill(sql, **params))


@pytest.mark.parametrize("job,sql,params", CASES[:7], ids=[c[0].__name__ for c in CASES[:7]])
def test_matches_reference_sql_on_edge_rows(spark, edge_dir, job, sql, params):
    assert_same(job(spark, edge_dir), edge_dir, R.fill(sql, **params))


def test_backfill_matches_union_of_weeks(spark, sf_dir, tmp_path):
    from radarline.config import report_dates
    dates = report_dates(DEFAULT_FIRST_AS_OF, DEFAULT_LAST_AS_OF, 7)
    got = reports.weekly_report_backfill_job(spark, sf_dir, output_dir=str(tmp_path))
    assert_same(got, sf_dir, R.weekly_report_backfill_sql(dates))
