"""Index of reference SQL statements by job name.

Each statement is a DuckDB query over the source tables (registered as views
under their names) that states what the job of that name returns with its
default parameters. The statements live beside each job in the ``*_sql``
modules; tests run both and compare.
"""

from rotaflow.operators import (filters_sql, history_sql, identity_sql, quality_sql, roster_sql, scheduling_sql,
                                stats_sql)


def reference_sql() -> dict[str, str]:
    return {
        "roster_clean": roster_sql.ROSTER_CLEAN_SQL,
        "roster_assignments": roster_sql.ROSTER_ASSIGNMENTS_SQL,
        "alias_dim": roster_sql.ALIAS_DIM_SQL,
        "service_counts": stats_sql.SERVICE_COUNTS_SQL,
        "dataset_stats": stats_sql.DATASET_STATS_SQL,
        "series_summary": stats_sql.SERIES_SUMMARY_SQL,
        "preacher_stats": stats_sql.PREACHER_STATS_SQL,
        "volunteer_stats": stats_sql.VOLUNTEER_STATS_SQL,
        "vacancies": stats_sql.VACANCIES_SQL,
        "vacancy_summary": stats_sql.VACANCY_SUMMARY_SQL,
        "frequency_trend": history_sql.FREQUENCY_TREND_SQL,
        "team_rotation": history_sql.TEAM_ROTATION_SQL,
        "monthly_participation": history_sql.MONTHLY_PARTICIPATION_SQL,
        "preacher_frequency": history_sql.PREACHER_FREQUENCY_SQL,
        "series_progression": history_sql.SERIES_PROGRESSION_SQL,
        "role_participation": history_sql.ROLE_PARTICIPATION_SQL,
        "multi_role_people": history_sql.MULTI_ROLE_PEOPLE_SQL,
        "workload_distribution": history_sql.WORKLOAD_DISTRIBUTION_SQL,
        "status_snapshot": history_sql.STATUS_SNAPSHOT_SQL,
        "serving_streaks": history_sql.SERVING_STREAKS_SQL,
        "load_dispersion": history_sql.LOAD_DISPERSION_SQL,
        "double_bookings": history_sql.DOUBLE_BOOKINGS_SQL,
        "scripture_books": history_sql.SCRIPTURE_BOOKS_SQL,
        "staffing_needs": history_sql.STAFFING_NEEDS_SQL,
        "preacher_rotation": history_sql.PREACHER_ROTATION_SQL,
        "canonical_service_counts": history_sql.CANONICAL_SERVICE_COUNTS_SQL,
        "recent_role_mix": history_sql.RECENT_ROLE_MIX_SQL,
        "unplanned_sundays": history_sql.UNPLANNED_SUNDAYS_SQL,
        "week_readiness": history_sql.WEEK_READINESS_SQL,
        "active_series": history_sql.ACTIVE_SERIES_SQL,
        "upcoming_services": history_sql.UPCOMING_SERVICES_SQL,
        "person_history": history_sql.PERSON_HISTORY_SQL,
        "alias_stats": identity_sql.ALIAS_STATS_SQL,
        "name_frequencies": identity_sql.NAME_FREQUENCIES_SQL,
        "new_names": identity_sql.NEW_NAMES_SQL,
        "alias_sync": identity_sql.ALIAS_SYNC_SQL,
        "distinct_persons": identity_sql.DISTINCT_PERSONS_SQL,
        "alias_add": identity_sql.ALIAS_ADD_SQL,
        "person_merge": identity_sql.PERSON_MERGE_SQL,
        "alias_cleanup": identity_sql.ALIAS_CLEANUP_SQL,
        "availability": identity_sql.AVAILABILITY_SQL,
        "family_groups": identity_sql.FAMILY_GROUPS_SQL,
        "metadata_refresh": identity_sql.METADATA_REFRESH_SQL,
        "metadata_upsert": identity_sql.METADATA_UPSERT_SQL,
        "display_name_refresh": identity_sql.DISPLAY_NAME_REFRESH_SQL,
        "roster_issues": quality_sql.ROSTER_ISSUES_SQL,
        "validation_summary": quality_sql.VALIDATION_SUMMARY_SQL,
        "issue_samples": quality_sql.ISSUE_SAMPLES_SQL,
        "schema_drift": quality_sql.SCHEMA_DRIFT_SQL,
        "snapshot_changes": quality_sql.SNAPSHOT_CHANGES_SQL,
        "landing_audit": quality_sql.LANDING_AUDIT_SQL,
        "run_status": quality_sql.RUN_STATUS_SQL,
        "role_whitelist_check": quality_sql.ROLE_WHITELIST_CHECK_SQL,
        "next_week_roster": scheduling_sql.NEXT_WEEK_ROSTER_SQL,
        "family_conflicts": scheduling_sql.FAMILY_CONFLICTS_SQL,
        "unavailability_conflicts": scheduling_sql.UNAVAILABILITY_CONFLICTS_SQL,
        "conflict_report": scheduling_sql.CONFLICT_REPORT_SQL,
        "staffing_suggestions": scheduling_sql.STAFFING_SUGGESTIONS_SQL,
        "roster_query": filters_sql.ROSTER_QUERY_SQL,
        "records_by_date": filters_sql.RECORDS_BY_DATE_SQL,
        "date_range_records": filters_sql.DATE_RANGE_RECORDS_SQL,
        "sermons_by_preacher": filters_sql.SERMONS_BY_PREACHER_SQL,
        "roster_page": filters_sql.ROSTER_PAGE_SQL,
        "person_records": filters_sql.PERSON_RECORDS_SQL,
        "person_profile": filters_sql.PERSON_PROFILE_SQL,
        "week_overview": filters_sql.WEEK_OVERVIEW_SQL,
        "month_planning_report": filters_sql.MONTH_PLANNING_REPORT_SQL,
        "domain_metadata": filters_sql.DOMAIN_METADATA_SQL,
        "sermon_domain": filters_sql.SERMON_DOMAIN_SQL,
        "worship_domain": filters_sql.WORSHIP_DOMAIN_SQL,
        "sheet_cells": quality_sql.SHEET_CELLS_SQL,
        "legacy_domain_merge": filters_sql.LEGACY_DOMAIN_MERGE_SQL,
    }
