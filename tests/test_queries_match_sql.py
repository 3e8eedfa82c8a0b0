"""Check that each query expressible in SQL returns exactly the same rows as its reference SQL."""

from functools import partial

import pytest

from civicpress.plans.disclosures import queries as disclosures
from civicpress.plans.disclosures import sql as disclosures_sql
from civicpress.plans.landing import queries as landing
from civicpress.plans.landing import sql as landing_sql
from civicpress.plans.postings import queries as postings
from civicpress.plans.postings import sql as postings_sql
from civicpress.plans.refresh import queries as refresh
from civicpress.plans.refresh import sql as refresh_sql
from civicpress.plans.restaurants import queries as restaurants
from civicpress.plans.restaurants import sql as restaurants_sql
from civicpress.plans.steps import queries as steps
from civicpress.plans.steps import sql as steps_sql
from civicpress.plans.waitlists import queries as waitlists
from civicpress.plans.waitlists import sql as waitlists_sql
from civicpress.session import run_concurrently
from civicpress.streaming import queries as streaming
from civicpress.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    restaurants.stage_businesses: restaurants_sql.STAGE_BUSINESSES,
    restaurants.stage_inspections: restaurants_sql.STAGE_INSPECTIONS,
    restaurants.address_keys: restaurants_sql.ADDRESS_KEYS,
    restaurants.first_inspections: restaurants_sql.FIRST_INSPECTIONS,
    restaurants.open_restaurants: restaurants_sql.OPEN_RESTAURANTS,
    restaurants.open_restaurants_feed: restaurants_sql.OPEN_RESTAURANTS,
    restaurants.run_data_tests: restaurants_sql.DATA_TEST_RESULTS,
    restaurants.open_restaurants_backfill: restaurants_sql.HISTORICAL_FEEDS,
    restaurants.map_feed_upsert: restaurants_sql.MAP_PLACES,
    restaurants.scan_prefiltered_capped: restaurants_sql.NEWEST_ACTIVE_BUSINESSES,
    restaurants.check_feed_contract: restaurants_sql.FEED_VIOLATIONS,
    restaurants.open_restaurants_funnel: restaurants_sql.FILTER_FUNNEL,
    restaurants.unmatched_inspection_sites: restaurants_sql.UNMATCHED_SITES,
    restaurants.opening_lag_by_neighborhood: restaurants_sql.OPENING_LAGS,
    restaurants.chain_branch_summary: restaurants_sql.CHAIN_BRANCHES,
    restaurants.registry_churn_by_month: restaurants_sql.MONTHLY_CHURN,
    restaurants.previous_tenant_lookup: restaurants_sql.PREVIOUS_TENANTS,
    restaurants.geocode_from_neighbors: restaurants_sql.IMPUTED_COORDINATES,
    restaurants.map_tile_counts: restaurants_sql.TILE_COUNTS,
    restaurants.restaurants_near_schools: restaurants_sql.BUSINESSES_NEAR_SCHOOLS,
    streaming.stream_open_restaurants: restaurants_sql.OPEN_RESTAURANTS,
    waitlists.school_name_keys: waitlists_sql.SCHOOL_NAME_KEYS,
    waitlists.stage_schools: waitlists_sql.STAGE_SCHOOLS,
    waitlists.stage_waitlist: waitlists_sql.STAGE_WAITLIST,
    waitlists.stage_prior_waitlist: waitlists_sql.PRIOR_WAITLIST,
    waitlists.school_waitlists: waitlists_sql.SCHOOL_WAITLISTS,
    waitlists.school_waitlists_feed: waitlists_sql.SCHOOL_WAITLISTS,
    waitlists.csv_snapshot_round_trip: waitlists_sql.STAGE_WAITLIST,
    waitlists.waitlist_weekly_readings: waitlists_sql.WEEKLY_SNAPSHOTS,
    waitlists.waitlist_publication_replay: waitlists_sql.ALL_PUBLICATIONS,
    waitlists.waitlist_history_spans: waitlists_sql.HISTORY_INTERVALS,
    waitlists.waitlist_snapshot_diff: waitlists_sql.LAST_EXPORT_DIFFERENCES,
    waitlists.waitlist_demand_rollup: waitlists_sql.DEMAND_ROLLUP,
    waitlists.waitlist_school_match_audit: waitlists_sql.SCHOOL_MATCHES,
    waitlists.school_alias_closure: waitlists_sql.ALIAS_CLOSURE,
    postings.posting_fetch_audit: postings_sql.FETCH_AUDIT,
    postings.land_job_postings: postings_sql.LANDED_POSTINGS,
    postings.stage_postings: postings_sql.STAGE_POSTINGS,
    postings.city_jobs: postings_sql.CITY_JOBS,
    postings.city_jobs_dataset: postings_sql.CITY_JOBS,
    postings.city_jobs_scheduled_refresh: postings_sql.REFRESH_LOG,
    postings.posting_change_log: postings_sql.CHANGE_LOG,
    postings.posting_lifetimes: postings_sql.LIFETIMES,
    postings.open_postings_summary: postings_sql.HIRING_SUMMARY,
    disclosures.disclosure_fetch_audit: disclosures_sql.FETCH_AUDIT,
    disclosures.land_disclosure_items: disclosures_sql.LANDED_ITEMS,
    disclosures.disclosure_scope_newest_first: disclosures_sql.NEWEST_FIRST,
    disclosures.stage_disclosures: disclosures_sql.STAGE_DISCLOSURES,
    disclosures.json_feed_round_trip: disclosures_sql.STAGE_DISCLOSURES,
    disclosures.disclosure_content_fields: disclosures_sql.CONTENT_FIELDS,
    disclosures.disclosure_content_census: disclosures_sql.CONTENT_SCHEMA_PROFILE,
    disclosures.disclosure_gift_lines: disclosures_sql.GIFT_LINES,
    disclosures.disclosure_loan_details: disclosures_sql.LOAN_DETAILS,
    disclosures.disclosure_holdings: disclosures_sql.DISCLOSURE_HOLDINGS,
    disclosures.disclosure_holdings_dataset: disclosures_sql.DISCLOSURE_HOLDINGS,
    disclosures.disclosure_pages_to_dataset: disclosures_sql.HOLDINGS_FROM_PAGES,
    disclosures.disclosure_refresh_upsert: disclosures_sql.MERGED_ITEMS,
    disclosures.current_holdings: disclosures_sql.CURRENT_HOLDINGS,
    disclosures.gift_totals_by_source: disclosures_sql.GIFT_TOTALS,
    disclosures.top_investments_by_department: disclosures_sql.TOP_INVESTMENTS,
    disclosures.filer_year_summary: disclosures_sql.FILER_YEARS,
    disclosures.holdings_year_over_year: disclosures_sql.YEAR_OVER_YEAR,
    disclosures.amendment_changes: disclosures_sql.AMENDMENTS,
    disclosures.interests_in_registered_businesses: disclosures_sql.REGISTERED_INTERESTS,
    streaming.stream_disclosure_holdings: disclosures_sql.DISCLOSURE_HOLDINGS,
    landing.read_json_array_files: landing_sql.REGISTRY_FILE_RECORDS,
    landing.registry_refresh_upsert: landing_sql.MERGED_REGISTRY,
    landing.source_schema_drift: landing_sql.SCHEMA_DRIFT,
    refresh.mart_row_counts: refresh_sql.MART_ROW_COUNTS,
    refresh.export_map_feeds: refresh_sql.FEED_COLUMN_COUNTS,
    refresh.publish_portal_datasets: refresh_sql.PUBLISHING_CALLS,
    refresh.weekly_full_refresh: refresh_sql.WEEKLY_OUTPUTS,
    refresh.check_declared_keys: refresh_sql.DUPLICATE_KEYS,
    refresh.cast_failure_report: refresh_sql.CAST_FAILURES,
    streaming.stream_weekly_inspection_counts: streaming_sql.WEEKLY_INSPECTION_COUNTS,
    streaming.stream_disclosure_page_upsert: streaming_sql.ITEM_STATUS,
    streaming.stream_new_postings: streaming_sql.NEW_POSTINGS,
    streaming.stream_city_jobs_snapshot: streaming_sql.CURRENT_POSTINGS,
    streaming.stream_waitlist_changes: streaming_sql.LATEST_CHANGES,
    streaming.stream_landed_registry_files: streaming_sql.FILE_LEDGER,
    steps.read_json_array: steps_sql.SCHOOL_DIRECTORY,
    steps.materialize: waitlists_sql.STAGE_SCHOOLS,
    steps.unpack_offset_pages: steps_sql.FETCHED_POSTINGS,
    steps.unpack_numbered_pages: steps_sql.FETCHED_ITEMS,
    steps.append_batches: steps_sql.STORED_AND_FETCHED_ITEMS,
    steps.dedupe_page_overlap: steps_sql.DISTINCT_FETCHED_ITEMS,
    steps.project_rename: steps_sql.RENAMED_ITEMS,
    steps.require_present: steps_sql.LINKABLE_INSPECTIONS,
    steps.drop_blank: steps_sql.NAMED_SHEET_ROWS,
    steps.still_active: steps_sql.ACTIVE_LOCATIONS,
    steps.lookback_window: steps_sql.INSPECTIONS_IN_LOOKBACK,
    steps.match_category: steps_sql.FOOD_LOCATIONS,
    steps.filter_status: steps_sql.OPEN_PUBLIC_SCHOOLS,
    steps.allow_list: steps_sql.ALLOWED_POSTINGS,
    steps.recent_first_event: steps_sql.NEWLY_INSPECTED_SITES,
    steps.disclosure_scope: steps_sql.ITEMS_IN_SCOPE,
    steps.link_by_name_address: steps_sql.INSPECTED_LOCATIONS,
    steps.enrich_by_name_key: steps_sql.GEOCODED_SHEET_ROWS,
    steps.join_prior_snapshot: steps_sql.SHEET_WITH_PRIOR,
    steps.snapshot_delta: steps_sql.CHANGES_SINCE_PRIOR,
    steps.with_name_key: steps_sql.NAME_KEYS,
    steps.apply_aliases: steps_sql.DIRECTORY_NAMES,
    steps.decode_labels: steps_sql.ITEM_SCHEDULE_NAMES,
    steps.recover_from_composite: steps_sql.RECOVERED_GRADES,
    steps.pivot_custom_fields: steps_sql.CUSTOM_FIELDS,
    steps.leading_code: steps_sql.CLASS_CODES,
    steps.first_non_empty: steps_sql.DEPARTMENTS,
    steps.with_record_url: steps_sql.POSTING_URLS,
    steps.lenient_numbers: steps_sql.SHEET_COUNTS,
    steps.lenient_dates: steps_sql.LOCATION_DAYS,
    steps.to_utc_naive: steps_sql.ITEM_TIMES,
    steps.stamp_as_of: steps_sql.TIMESTAMPED_SCHOOLS,
    steps.point_to_lat_lng: steps_sql.LOCATION_COORDINATES,
    steps.extract_json_fields: steps_sql.UNPUBLISHED_FIELDS,
    steps.coalesce_json_fields: steps_sql.ITEM_ENTITIES,
    steps.sum_json_amounts: steps_sql.ITEM_AMOUNTS,
    steps.check_not_null: steps_sql.REGISTRY_NULL_COUNTS,
    steps.check_unique: steps_sql.DUPLICATE_LOCATION_IDS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, query):
    def compare(data_dir: str) -> None:
        assert_matches_sql(
            query(spark.newSession(), data_dir), SQL_BY_QUERY[query], data_dir
        )

    run_concurrently(
        spark,
        *[
            partial(compare, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        ]
    )
