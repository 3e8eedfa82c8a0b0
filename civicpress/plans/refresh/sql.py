"""DuckDB reference SQL for the cross-mart queries with default settings."""

from collections.abc import Callable

from civicpress.functions.sql import is_blank, number, wall_time, whole_number
from civicpress.plans.disclosures.sql import DISCLOSURE_HOLDINGS
from civicpress.plans.postings.sql import CITY_JOBS
from civicpress.plans.restaurants.sql import OPEN_RESTAURANTS
from civicpress.plans.waitlists.sql import SCHOOL_WAITLISTS

_FEED_COLUMNS = {
    "open_restaurants": """id name address neighborhood lat lng opened_date first_inspected
        data_as_of""",
    "school_waitlists": """school grade program program_code initial_waitlist current_waitlist
        offers_made offers_last_year lat lng address neighborhood prior_waitlist prior_offers_made
        waitlist_change offers_change prior_data_as_of data_as_of""",
}
_FEED_CTES = f"open_restaurants AS ({OPEN_RESTAURANTS}), school_waitlists AS ({SCHOOL_WAITLISTS})"
_MART_CTES = f"{_FEED_CTES}, city_jobs AS ({CITY_JOBS}), disclosure_holdings AS ({DISCLOSURE_HOLDINGS})"

MART_ROW_COUNTS = f"""
WITH {_MART_CTES}
SELECT 'open_restaurants' AS feed, count(*) AS row_count FROM open_restaurants
UNION ALL SELECT 'school_waitlists', count(*) FROM school_waitlists
UNION ALL SELECT 'city_jobs', count(*) FROM city_jobs
UNION ALL SELECT 'disclosure_holdings', count(*) FROM disclosure_holdings"""

FEED_COLUMN_COUNTS = f"WITH {_FEED_CTES} " + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, '{column}' AS column_name, {position} AS column_no,
               count(*) AS row_count, count(*) - count({column}) AS null_count FROM {feed}"""
    for feed, columns in _FEED_COLUMNS.items()
    for position, column in enumerate(columns.split(), 1)
)

PUBLISHING_CALLS = f"""
SELECT call_no, dataset, action, primary_key, row_count
FROM (VALUES (1, 'city_jobs', 'created', 'id'),
             (2, 'city_jobs', 'refreshed', 'id'),
             (2, 'disclosure_holdings', 'created', 'transaction_id'),
             (2, 'school_waitlists', 'created', NULL),
             (3, 'city_jobs', 'untouched', 'id'),
             (3, 'disclosure_holdings', 'untouched', 'transaction_id'),
             (3, 'school_waitlists', 'untouched', NULL)
) calls(call_no, dataset, action, primary_key)
JOIN ({MART_ROW_COUNTS}) ON feed = dataset"""

WEEKLY_OUTPUTS = f"""
WITH {_MART_CTES}
SELECT 'school_waitlists_feed' AS job, unnest(['json', 'csv']) AS file_format,
       count(*) AS row_count, count(nullif(waitlist_change, 0)) AS changed_rows,
       max(data_as_of) AS data_as_of
FROM school_waitlists
UNION ALL
SELECT 'open_restaurants_feed', 'json', count(*), NULL, max(data_as_of) FROM open_restaurants
UNION ALL
SELECT 'city_jobs_dataset', 'csv', count(*), NULL, max(data_as_of) FROM city_jobs
UNION ALL
SELECT 'disclosure_holdings_dataset', 'csv', count(*), NULL, max(data_as_of)
FROM disclosure_holdings"""

DUPLICATE_KEYS = f"""
WITH {_MART_CTES}
SELECT *, count(*) AS row_count
FROM (
    SELECT 'school_waitlists_feed', school, grade, program_code FROM school_waitlists
    WHERE grade IS NOT NULL AND program_code IS NOT NULL
    UNION ALL SELECT 'city_jobs_dataset', id, NULL, NULL FROM city_jobs
    UNION ALL
    SELECT 'disclosure_holdings_dataset', transaction_id, NULL, NULL FROM disclosure_holdings
) keys(dataset, key_1, key_2, key_3)
WHERE key_1 IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def _cast_failures_sql(table: str, column: str, cast_fn: Callable[[str], str]) -> str:
    cast_failed = f"NOT {is_blank(column)} AND {cast_fn(column)} IS NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER ({is_blank(column)}) AS blank_rows,
           count({cast_fn(column)}) AS readable_rows,
           count(*) FILTER ({cast_failed}) AS unreadable_rows,
           (SELECT {column} FROM {table} WHERE {cast_failed}
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_unreadable
    FROM {table}"""


CAST_FAILURES = " UNION ALL ".join(
    [
        _cast_failures_sql("business_registry", "dba_start_date", wall_time),
        _cast_failures_sql("business_registry", "location_end_date", wall_time),
        _cast_failures_sql("food_inspections", "inspection_date", wall_time),
        _cast_failures_sql("prior_waitlist_feed", "data_as_of", wall_time),
        _cast_failures_sql("school_directory", "latitude", number),
        _cast_failures_sql("school_directory", "longitude", number),
        _cast_failures_sql("waitlist_sheet", "initial_waitlist", whole_number),
        _cast_failures_sql("waitlist_sheet", "current_waitlist", whole_number),
        _cast_failures_sql("waitlist_sheet", "offers_made", whole_number),
        _cast_failures_sql("waitlist_sheet", "offers_last_year", whole_number),
    ]
)
