"""DuckDB SQL equivalents of the disclosure queries under the default settings."""

from collections.abc import Callable

from civicpress.functions.sql import (
    RUN_TIME,
    is_blank,
    json_of_type,
    name_key,
    number,
    utc_time,
    wall_time,
    whole_number,
)
from civicpress.plans.disclosures.content import FIELD_PATHS
from civicpress.plans.disclosures.mart import SCHEDULE_NAMES

PARSED_PAGES = f"""
SELECT agency_id, fetched_at, page_no, json_extract(page, '$.items[*]') AS items,
       (page ->> 'hasNextPage') IS DISTINCT FROM 'true' AS is_last
FROM (SELECT DISTINCT *, {json_of_type("body", "OBJECT")} AS page FROM disclosure_pages)
WHERE json_type(page, '$.items') = 'ARRAY'"""

_VISITED_PAGES = f"""
WITH RECURSIVE pages AS MATERIALIZED ({PARSED_PAGES}),
visited AS (
    FROM pages WHERE page_no = 1
    UNION ALL
    SELECT pages.* FROM visited JOIN pages USING (agency_id, fetched_at)
    WHERE NOT visited.is_last AND pages.page_no = visited.page_no + 1
)
SELECT *, bool_or(is_last) OVER (PARTITION BY agency_id, fetched_at) AS is_complete FROM visited"""
_COMPLETE_PAGES = f"FROM ({_VISITED_PAGES}) WHERE is_complete"


def raw_items_sql(pages_sql: str) -> str:
    """Build SQL that extracts items from a subset of ``PARSED_PAGES`` in the raw table schema."""
    return f"""
    SELECT agency_id, fetched_at, item ->> 'id' AS id, item ->> 'filingId' AS filing_id,
           item ->> 'filerName' AS filer_name, item ->> 'departmentName' AS department_name,
           item ->> 'positionName' AS position_name, item ->> 'templateName' AS template_name,
           try_cast(item ->> 'year' AS BIGINT) AS report_year, item ->> 'filingDate' AS filing_date,
           item ->> 'periodStart' AS period_start, item ->> 'periodEnd' AS period_end,
           try_cast(item ->> 'isArchived' AS BOOLEAN) AS is_archived,
           try_cast(item ->> 'isSuperceded' AS BOOLEAN) AS is_superceded,
           item ->> 'content' AS content_json
    FROM (SELECT agency_id, fetched_at, unnest(items) AS item FROM ({pages_sql}))"""


def _staged_items_sql(items_sql: str, extra_columns: str = "") -> str:
    timestamp_columns = ("filing_date", "period_start", "period_end")
    utc_exprs = ", ".join(f"{utc_time(name)} AS {name}" for name in timestamp_columns)
    valid_predicate = " AND ".join(
        f"({is_blank(name)} OR {utc_time(name)} IS NOT NULL)"
        for name in timestamp_columns
    )
    return f"""
    SELECT DISTINCT id AS transaction_id, filing_id, filer_name, department_name AS department,
           position_name AS position, template_name AS schedule_code, report_year AS year,
           {utc_exprs}, is_archived, is_superceded AS is_superseded, content_json AS content {extra_columns}
    FROM (FROM {items_sql} WHERE {valid_predicate})"""


def content_field_sql(name: str, cast_fn: Callable[[str], str] = str) -> str:
    value_exprs = ", ".join(
        cast_fn(f"(document ->> '$.{path}')") for path in FIELD_PATHS[name]
    )
    return f"coalesce({value_exprs}) AS {name}"


FETCH_AUDIT = f"""
SELECT agency_id, fetched_at, coalesce(bool_or(is_last), false) AS is_complete,
       any_value(landed) AS pages_landed, count(page_no) AS pages_visited,
       coalesce(sum(len(visited.items)), 0)::BIGINT AS items,
       len(list_distinct(list_transform(flatten(list(visited.items)), lambda item: item ->> 'id')))
           AS distinct_ids
FROM (SELECT agency_id, fetched_at, count(DISTINCT page_no) AS landed
      FROM disclosure_pages GROUP BY ALL)
LEFT JOIN ({_VISITED_PAGES}) visited USING (agency_id, fetched_at) GROUP BY agency_id, fetched_at"""

_LATEST_PAGES = f"""
{_COMPLETE_PAGES} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY agency_id)"""
LANDED_ITEMS = f"SELECT * EXCLUDE (fetched_at) FROM ({raw_items_sql(_LATEST_PAGES)})"

IS_IN_SCOPE = """regexp_full_match(template_name, 'Schedule(A1|A2|B|C|D|E)|Comment')
                 AND NOT coalesce(is_archived, false)"""
NEWEST_FIRST = f"""
SELECT row_number() OVER (ORDER BY filing_date DESC NULLS LAST, id, template_name) AS row_no,
       (row_no + 499) // 500 AS page_no, *
FROM (SELECT id, template_name, {utc_time("filing_date")} AS filing_date FROM disclosure_items
      WHERE {IS_IN_SCOPE})"""

STAGE_DISCLOSURES = _staged_items_sql("disclosure_items")

_DOCUMENTS = f"""
SELECT *, {json_of_type("content", "OBJECT")} AS document FROM ({STAGE_DISCLOSURES})"""
_GIFT_AMOUNTS = "json_extract_string(document, '$.Gifts[*].Amount')"
AMOUNT = f"""coalesce(
    {number("(document ->> 'Amount')")},
    list_aggregate([{number("amount")} FOR amount IN {_GIFT_AMOUNTS}], 'sum'))"""
_CONTENT_FIELD_EXPRS = f"""
{content_field_sql("entity_or_source")}, {content_field_sql("description")},
{content_field_sql("location_city")},
{content_field_sql("date_acquired", wall_time)}, {content_field_sql("date_disposed", wall_time)},
{content_field_sql("fair_market_value_code", whole_number)}, {content_field_sql("fair_market_value_range")},
{AMOUNT} AS amount_usd"""

CONTENT_FIELDS = f"SELECT transaction_id, {_CONTENT_FIELD_EXPRS} FROM ({_DOCUMENTS})"

DISCLOSURE_HOLDINGS = f"""
SELECT transaction_id, filing_id, filer_name, department, position, schedule_code,
       coalesce(MAP {SCHEDULE_NAMES}[schedule_code], schedule_code) AS schedule_name,
       {_CONTENT_FIELD_EXPRS}, is_archived, is_superseded, filing_date, period_start, period_end, year,
       {RUN_TIME} AS data_as_of
FROM ({_DOCUMENTS})"""

HOLDINGS_FROM_PAGES = f"WITH disclosure_items AS ({LANDED_ITEMS}) {DISCLOSURE_HOLDINGS}"

CONTENT_SCHEMA_PROFILE = f"""
WITH RECURSIVE documents AS MATERIALIZED (
    SELECT row_number() OVER () AS item, schedule_code, document FROM ({_DOCUMENTS})
),
nested(item, schedule_code, path, value) AS (
    SELECT item, schedule_code, '$', document::JSON FROM documents
    UNION ALL
    SELECT item, schedule_code, path || coalesce('.' || unnest(json_keys(value)), '[]'),
           unnest(if(json_type(value) = 'ARRAY', value -> '$[*]', value -> '$.*'))
    FROM nested
)
SELECT schedule_code, path,
       CASE WHEN path = '$' THEN 'invalid'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(value), 'null')) END AS json_type,
       count(*) AS occurrences, count(DISTINCT item) AS items
FROM nested WHERE path <> '$' OR value IS NULL GROUP BY ALL"""

GIFT_LINES = f"""
SELECT transaction_id, gift_no::INTEGER AS gift_no, filer_name, year, is_superseded,
       document ->> 'NameOfSource' AS source_name, gift ->> 'Description' AS description,
       {number("(gift ->> 'Amount')")} AS amount_usd
FROM (SELECT *, unnest(gifts) AS gift, generate_subscripts(gifts, 1) AS gift_no
      FROM (SELECT *, json_extract(document, '$.Gifts[*]') AS gifts FROM ({_DOCUMENTS})))
WHERE json_type(gift) = 'OBJECT'"""

LOAN_DETAILS = f"""
SELECT transaction_id, filer_name, year, is_superseded,
       document ->> '$.Loan.NameOfLender' AS lender,
       {number("(document ->> '$.Loan.InterestRate')")} AS interest_rate,
       {whole_number("(document ->> '$.Loan.TermMonths')")} AS term_months,
       {whole_number("(document ->> '$.Loan.HighestBalance')")} AS balance_code
FROM ({_DOCUMENTS}) WHERE schedule_code = 'ScheduleC' AND json_type(document, '$.Loan') = 'OBJECT'
"""

MERGED_ITEMS = f"""
WITH updates AS (
    FROM ({_staged_items_sql(f"({raw_items_sql(_COMPLETE_PAGES)})", ", fetched_at")})
    WHERE transaction_id IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY transaction_id)
)
FROM updates
UNION ALL SELECT *, NULL FROM ({STAGE_DISCLOSURES}) ANTI JOIN updates USING (transaction_id)"""

CURRENT_HOLDINGS = f"""
SELECT DISTINCT transaction_id, filing_id, nullif({name_key("filer_name")}, '') AS filer_key,
       department, year, schedule_code, nullif({name_key("entity_or_source")}, '') AS entity_key,
       location_city, fair_market_value_code, amount_usd
FROM ({DISCLOSURE_HOLDINGS})
QUALIFY bool_or(is_superseded OR is_archived) OVER (PARTITION BY transaction_id) IS NOT TRUE"""

GIFT_TOTALS = f"""
SELECT department, year, entity_key, items, recipients, total::DOUBLE AS total_usd,
       if(total IS NULL, NULL, rank() OVER (
           PARTITION BY department, year ORDER BY total DESC NULLS LAST))::INTEGER AS source_rank
FROM (
    SELECT department, year, entity_key, count(*) AS items, count(DISTINCT filer_key) AS recipients,
           sum(amount_usd::VARCHAR::DECIMAL(18, 2)) AS total
    FROM ({CURRENT_HOLDINGS})
    WHERE schedule_code IN ('ScheduleD', 'ScheduleE')
      AND department || year || entity_key IS NOT NULL
    GROUP BY ALL
)"""

TOP_INVESTMENTS = f"""
WITH stakes AS (
    SELECT *, count(DISTINCT filer_key) OVER (PARTITION BY department, year) AS filers
    FROM ({CURRENT_HOLDINGS})
    WHERE schedule_code IN ('ScheduleA1', 'ScheduleA2')
      AND department || year || entity_key || filer_key IS NOT NULL
)
SELECT department, year,
       row_number() OVER (PARTITION BY department, year ORDER BY holders DESC, entity_key)::INTEGER
           AS place,
       entity_key, holders, holders / filers AS holder_share
FROM (SELECT department, year, entity_key, filers, count(DISTINCT filer_key) AS holders
      FROM stakes GROUP BY ALL)
QUALIFY place <= 10"""

FILER_YEARS = f"""
WITH statements AS (
    SELECT filer_key, year, count(*) FILTER (schedule_code = 'ScheduleA1') AS stocks,
           count(*) FILTER (schedule_code = 'ScheduleA2') AS businesses,
           count(*) FILTER (schedule_code = 'ScheduleB') AS properties,
           count(*) FILTER (schedule_code = 'ScheduleC') AS incomes,
           count(*) FILTER (schedule_code = 'ScheduleD') AS gifts,
           count(*) FILTER (schedule_code = 'ScheduleE') AS trips,
           count(*) - stocks - businesses - properties - incomes - gifts - trips AS other_items,
           count(DISTINCT entity_key) AS entities, sum(amount_usd) AS amount_usd
    FROM ({CURRENT_HOLDINGS}) WHERE filer_key IS NOT NULL AND year IS NOT NULL
    GROUP BY filer_key, year
)
SELECT new.*, old.amount_usd AS previous_amount_usd
FROM statements new
LEFT JOIN statements old ON old.filer_key = new.filer_key AND old.year = new.year - 1"""

YEAR_OVER_YEAR = f"""
WITH holdings AS ({CURRENT_HOLDINGS}),
held AS (
    SELECT filer_key, year, entity_key, max(fair_market_value_code) AS code, true AS is_held
    FROM holdings WHERE schedule_code IN ('ScheduleA1', 'ScheduleA2') AND entity_key IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT filer_key, year, entity_key,
           CASE WHEN old.is_held IS NULL THEN 'acquired' WHEN new.is_held IS NULL THEN 'dropped'
                WHEN new.code > old.code THEN 'raised' WHEN new.code < old.code THEN 'lowered'
           END AS change, old.code AS old_code, new.code AS new_code
    FROM held new FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM held) old
    USING (filer_key, year, entity_key)
)
FROM changes SEMI JOIN (
    SELECT filer_key, year FROM holdings INTERSECT SELECT filer_key, year + 1 FROM holdings
) USING (filer_key, year)
WHERE change IS NOT NULL"""

AMENDMENTS = f"""
WITH filings AS (
    SELECT {name_key("filer_name")} AS filer_key, year, filing_id, min(filing_date) AS filed_at,
           list(DISTINCT to_json([schedule_code, content])::VARCHAR) AS items
    FROM ({STAGE_DISCLOSURES})
    WHERE filer_key <> '' AND filing_id || year || filing_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, lag(filing_id) OVER turn AS previous_filing_id, lag(items) OVER turn AS earlier
    FROM filings WINDOW turn AS (PARTITION BY filer_key, year ORDER BY filed_at, filing_id)
)
SELECT filer_key, year, filing_id, filed_at, previous_filing_id,
       len(items) - shared AS added, len(earlier) - shared AS removed, shared AS kept
FROM (SELECT *, len(list_intersect(items, earlier)) AS shared FROM compared)
WHERE previous_filing_id IS NOT NULL"""

REGISTERED_INTERESTS = f"""
SELECT filer_key, entity_key, {name_key("location_city")} AS city_key,
       count(DISTINCT uniqueid) AS locations, count(DISTINCT transaction_id) AS items,
       min(year) AS first_year, max(year) AS last_year
FROM ({CURRENT_HOLDINGS}) JOIN business_registry
  ON {name_key("dba_name")} = entity_key AND {name_key("city")} = {name_key("location_city")}
WHERE schedule_code IN ('ScheduleA2', 'ScheduleC') AND filer_key IS NOT NULL AND city_key <> ''
  AND uniqueid IS NOT NULL AND location_end_date IS NULL
GROUP BY ALL"""
