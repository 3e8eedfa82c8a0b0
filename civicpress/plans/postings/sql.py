"""DuckDB reference SQL for the postings queries with default settings."""

from civicpress.functions.sql import RUN_TIME, is_blank, json_of_type, utc_time
from civicpress.settings import EMPLOYMENT_TYPES, JOB_CLASSES

IS_ALLOWED_POSTING = (
    f"(employment_type IN {EMPLOYMENT_TYPES} AND class_code IN {JOB_CLASSES})"
)

READABLE_PAGES = f"""
SELECT board_id, fetched_at, page_offset, json_extract(page, '$.content[*]') AS postings,
       coalesce(try_cast(page ->> 'totalFound' AS DOUBLE), 0) AS total,
       len(postings) = 0 OR page_offset + len(postings) >= total AS is_last
FROM (SELECT DISTINCT *, {json_of_type("body", "OBJECT")} AS page FROM posting_pages)
WHERE page IS NOT NULL"""

_VISITED_PAGES = f"""
WITH RECURSIVE pages AS MATERIALIZED ({READABLE_PAGES}),
visited AS (
    FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT pages.* FROM visited JOIN pages USING (board_id, fetched_at)
    WHERE NOT visited.is_last AND pages.page_offset = visited.page_offset + len(visited.postings)
)
SELECT *, bool_or(is_last) OVER (PARTITION BY board_id, fetched_at) AS is_complete FROM visited"""

_COMPLETE_FETCHES = f"""
SELECT board_id, fetched_at, row_number() OVER rising AS fetch_no,
       lead(fetched_at) OVER rising AS next_at
FROM ({_VISITED_PAGES}) WHERE is_last WINDOW rising AS (PARTITION BY board_id ORDER BY fetched_at)"""


def custom_field_sql(label: str) -> str:
    """Return SQL for the value of ``posting``'s first custom field with this label, or '' if none."""
    entries = "json_extract(posting, '$.customField[*]')"
    first_match = (
        f"list_filter({entries}, lambda entry: (entry ->> 'fieldLabel') = '{label}')[1]"
    )
    return f"coalesce({first_match} ->> 'valueLabel', '')"


def class_code(label: str) -> str:
    return rf"regexp_extract({label}, '^\s*([^-]*?)\s*(-|$)', 1)"


def flat_postings_sql(pages_sql: str) -> str:
    """Return SQL that flattens the postings in a subset of ``READABLE_PAGES`` to string columns."""
    return f"""
    SELECT board_id, fetched_at, coalesce(posting ->> 'id', '') AS id,
           coalesce(posting ->> 'name', '') AS title, 'https://jobs.example.org/' || id AS url,
           {class_code(custom_field_sql("Job Code and Title"))} AS class_code,
           {custom_field_sql("Job Code and Title")} AS class_label, {custom_field_sql("Fill Type")} AS employment_type,
           coalesce(nullif({custom_field_sql("Department")}, ''), posting ->> '$.department.label', '')
               AS department,
           coalesce(posting ->> 'refNumber', '') AS ref_num,
           coalesce(posting ->> 'releasedDate', '') AS released_date
    FROM (SELECT board_id, fetched_at, unnest(postings) AS posting FROM ({pages_sql}))"""


_FLAT_POSTINGS = flat_postings_sql(f"FROM ({_VISITED_PAGES}) WHERE is_complete")
_LATEST_FETCH_SEMI_JOIN = f"SEMI JOIN (FROM ({_COMPLETE_FETCHES}) WHERE next_at IS NULL) USING (board_id, fetched_at)"

FETCH_AUDIT = f"""
SELECT board_id, fetched_at, coalesce(bool_or(is_last), false) AS is_complete,
       any_value(landed) AS pages_landed, count(page_offset) AS pages_visited,
       coalesce(sum(len(postings)), 0)::BIGINT AS postings
FROM (SELECT board_id, fetched_at, count(DISTINCT page_offset) AS landed
      FROM posting_pages GROUP BY ALL)
LEFT JOIN ({_VISITED_PAGES}) USING (board_id, fetched_at) GROUP BY board_id, fetched_at"""

LANDED_POSTINGS = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({_FLAT_POSTINGS}) {_LATEST_FETCH_SEMI_JOIN}"
)

STAGE_POSTINGS = f"""
SELECT * REPLACE ({utc_time("released_date")} AS released_date) FROM ({_FLAT_POSTINGS})
WHERE {is_blank("released_date")} OR {utc_time("released_date")} IS NOT NULL"""

OPEN_POSTINGS = f"FROM ({STAGE_POSTINGS}) {_LATEST_FETCH_SEMI_JOIN}"

CITY_JOBS = f"""
SELECT * EXCLUDE (board_id, fetched_at), {RUN_TIME} AS data_as_of
FROM ({OPEN_POSTINGS}) WHERE {IS_ALLOWED_POSTING}"""

REFRESH_LOG = f"""
WITH shown AS (
    FROM ({STAGE_POSTINGS}) JOIN ({_COMPLETE_FETCHES}) USING (board_id, fetched_at) WHERE {IS_ALLOWED_POSTING}
),
runs AS (
    SELECT run_at, count(id) AS row_count, list_distinct(list(id)) AS ids
    FROM (SELECT DISTINCT fetched_at AS run_at FROM posting_pages)
    LEFT JOIN shown ON fetched_at <= run_at AND run_at < coalesce(next_at, 'infinity')
    GROUP BY run_at
)
SELECT run_at, row_count, len(ids) - len(list_intersect(ids, earlier)) AS added_ids,
       len(earlier) - len(list_intersect(ids, earlier)) AS removed_ids
FROM (SELECT *, lag(ids, 1, []) OVER (ORDER BY run_at) AS earlier FROM runs)"""

CHANGE_LOG = f"""
WITH fetches AS ({_COMPLETE_FETCHES}),
states AS (
    SELECT board_id, fetch_no, id,
           min(struct_pack(title, class_code, employment_type, department)) AS state
    FROM ({STAGE_POSTINGS}) JOIN fetches USING (board_id, fetched_at) WHERE id <> '' GROUP BY ALL
)
SELECT board_id, fetched_at, id,
       CASE WHEN old.state IS NULL THEN 'opened' WHEN new.state IS NULL THEN 'closed'
            ELSE 'edited' END AS event,
       unnest(coalesce(new.state, old.state))
FROM states new
FULL JOIN (SELECT * REPLACE (fetch_no + 1 AS fetch_no) FROM states) old
USING (board_id, fetch_no, id)
JOIN fetches USING (board_id, fetch_no)
WHERE old.state IS DISTINCT FROM new.state"""

LIFETIMES = f"""
SELECT board_id, id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT fetch_no) AS fetches_seen, count(DISTINCT island) AS spells,
       last(next_at ORDER BY fetched_at) AS closed_at,
       (epoch_us(closed_at) - epoch_us(min(released_date))) / 3.6e9 AS hours_listed
FROM (SELECT *, fetch_no - dense_rank() OVER (PARTITION BY board_id, id ORDER BY fetch_no) AS island
      FROM ({STAGE_POSTINGS}) JOIN ({_COMPLETE_FETCHES}) USING (board_id, fetched_at) WHERE id <> '')
GROUP BY board_id, id"""

HIRING_SUMMARY = f"""
SELECT department, employment_type, count(*) AS postings, count(DISTINCT board_id) AS boards,
       count(*) FILTER ({IS_ALLOWED_POSTING}) AS wanted,
       avg(DATE '2024-06-30' - released_date::DATE) AS mean_age_days
FROM (SELECT DISTINCT * FROM ({OPEN_POSTINGS})) GROUP BY CUBE (department, employment_type)"""

LATEST_TITLES = f"""
SELECT board_id, id, title, class_code FROM ({STAGE_POSTINGS}) WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY board_id, id ORDER BY fetched_at DESC, title, class_code) = 1"""
