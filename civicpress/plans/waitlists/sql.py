"""DuckDB SQL equivalents of the waitlist queries, using the default settings."""

from civicpress.functions.sql import (
    RUN_TIME,
    is_blank,
    number,
    school_key,
    trimmed,
    utc_time,
    whole_number,
)

_LATEST_EXPORT_TIME = "(SELECT max(exported_at) FROM waitlist_sheet)"
_EXPORTS = """
SELECT exported_at, row_number() OVER rising AS export_no, lead(exported_at) OVER rising AS next_at
FROM (SELECT DISTINCT exported_at FROM waitlist_sheet) WINDOW rising AS (ORDER BY exported_at)"""


def change_expr(current: str, prior: str) -> str:
    """Return SQL for ``current - prior``: null if ``current`` is null, 0 if only ``prior`` is."""
    return f"if({current} IS NOT NULL AND {prior} IS NULL, 0, {current} - {prior})"


SCHOOL_NAME_KEYS = f"""
SELECT name, {school_key("name")} AS name_key
FROM (SELECT school AS name FROM school_directory UNION SELECT school_name FROM waitlist_sheet)
WHERE name IS NOT NULL"""

STAGE_SCHOOLS = f"""
SELECT school, {number("latitude")} AS lat, {number("longitude")} AS lng,
       street_address AS address, analysis_neighborhood AS neighborhood,
       entity_type, low_grade, high_grade, phone, {school_key("school")} AS name_key
FROM school_directory
WHERE public_yesno AND status IN ('Active', 'Pending') AND latitude || longitude IS NOT NULL"""

GRADE = f"""
CASE WHEN NOT {is_blank("grade")} THEN {trimmed("grade")}
     WHEN length(concat_key) <= length(school_name || program_code) THEN ''
     ELSE concat_key[length(school_name) + 1 : length(concat_key) - length(program_code)] END"""

STAGE_WAITLIST = f"""
SELECT exported_at, school_code, school_name, {GRADE} AS grade, program_code, program_name,
       {whole_number("initial_waitlist")} AS initial_waitlist,
       {whole_number("current_waitlist")} AS current_waitlist,
       {whole_number("offers_made")} AS offers_made,
       {whole_number("offers_last_year")} AS offers_last_year,
       {school_key("coalesce(canonical_name, school_name)")} AS name_key
FROM waitlist_sheet LEFT JOIN school_aliases ON alias_name = school_name
WHERE NOT {is_blank("school_name")}"""

PRIOR_WAITLIST = f"""
SELECT school, grade, program_code, current_waitlist AS prior_waitlist,
       offers_made AS prior_offers_made, {utc_time("data_as_of")} AS prior_data_as_of
FROM prior_waitlist_feed"""

SCHOOL_WAITLISTS = f"""
SELECT school, grade, program_name AS program, program_code, initial_waitlist, current_waitlist,
       offers_made, offers_last_year, lat, lng, address, neighborhood,
       prior_waitlist, prior_offers_made,
       {change_expr("current_waitlist", "prior_waitlist")} AS waitlist_change,
       {change_expr("offers_made", "prior_offers_made")} AS offers_change,
       prior_data_as_of, {RUN_TIME} AS data_as_of
FROM (SELECT *, school_name AS school FROM ({STAGE_WAITLIST}) WHERE exported_at = {_LATEST_EXPORT_TIME})
JOIN (SELECT * EXCLUDE (school) FROM ({STAGE_SCHOOLS})) USING (name_key)
LEFT JOIN ({PRIOR_WAITLIST}) USING (school, grade, program_code)"""

WEEKLY_SNAPSHOTS = f"""
SELECT exported_at, school_name AS school, grade, program_code, name_key,
       max(initial_waitlist) AS initial_waitlist, max(current_waitlist) AS current_waitlist,
       max(offers_made) AS offers_made, max(offers_last_year) AS offers_last_year,
       count(*) AS sheet_rows
FROM ({STAGE_WAITLIST}) WHERE grade IS NOT NULL AND program_code IS NOT NULL GROUP BY ALL"""

ALL_PUBLICATIONS = f"""
WITH published AS (
    FROM ({WEEKLY_SNAPSHOTS}) JOIN ({_EXPORTS}) USING (exported_at)
    WHERE name_key IN (SELECT name_key FROM ({STAGE_SCHOOLS}))
)
SELECT new.exported_at AS data_as_of, school, grade, program_code,
       new.current_waitlist, new.offers_made,
       old.current_waitlist AS prior_waitlist, old.offers_made AS prior_offers_made,
       {change_expr("new.current_waitlist", "old.current_waitlist")} AS waitlist_change,
       {change_expr("new.offers_made", "old.offers_made")} AS offers_change,
       old.exported_at AS prior_data_as_of
FROM published new
LEFT JOIN (SELECT * REPLACE (export_no + 1 AS export_no) FROM published) old
USING (school, grade, program_code, export_no)"""

LAST_EXPORT_DIFFERENCES = f"""
WITH readings AS (FROM ({WEEKLY_SNAPSHOTS}) JOIN ({_EXPORTS}) USING (exported_at))
SELECT school, grade, program_code,
       CASE WHEN old.exported_at IS NULL THEN 'added' WHEN new.exported_at IS NULL THEN 'removed'
            WHEN old.current_waitlist IS DISTINCT FROM new.current_waitlist
              OR old.offers_made IS DISTINCT FROM new.offers_made THEN 'changed' END AS change,
       old.current_waitlist AS old_waitlist, new.current_waitlist AS new_waitlist,
       old.offers_made AS old_offers, new.offers_made AS new_offers
FROM (FROM readings WHERE next_at = {_LATEST_EXPORT_TIME}) old
FULL JOIN (FROM readings WHERE next_at IS NULL) new USING (school, grade, program_code)
WHERE change IS NOT NULL"""

HISTORY_INTERVALS = f"""
SELECT school, grade, program_code, min(exported_at) AS valid_from,
       last(next_at ORDER BY exported_at) AS valid_to, current_waitlist, offers_made
FROM (
    SELECT *, export_no - row_number() OVER (
        PARTITION BY school, grade, program_code, current_waitlist, offers_made
        ORDER BY export_no) AS island
    FROM ({WEEKLY_SNAPSHOTS}) JOIN ({_EXPORTS}) USING (exported_at)
)
GROUP BY school, grade, program_code, current_waitlist, offers_made, island"""

DEMAND_ROLLUP = f"""
WITH schools AS ({STAGE_SCHOOLS})
SELECT ['grade', 'neighborhood', NULL, 'all'][grouping(neighborhood, grade) + 1] AS level,
       neighborhood, grade, count(*) AS lists, sum(current_waitlist)::BIGINT AS waiting,
       sum(offers_made)::BIGINT AS offers,
       sum(current_waitlist) / nullif(sum(offers_made), 0) AS waiting_per_offer
FROM ({WEEKLY_SNAPSHOTS})
JOIN (SELECT name_key, min(neighborhood) AS neighborhood FROM schools GROUP BY ALL) USING (name_key)
WHERE exported_at = {_LATEST_EXPORT_TIME} GROUP BY ROLLUP (neighborhood, grade)"""

SCHOOL_MATCHES = f"""
WITH schools AS ({STAGE_SCHOOLS})
SELECT *, ['unmatched', 'matched', 'ambiguous'][least(directory_rows, 2) + 1] AS match_status
FROM (
    SELECT *, school_name IN (SELECT alias_name FROM school_aliases) AS aliased,
           (SELECT count(*) FROM schools WHERE schools.name_key = named.name_key) AS directory_rows
    FROM (SELECT school_name, name_key, count(*) AS sheet_rows FROM ({STAGE_WAITLIST})
          WHERE exported_at = {_LATEST_EXPORT_TIME} GROUP BY ALL) named
)"""

ALIAS_CLOSURE = f"""
WITH RECURSIVE walk(alias_name, name, passed) AS (
    SELECT alias_name, canonical_name, [alias_name] FROM school_aliases
    UNION ALL
    SELECT walk.alias_name, step.canonical_name, list_append(passed, name)
    FROM walk JOIN school_aliases step ON step.alias_name = name
    WHERE NOT list_contains(passed, name)
)
SELECT alias_name, name AS final_name, len(passed)::INTEGER AS hops,
       CASE WHEN name IS NULL THEN 'circular'
            WHEN {school_key("name")} IN (SELECT name_key FROM ({STAGE_SCHOOLS})) THEN 'resolved'
            ELSE 'dead' END AS alias_status
FROM school_aliases
LEFT JOIN (FROM walk WHERE name NOT IN (SELECT alias_name FROM school_aliases)) USING (alias_name)
"""
