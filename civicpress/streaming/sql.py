"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from civicpress.functions.sql import day
from civicpress.plans.disclosures import sql as disclosures
from civicpress.plans.landing.sql import REGISTRY_FILES
from civicpress.plans.postings import sql as postings
from civicpress.plans.waitlists.sql import WEEKLY_SNAPSHOTS, change_expr

WEEKLY_INSPECTION_COUNTS = f"""
SELECT date_trunc('week', visited)::DATE AS week_start, count(*) AS inspection_rows,
       count(*) FILTER (delay > 30) AS late_rows, max(delay)::INTEGER AS max_delay_days
FROM (SELECT {day("inspection_date")} AS visited, loaded_at::DATE - visited AS delay
      FROM food_inspections)
WHERE delay >= 0 GROUP BY week_start"""

ITEM_STATUS = f"""
SELECT id AS transaction_id, min(filing_id) FILTER (is_newest) AS filing_id,
       count(*) FILTER (is_newest AND is_superceded) > 0 AS is_superseded,
       count(*) FILTER (is_newest AND is_archived) > 0 AS is_archived,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM (SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY id) AS is_newest
      FROM ({disclosures.raw_items_sql(disclosures.PARSED_PAGES)}))
WHERE id IS NOT NULL GROUP BY id"""

NEW_POSTINGS = f"""
SELECT board_id, id, fetched_at AS first_seen, title, class_code, department
FROM ({postings.flat_postings_sql(postings.READABLE_PAGES)}) WHERE id <> '' AND {postings.IS_ALLOWED_POSTING}
QUALIFY row_number() OVER (
    PARTITION BY board_id, id ORDER BY fetched_at, title, class_code, department) = 1"""

CURRENT_POSTINGS = f"""
SELECT board_id, fetched_at, id, title, class_code, released_date
FROM ({postings.OPEN_POSTINGS}) WHERE {postings.IS_ALLOWED_POSTING}"""

LATEST_CHANGES = f"""
SELECT *, {change_expr("current_waitlist", "prior_waitlist")} AS waitlist_change
FROM (
    SELECT school, grade, program_code, exported_at, current_waitlist,
           lag(exported_at) OVER rising AS prior_exported_at,
           lag(current_waitlist) OVER rising AS prior_waitlist
    FROM ({WEEKLY_SNAPSHOTS})
    WINDOW rising AS (PARTITION BY school, grade, program_code ORDER BY exported_at)
    QUALIFY lead(exported_at) OVER rising IS NULL
)"""

FILE_LEDGER = f"""
SELECT min(file_id) AS file_id, min(landed_at) AS first_landed, count(*) AS copies, is_good,
       if(is_good, any_value(len(records)), 0) AS records
FROM ({REGISTRY_FILES}) GROUP BY body, is_good"""
