"""DuckDB reference SQL for the single-step queries, using the default settings."""

from civicpress.functions.sql import (
    RUN_TIME,
    address_key,
    day,
    is_blank,
    json_of_type,
    name_key,
    number,
    utc_time,
    wall_time,
    whole_number,
)
from civicpress.plans.disclosures import sql as disclosures
from civicpress.plans.disclosures.mart import SCHEDULE_NAMES
from civicpress.plans.disclosures.staging import TIMESTAMP_COLUMNS
from civicpress.plans.postings import sql as postings
from civicpress.plans.restaurants.sql import FIRST_INSPECTIONS
from civicpress.plans.waitlists import sql as waitlists
from civicpress.plans.waitlists.staging import COUNT_COLUMNS

SCHOOL_DIRECTORY = "SELECT * FROM school_directory"

_POSTINGS = f"""
SELECT *, unnest(json_extract({json_of_type("body", "OBJECT")}, '$.content[*]')) AS posting
FROM posting_pages"""

FETCHED_POSTINGS = f"""
SELECT board_id, fetched_at, page_offset, posting ->> 'id' AS id, posting ->> 'name' AS name,
       posting ->> 'releasedDate' AS releasedDate
FROM ({_POSTINGS})"""

POSTING_URLS = (
    f"SELECT *, 'https://jobs.example.org/' || id AS url FROM ({FETCHED_POSTINGS})"
)

CUSTOM_FIELDS = f"""
SELECT board_id, posting ->> 'id' AS id, {postings.custom_field_sql("Job Code and Title")} AS class_label,
       {postings.custom_field_sql("Fill Type")} AS employment_type,
       {postings.custom_field_sql("Department")} AS custom_department,
       posting ->> '$.department.label' AS nested_department
FROM ({_POSTINGS})"""

CLASS_CODES = f"SELECT *, {postings.class_code('class_label')} AS class_code FROM ({CUSTOM_FIELDS})"

ALLOWED_POSTINGS = f"SELECT * FROM ({CLASS_CODES}) WHERE {postings.IS_ALLOWED_POSTING}"

DEPARTMENTS = f"""
SELECT *, if(custom_department = '', coalesce(nested_department, ''), custom_department) department
FROM ({CUSTOM_FIELDS})"""

_ITEM_PAGES = f"""
SELECT *, json_extract({json_of_type("body", "OBJECT")}, '$.items[*]') AS items
FROM disclosure_pages"""

FETCHED_ITEMS = f"""
SELECT * EXCLUDE (agency_id, fetched_at) FROM ({disclosures.raw_items_sql(_ITEM_PAGES)})"""

STORED_AND_FETCHED_ITEMS = f"SELECT * FROM disclosure_items UNION ALL {FETCHED_ITEMS}"

DISTINCT_FETCHED_ITEMS = f"SELECT DISTINCT * FROM ({FETCHED_ITEMS})"

RENAMED_ITEMS = """
SELECT * RENAME (id AS transaction_id, department_name AS department, position_name AS position,
                 template_name AS schedule_code, report_year AS year,
                 is_superceded AS is_superseded, content_json AS content)
FROM disclosure_items"""

ITEMS_IN_SCOPE = f"SELECT * FROM disclosure_items WHERE {disclosures.IS_IN_SCOPE}"

ITEM_SCHEDULE_NAMES = f"""
SELECT id, template_name,
       coalesce(MAP {SCHEDULE_NAMES}[template_name], template_name) AS schedule_name
FROM disclosure_items"""

ITEM_TIMES = f"""
SELECT id, {", ".join(f"{utc_time(name)} AS {name}" for name in TIMESTAMP_COLUMNS)} FROM disclosure_items"""

_DOCUMENTS = f"SELECT id, {json_of_type('content_json', 'OBJECT')} document FROM disclosure_items"

UNPUBLISHED_FIELDS = f"""
SELECT id, document ->> 'ParcelNumber' AS parcel_number,
       document ->> '$.Loan.NameOfLender' AS lender, document ->> 'Comment' AS comment
FROM ({_DOCUMENTS})"""

ITEM_ENTITIES = f"SELECT id, {disclosures.content_field_sql('entity_or_source')} FROM ({_DOCUMENTS})"

ITEM_AMOUNTS = f"SELECT id, {disclosures.AMOUNT} AS amount_usd FROM ({_DOCUMENTS})"

LINKABLE_INSPECTIONS = """
SELECT * FROM food_inspections WHERE dba || street_address_clean IS NOT NULL"""

INSPECTIONS_IN_LOOKBACK = f"""
SELECT * FROM (SELECT dba, street_address_clean, {wall_time("inspection_date")} AS inspection_date
               FROM food_inspections)
WHERE inspection_date BETWEEN '2023-06-24' AND '2024-06-30'"""

NEWLY_INSPECTED_SITES = (
    f"SELECT * FROM ({FIRST_INSPECTIONS}) WHERE first_inspected >= '2024-05-31'"
)

ACTIVE_LOCATIONS = """
SELECT * EXCLUDE (location_point) FROM business_registry WHERE location_end_date IS NULL"""

FOOD_LOCATIONS = """
SELECT * EXCLUDE (location_point) FROM business_registry
WHERE lic_code_description LIKE '%RESTAURANT%' OR self_reported_naics_code LIKE '722%'"""

INSPECTED_LOCATIONS = f"""
SELECT uniqueid, dba_name, full_business_address, first_inspected
FROM business_registry JOIN ({FIRST_INSPECTIONS})
  ON name_key = {name_key("dba_name")} AND addr_key = {address_key("full_business_address")}"""

NAME_KEYS = f"SELECT uniqueid, dba_name, {name_key('dba_name')} AS name_key FROM business_registry"

LOCATION_DAYS = f"""
SELECT uniqueid, {day("dba_start_date")} AS dba_start_date,
       {day("location_end_date")} AS location_end_date
FROM business_registry"""

LOCATION_COORDINATES = f"""
SELECT uniqueid, {number("location_point.coordinates[1]")} AS lng,
       {number("location_point.coordinates[2]")} AS lat
FROM business_registry"""

REGISTRY_NULL_COUNTS = """
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*))
             FROM (SELECT uniqueid, dba_name, full_business_address, dba_start_date, location_point
                   FROM business_registry))
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0"""

DUPLICATE_LOCATION_IDS = """
SELECT uniqueid, count(uniqueid) AS row_count FROM business_registry
GROUP BY uniqueid HAVING row_count > 1"""

OPEN_PUBLIC_SCHOOLS = """
SELECT * FROM school_directory WHERE public_yesno AND status IN ('Active', 'Pending')"""

TIMESTAMPED_SCHOOLS = (
    f"SELECT *, {RUN_TIME} AS data_as_of FROM ({waitlists.STAGE_SCHOOLS})"
)

NAMED_SHEET_ROWS = f"SELECT * FROM waitlist_sheet WHERE NOT {is_blank('school_name')}"

DIRECTORY_NAMES = """
SELECT DISTINCT school_name, coalesce(canonical_name, school_name) AS directory_name
FROM waitlist_sheet LEFT JOIN school_aliases ON alias_name = school_name"""

RECOVERED_GRADES = f"""
SELECT concat_key, grade, {waitlists.GRADE} AS recovered_grade FROM waitlist_sheet"""

SHEET_COUNTS = f"""
SELECT concat_key, {", ".join(f"{whole_number(name)} AS {name}" for name in COUNT_COLUMNS)}
FROM waitlist_sheet"""

GEOCODED_SHEET_ROWS = f"""
SELECT sheet.* EXCLUDE (name_key), lat, lng
FROM ({waitlists.STAGE_WAITLIST}) sheet JOIN ({waitlists.STAGE_SCHOOLS}) USING (name_key)"""

SHEET_WITH_PRIOR = f"""
SELECT *
FROM (SELECT school_name AS school, grade, program_code, exported_at, current_waitlist, offers_made
      FROM ({waitlists.STAGE_WAITLIST}))
LEFT JOIN ({waitlists.PRIOR_WAITLIST}) USING (school, grade, program_code)"""

CHANGES_SINCE_PRIOR = f"""
SELECT *, {waitlists.change_expr("current_waitlist", "prior_waitlist")} AS waitlist_change,
       {waitlists.change_expr("offers_made", "prior_offers_made")} AS offers_change
FROM ({SHEET_WITH_PRIOR})"""
