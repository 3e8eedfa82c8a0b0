"""DuckDB SQL equivalents of the queries on landed JSON files."""

from civicpress.functions.sql import json_of_type

REGISTRY_FILES = f"""
SELECT *, json_extract({json_of_type("body", "ARRAY")}, '$[*]') AS records,
       coalesce(len([1 FOR record IN records IF json_type(record) = 'OBJECT']) = len(records),
                false) AS is_good
FROM landed_files WHERE source_name = 'registry'"""

_RECORDS = f"""
SELECT file_id, landed_at, unnest(records) AS record FROM ({REGISTRY_FILES}) WHERE is_good"""

REGISTRY_FILE_RECORDS = f"""
SELECT file_id, record ->> 'uniqueid' AS uniqueid, record ->> 'dba_name' AS dba_name,
       record ->> 'full_business_address' AS full_business_address,
       record ->> 'dba_start_date' AS dba_start_date,
       record ->> 'location_end_date' AS location_end_date,
       if(json_type(record, '$.location.coordinates') = 'ARRAY',
          json_extract_string(record, '$.location.coordinates[*]'), NULL) AS coordinates,
       record ->> 'naic_code_description' AS naic_code_description,
       record ->> 'district_no' AS district_no
FROM ({_RECORDS})"""

MERGED_REGISTRY = f"""
WITH updates AS (
    SELECT DISTINCT uniqueid, dba_name, full_business_address, dba_start_date, location_end_date,
           district_no, file_id
    FROM ({REGISTRY_FILE_RECORDS}) JOIN landed_files USING (file_id) WHERE uniqueid IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY uniqueid ORDER BY landed_at DESC, file_id DESC) = 1
)
FROM updates
UNION ALL
SELECT uniqueid, dba_name, full_business_address, dba_start_date, location_end_date, NULL, NULL
FROM business_registry ANTI JOIN updates USING (uniqueid)"""

SCHEMA_DRIFT = f"""
WITH keyed AS (SELECT landed_at::DATE AS landed_on, json_keys(record) AS keys FROM ({_RECORDS})),
counts AS (
    SELECT landed_on, field, count(*) AS records,
           count(*) FILTER (list_contains(keys, field)) AS with_field
    FROM (SELECT *, unnest((SELECT list_distinct(flatten(list(keys))) FROM keyed)) AS field
          FROM keyed)
    GROUP BY landed_on, field
)
SELECT *, CASE sign(with_field) - sign(lag(with_field) OVER (PARTITION BY field ORDER BY landed_on))
          WHEN 1 THEN 'added' WHEN -1 THEN 'dropped' ELSE 'none' END AS drift
FROM counts"""
