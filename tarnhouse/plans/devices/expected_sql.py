"""Expected results of the device queries, as DuckDB SQL over views named after the datasets."""

from tarnhouse.plans.shop.expected_sql import json_integer, json_number, json_object

# `body` is null for a malformed line.
PARSED_LINES = f"""
SELECT *, {json_integer("body", "device_id")} AS device_id, {json_number("body", "heartrate")} AS heartrate,
       {json_integer("body", "time")} AS reading_time
FROM (SELECT *, {json_object("line_text")} AS body FROM device_lines WHERE regexp_matches(line_text, '[^[:space:]]'))
"""

# Excludes the JSON text of the rescued values because its formatting is unspecified.
READINGS_WITH_RESCUED_KEYS = f"""
SELECT source_file, line_no, device_id, heartrate, reading_time,
       coalesce(list_sort([key FOR key IN json_keys(body) IF CASE key
           WHEN 'device_id' THEN device_id IS NULL AND json_type(body, '$.device_id') <> 'NULL'
           WHEN 'heartrate' THEN heartrate IS NULL AND json_type(body, '$.heartrate') <> 'NULL'
           WHEN 'time' THEN reading_time IS NULL AND json_type(body, '$.time') <> 'NULL'
           ELSE true END]), []) AS rescued_keys,
       CASE WHEN body IS NULL THEN line_text END AS corrupt_text
FROM ({PARSED_LINES})
"""
