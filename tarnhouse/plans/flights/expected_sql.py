"""DuckDB reference SQL for the expected results of the flight queries, run over views named after the datasets."""

from tarnhouse.plans.weather.expected_sql import CLEAN_READINGS

ALL_FLIGHTS = "SELECT * FROM flight_delays"

FLIGHTS_WITH_EMPTY_COLUMN = "SELECT *, NULL::INTEGER AS new_column FROM flight_delays"

COMPLETE_FLIGHTS = """
SELECT *, floor(crsdeptime / 100)::BIGINT AS crsdephour
FROM (SELECT originairportcode, originlatitude, originlongitude, flight_month, dayofmonth,
             crsdeptime::BIGINT AS crsdeptime, dayofweek, carrier, destairportcode, destlatitude, destlongitude,
             depdel15
      FROM flight_delays)
WHERE COLUMNS(*) IS NOT NULL
  AND NOT (isnan(originlatitude) OR isnan(originlongitude) OR isnan(destlatitude) OR isnan(destlongitude))
"""

FLIGHTS_WITH_WEATHER = f"""
SELECT originairportcode, flight_month, dayofmonth, crsdephour, dayofweek, carrier, destairportcode, depdel15,
       windspeed, sealevelpressure, hourlyprecip
FROM ({COMPLETE_FLIGHTS}) JOIN ({CLEAN_READINGS})
  ON originairportcode = airportcode AND flight_month = obs_month AND dayofmonth = obs_day AND crsdephour = obs_hour
"""

FLIGHTS_PER_MONTH = "SELECT flight_month, count(*) AS flights FROM flight_delays GROUP BY ALL ORDER BY flights DESC"

FLIGHTS_PER_AIRPORT_AND_MONTH = """
SELECT originairportname, flight_month, count(*) AS flights FROM flight_delays GROUP BY ALL ORDER BY flights DESC
"""

TEN_MOST_DELAYED_AIRPORTS = """
SELECT originairportname AS origin_airport, sum(depdel15)::BIGINT AS dep_total_delays
FROM flight_delays GROUP BY ALL ORDER BY dep_total_delays DESC NULLS LAST, origin_airport NULLS LAST LIMIT 10
"""

DELAYS_PER_ROUTE = """
SELECT originairportname, destairportname, count(*) AS delay_count
FROM flight_delays WHERE depdel15 = 1 GROUP BY ALL ORDER BY delay_count DESC
"""

DELAY_RANGE_PER_AIRPORT = """
SELECT originairportname AS origin, max(depdelay) AS max_delay, min(depdelay) AS min_delay, avg(depdelay) AS avg_delay
FROM flight_delays GROUP BY ALL ORDER BY max_delay DESC NULLS LAST
"""

ALL_DELAYS = """
SELECT originairportname AS origin, count(*) AS total_delays FROM flight_delays WHERE depdelay >= 15
GROUP BY ALL ORDER BY origin DESC NULLS LAST
"""

SUMMER_DELAYS = """
SELECT originairportname AS origin, count(*) AS total_delays FROM flight_delays
WHERE flight_year = 2013 AND (flight_month = 6 OR flight_month = 7) AND depdelay >= 15
GROUP BY ALL ORDER BY origin DESC NULLS LAST
"""

ONE_DAY_DELAYS = """
SELECT originairportname AS origin, count(*) AS total_delays FROM flight_delays
WHERE flight_year = 2013 AND flight_month = 7 AND dayofmonth = 7 AND depdelay >= 15
GROUP BY ALL ORDER BY origin DESC NULLS LAST
"""

LABEL_SHARES = """
SELECT depdel15, count(*) AS flights, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM flight_delays) AS share_percent,
       (SELECT count(DISTINCT depdel15) FROM flight_delays) AS valid_values
FROM flight_delays GROUP BY depdel15
"""

FLIGHTS_WITH_AIRPORTS = """
SELECT flight_month, dayofmonth, crsdeptime, carrier, originairportcode,
       airport_id, displayairportname, latitude, longitude
FROM flight_delays LEFT JOIN airport_locations ON originairportcode = airportcode
"""

DEPARTURES_PER_LISTED_AIRPORT = """
SELECT airport_id, airportcode, displayairportname, count(originairportcode) AS departures
FROM flight_delays RIGHT JOIN airport_locations ON originairportcode = airportcode GROUP BY ALL
"""

HOURLY_COVERAGE = """
WITH hours AS (
    SELECT originairportcode AS airportcode, flight_month, dayofmonth, floor(crsdeptime / 100)::INTEGER AS hour_of_day,
           1 AS flight, NULL AS reading
    FROM flight_delays
    UNION ALL SELECT airportcode, obs_month, obs_day, floor(obs_time / 100)::INTEGER, NULL, 1 FROM airport_weather)
SELECT airportcode, flight_month, dayofmonth, hour_of_day,
       sum(flight)::BIGINT AS flights, sum(reading)::BIGINT AS readings,
       CASE WHEN count(reading) = 0 THEN 'flights_only' WHEN count(flight) = 0 THEN 'weather_only' ELSE 'both' END
           AS coverage
FROM hours
WHERE airportcode IS NOT NULL AND flight_month IS NOT NULL AND dayofmonth IS NOT NULL AND hour_of_day IS NOT NULL
GROUP BY airportcode, flight_month, dayofmonth, hour_of_day
"""

CARRIER_AIRPORT_MONTHS = """
WITH origins AS (SELECT DISTINCT originairportcode FROM flight_delays WHERE originairportcode IS NOT NULL),
lines AS (
    SELECT unnest((SELECT list(DISTINCT carrier) FROM flight_delays WHERE carrier IS NOT NULL)) AS carrier, *
    FROM origins),
cells AS (SELECT *, unnest(range(1, 13))::INTEGER AS flight_month FROM lines)
SELECT cells.*, count(flight_delays.carrier) AS flights
FROM cells LEFT JOIN flight_delays USING (carrier, originairportcode, flight_month) GROUP BY ALL
"""

DEPARTURE_HOURS = """
SELECT carrier, crsdeptime, floor(crsdeptime / 100)::INTEGER AS dep_hour, dep_hour AS dep_hour_sql FROM flight_delays
"""

DELAY_PER_DAY = """
SELECT flight_year, flight_month, dayofmonth, count(*) AS flights, sum(depdelay)::BIGINT AS total_depdelay
FROM flight_delays GROUP BY ALL
"""

DAYS_AFTER_JULY_CORRECTION = """
SELECT flight_year, flight_month, dayofmonth,
       CASE WHEN corrected > 0 THEN corrected ELSE stored END AS flights,
       CASE WHEN corrected > 0 THEN 0 ELSE stored_canceled END AS canceled_flights
FROM (SELECT flight_year, flight_month, dayofmonth, count(*) AS stored,
             count(*) FILTER (canceled = 1) AS stored_canceled,
             count(*) FILTER (flight_year = 2013 AND flight_month = 7 AND canceled = 0) AS corrected
      FROM flight_delays GROUP BY flight_year, flight_month, dayofmonth)
"""

# Excludes the measured query durations.
QUERY_COUNTS_PER_LAYOUT = """
WITH late AS (SELECT * FROM flight_delays WHERE depdelay >= 15)
SELECT unnest(['csv', 'columnar', 'partitioned', 'clustered']) AS layout, *
FROM (SELECT 'all' AS question, count(*) AS flights FROM flight_delays
      UNION ALL SELECT 'delayed', count(*) FROM late
      UNION ALL SELECT 'seattle', count(*) FROM flight_delays WHERE contains(originairportname, 'Seattle')
      UNION ALL SELECT 'one_day', count(*) FROM late WHERE flight_year = 2013 AND flight_month = 7 AND dayofmonth = 7
      UNION ALL SELECT 'two_months', count(*) FROM late WHERE flight_year = 2013 AND flight_month BETWEEN 6 AND 7)
"""

RENAMED_CARRIERS = """
SELECT * REPLACE (CASE carrier WHEN 'WN' THEN 'WN_up' WHEN 'US' THEN 'US_up' ELSE carrier END AS carrier)
FROM flight_delays
"""

CARRIERS_PER_VERSION = """
WITH renamed AS (SELECT CASE carrier WHEN 'OO' THEN 'OO-01' ELSE carrier END AS carrier, depdelay FROM flight_delays)
SELECT table_version, carrier, count(*) AS flights, sum(depdelay)::BIGINT AS total_depdelay
FROM (SELECT 0 AS table_version, carrier, depdelay FROM flight_delays
      UNION ALL SELECT 1, * FROM renamed
      UNION ALL SELECT 2, * FROM renamed WHERE carrier IS DISTINCT FROM 'OO-01'
      UNION ALL SELECT 3, * FROM renamed)
GROUP BY ALL
"""

# Excludes the commit timestamps.
VERSION_HISTORY = """
WITH counts AS (
    SELECT count(*) AS total, count(*) FILTER (carrier = 'OO') AS renamed,
           count(*) FILTER (carrier IN ('OO', 'OO-01')) AS deleted
    FROM flight_delays)
SELECT 0 AS table_version, 'create' AS operation, total AS rows_inserted, 0 AS rows_updated, 0 AS rows_deleted,
       total AS table_rows
FROM counts
UNION ALL SELECT 1, 'update', 0, renamed, 0, total FROM counts
UNION ALL SELECT 2, 'delete', 0, 0, deleted, total - deleted FROM counts
UNION ALL SELECT 3, 'restore', deleted, 0, 0, total FROM counts
"""

CARRIERS_IN_SOURCE_AND_COPY = """
SELECT carrier, count(*) AS source_flights, count(*) FILTER (carrier IS DISTINCT FROM 'MQ') AS copy_flights
FROM flight_delays GROUP BY carrier
"""
