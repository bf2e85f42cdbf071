"""Expected results for the weather queries, as DuckDB SQL over views named after the datasets."""

_NUMBER_COLUMNS = """obs_year obs_month obs_day obs_time timezone drybulbcelsius wetbulbfarenheit wetbulbcelsius
    dewpointfarenheit dewpointcelsius relativehumidity valueforwindcharacter pressuretendency pressurechange altimeter
    latitude longitude""".split()
_TEXT_COLUMNS = """skycondition visibility weathertype drybulbfarenheit windspeed winddirection stationpressure
    sealevelpressure recordtype hourlyprecip airportcode displayairportname""".split()


def parse_integer_sql(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '-?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def parse_float_sql(expr: str) -> str:
    is_plain_number = f"regexp_full_match(trim({expr}, ' '), '-?[0-9]+([.][0-9]+)?')"
    return f"CASE WHEN {is_plain_number} AND isfinite(try_cast({expr} AS FLOAT)) THEN try_cast({expr} AS FLOAT) END"


def _column_profile_sql(name: str, numeric_expr: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
           100.0::DOUBLE * (count(*) - count({name})) / nullif(count(*), 0) AS null_percent,
           count(DISTINCT {name}) AS distinct_count, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
           avg({numeric_expr}) AS mean_value, stddev_samp({numeric_expr}) AS stddev_value
    FROM airport_weather"""


# Excludes the ingestion time and user audit columns.
TYPED_READINGS = f"""
SELECT * REPLACE (
    {parse_integer_sql("windspeed")} AS windspeed, {parse_integer_sql("winddirection")} AS winddirection,
    {parse_float_sql("stationpressure")} AS stationpressure, {parse_float_sql("sealevelpressure")} AS sealevelpressure,
    drybulbcelsius::FLOAT AS drybulbcelsius, wetbulbfarenheit::FLOAT AS wetbulbfarenheit,
    wetbulbcelsius::FLOAT AS wetbulbcelsius, dewpointfarenheit::FLOAT AS dewpointfarenheit,
    dewpointcelsius::FLOAT AS dewpointcelsius, altimeter::FLOAT AS altimeter,
    latitude::FLOAT AS latitude, longitude::FLOAT AS longitude)
FROM airport_weather
"""

CLEAN_READINGS = f"""
SELECT airportcode, obs_month, obs_day, floor(obs_time / 100)::BIGINT AS obs_hour,
       (CASE WHEN windspeed IS NULL THEN 0 WHEN windspeed = 'M' THEN 0.005
             ELSE {parse_float_sql("windspeed")} END)::FLOAT AS windspeed,
       (CASE WHEN sealevelpressure = 'M' THEN 29.92
             ELSE {parse_float_sql("sealevelpressure")} END)::FLOAT AS sealevelpressure,
       (CASE WHEN hourlyprecip IS NULL THEN 0 WHEN hourlyprecip = 'T' THEN 0.005
             ELSE {parse_float_sql("hourlyprecip")} END)::FLOAT AS hourlyprecip
FROM airport_weather
"""

RAW_MEASURE_VALUES = """
SELECT measure, raw_value, count(*) AS readings,
       coalesce(regexp_full_match(trim(raw_value, ' '), '-?[0-9]+([.][0-9]+)?'), false) AS is_number
FROM (SELECT 'windspeed' AS measure, windspeed AS raw_value FROM airport_weather
      UNION ALL SELECT 'sealevelpressure', sealevelpressure FROM airport_weather
      UNION ALL SELECT 'hourlyprecip', hourlyprecip FROM airport_weather)
GROUP BY measure, raw_value
"""

COLUMN_PROFILES = "\nUNION ALL".join(
    [_column_profile_sql(name, f"{name}::DOUBLE") for name in _NUMBER_COLUMNS]
    + [_column_profile_sql(name, "NULL::DOUBLE") for name in _TEXT_COLUMNS]
)

READINGS_PER_AIRPORT = (
    "SELECT displayairportname, count(*) AS readings FROM airport_weather GROUP BY ALL"
)
