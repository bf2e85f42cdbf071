"""Expected results of the feature queries, as DuckDB SQL over views named after the datasets."""

from tarnhouse.plans.flights.expected_sql import FLIGHTS_WITH_WEATHER

_GOLD_CATEGORY_INDEX = """
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, category) - 1)::INTEGER AS category_index
FROM (SELECT 'originairportcode' AS feature, originairportcode AS category, count(*) AS row_count FROM gold GROUP BY 2
      UNION ALL SELECT 'carrier', carrier, count(*) FROM gold GROUP BY 2
      UNION ALL SELECT 'destairportcode', destairportcode, count(*) FROM gold GROUP BY 2
      UNION ALL SELECT 'depdel15', depdel15::VARCHAR, count(*) FROM gold GROUP BY 2)
"""

CATEGORY_INDEXES = f"WITH gold AS ({FLIGHTS_WITH_WEATHER}) {_GOLD_CATEGORY_INDEX}"

FEATURE_VECTORS = f"""
WITH gold AS (SELECT * FROM ({FLIGHTS_WITH_WEATHER}) WHERE COLUMNS(*) IS NOT NULL),
blocks AS (SELECT feature, list(category ORDER BY category_index) AS levels FROM ({_GOLD_CATEGORY_INDEX}) GROUP BY feature),
with_levels AS (
    SELECT *, (SELECT levels FROM blocks WHERE feature = 'originairportcode') AS origins,
              (SELECT levels FROM blocks WHERE feature = 'carrier') AS carriers,
              (SELECT levels FROM blocks WHERE feature = 'destairportcode') AS destinations
    FROM gold),
dense AS (
    SELECT * EXCLUDE (origins, carriers, destinations),
           [(level = originairportcode)::DOUBLE FOR level IN origins]
           || [(level = carrier)::DOUBLE FOR level IN carriers]
           || [(level = destairportcode)::DOUBLE FOR level IN destinations]
           || [flight_month::DOUBLE, dayofmonth, crsdephour, dayofweek, windspeed, sealevelpressure, hourlyprecip]
           AS cells
    FROM with_levels)
SELECT * EXCLUDE (cells), len(cells)::INTEGER AS vector_size,
       [place::INTEGER FOR place IN range(len(cells)) IF cells[place + 1] <> 0] AS positions,
       [cell FOR cell IN cells IF cell <> 0] AS weights
FROM dense
"""

# Rank-sum (Mann-Whitney U) formula for AUC, where tied rows get their average rank.
SINGLE_PREDICTOR_AUCS = f"""
WITH names AS (SELECT unnest(['crsdephour', 'windspeed', 'sealevelpressure', 'hourlyprecip']) AS score_name),
scores AS (
    SELECT depdel15, unnest(['crsdephour', 'windspeed', 'sealevelpressure', 'hourlyprecip']) AS score_name,
           unnest([crsdephour::DOUBLE, windspeed, sealevelpressure, hourlyprecip]) AS score
    FROM ({FLIGHTS_WITH_WEATHER}) WHERE depdel15 IN (0, 1)),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name ORDER BY score)
              + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mean_rank
    FROM scores WHERE score IS NOT NULL)
SELECT score_name, count(*) FILTER (depdel15 = 1) AS positives, count(*) FILTER (depdel15 = 0) AS negatives,
       (sum(mean_rank) FILTER (depdel15 = 1) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM names LEFT JOIN ranked USING (score_name) GROUP BY score_name
"""
