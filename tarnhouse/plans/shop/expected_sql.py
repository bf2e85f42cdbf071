"""Expected results for the shop queries, as DuckDB SQL over views named after the datasets."""

SENT_EARLY = "epoch_us(msg_timestamp) < 1694736000000000"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def json_integer(json: str, key: str) -> str:
    value = f"json_extract({json}, '$.{key}')"
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS BIGINT) END"


def json_number(json: str, key: str) -> str:
    value = f"json_extract({json}, '$.{key}')"
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({value} AS DOUBLE) END"


def json_string(json: str, key: str) -> str:
    return f"CASE WHEN json_type({json}, '$.{key}') = 'VARCHAR' THEN json_extract_string({json}, '$.{key}') END"


_PARSED_MESSAGES = f"""
SELECT *, {json_string("body", "device")} AS device, {json_string("body", "event_name")} AS event_name,
       {json_integer("body", "event_previous_timestamp")} AS event_previous_timestamp,
       {json_integer("body", "event_timestamp")} AS event_timestamp,
       {json_string("body", "geo.city")} AS city, {json_string("body", "geo.state")} AS state,
       CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN [
           struct_pack(
               item_id := {json_string("line", "item_id")}, item_name := {json_string("line", "item_name")},
               item_revenue_in_usd := {json_number("line", "item_revenue_in_usd")},
               price_in_usd := {json_number("line", "price_in_usd")}, quantity := {json_integer("line", "quantity")})
           FOR line IN json_extract(body, '$.items[*]')] END AS basket,
       {json_string("body", "traffic_source")} AS traffic_source,
       {json_integer("body", "user_first_touch_timestamp")} AS user_first_touch_timestamp,
       {json_string("body", "user_id")} AS user_id
FROM (SELECT *, {json_object("try(decode(msg_value))")} AS body FROM shop_messages)
"""
_EVENTS = f"SELECT * FROM ({_PARSED_MESSAGES}) WHERE body IS NOT NULL"
_LINES = f"""
SELECT device, event_name, city, state, len(basket) AS lines, unnest(basket, recursive := true) FROM ({_EVENTS})
"""

FIELDS_BY_PATH = f"""
SELECT msg_partition, msg_offset, decode(msg_key) AS message_key, device, event_name, city FROM ({_PARSED_MESSAGES})
"""

FIELD_COUNTS = f"""
WITH RECURSIVE nodes AS (
    SELECT row_number() OVER () AS message, '' AS path, body::JSON AS node FROM ({_EVENTS})
    UNION ALL
    SELECT message, path || child.key, coalesce(child.value, 'null'::JSON)
    FROM (SELECT message, path, unnest(CASE json_type(node)
              WHEN 'ARRAY' THEN [struct_pack(key := '[]', value := element) FOR element IN json_extract(node, '$[*]')]
              WHEN 'OBJECT' THEN [struct_pack(key := '.' || pair[1], value := pair[2])
                                  FOR pair IN list_zip(json_keys(node), json_extract(node, '$.*'))] END) AS child
          FROM nodes))
SELECT path[2:] AS field_path,
       CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT message) AS messages
FROM nodes WHERE path <> '' GROUP BY 1, 2
"""

FLAT_EVENTS = f"SELECT * EXCLUDE (msg_key, msg_value, msg_timestamp, body) FROM ({_PARSED_MESSAGES})"

PRICED_LINES = f"""
SELECT device, event_name, city, state, sold.item_name, item_revenue_in_usd, price_in_usd, quantity, price, item_id
FROM ({_LINES}) AS sold JOIN item_prices USING (item_id)
"""

_ITEM_SUMS = ", ".join(
    f"(sum(quantity) FILTER (item_id = upper('{name}')))::BIGINT AS {name}"
    for name in """p_foam_k m_stan_q p_foam_s m_prem_q m_stan_f m_stan_t m_prem_k m_prem_f m_stan_k m_prem_t
        p_down_s p_down_k""".split()
)
QUANTITIES_BY_ITEM = f"""
SELECT device, event_name, city, state, item_name, item_revenue_in_usd, price_in_usd, price, {_ITEM_SUMS}
FROM ({PRICED_LINES}) GROUP BY ALL
"""

MERGED_EVENTS = f"""
WITH events AS ({_EVENTS}), early AS (FROM events WHERE {SENT_EARLY})
SELECT user_id, device, event_name, traffic_source, event_timestamp,
       make_timestamp(event_timestamp)::DATE AS event_date, user_first_touch_timestamp
FROM (FROM early UNION ALL FROM events ANTI JOIN early USING (user_id, event_timestamp))
"""

CONSTRAINT_OUTCOMES = f"""
WITH visits AS (
    SELECT coalesce(event_timestamp < 1577836800000000, false) AS too_early, user_id IS NULL AS anonymous
    FROM ({_EVENTS})),
outcomes AS (
    SELECT unnest(['date_validation', 'user_id_not_null']) AS constraint_name, count(*) AS checked_rows,
           unnest([count(*) FILTER (too_early), count(*) FILTER (anonymous)]) AS violations,
           count(*) FILTER (NOT too_early AND NOT anonymous) AS clean_rows
    FROM visits)
SELECT constraint_name, checked_rows, violations, violations = 0 AS can_enable, clean_rows FROM outcomes
"""

FARGO_REVENUES = f"""
SELECT msg_partition, msg_offset, device, event_name, state, [line.item_revenue_in_usd FOR line IN basket] AS revenues
FROM ({_EVENTS}) WHERE city = 'Fargo' AND basket IS NOT NULL
"""

LARGEST_BASKETS = f"SELECT device, max(len(basket))::INTEGER AS item_size FROM ({_EVENTS}) GROUP BY device"

LINES_OF_LARGER_BASKETS = f"SELECT * EXCLUDE (lines) FROM ({_LINES}) WHERE lines > 1"

USER_ARRAY_AGGREGATES = f"""
WITH events AS ({_EVENTS}),
carts AS (
    SELECT user_id AS shopper, list_sort(list(DISTINCT item_id), 'ASC', 'NULLS FIRST') AS cart
    FROM (SELECT user_id, unnest(basket, recursive := true) FROM events) GROUP BY user_id),
names AS (SELECT user_id, list_sort(list_distinct(list(event_name))) AS event_collection FROM events GROUP BY user_id)
SELECT names.*, coalesce(cart, []) AS cart_collection FROM names LEFT JOIN carts ON user_id IS NOT DISTINCT FROM shopper
"""

EVENT_NAMES = f"SELECT coalesce(list_sort(list_distinct(list(event_name))), []) AS event_names FROM ({_EVENTS})"

DISTINCT_LINES = f"SELECT DISTINCT item_id, item_name, item_revenue_in_usd, price_in_usd, quantity FROM ({_LINES})"

STANDARD_LINES_IN_SHEKELS = f"""
SELECT *, [line.item_revenue_in_usd * 3.4::DOUBLE FOR line IN standard_items] AS nis_price
FROM (SELECT user_id, event_name, [line FOR line IN basket IF line.item_id LIKE '%STAN%'] AS standard_items
      FROM ({_EVENTS}))
WHERE len(standard_items) > 0
"""

PREMIUM_BASKETS = f"""
SELECT msg_partition, msg_offset, user_id, len([1 FOR line IN basket IF line.item_id LIKE '%PREM%']) > 0 AS has_premium
FROM ({_EVENTS}) WHERE len(basket) > 0
"""

MESSAGES_WITH_NEW_KEYS = f"""
WITH early AS (FROM shop_messages WHERE {SENT_EARLY})
FROM early UNION ALL FROM shop_messages ANTI JOIN early USING (msg_key)
"""

MESSAGES_PER_PARTITION = """
SELECT msg_partition, count(*) AS messages, count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM shop_messages GROUP BY msg_partition
"""
