"""Expected results of the feed queries, as DuckDB SQL over views named after the datasets."""

_ATTRIBUTES = "customer_name, email, address, city, state, zip_code"
_HAS_VALID_EMAIL = (
    "regexp_full_match(email, '[a-zA-Z0-9_.-]+@[a-zA-Z0-9_.-]+[.][a-zA-Z]{2,5}')"
)


def _latest_changes_sql(source: str, time_filter: str = "true") -> str:
    return f"""
    SELECT *, operation IS NOT DISTINCT FROM 'DELETE' AS is_deleted, count(*) OVER (PARTITION BY customer_id) AS changes
    FROM {source} WHERE customer_id IS NOT NULL AND change_timestamp IS NOT NULL AND {time_filter}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY change_timestamp DESC, source_file DESC, record_no DESC) = 1"""


def _customers_sql(source: str, time_filter: str = "true") -> str:
    latest_changes = _latest_changes_sql(source, time_filter)
    return f"SELECT customer_id, {_ATTRIBUTES}, change_timestamp FROM ({latest_changes}) WHERE NOT is_deleted"


def _rule_metrics_sql(
    feed: str, dataset: str, rule: str, action: str, condition: str
) -> str:
    return f"""
    SELECT '{feed}' AS feed, '{rule}' AS rule_name, '{action}' AS action, count(*) FILTER ({condition}) AS passed,
           count(*) - passed AS failed
    FROM {dataset}"""


VALID_CHANGES = f"""
SELECT * FROM customer_feed
WHERE source_file NOT IN (SELECT source_file FROM customer_feed WHERE customer_id IS NULL)
  AND operation IS NOT NULL AND (operation = 'DELETE' OR {_HAS_VALID_EMAIL})
"""

CURRENT_CUSTOMERS = _customers_sql(f"({VALID_CHANGES})")

CUSTOMER_PERIODS = f"""
SELECT customer_id, {_ATTRIBUTES}, change_timestamp AS valid_from,
       lead(change_timestamp) OVER (PARTITION BY customer_id ORDER BY change_timestamp) AS valid_to
FROM (FROM ({VALID_CHANGES}) WHERE change_timestamp IS NOT NULL QUALIFY row_number() OVER (
          PARTITION BY customer_id, change_timestamp ORDER BY source_file DESC, record_no DESC) = 1)
QUALIFY operation <> 'DELETE'
"""

# Excludes the refresh timestamp.
CUSTOMERS_PER_STATE = f"SELECT state, count(*) AS customer_count FROM ({CURRENT_CUSTOMERS}) GROUP BY state"

_ORDERS_OF_VALID_FILES = """
SELECT * FROM order_feed
WHERE source_file NOT IN (SELECT source_file FROM order_feed WHERE coalesce(order_timestamp, 0) <= 1609459200)
"""

VALID_ORDERS = f"""
SELECT make_timestamp(order_timestamp * 1000000) AS order_timestamp, order_id, customer_id, notifications
FROM ({_ORDERS_OF_VALID_FILES})
"""

ORDERS_PER_DAY = f"""
SELECT order_timestamp::DATE AS order_date, count(*) AS total_daily_orders FROM ({VALID_ORDERS}) GROUP BY 1
"""

RECENT_STATUSES = "SELECT order_id, status_timestamp, order_status FROM status_feed WHERE status_timestamp > 1691942211"

SUBSCRIBED_ORDERS = f"""
SELECT customer_id, order_id, email
FROM ({_ORDERS_OF_VALID_FILES}) JOIN ({CURRENT_CUSTOMERS}) USING (customer_id) WHERE notifications = 'Y'
"""

STATUS_EMAILS = f"""
SELECT order_id, status_timestamp, order_status, email
FROM ({RECENT_STATUSES}) JOIN ({SUBSCRIBED_ORDERS}) USING (order_id)
"""

RULE_METRICS = "\nUNION ALL".join(
    [
        _rule_metrics_sql(
            "customers", "customer_feed", "valid_id", "fail", "customer_id IS NOT NULL"
        ),
        _rule_metrics_sql(
            "customers",
            "customer_feed",
            "valid_operation",
            "drop",
            "operation IS NOT NULL",
        ),
        *(
            _rule_metrics_sql(
                "customers",
                "customer_feed",
                rule,
                action,
                f"{condition} OR operation = 'DELETE'",
            )
            for rule, action, condition in [
                ("valid_name", "warn", "customer_name IS NOT NULL"),
                (
                    "valid_address",
                    "warn",
                    "(address || city || state || zip_code) IS NOT NULL",
                ),
                ("valid_email", "drop", _HAS_VALID_EMAIL),
            ]
        ),
        _rule_metrics_sql(
            "orders", "order_feed", "valid_date", "fail", "order_timestamp > 1609459200"
        ),
        _rule_metrics_sql(
            "statuses",
            "status_feed",
            "valid_timestamp",
            "drop",
            "status_timestamp > 1691942211",
        ),
    ]
)

FILE_AUDIT_RESULTS = """
SELECT feed, source_file, count(*) AS records, count(*) FILTER (bad) AS violations,
       min(record_no) FILTER (bad) AS first_bad_record, NOT bool_or(bad) AS accepted
FROM (SELECT 'customers' AS feed, source_file, record_no, customer_id IS NULL AS bad FROM customer_feed
      UNION ALL SELECT 'orders', source_file, record_no, coalesce(order_timestamp, 0) <= 1609459200 FROM order_feed)
GROUP BY feed, source_file
"""

CUSTOMER_SNAPSHOT = f"""
SELECT customer_id, CASE WHEN NOT is_deleted THEN COLUMNS({_ATTRIBUTES.split(", ")}) END,
       change_timestamp, is_deleted, changes
FROM ({_latest_changes_sql("customer_feed")})
"""

MERGED_CUSTOMERS = f"""
WITH stored AS ({_customers_sql("customer_feed", "change_timestamp < 1694736000")}),
incoming AS ({_latest_changes_sql("customer_feed", "change_timestamp >= 1694736000")})
SELECT *, 'kept' AS last_action FROM stored
WHERE customer_id NOT IN (SELECT customer_id FROM incoming WHERE is_deleted OR email IS NOT NULL)
UNION ALL
SELECT customer_id, {_ATTRIBUTES}, change_timestamp, 'updated' FROM incoming
WHERE NOT is_deleted AND email IS NOT NULL AND customer_id IN (SELECT customer_id FROM stored)
UNION ALL
SELECT customer_id, {_ATTRIBUTES}, change_timestamp, 'inserted' FROM incoming
WHERE NOT is_deleted AND customer_id NOT IN (SELECT customer_id FROM stored)
"""

PAST_CUSTOMERS = _customers_sql("customer_feed", "change_timestamp <= 1694736000")

ROLLBACK_ACTIONS = f"""
WITH past AS (SELECT * EXCLUDE (change_timestamp) FROM ({PAST_CUSTOMERS})),
present AS (SELECT * EXCLUDE (change_timestamp) FROM ({_customers_sql("customer_feed")}))
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM present) THEN 'update' ELSE 'insert' END AS action,
       {_ATTRIBUTES}
FROM (FROM past EXCEPT FROM present)
UNION ALL BY NAME
SELECT customer_id, 'delete' AS action FROM present WHERE customer_id NOT IN (SELECT customer_id FROM past)
"""

CHANGES_OF_BUYERS = """
SELECT customer_id, operation, change_timestamp, source_file, record_no
FROM customer_feed WHERE customer_id IN (SELECT customer_id FROM order_feed)
"""

ORDERS_WITHOUT_STATUS = """
SELECT * FROM order_feed WHERE NOT EXISTS (FROM status_feed WHERE status_feed.order_id = order_feed.order_id)
"""

CUSTOMER_ID_SETS = """
WITH ordering AS (SELECT customer_id FROM order_feed), changed AS (SELECT customer_id FROM customer_feed)
SELECT 'union' AS set_name, * FROM (FROM ordering UNION FROM changed)
UNION ALL SELECT 'minus', * FROM (FROM ordering EXCEPT FROM changed)
UNION ALL SELECT 'intersect', * FROM (FROM ordering INTERSECT FROM changed)
"""

TITLED_NAMES = """
SELECT source_file, record_no, 'Mr. ' || customer_name AS titled,
       (CASE WHEN customer_name = 'kim' THEN 'Ms. ' ELSE 'Mr. ' END) || customer_name AS retitled
FROM customer_feed
"""

LATEST_UPDATE_EVENTS = """
SELECT event_id, make_timestamp(epoch_us(event_time)) AS event_time, event_type, origin.update_id AS update_id,
       origin.flow_name AS flow_name, severity, message
FROM update_log
WHERE origin.update_id = (
    SELECT origin.update_id FROM update_log WHERE event_type = 'create_update' AND origin.update_id IS NOT NULL
    ORDER BY event_time DESC, event_id DESC LIMIT 1)
"""

UPDATE_SUMMARIES = """
SELECT origin.update_id AS update_id, make_timestamp(epoch_us(min(event_time))) AS started_at,
       make_timestamp(epoch_us(max(event_time))) AS ended_at, count(*) AS log_events,
       count(DISTINCT origin.flow_name) AS flows, count(*) FILTER (severity = 'ERROR') AS errors
FROM update_log WHERE origin.update_id IS NOT NULL GROUP BY 1
"""
