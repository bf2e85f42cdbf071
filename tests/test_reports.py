"""Test the flight, basket and sales reports on small datasets against manually calculated results.

The data covers the nulls, ties and duplicates that the reports handle explicitly. All messages are synthetic.
"""

import json

import pytest

from tarnhouse.plans.flights import reports
from tarnhouse.plans.shop import baskets, events, sales
from tarnhouse.plans.shop.loading import MESSAGE_COLUMNS
from tests.building import write_parquet_file
from tests.comparing import assert_same_rows, collect_rows

FLIGHT_SCHEMA = """
    flight_year int, flight_month int, carrier string, originairportcode string,
    originairportname string, destairportname string, depdelay int, depdel15 int
"""
FLIGHTS = [
    (2013, 6, "OO", "ASH", "Ash", "Elm", 15, 1),
    (2013, 6, "OO", "ASH", "Ash", "Elm", 15, 1),
    (2014, 6, "WN", "ASH", "Ash", "Elm", 30, 0),
    (2013, 7, "OO", None, "Elm", "Ash", 14, 1),
    (2013, 13, "OO", "ASH", "Elm", "Ash", -4, 1),
    (2013, None, None, "ASH", "ash", "Elm", None, None),
    (2013, 7, None, None, None, None, 40, 1),
    (None, 7, None, None, None, None, 20, 1),
]

LINE_ITEM_FIELDS = (
    "item_id",
    "item_name",
    "item_revenue_in_usd",
    "price_in_usd",
    "quantity",
)
STANDARD_ITEM = ("M_STAN_Q", "Queen", 10.0, 5.0, 2)
PREMIUM_ITEM = ("M_PREM_K", "King", None, 9.0, None)
LOWERCASE_ID_ITEM = ("m_stan_prem", "Other", 1.0, 1.0, 1)
NULL_ID_ITEM = (None, None, 3.0, None, 1)
ALL_NULL_ITEM = (None,) * 5

PRICES = [
    ("M_STAN_Q", 7.0),
    ("M_STAN_Q", 7.0),
    ("M_PREM_K", None),
    ("m_stan_prem", 1.0),
    (None, 2.0),
]

FARGO_EVENT_FIELDS = ("iOS", "cart", "Fargo", "ND")
LOWERCASE_EVENT_FIELDS = ("ios", "", "fargo", "ND")
STATE_ONLY_EVENT_FIELDS = (None, None, None, "ND")


def make_event_json(user_id, device, event_name, city, state, line_items):
    items = line_items and [
        dict(zip(LINE_ITEM_FIELDS, item)) if isinstance(item, tuple) else item
        for item in line_items
    ]
    fields = {
        "user_id": user_id,
        "device": device,
        "event_name": event_name,
        "geo": {"city": city, "state": state},
    }
    return json.dumps({**fields, "items": items})


MESSAGES = [
    make_event_json(
        "ada", *FARGO_EVENT_FIELDS, [STANDARD_ITEM, STANDARD_ITEM, PREMIUM_ITEM]
    ),
    make_event_json("ada", *LOWERCASE_EVENT_FIELDS, [NULL_ID_ITEM, LOWERCASE_ID_ITEM]),
    make_event_json("bo", *FARGO_EVENT_FIELDS, []),
    make_event_json(None, "Linux", "Main", "Fargo", "ND", None),
    make_event_json("cy", *STATE_ONLY_EVENT_FIELDS, [5, STANDARD_ITEM]),
    make_event_json("di", *FARGO_EVENT_FIELDS, [STANDARD_ITEM])[:-1],
    "[]",
]


def pivot_quantities(**quantity_by_item):
    return [quantity_by_item.get(item) for item in sales.REPORTED_ITEMS]


EXPECTED_ROWS = {
    reports.flights_per_month: [(6, 3), (7, 3), (13, 1), (None, 1)],
    reports.busiest_airport_months: [
        ("Ash", 6, 3),
        (None, 7, 2),
        ("Elm", 7, 1),
        ("Elm", 13, 1),
        ("ash", None, 1),
    ],
    reports.delayed_routes: [("Ash", "Elm", 2), ("Elm", "Ash", 2), (None, None, 2)],
    reports.delay_label_audit: [(1, 6, 75.0, 2), (0, 1, 12.5, 2), (None, 1, 12.5, 2)],
    reports.carrier_airport_month_grid: [
        (carrier, "ASH", month, flight_count if month == 6 else 0)
        for carrier, flight_count in (("OO", 2), ("WN", 1))
        for month in range(1, 13)
    ],
    baskets.city_basket_revenues: [
        (0, 0, "iOS", "cart", "ND", [10.0, 10.0, None]),
        (0, 2, "iOS", "cart", "ND", []),
    ],
    baskets.largest_basket_per_device: [
        ("iOS", 3),
        ("ios", 2),
        ("Linux", None),
        (None, 2),
    ],
    baskets.multi_item_basket_lines: [
        *(
            FARGO_EVENT_FIELDS + item
            for item in (STANDARD_ITEM, STANDARD_ITEM, PREMIUM_ITEM)
        ),
        *(LOWERCASE_EVENT_FIELDS + item for item in (NULL_ID_ITEM, LOWERCASE_ID_ITEM)),
        *(STATE_ONLY_EVENT_FIELDS + item for item in (ALL_NULL_ITEM, STANDARD_ITEM)),
    ],
    baskets.user_cart_collections: [
        ("ada", ["", "cart"], [None, "M_PREM_K", "M_STAN_Q", "m_stan_prem"]),
        ("bo", ["cart"], []),
        ("cy", [], [None, "M_STAN_Q"]),
        (None, ["Main"], []),
    ],
    baskets.event_name_set: [(["", "Main", "cart"],)],
    baskets.distinct_basket_lines: [
        STANDARD_ITEM,
        PREMIUM_ITEM,
        NULL_ID_ITEM,
        LOWERCASE_ID_ITEM,
        ALL_NULL_ITEM,
    ],
    baskets.standard_items_converted: [
        ("ada", "cart", [STANDARD_ITEM] * 2, [34.0, 34.0]),
        ("cy", None, [STANDARD_ITEM], [34.0]),
    ],
    baskets.baskets_with_premium_item: [
        (0, 0, "ada", True),
        (0, 1, "ada", False),
        (0, 4, "cy", False),
    ],
    sales.sales_enriched: [
        *[(*FARGO_EVENT_FIELDS, "Queen", 10.0, 5.0, 2, 7.0, "M_STAN_Q")] * 4,
        (*FARGO_EVENT_FIELDS, "King", None, 9.0, None, None, "M_PREM_K"),
        (*LOWERCASE_EVENT_FIELDS, "Other", 1.0, 1.0, 1, 1.0, "m_stan_prem"),
        *[(*STATE_ONLY_EVENT_FIELDS, "Queen", 10.0, 5.0, 2, 7.0, "M_STAN_Q")] * 2,
    ],
    sales.sales_item_pivot: [
        (*FARGO_EVENT_FIELDS, "Queen", 10.0, 5.0, 7.0, *pivot_quantities(M_STAN_Q=8)),
        (*FARGO_EVENT_FIELDS, "King", None, 9.0, None, *pivot_quantities()),
        (*LOWERCASE_EVENT_FIELDS, "Other", 1.0, 1.0, 1.0, *pivot_quantities()),
        (
            *STATE_ONLY_EVENT_FIELDS,
            "Queen",
            10.0,
            5.0,
            7.0,
            *pivot_quantities(M_STAN_Q=4),
        ),
    ],
}

EXPECTED_ORDERED_ROWS = {
    reports.top_delay_airports: [("Ash", 2), ("Elm", 2), (None, 2), ("ash", None)],
    reports.airport_delay_stats: [
        (None, 40, 20, 30.0),
        ("Ash", 30, 15, 20.0),
        ("Elm", 14, -4, 5.0),
        ("ash", None, None, None),
    ],
    reports.summer_delays_by_origin: [("Ash", 2), (None, 1)],
    reports.late_departures_by_origin: [("Ash", 3), (None, 2)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("by_hand")
    messages = [
        (None, payload.encode(), 0, offset, None)
        for offset, payload in enumerate(MESSAGES)
    ]
    write_parquet_file(directory, "shop_messages", MESSAGE_COLUMNS, messages)
    write_parquet_file(directory, "item_prices", "item_id string, price double", PRICES)
    return write_parquet_file(directory, "flight_delays", FLIGHT_SCHEMA, FLIGHTS)


@pytest.mark.parametrize("report", EXPECTED_ROWS)
def test_report_returns_expected_rows(spark, data_dir, report):
    assert_same_rows(report(spark, data_dir), EXPECTED_ROWS[report])


@pytest.mark.parametrize("report", EXPECTED_ORDERED_ROWS)
def test_ranking_orders_ties_and_nulls(spark, data_dir, report):
    assert collect_rows(report(spark, data_dir)) == EXPECTED_ORDERED_ROWS[report]


def test_malformed_basket_item_becomes_null_without_affecting_rest_of_event(
    spark, data_dir
):
    flat_events_df = (
        events.messages_flat_events(spark, data_dir)
        .filter("msg_offset >= 4")
        .select("user_id", "basket")
    )
    assert_same_rows(
        flat_events_df, [("cy", [None, STANDARD_ITEM]), (None, None), (None, None)]
    )
