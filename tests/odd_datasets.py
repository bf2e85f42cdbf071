"""Edge-case rows for every dataset: nulls, duplicates, ties, boundary values and malformed text.

All names, addresses and corrupted messages are synthetic.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_EPOCH_SECONDS = 1694736000

_BASE_FLIGHT = dict(
    flight_year=2013,
    flight_month=7,
    dayofmonth=7,
    dayofweek=7,
    carrier="OO",
    crsdeptime=837,
    depdelay=15,
    depdel15=1,
    canceled=0,
    originairportcode="ODD",
    originairportname='Seattle, "North"\nField',
    originlatitude=1.5,
    originlongitude=-0.0,
    destairportcode="SJU",
    destlatitude=3.0,
    destlongitude=4.0,
)
_BASE_WEATHER_READING = dict(
    airportcode="ODD",
    obs_month=7,
    obs_day=7,
    obs_time=800,
    windspeed="3",
    sealevelpressure="30.1",
)
_BASE_CUSTOMER = dict(
    customer_name="Ada",
    email="ada@example.org",
    address="1 Way",
    city="Elm",
    state="QQ",
    zip_code="007",
)
_BASE_LINE_ITEM = dict(
    item_id="M_STAN_Q",
    item_name="Bed",
    item_revenue_in_usd=10.5,
    price_in_usd=10.5,
    quantity=1,
)
_BASE_EVENT = dict(
    device="Kiosk",
    event_name="cart",
    event_timestamp=BASE_EPOCH_SECONDS * 10**6,
    geo={"city": "Fargo", "state": "QQ"},
    items=[_BASE_LINE_ITEM],
    user_id="odd",
)


def write_edge_case_datasets(source_dir: str, output_dir: Path) -> str:
    """Write each dataset to `output_dir` as two Parquet files: the original rows and the edge-case rows."""
    edge_case_rows = {
        "flight_delays": _make_flights(),
        "airport_weather": _make_weather_readings(),
        "airport_locations": [
            dict(airport_id=-n, airportcode=code)
            for n, code in enumerate(["ODD", "ODD", None], 1)
        ],
        "customer_feed": _make_customer_changes(),
        "order_feed": _make_orders(),
        "status_feed": _make_statuses(),
        "update_log": _make_log_events(),
        "shop_messages": _make_messages(),
        "item_prices": [
            dict(item_id=None, price=1.0),
            dict(item_id="M_STAN_Q", price=None),
            {},
        ],
        "device_lines": _make_device_lines(),
        "flight_csv_lines": _make_csv_lines(),
    }
    for name, rows in edge_case_rows.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        dataset_dir = output_dir / f"{name}.parquet"
        dataset_dir.mkdir()
        pq.write_table(source_table, dataset_dir / "usual.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema), dataset_dir / "odd.parquet"
        )
    return str(output_dir)


def _make_variations(base_row: dict, **values_by_column: list) -> list[dict]:
    return [
        {**base_row, column: value}
        for column, values in values_by_column.items()
        for value in values
    ]


def _file(
    file_name: str, rows: list[dict], row_number_col: str = "record_no"
) -> list[dict]:
    return [
        {**row, "source_file": file_name, row_number_col: row_number}
        for row_number, row in enumerate(rows, 1)
    ]


def _make_flights() -> list[dict]:
    return [_BASE_FLIGHT, _BASE_FLIGHT, {}] + _make_variations(
        _BASE_FLIGHT,
        flight_year=[None, 2014],
        flight_month=[None, 13],
        carrier=[None, "", "oo", " WN", "OO-01", "WN_up", "MQ", 'a,"b"', "Ｚ", "𝒜"],
        crsdeptime=[None, -1, 0, 59, 2400],
        depdelay=[None, 14, -(2**31), 2**31 - 1],
        depdel15=[None, 0, 2],
        canceled=[None, 1],
        originairportcode=[None, "", "odd", "ODD "],
        originairportname=[None, "", "seattle", "é" * 300],
        destlatitude=[None, math.nan],
    )


def _make_weather_readings() -> list[dict]:
    raw_values = [
        None,
        "",
        "M",
        "m",
        "T",
        "  T",
        " 7 ",
        "007",
        "7.5",
        "-0.0",
        "0.03s",
        "1e3",
        "NaN",
        "7d",
        "9" * 50,
    ]
    return [_BASE_WEATHER_READING, _BASE_WEATHER_READING, {}] + _make_variations(
        _BASE_WEATHER_READING,
        airportcode=[None, "", "SJU", "SJU "],
        obs_time=[None, -1, 2400],
        windspeed=raw_values,
        sealevelpressure=raw_values,
        hourlyprecip=raw_values,
    )


def _make_customer_changes() -> list[dict]:
    def make_change(
        customer_id: int | None,
        operation: str | None,
        offset_seconds: int | None,
        **overrides,
    ) -> dict:
        timestamp = (
            None if offset_seconds is None else BASE_EPOCH_SECONDS + offset_seconds
        )
        return {
            **_BASE_CUSTOMER,
            "customer_id": customer_id,
            "operation": operation,
            "change_timestamp": timestamp,
            **overrides,
        }

    emails = [
        None,
        "",
        "ada@example.org\n",
        " ada@example.org",
        "ada@example.museum",
        "adä@example.org",
    ]
    first_batch = [
        make_change(-1, "NEW", -5),
        make_change(-1, "DELETE", 5),
        make_change(-2, "NEW", 0, city="Tied first"),
        make_change(-3, "DELETE", -5),
        make_change(-4, "NEW", -5),
        make_change(-4, "delete", 5, customer_name="kim", state=None),
        make_change(-5, None, -5, customer_name="Kim"),
        make_change(-5, "UPDATE", None, customer_name=None),
        make_change(-6, "NEW", -5),
        *[
            make_change(-6, "UPDATE", 9 - i, email=email)
            for i, email in enumerate(emails)
        ],
    ]
    second_batch = [
        make_change(-1, "UPDATE", 1),
        make_change(-2, "UPDATE", 0, city="Tied last"),
        make_change(-3, "NEW", 5),
    ]
    rejected_batch = [make_change(-7, "NEW", 0), make_change(None, "NEW", 0)]
    return (
        _file("odd-1.json", first_batch)
        + _file("odd-2.json", second_batch)
        + _file("odd-3.json", rejected_batch)
    )


def _make_orders() -> list[dict]:
    order = dict(
        order_id=-1,
        customer_id=-2,
        order_timestamp=BASE_EPOCH_SECONDS - 1,
        notifications="Y",
    )
    accepted = [order, order] + _make_variations(
        order,
        order_id=[None, -2],
        customer_id=[None, -1, -3, -7, -99],
        order_timestamp=[1609459201, BASE_EPOCH_SECONDS],
        notifications=[None, "y", "Y "],
    )
    too_early, missing_timestamp = _make_variations(
        order, order_timestamp=[1609459200, None]
    )
    return (
        _file("odd-1.json", accepted)
        + _file("odd-2.json", [order, too_early])
        + _file("odd-3.json", [missing_timestamp, {}])
    )


def _make_statuses() -> list[dict]:
    status = dict(order_id=-1, status_timestamp=1691942212, order_status="placed")
    variations = _make_variations(
        status,
        order_id=[None],
        status_timestamp=[None, 0, 1691942211],
        order_status=[None, "},{"],
    )
    return _file("odd-1.json", [status, status, {}, *variations])


def _make_log_events() -> list[dict]:
    base_event = dict(
        event_time=datetime(2030, 1, 1, tzinfo=UTC), event_type="create_update"
    )
    origins = [
        {"update_id": "tied"},
        {"update_id": "latest"},
        {"flow_name": "lost"},
        None,
    ]
    events = [{**base_event, "origin": origin} for origin in origins]
    events.append(
        {
            **base_event,
            "event_type": "flow_progress",
            "origin": origins[1],
            "severity": "ERROR",
        }
    )
    return [{**event, "event_id": 10**15 + i} for i, event in enumerate(events)]


def _make_messages() -> list[dict]:
    line_items = _make_variations(
        _BASE_LINE_ITEM,
        item_id=[None, "m_stan_q", "M_PREM_K"],
        item_revenue_in_usd=[None, "9"],
        quantity=["2"],
    )
    events = [
        _BASE_EVENT,
        _BASE_EVENT,
        {},
        {"Device": "Kiosk", "a.b": {"": [[1, 1.5, None, True], {}]}},
    ] + _make_variations(
        _BASE_EVENT,
        device=[None, "", 'Ü\t"quoted"'],
        event_name=[None, ""],
        event_timestamp=[None, "soon", -1, 1577836799999999, 1577836800000000],
        geo=[None, {}, {"city": "fargo"}, "Fargo"],
        items=[
            None,
            [],
            [_BASE_LINE_ITEM, _BASE_LINE_ITEM],
            line_items,
            line_items[:1],
            [{}],
        ],
        user_id=[None, ""],
    )
    valid_json = json.dumps(_BASE_EVENT)
    payloads = [*map(json.dumps, events), json.dumps(_BASE_EVENT, indent=2)]
    payloads += [
        "",
        " ",
        "null",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
    ]
    values = [None, b'{"device":"\xff"}', *(payload.encode() for payload in payloads)]
    return [
        dict(
            msg_key=[None, b"", b"odd", f"late-{micros}".encode()][offset % 4],
            msg_value=value,
            msg_partition=99 + micros,
            msg_offset=offset,
            msg_timestamp=datetime.fromtimestamp(BASE_EPOCH_SECONDS, UTC)
            + timedelta(microseconds=micros),
        )
        for micros in (-1, 0, 0)
        for offset, value in enumerate(values)
    ]


def _make_device_lines() -> list[dict]:
    reading = dict(device_id=-1, heartrate=71.5, time=5)
    readings = [reading, reading, {}] + _make_variations(
        reading,
        device_id=[None, "7", 7.0, 2**63, True],
        heartrate=[None, "71.5", 70, 1e30, [70]],
        time=["unset", {"at": 5}],
        battery=[None, 80, "full"],
        firmware=["1.0", 2],
        Time=[6],
    )
    valid_json = json.dumps(reading)
    raw_lines = [
        *map(json.dumps, readings),
        "",
        " \t",
        "# reset",
        "null",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
    ]
    files = {
        "odd 1%.json": raw_lines,
        "odd-blank.json": [" "],
        "odd-broken.json": ["{"],
    }
    return [
        row
        for name, lines in files.items()
        for row in _file(name, _make_variations({}, line_text=lines), "line_no")
    ]


def _make_csv_lines() -> list[dict]:
    line = '2013,7,7,7,OO,0837,15,1,1000,3,0,0,ODD,"Seattle, ""North""",1.5,2.5,SJU, padded ,3,4'
    malformed_lines = [
        line.replace(",15,1,", f",{text},{text},")
        for text in ("", '""', "01", "12.5", "n/a", "9" * 11, "1e2")
    ]
    raw_lines = [
        "header",
        line,
        line,
        "",
        "   ",
        "2013,7",
        line + ",surplus",
        line.replace("0837", "8:37"),
        ",",
        *malformed_lines,
    ]
    raw_lines += ["#" + line, line.replace("OO", "O\\O")]
    return _file("odd.csv", _make_variations({}, line_text=raw_lines), "line_no")
