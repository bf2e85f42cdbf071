"""Tests for WARC record parsing and revisit resolution. All captures are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from tarnhouse.llm.revisits import resolve_revisits
from tarnhouse.llm.warc_records import canonical_url, parse_captures, read_records
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
PAGE_URL = "http://example.com/a"


def message(start_line, fields, body):
    return "\r\n".join([start_line, *fields, "", ""]).encode() + body


def make_warc_record(
    record_type, record_id, hour, url, status, headers, body, *warc_fields
):
    block = message(f"HTTP/1.1 {status} X", headers, body)
    fields = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *warc_fields,
    ]
    date = (
        "never"
        if hour is None
        else f"{START_TIME + timedelta(hours=hour):%Y-%m-%dT%H:%M:%SZ}"
    )
    return message(
        "WARC/1.1",
        [*fields, f"warc-date: {date}", f"Content-Length: {len(block)}"],
        block,
    )


def make_response_record(
    record_id, hour, *headers, url=PAGE_URL, status=200, fields=()
):
    return make_warc_record(
        "response",
        record_id,
        hour,
        url,
        status,
        headers,
        b"\xff\r\n\r\n" + record_id.encode(),
        *fields,
    )


def make_revisit_record(
    record_id, hour, *headers, url=PAGE_URL, profile="server-not-modified", fields=()
):
    return make_warc_record(
        "revisit",
        record_id,
        hour,
        url,
        304,
        headers,
        b"",
        f"WARC-Profile: warc/1.1/revisit/{profile}",
        *fields,
    )


def parse_and_resolve_revisits(spark, records):
    return resolve_revisits(
        with_conflicting_columns(
            parse_captures(make_df(spark, "record binary", zip(records)))
        )
    )


def test_reads_complete_records_from_plain_and_gzipped_files(spark, tmp_path):
    records = [
        record + b"\r\n\r\n"
        for record in (
            make_response_record("a", 1, "X-Long: one", "\ttwo", "ETag:"),
            make_revisit_record("b", 2),
        )
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    captures = parse_captures(read_records(spark, str(tmp_path)))
    expected = [
        (
            "a",
            START_TIME + timedelta(hours=1),
            True,
            200,
            [("x-long", "one two"), ("etag", "")],
            b"\xff\r\n\r\na",
        ),
        ("b", START_TIME + timedelta(hours=2), True, 304, [], b""),
    ]
    columns = "record_id", "captured_at", "complete", "status", "headers", "payload"
    assert_same_rows(captures.select(*columns), expected * 2)


def test_url_variants_map_to_canonical_form(spark):
    cases = [
        (
            "HTTPS://WWW.Example.com:443?b=2&utm_source=x&a=1#top",
            "example.com/?a=1&b=2",
        ),
        ("http://example.com:8080/Path/?", "example.com:8080/Path/"),
        ("ftp://example.com/a", "ftp://example.com/a"),
        (None, None),
    ]
    urls = make_df(spark, "url string, expected string", cases)
    assert_same_rows(urls.select("url", canonical_url(F.col("url"))), cases)


def test_validators_determine_revisit_outcome(spark):
    records = [
        *[
            make_response_record(
                "old",
                1,
                'ETag: "1"',
                "Last-Modified: Mon",
                fields=["WARC-Payload-Digest: sha1:A"],
            )
        ]
        * 2,
        make_response_record("error", 2, 'ETag: "2"', status=500),
        make_response_record("cut", 2, 'ETag: "2"', fields=["WARC-Truncated: length"]),
        make_response_record("torn", 2, 'ETag: "2"')[:-1],
        *[
            make_revisit_record(
                "weak tag",
                3,
                'ETag: W/"1"',
                "Last-Modified: Tue",
                url="https://www.example.com/a#x",
            )
        ]
        * 2,
        make_revisit_record("other tag", 3, 'ETag: "2"', "Last-Modified: Mon"),
        make_revisit_record("same date", 3, "Last-Modified: Mon"),
        make_revisit_record(
            "other digest", 3, 'ETag: "1"', fields=["WARC-Payload-Digest: sha1:B"]
        ),
        make_revisit_record("bare", 3),
        make_revisit_record("same moment", 1, 'ETag: "1"'),
        make_revisit_record("no date", None, 'ETag: "1"'),
        make_revisit_record("no address", 3, 'ETag: "1"', url=""),
        make_revisit_record("other profile", 3, profile="identical-payload-digest"),
        *(None, b"", b"\xff junk"),
    ]
    payload = b"\xff\r\n\r\nold"
    expected = [
        *(
            (record_id, "resolved", "old", payload)
            for record_id in ("weak tag", "weak tag", "same date")
        ),
        *(
            (record_id, "mismatch", "old", None)
            for record_id in ("other tag", "other digest")
        ),
        ("bare", "unverified", "old", payload),
        *(
            (record_id, "orphan", None, None)
            for record_id in ("same moment", "no date", "no address")
        ),
    ]
    assert_same_rows(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "outcome", "response_id", "payload"
        ),
        expected,
    )
    assert parse_and_resolve_revisits(spark, []).isEmpty()


def test_only_permitted_headers_are_updated(spark):
    response = make_response_record(
        "a", 1, "Content-Length: 6", "Set-Cookie: old", "Server: s", "X-Hop: kept"
    )
    revisit = make_revisit_record(
        "b",
        2,
        "content-length: 0",
        "Set-Cookie: a",
        "SET-COOKIE: b",
        "Connection: te, X-Hop",
        "X-Hop: 1",
    )
    expected_headers = [
        ("content-length", "6"),
        ("server", "s"),
        ("x-hop", "kept"),
        ("set-cookie", "a"),
        ("set-cookie", "b"),
    ]
    assert_same_rows(
        parse_and_resolve_revisits(spark, [response, revisit]).select("headers"),
        [(expected_headers,)],
    )


def test_revisits_match_latest_prior_response_with_skewed_urls(
    spark, without_adaptive_help
):
    rng = random.Random(0)
    captures = [
        (f"{n:04d}", rng.randrange(900), f"{PAGE_URL}{max(rng.randrange(-20, 20), 0)}")
        for n in range(2500)
    ]
    responses = captures[:120]
    revisits = captures[120:]
    records = [
        make_response_record(record_id, hour, url=url)
        for record_id, hour, url in responses
    ]
    records += [
        make_revisit_record(record_id, hour, url=url)
        for record_id, hour, url in revisits
    ]

    def get_latest_response_id(hour, url):
        return max(
            (
                (response_hour, record_id)
                for record_id, response_hour, response_url in responses
                if response_url == url and response_hour < hour
            ),
            default=(0, None),
        )[1]

    expected = [
        (record_id, get_latest_response_id(hour, url))
        for record_id, hour, url in revisits
    ]
    assert_same_rows(
        parse_and_resolve_revisits(spark, records).select("record_id", "response_id"),
        expected,
    )
