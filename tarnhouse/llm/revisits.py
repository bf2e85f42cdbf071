"""Resolve "not modified" revisit records in a crawl to the full responses they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_true
from tarnhouse.intermediates import materialize
from tarnhouse.llm.texts import let
from tarnhouse.llm.warc_records import canonical_url, get_header
from tarnhouse.operators.joins import salted_join

# Headers that a 304 must not update (RFC 9111, 3.2): stored payload metadata and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-connection",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "upgrade",
)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each server-not-modified revisit among `captures`, which have the columns of `parse_captures`.

    A revisit is matched with the latest strictly earlier complete response of status 200 for its canonical URL; of
    simultaneous ones, that with the greatest id. Its `outcome` is one of these:

    - `resolved`: a validator agrees and none disagrees. The row has the response's `payload`, and the response's
      `headers` as updated by the permitted ones of the revisit.
    - `unverified`: the two have no validator in common. The row is filled in the same way.
    - `mismatch`: a validator disagrees, so the page has changed unseen. There are no headers and no payload.
    - `orphan`: there is no such response, or the revisit lacks a URL or a date.

    Repeated revisits give repeated rows, and repeated responses count once.
    """
    version = F.struct(
        "captured_at",
        "record_id",
        F.xxhash64("url", "headers", "payload_digest").alias("content"),
    )
    is_revisit = (F.col("record_type") == "revisit") & F.endswith(
        "profile", F.lit("server-not-modified")
    )
    is_full_response = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & F.col("complete")
    )
    projected = captures.select(
        canonical_url(F.col("url")).alias("page"),
        *("captured_at", "record_id", "url", "payload_digest", "headers"),
        is_revisit.alias("is_revisit"),
        F.when(is_full_response, version).alias("response"),
    )
    metadata = materialize(projected)
    revisits = metadata.filter("is_revisit").drop("response")
    matched = materialize(
        salted_join(
            revisits, _latest_prior_responses(metadata), ["page", "captured_at"], "left"
        )
    )

    content = F.first(F.struct("payload_digest", "headers", "payload")).alias(
        "original"
    )
    # Cast to the exact type of the materialized key, including nullability, so the join reuses the aggregation shuffle.
    join_key = version.cast(matched.schema["response"].dataType).alias("response")
    responses = (
        captures.filter("record_type = 'response'").groupBy(join_key).agg(content)
    )
    joined = salted_join(
        matched.filter(F.isnotnull("response")), responses, ["response"], "left"
    )
    orphans = matched.filter(F.isnull("response")).withColumn(
        "outcome", F.lit("orphan")
    )
    is_usable = F.col("outcome").isin("resolved", "unverified")
    return (
        joined.withColumn("outcome", _revisit_outcome())
        .unionByName(orphans, allowMissingColumns=True)
        .select(
            *(
                "record_id",
                "url",
                F.col("page").alias("canonical_url"),
                "captured_at",
                "outcome",
            ),
            F.col("response.record_id").alias("response_id"),
            F.col("response.captured_at").alias("response_at"),
            F.when(
                is_usable, _merge_headers(F.col("original.headers"), F.col("headers"))
            ).alias("headers"),
            F.when(is_usable, F.col("original.payload")).alias("payload"),
        )
    )


def _latest_prior_responses(metadata: DataFrame) -> DataFrame:
    """Find the latest prior `response` for each `page` and revisit timestamp (an as-of join).

    Captures are aggregated to one row per page and timestamp, then windowed by day, with the latest response from
    previous days carried forward. This avoids skew: a frequently fetched page never ends up in a single task.
    """
    events = metadata.filter(
        "page IS NOT NULL AND captured_at IS NOT NULL AND (is_revisit OR response IS NOT NULL)"
    )
    events = events.withColumn("day", F.floor(F.unix_seconds("captured_at") / 86_400))

    def latest_prior(order: str, *keys: str) -> Column:
        return F.max("last").over(
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    latest = F.max("response").alias("last")
    by_day = (
        events.groupBy("page", "day")
        .agg(latest)
        .select("page", "day", latest_prior("day", "page").alias("carried"))
    )
    by_time = events.groupBy("page", "day", "captured_at").agg(
        latest, F.bool_or("is_revisit").alias("is_asked")
    )
    response = F.coalesce(latest_prior("captured_at", "page", "day"), "carried").alias(
        "response"
    )
    return (
        by_time.join(by_day, ["page", "day"])
        .select("page", "captured_at", response, "is_asked")
        .filter("is_asked")
    )


def _revisit_outcome() -> Column:
    """Classify a revisit. As in a conditional request, ETags use weak comparison and override Last-Modified."""

    def header_matches(name: str) -> Column:
        current, original = (
            get_header(F.col(column), name)
            for column in ("headers", "original.headers")
        )
        return F.regexp_replace(current, "^W/", "") == F.regexp_replace(
            original, "^W/", ""
        )

    digest_matches = F.col("payload_digest") == F.col("original.payload_digest")
    all_match = F.least(
        F.coalesce(header_matches("etag"), header_matches("last-modified")),
        digest_matches,
    )
    return let(
        all_match,
        lambda match: F.when(match, "resolved")
        .when(~match, "mismatch")
        .otherwise("unverified"),
    )


def _merge_headers(original_headers: Column, revisit_headers: Column) -> Column:
    hop_by_hop = F.split(F.lower(get_header(revisit_headers, "connection")), r"\s*,\s*")

    def is_updatable(header: Column) -> Column:
        return ~header["name"].isin(*PROTECTED_HEADERS) & ~is_true(
            F.array_contains(hop_by_hop, header["name"])
        )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            original_headers,
            lambda header: ~F.array_contains(updates["name"], header["name"]),
        )
        return F.concat(F.coalesce(unchanged, F.array()), updates)

    return let(
        F.coalesce(F.filter(revisit_headers, is_updatable), F.array()), apply_updates
    )
