"""Parse WARC records (ISO 28500) into columns using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLANK_LINE = "\r\n\r\n"
_VERSION = "WARC/1."
_FIELD = r"\r\n([^:\s]+):[ \t]*((?:[^\r]++|\r\n[ \t])*+)"
_URL = r"(?s)^(?:([^:/?#]+)://)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"^(?:utm_\w+|gclid|fbclid)=|^$"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary `record` column. Uncompressed files are split across tasks.

    A payload with an embedded WARC file is truncated there, and `parse_captures` marks its record as not `complete`.
    """
    raw_df = spark.read.text(path, lineSep=_BLANK_LINE + _VERSION)
    version_prefix = F.when(F.startswith("value", F.lit(_VERSION)), "").otherwise(
        _VERSION
    )
    return raw_df.select(
        F.concat(version_prefix, "value").cast("binary").alias("record")
    )


def parse_captures(records: DataFrame) -> DataFrame:
    """Extract the WARC fields, HTTP status, HTTP headers and payload from each `record`. Missing fields are null."""
    header, body_start = _split_head(F.col("record"))
    warc_df = records.select("record", header.alias("warc"), body_start.alias("start"))
    content_length = _warc_field("Content-Length").try_cast("int")
    blocks_df = warc_df.select(
        "warc",
        content_length.alias("length"),
        F.substring("record", F.col("start"), content_length).alias("block"),
    )
    header, body_start = _split_head(F.col("block"))
    http_df = blocks_df.select("*", header.alias("http"), body_start.alias("start"))
    return http_df.select(
        _warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(_warc_field("WARC-Type")).alias("record_type"),
        F.btrim(_warc_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        _warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        _warc_field("WARC-Profile").alias("profile"),
        _warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            F.isnull(_warc_field("WARC-Truncated"))
            & (F.length("block") == F.col("length"))
        ).alias("complete"),
        F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(F.col("http")).alias("headers"),
        F.substring("block", F.col("start"), F.col("length")).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lowercase `name`, or null if there is none."""
    return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    Strips the http or https scheme, `www.`, default port, fragment and tracking parameters. Lowercases the host,
    replaces an empty path with `/` and sorts the query parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL, group) for group in (1, 2, 3, 4)
    )
    query_params = F.sort_array(
        F.filter(F.split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER))
    )
    return F.concat(
        F.when(F.lower(scheme).isin("http", "https", ""), "").otherwise(
            F.concat(F.lower(scheme), F.lit("://"))
        ),
        F.regexp_replace(F.lower(host), r"^www\.|:(?:80|443)$", ""),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(F.array_join(query_params, "&"), "^(?=.)", "?"),
    )


def _split_head(message: Column) -> tuple[Column, Column]:
    """Return the header text before the first blank line and the 1-based byte position of the body."""
    header = F.substring_index(message.cast("string"), _BLANK_LINE, 1)
    return header, F.octet_length(header) + len(_BLANK_LINE) + 1


def _warc_field(name: str) -> Column:
    return F.get(
        F.regexp_extract_all(
            "warc", F.lit(rf"\r\n(?i:{name}):[ \t]*([^\r]*[^\r \t])"), 1
        ),
        0,
    )


def _parse_headers(header: Column) -> Column:
    """Parse the header fields after the start line in order, lowercasing names and unfolding continuation lines."""
    names, values = (
        F.regexp_extract_all(header, F.lit(_FIELD), group) for group in (1, 2)
    )

    def normalize_field(name: Column, value: Column) -> Column:
        return F.struct(
            F.lower(name).alias("name"),
            F.trim(F.regexp_replace(value, r"\r\n[ \t]+", " ")).alias("value"),
        )

    return F.zip_with(names, values, normalize_field)
