"""Splittable reader for files that each contain a single JSON array of records.

Spark's JSON reader parses a whole array in one task. This module reads the file as text and splits it into fragments
at every `},`. If every fragment is a well-formed object, the fragments are the array elements. Otherwise a delimiter
fell inside a string or a nested value, and running counts of quotes and brackets determine which fragments to rejoin.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_true, row_count
from tarnhouse.functions.json_values import elements, object_entries
from tarnhouse.intermediates import persisted, staged
from tarnhouse.operators.joins import lookup_join
from tarnhouse.operators.ranking import with_exclusive_prefix_sum
from tarnhouse.sources.datasets import BatchLimit, file_name, file_stream_reader
from tarnhouse.sources.json_text import parse_object, parse_value

_RECORD_DELIMITER = "},"
_ARRAY_START_PATTERN = r"\A[ \t\r\n]*\["
_ARRAY_END_PATTERN = r"\}[ \t\r\n]*\][ \t\r\n]*\z"

_SPLIT_KEYS = ["path", "split_start"]


def stream_pieces(
    spark: SparkSession, folder: str, batch_limit: BatchLimit
) -> DataFrame:
    """Stream text fragments of new JSON array files under `folder`. Pass each micro-batch to `array_records`."""
    fragments = file_stream_reader(spark, batch_limit).text(
        folder, lineSep=_RECORD_DELIMITER, recursiveFileLookup=True
    )
    return fragments.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        file_name().alias("source_file"),
        "value",
    )


@contextmanager
def array_records(pieces: DataFrame) -> Iterator[DataFrame]:
    """Yield the `source_file`, `record_no` and `record` of each array element, valid only within the context.

    `record` is a map of variants, or null for a non-object element. A file that is not a JSON array produces one row
    with a null `record` and `record_no`.
    """
    with persisted(_parse_fragments(pieces)) as parsed, staged(
        _describe_splits(parsed)
    ) as splits:
        aligned = parsed.join(splits.filter("is_cut_cleanly"), _SPLIT_KEYS)
        records = aligned.select(
            "source_file",
            (F.col("place") + F.col("shift")).alias("record_no"),
            "record",
        )
        if not splits.filter("NOT is_cut_cleanly").isEmpty():
            misaligned = parsed.join(splits.filter("NOT is_cut_cleanly"), _SPLIT_KEYS)
            records = records.unionByName(
                _rejoined(
                    misaligned.withColumn("place", F.col("place") + F.col("shift"))
                )
            )
        yield records


def _parse_fragments(pieces: DataFrame) -> DataFrame:
    """Parse each fragment as an object. `place` is sequential within an input split and stable across task retries."""
    text = F.col("value")
    flagged = pieces.withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "opens": text.rlike(_ARRAY_START_PATTERN),
            "closes": text.rlike(_ARRAY_END_PATTERN),
        }
    )
    stripped = F.when(
        F.col("opens") | F.col("closes"),
        F.regexp_replace(text, f"{_ARRAY_START_PATTERN}|{_ARRAY_END_PATTERN}", ""),
    )
    return parse_object(
        flagged, F.concat(stripped.otherwise(text), F.lit("}")), "record"
    )


def _describe_splits(parsed: DataFrame) -> DataFrame:
    """Return one summary row per input split.

    `shift` is the offset from `place` to the record number. `is_cut_cleanly` is true if every fragment in the split's
    file is a complete array element.
    """
    splits = parsed.groupBy(_SPLIT_KEYS).agg(
        row_count("pieces"),
        F.count("record").alias("objects"),
        F.min("place").alias("first"),
        F.max(F.when(F.col("opens"), F.col("place"))).alias("last_opening"),
        F.min(F.when(F.col("closes"), F.col("place"))).alias("first_closing"),
    )
    file_window = Window.partitionBy("path")
    splits = splits.withColumn(
        "before",
        F.sum("pieces").over(file_window.orderBy("split_start")) - F.col("pieces"),
    )
    offset = F.col("before") + 1 - F.col("first")
    fragment_count = F.sum("pieces").over(file_window)
    is_aligned = is_true(
        (F.sum("objects").over(file_window) == fragment_count)
        & (F.max(F.col("last_opening") + offset).over(file_window) == 1)
        & (F.min(F.col("first_closing") + offset).over(file_window) == fragment_count)
    )
    return splits.select(
        *_SPLIT_KEYS,
        offset.alias("shift"),
        fragment_count.alias("last"),
        is_aligned.alias("is_cut_cleanly"),
    )


def _rejoined(pieces: DataFrame) -> DataFrame:
    """Reassemble records from fragments numbered 1 to `last`.

    A delimiter only separates two elements if it is outside a string and at nesting depth 1.
    """
    order_by = [F.col("place")]
    without_escapes = F.concat(F.regexp_replace("value", r"\\.", ""), F.lit("}"))
    pieces = pieces.select("path", "source_file", "place", "last", "value")
    pieces = with_exclusive_prefix_sum(
        pieces, "path", order_by, F.regexp_count(without_escapes, F.lit('"')), "quotes"
    )
    without_strings = F.regexp_replace(
        F.concat(F.when(F.col("quotes") % 2 == 1, '"').otherwise(""), without_escapes),
        '"[^"]*"?',
        "",
    )
    depth_delta = F.regexp_count(without_strings, F.lit(r"[{\[]")) - F.regexp_count(
        without_strings, F.lit(r"[}\]]")
    )
    pieces = with_exclusive_prefix_sum(pieces, "path", order_by, depth_delta, "depth")
    is_run_start = ((F.col("quotes") % 2 == 0) & (F.col("depth") == 1)).cast("int")
    pieces = with_exclusive_prefix_sum(
        pieces, "path", order_by, is_run_start, "run"
    ).withColumn("run", F.col("run") + is_run_start)

    # Wrap each run of consecutive fragments in its own array, which holds one or more elements.
    prefix = F.when(F.min("place") > 1, "[").otherwise("")
    suffix = F.when(F.max("place") < F.max("last"), "}]").otherwise("")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    text = F.concat(prefix, F.array_join(sorted_fragments, _RECORD_DELIMITER), suffix)
    runs = parse_value(
        pieces.groupBy("path", "source_file", "run").agg(text.alias("text")),
        F.col("text"),
        "array",
    )
    runs = runs.select(
        "path", "source_file", "run", F.expr(elements("array")).alias("elements")
    )
    runs = with_exclusive_prefix_sum(
        runs, "path", [F.col("run")], F.array_size("elements"), "before"
    )

    malformed_files = runs.filter(
        "elements IS NULL OR run > 0 AND array_size(elements) = 0"
    )
    malformed_files = malformed_files.select("path", "source_file").distinct()
    exploded = lookup_join(runs, malformed_files, ["path"], "left_anti").select(
        "source_file", "before", F.posexplode("elements")
    )
    records = exploded.selectExpr(
        "source_file",
        "before + pos + 1 AS record_no",
        f"{object_entries('col')} AS record",
    )
    return records.unionByName(malformed_files.drop("path"), allowMissingColumns=True)
