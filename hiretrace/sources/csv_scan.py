"""Parallel reader for CSV files with multiline fields.

Spark's CSV reader assigns each multiline file to a single task, because a task that starts mid-file
cannot tell whether it is inside a quoted field. Here each task evaluates its byte range for both
initial quote states. Every line preserves, toggles or resets the state, so a range reduces to two
outcomes. A prefix scan over those outcomes, one row per range, resolves each range's actual initial
state and first record number.
"""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hiretrace.functions.csv import has_unclosed_quote, split_fields
from hiretrace.sources.scratch import materialize

_RANGE = ["file", "offset"]
_STARTS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "starts_quoted": pa.bool_(),
        "earlier_in_file": pa.int64(),
        "earlier_files": pa.int64(),
    }
)


class MalformedSheetError(ValueError):
    """Raised when a CSV file ends inside a quoted field or the input files' headers differ."""


def scan_csv(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Parse an RFC 4180 file or directory and return its headers and each record's ``fields``.

    ``record_no`` numbers the records consecutively from 1, across files in file name order. Every
    file must start with a header row. Empty lines are skipped and field values are left unchanged.
    The input is materialized, so the source files can safely be overwritten afterwards.
    """
    lines = materialize(_scan_lines(spark, path), "lines")
    outcomes = [
        F.expr(
            f"(max_by(after[{state}], place) AS ends_quoted, max(begun[{state}]) AS records)"
        )
        for state in (0, 1)
    ]
    ranges = lines.groupBy(*_RANGE).agg(F.array(*outcomes).alias("outcomes")).collect()
    indexed_lines = lines.join(
        spark.createDataFrame(_range_starts(ranges)), _RANGE
    ).selectExpr(
        "file",
        "earlier_files",
        "earlier_in_file + begun[int(starts_quoted)] - 1 AS in_file",
        "before[int(starts_quoted)] OR after[int(starts_quoted)] AS is_partial",
        "struct(offset, place, line) AS piece",
    )
    record_keys = ["file", "earlier_files", "in_file"]
    single_line_records = indexed_lines.filter(
        r"NOT is_partial AND piece.line NOT IN ('', '\r')"
    )
    record_text = F.array_join(F.sort_array(F.collect_list("piece"))["line"], "\n")
    multiline_records = (
        indexed_lines.filter("is_partial").groupBy(*record_keys).agg(record_text)
    )
    records = single_line_records.select(*record_keys, "piece.line").union(
        multiline_records
    )
    records = records.withColumn(
        "fields", split_fields(F.regexp_replace("line", r"\r\z", ""))
    )

    headers = records.filter("in_file = 0").select("fields").distinct().take(2)
    if len(headers) > 1:
        raise MalformedSheetError(f"the files of {path} have different headers")
    data_rows = records.filter("in_file > 0").selectExpr(
        "earlier_files + in_file AS record_no", "fields"
    )
    return headers[0].fields if headers else [], data_rows


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote states (``before``, ``after``) and running record count (``begun``).

    All three are pairs: one value if the range starts outside quotes, and one if it starts inside.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        has_unclosed_quote(F.col("value")).alias("from_outside"),
        has_unclosed_quote(F.concat(F.lit('"'), "value")).alias("from_inside"),
    )
    window = Window.partitionBy(*_RANGE).orderBy("place")
    states = (False, True)
    is_flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    reset_state = F.last(
        F.expr("if(from_outside = from_inside, from_outside != is_flipped, NULL)"), True
    )
    end_states = F.array(
        *(F.coalesce("fixed", F.lit(state)) != F.col("is_flipped") for state in states)
    )
    record_starts = [
        F.expr(rf"NOT before[{state:d}] AND line NOT IN ('', '\r')") for state in states
    ]
    return (
        lines.withColumn("is_flipped", is_flipped)
        .withColumn("fixed", reset_state.over(window))
        .withColumn("after", end_states)
        .withColumn(
            "before", F.coalesce(F.lag("after").over(window), F.lit(list(states)))
        )
        .withColumn(
            "begun", F.array(*(F.count_if(cond).over(window) for cond in record_starts))
        )
        .select(*_RANGE, "place", "line", "before", "after", "begun")
    )


def _range_starts(ranges: list[Row]) -> pa.Table:
    """Compute each range's initial quote state and record offsets with a prefix scan.

    This is safe on the driver: there are no more ranges than the input splits Spark already tracks.
    """
    starts, global_record_offset = [], 0
    for file, file_ranges in groupby(sorted(ranges), attrgetter("file")):
        is_quoted, file_record_offset = False, 0
        for _, offset, outcomes in file_ranges:
            start = file, offset, is_quoted, file_record_offset, global_record_offset
            starts.append(dict(zip(_STARTS.names, start)))
            is_quoted, record_count = outcomes[is_quoted]
            file_record_offset += record_count
        if is_quoted:
            raise MalformedSheetError(f"{file} ends inside quotes")
        global_record_offset += max(file_record_offset - 1, 0)
    return pa.Table.from_pylist(starts, _STARTS)
