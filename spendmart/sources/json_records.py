"""Parse JSON objects into numbered, validated records.

Spark's JSON functions read only the first of several objects on a line, convert numbers through a double, and cannot
distinguish `true` from `"true"`. Tasks therefore use the standard library's decoder to locate each object and extract
its raw values. Spark then handles blanks and validates types and widths.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.text import is_blank_sql
from spendmart.operators.joins import broadcast_if_small, lookup
from spendmart.operators.validation import (
    nullify_blanks,
    enforce_schema,
    clear_valid_raw_text,
)
from spendmart.schemas import Feed
from spendmart.sources.arrow import expand_column
from spendmart.storage.scratch import Workspace

UNREADABLE_REASON = "unreadable"
JSON_DECODE_ERRORS = (ValueError, RecursionError)

OBJECT_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,\[\]]*")

# The decoder returns numbers as raw bytes, which preserves precision and distinguishes them from strings.
JSON_TYPES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
PLAIN_TYPES = frozenset({str, bytes, type(None)})


def split_json_files(files: DataFrame) -> DataFrame:
    """Split each file's `content` into one row per object. Supports arrays, JSON Lines and concatenated JSON.

    Adds `record_number`, the raw `record` and `reason`. From the first text that is not a complete object, the rest
    of the file becomes one final record with the reason 'unreadable'.
    """

    def split_records(content: str) -> Iterator[tuple]:
        for record_number, raw_text, value in _iter_json_objects(content):
            yield record_number, raw_text, UNREADABLE_REASON if value is None else None

    return expand_json(
        files,
        "content",
        split_records,
        "record_number bigint, record string, reason string",
    )


def read_json_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Split files as in `split_json_files`, map keys to the feed's columns and validate with `enforce_schema`."""
    names = feed.columns

    def parse_file(content: str) -> Iterator[tuple]:
        for record_number, raw_text, value in _iter_json_objects(content):
            yield record_number, raw_text, *extract_raw_fields(value, names)

    parsed = expand_json(
        files,
        "content",
        parse_file,
        f"record_number bigint, record string, {raw_fields_ddl(names)}",
    )
    return clear_valid_raw_text(validate_raw_fields(parsed, feed))


def read_line_records(lines: DataFrame, feed: Feed, workspace: Workspace) -> DataFrame:
    """Parse and validate `lines` from `read_line_folder` like `read_json_records`, staging them in `workspace`.

    Blank lines are skipped. Any other line that is not exactly one object is marked 'unreadable' without affecting
    the rest. Each input split is parsed where it is read; record numbers are derived from per-split row counts.
    """
    names = feed.columns

    def parse_line(line: str) -> list[tuple]:
        values = [value for _, _, value in islice(_iter_json_objects(line), 2)]
        return [
            (line, *extract_raw_fields(values[0] if len(values) == 1 else None, names))
        ]

    # A task reads a split sequentially, even on retry, so `place` values are consecutive within a split.
    indexed_lines = lines.filter(f"NOT ({is_blank_sql('line')})").select(
        "file_id",
        "split",
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("line").alias("line"),
    )
    parsed = expand_column(
        indexed_lines, "line", parse_line, f"record string, {raw_fields_ddl(names)}"
    )
    records = workspace.stage(clear_valid_raw_text(validate_raw_fields(parsed, feed)))

    split_stats = records.groupBy("file_id", "split").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy("file_id").orderBy("split"))
    offsets = workspace.stage(
        split_stats.select(
            "file_id", "split", (running_count - F.col("last")).alias("shift")
        )
    )
    joined = lookup(records, broadcast_if_small(offsets), ["file_id", "split"], "inner")
    return joined.withColumn("record_number", F.col("place") + F.col("shift")).drop(
        "split", "place", "shift"
    )


def parse_json_column(df: DataFrame, column: str, feed: Feed) -> DataFrame:
    """Replace a column that holds one JSON value per row with the feed's validated columns."""
    names = feed.columns

    def parse_value(text: str | None) -> list[tuple]:
        value = (
            next(_iter_json_objects(text))[2] if text and text.startswith("{") else None
        )
        return [extract_raw_fields(value, names)]

    return validate_raw_fields(
        expand_column(df, column, parse_value, raw_fields_ddl(names)), feed
    )


def read_json_key_types(files: DataFrame) -> DataFrame:
    """Return one row per well-formed object in each file's `content`, with its distinct `keys` and JSON `types`."""

    def extract_key_types(content: str) -> Iterator[tuple]:
        for _, _, value in _iter_json_objects(content):
            if value is not None:
                yield list(value), [
                    JSON_TYPES[type(member)] for member in value.values()
                ]

    return expand_json(
        files, "content", extract_key_types, "keys array<string>, types array<string>"
    )


def strip_line_breaks(column: str) -> Column:
    """Replace line breaks in a JSON column with spaces. JSON strings must escape them, so no value changes."""
    return F.replace(
        F.replace(column, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )


def expand_json(
    df: DataFrame,
    column: str,
    expand: Callable[[str], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Repartition `df` and apply `expand_column` to a JSON text column.

    JSON compresses so well that input split sizes are a poor estimate of the parsing cost.
    """
    repartitioned = df.repartition(*(name for name in df.columns if name != column))
    return expand_column(
        repartitioned.withColumn(column, F.make_valid_utf8(column)),
        column,
        expand,
        schema_ddl,
    )


def create_lossless_decoder() -> json.JSONDecoder:
    """Create a strict JSON decoder that preserves numbers as raw bytes."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=reject_constant
    )


def decode_at(decoder: json.JSONDecoder, content: str, start: int) -> tuple[str, Any]:
    """Decode the JSON value at index `start`, returning its raw text and decoded value."""
    value, end = decoder.raw_decode(content, start)
    raw_text = content[start:end]
    if (
        "\\" in raw_text
        and ("\\ud" in raw_text or "\\uD" in raw_text)
        and isinstance(value, dict)
    ):
        value = {
            _sanitise_surrogates(key): _sanitise_surrogates(member)
            for key, member in value.items()
        }
    return raw_text, value


def raw_fields_ddl(names: Sequence[str]) -> str:
    """Return the DDL schema for the output of `extract_raw_fields`."""
    return ", ".join(f"{name} string" for name in [*names, "reason", "column_name"])


def extract_raw_fields(value: Any, names: Sequence[str]) -> tuple:
    """Extract a decoded record's fields for `enforce_schema`. Unknown keys are ignored; missing keys become null."""
    if not isinstance(value, dict):
        return *[None] * len(names), UNREADABLE_REASON, None
    fields = list(map(value.get, names))
    if PLAIN_TYPES.issuperset(map(type, fields)):
        return *fields, None, None
    invalid_column = next(
        name for name, field in zip(names, fields) if type(field) not in PLAIN_TYPES
    )
    return (
        *(field if type(field) in PLAIN_TYPES else None for field in fields),
        None,
        invalid_column,
    )


def validate_raw_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast and validate the output of `extract_raw_fields`, treating blank strings as null."""
    return enforce_schema(nullify_blanks(records, feed.columns), feed)


def _iter_json_objects(content: str) -> Iterator[tuple[int, str, dict | None]]:
    """Yield each object's record number, raw text and decoded value. The value is None for an unreadable remainder."""
    decoder = create_lossless_decoder()
    record_number = 0
    pos = 0
    while (pos := OBJECT_SEPARATOR_PATTERN.match(content, pos).end()) < len(content):
        try:
            raw_text, value = decode_at(decoder, content, pos)
        except JSON_DECODE_ERRORS:
            value = None
        if not isinstance(value, dict):
            raw_text, value = content[pos:], None
        record_number = record_number + 1
        pos = pos + len(raw_text)
        yield record_number, raw_text, value


def _sanitise_surrogates(value: Any) -> Any:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else value
