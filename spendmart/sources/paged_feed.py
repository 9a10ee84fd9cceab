"""Parse recorded responses from the paginated expense feed and reassemble their pages into fetches.

A fetch is the set of responses from one pagination run for an organisation and month. A response is a valid page if
its status is 200 and its body is a JSON object with a list `items` and a boolean `hasMore`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.numbers import floor_divide
from spendmart.functions.text import WHITESPACE
from spendmart.operators.joins import lookup
from spendmart.operators.validation import LOADED, budget_status
from spendmart.schemas import Feed
from spendmart.sources.json_records import (
    JSON_DECODE_ERRORS,
    extract_raw_fields,
    raw_fields_ddl,
    validate_raw_fields,
    decode_at,
    create_lossless_decoder,
    expand_json,
)
from spendmart.storage.scratch import Workspace

MONTH_KEY = ("organizacao", "ano", "mes")
FETCH_KEY = (*MONTH_KEY, "fetched_at")
HEADER_COLUMNS = (*FETCH_KEY, "response_id", "page_offset", "has_more", "item_count")
COMPLETE = "complete"
MISSING_PAGE = "missing_page"
NO_PROGRESS = "no_progress"

# Offsets are 32-bit, so a segment has at most 2**14 pages and a fetch at most 2**17 segments.
OFFSETS_PER_SEGMENT = 2**14


def read_page_headers(responses: DataFrame) -> DataFrame:
    """Return one row of `HEADER_COLUMNS` per response. `has_more` and `item_count` are null for invalid pages."""

    def parse_header(body: str | None) -> list[tuple]:
        has_more, items = parse_page(body)
        return [(has_more, None if has_more is None else len(items))]

    return expand_json(
        _select_response_bodies(responses),
        "body",
        parse_header,
        "has_more boolean, item_count int",
    )


def read_page_items(responses: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Return one row per item, with the response's `HEADER_COLUMNS`, the `item_number` and the raw `record`.

    If `feed` is given, items are also mapped to its columns and validated. A response without items produces one row
    with a null `item_number`, so a single pass over the bodies serves both `page_headers` and `page_items`.
    """
    names = feed.columns if feed else []

    def parse_items(body: str | None) -> Iterator[tuple]:
        has_more, items = parse_page(body)
        if not items:
            yield has_more, (
                None if has_more is None else 0
            ), None, None, *extract_raw_fields(None, names)
        for item_number, (raw_text, value) in enumerate(items, 1):
            yield has_more, len(items), item_number, raw_text, *extract_raw_fields(
                value, names
            )

    schema_ddl = f"has_more boolean, item_count int, item_number bigint, record string, {raw_fields_ddl(names)}"
    parsed = expand_json(
        _select_response_bodies(responses), "body", parse_items, schema_ddl
    )
    return (
        validate_raw_fields(parsed, feed)
        if feed
        else parsed.select(*HEADER_COLUMNS, "item_number", "record")
    )


def page_headers(df: DataFrame) -> DataFrame:
    return df.filter("item_number IS NULL OR item_number = 1").select(*HEADER_COLUMNS)


def page_items(df: DataFrame) -> DataFrame:
    return df.filter("item_number IS NOT NULL")


def count_page_errors(df: DataFrame) -> DataFrame:
    """Return each page's header columns with its `invalid_records` count."""
    is_invalid = F.col("item_number").isNotNull() & F.col("reason").isNotNull()
    return df.groupBy(*HEADER_COLUMNS).agg(
        F.count_if(is_invalid).alias("invalid_records")
    )


def latest_usable_pages(
    pages: DataFrame, workspace: Workspace, max_errors: int
) -> DataFrame:
    """Return the pages read by the latest complete fetch below the error threshold, per organisation and month.

    `pages` is the output of `count_page_errors`.
    """
    used_pages = workspace.stage(
        pages.join(resolve_pagination(pages).pages, "response_id", "semi")
    )
    fetches = used_pages.groupBy(*FETCH_KEY).agg(
        F.sum("invalid_records").alias("invalid_records")
    )
    usable_fetches = fetches.filter(budget_status(max_errors) == LOADED)
    latest_fetches = usable_fetches.groupBy(*MONTH_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return lookup(used_pages, latest_fetches, FETCH_KEY, "left_semi")


@dataclass(frozen=True)
class PaginationResult:
    """`fetches` has one row per fetch with its outcome; `pages` lists the responses used by complete fetches."""

    fetches: DataFrame
    pages: DataFrame


def resolve_pagination(
    headers: DataFrame, segment_size: int = OFFSETS_PER_SEGMENT
) -> PaginationResult:
    """Traverse each fetch from offset 0, taking the latest valid page at each offset and advancing by its item count.

    The outcome is 'complete' when `hasMore` is false, 'no_progress' when an empty page has `hasMore` set, and
    'missing_page' otherwise. Traversal is inherently sequential, so it runs in two phases to avoid processing a long
    fetch in a single task: offset segments are traversed in parallel from each entry point, then the resulting
    subpaths are chained.
    """
    subpaths = _traverse_segments(_get_latest_valid_pages(headers), segment_size)
    subpath = F.when(
        F.col("start").isNotNull(),
        F.struct("start", "end", "outcome", F.size("responses").alias("pages")),
    )
    paths = subpaths.groupBy(*FETCH_KEY).agg(
        _follow_page_chain(F.array_sort(F.collect_list(subpath)), F.lit(0)).alias(
            "route"
        ),
        F.sum("received").alias("received"),
    )

    last_subpath = F.try_element_at("route", F.lit(-1))
    outcome = F.coalesce(last_subpath["outcome"], F.lit(MISSING_PAGE))
    items_read = F.coalesce(last_subpath["end"], F.lit(0))
    pages_read = F.aggregate(
        "route", F.lit(0).cast("bigint"), lambda acc, x: acc + x["pages"]
    )
    fetches = paths.select(
        *FETCH_KEY,
        outcome.alias("outcome"),
        pages_read.alias("pages_read"),
        items_read.alias("items_read"),
        F.when(outcome != COMPLETE, items_read).alias("resume_offset"),
        (F.col("received") - pages_read).alias("unused_responses"),
    )
    visited_starts = paths.filter(outcome == COMPLETE).select(
        *FETCH_KEY, F.explode("route.start").alias("start")
    )
    visited_subpaths = lookup(
        subpaths, visited_starts, [*FETCH_KEY, "start"], "left_semi"
    )
    return PaginationResult(
        fetches,
        visited_subpaths.select(
            *FETCH_KEY, F.explode("responses").alias("response_id")
        ),
    )


def _get_latest_valid_pages(headers: DataFrame) -> DataFrame:
    """Return the `received` response count and the latest valid page (`hop`, or null) per fetch and offset."""
    valid = F.when(
        F.col("has_more").isNotNull(), F.struct("response_id", "item_count", "has_more")
    )
    offsets = headers.groupBy(*FETCH_KEY, "page_offset").agg(
        F.count("*").alias("received"), F.max(valid).alias("page")
    )
    page = F.col("page")
    start = F.col("page_offset").cast("bigint")
    hop = F.struct(
        start.alias("start"),
        (start + page["item_count"]).alias("end"),
        F.when(~page["has_more"], COMPLETE)
        .when(page["item_count"] == 0, NO_PROGRESS)
        .alias("outcome"),
        page["response_id"].alias("response_id"),
    )
    return offsets.withColumn("hop", F.when(page.isNotNull(), hop))


def _traverse_segments(pages: DataFrame, segment_size: int) -> DataFrame:
    """Return one subpath per segment entry point, with its end offset, outcome and response IDs.

    A segment with no entry point keeps a row with a null `start`, so that `received` still sums correctly per fetch.
    """
    segment = floor_divide("page_offset", segment_size)
    next_segment = floor_divide("hop.end", segment_size)
    initial_entry = F.when(F.col("page_offset") == 0, F.col("hop.start"))
    page_row = F.struct(
        segment.alias("stretch"), "hop", "received", initial_entry.alias("entry")
    )
    # A page that crosses a segment boundary also emits an entry point for the segment it ends in.
    nulls = (F.lit(None).alias(name) for name in ("hop", "received"))
    exits_segment = F.col("hop.outcome").isNull() & (next_segment > segment)
    entry_row = F.when(
        exits_segment,
        F.struct(
            next_segment.alias("stretch"), *nulls, F.col("hop.end").alias("entry")
        ),
    )
    segments = (
        pages.select(*FETCH_KEY, F.inline(F.array(page_row, entry_row)))
        .dropna(subset="stretch")
        .groupBy(*FETCH_KEY, "stretch")
        .agg(
            F.array_sort(F.collect_list("hop")).alias("hops"),
            F.collect_set("entry").alias("entries"),
            F.sum("received").alias("received"),
        )
    )
    entry_points = F.array_intersect("entries", "hops.start")
    segment_entries = segments.select(
        "*", F.posexplode_outer(entry_points).alias("nth", "start")
    )
    subpaths = segment_entries.withColumn(
        "path", _follow_page_chain(F.col("hops"), F.col("start"))
    )
    last_hop = F.try_element_at("path", F.lit(-1))
    return subpaths.select(
        *FETCH_KEY,
        "start",
        last_hop["end"].alias("end"),
        last_hop["outcome"].alias("outcome"),
        F.col("path.response_id").alias("responses"),
        F.when(F.col("nth") > 0, 0).otherwise(F.col("received")).alias("received"),
    )


def _follow_page_chain(hops: Column, start: Column) -> Column:
    """Return the hops reachable from `start`, up to and including the first one with an outcome.

    `hops` must be sorted by start offset. The accumulator tracks the few skipped hops rather than the many visited
    ones, which keeps the running time linear.
    """

    def make_state(offset: Column, last: Column, skipped: Column) -> Column:
        return F.struct(
            offset.cast("bigint").alias("at"),
            last.cast("bigint").alias("last"),
            skipped.alias("jumped"),
        )

    def advance(acc: Column, hop: Column) -> Column:
        visit_state = make_state(
            F.when(hop["outcome"].isNull(), hop["end"]), hop["start"], acc["jumped"]
        )
        skip_state = acc.withField(
            "jumped", F.array_append(acc["jumped"], hop["start"])
        )
        return (
            F.when(hop["start"] == acc["at"], visit_state)
            .when(hop["start"] < acc["at"], skip_state)
            .otherwise(acc)
        )

    def build_path(acc: Column) -> Column:
        candidates = F.filter(hops, lambda hop: hop["start"] <= acc["last"])
        return F.filter(
            candidates, lambda hop: ~F.array_contains(acc["jumped"], hop["start"])
        )

    return F.aggregate(
        hops,
        make_state(start, F.lit(None), F.array().cast("array<bigint>")),
        advance,
        build_path,
    )


def _select_response_bodies(responses: DataFrame) -> DataFrame:
    body = F.when(F.col("status_code") == 200, F.col("body"))
    return responses.select(
        *FETCH_KEY, "response_id", "page_offset", body.alias("body")
    )


def parse_page(body: str | None) -> tuple[bool | None, list]:
    """Return `hasMore` and the items as (raw text, decoded value) pairs, or (None, []) for an invalid page."""
    body = (body or "").strip(WHITESPACE)
    if not body.startswith("{"):
        return None, []
    decoder = create_lossless_decoder()

    def scan_item(text: str, pos: int) -> tuple:
        raw_text, value = decode_at(decoder, text, pos)
        return (raw_text, value), pos + len(raw_text)

    def scan_member(text: str, pos: int) -> tuple:
        return (
            decoder.parse_array((text, pos + 1), scan_item)
            if text.startswith("[", pos)
            else decoder.raw_decode(text, pos)
        )

    try:
        page, end = decoder.parse_object((body, 1), True, scan_member, None, None)
    except JSON_DECODE_ERRORS:
        return None, []
    has_more = page.get("hasMore")
    items = page.get("items")
    is_valid = (
        end == len(body) and isinstance(has_more, bool) and isinstance(items, list)
    )
    return (has_more, items) if is_valid else (None, [])
