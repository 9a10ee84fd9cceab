"""The broken archives, records and responses here are made up for the tests."""

import hashlib
import io
import random
import time
import urllib.error
import urllib.request
import urllib.response
import zipfile
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from spendmart.jobs.expense_fetching import (
    RECORDED_PAGES,
    plan_fetches,
    fetch_and_record_pages,
)
from spendmart.schemas import EXPENSES, RIDES
from spendmart.session import create_small_df
from spendmart.sources.archives import (
    BLOCK_BYTES,
    MAX_RECORD_BYTES,
    split_csv_blocks,
    unzip_csv,
    verified_digests,
)
from spendmart.sources.csv_records import read_csv_records
from spendmart.sources.feed_client import HttpTransport, fetch_pages
from spendmart.sources.json_records import read_json_records, split_json_files
from spendmart.sources.paged_feed import read_page_headers, resolve_pagination
from spendmart.storage.scratch import Workspace
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.rows import (
    csv_text,
    parse_timestamp,
    make_response,
    ride,
    table,
    make_zip,
)


def create_files_df(spark, *contents):
    content_type = "binary" if isinstance(contents[0], bytes) else "string"
    return create_small_df(
        spark, enumerate(contents), f"file_id bigint, content {content_type}"
    )


@pytest.fixture
def unzip(spark):
    with Workspace(spark) as workspace:
        yield lambda *contents, **options: unzip_csv(
            create_files_df(spark, *contents).withColumnRenamed(
                "file_id", "archive_id"
            ),
            workspace,
            **options,
        )


def generate_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(1)
    alphabet = [*'"""",,\\ #a\té🚕\x00\uffff', "\n", "\r\n", "\r"]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(count)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_arbitrary_text(spark, line_end):
    texts = generate_edge_case_strings(1500)
    content = csv_text(
        [ride(base_origem=text, origem_uf=text, conteste_info=text) for text in texts],
        line_end,
    )
    records_df = read_csv_records(create_files_df(spark, content), RIDES)
    actual = collect_sorted(
        records_df,
        "record_number",
        "reason",
        "base_origem",
        "origem_uf",
        "conteste_info",
    )
    assert actual == [
        (number, None, text, text, text) for number, text in enumerate(texts, 1)
    ]


def test_rejected_csv_records_report_first_invalid_column(spark):
    def make_record(**overrides):
        return list((ride() | overrides).values())

    cases = [
        (
            make_record(
                qru_corrida="+7", km_total="-1.005", data_final="2022-03-01T10:00:00.5"
            ),
            None,
            None,
        ),
        (make_record(nome_orgao="é" * 250), None, None),
        (
            make_record(nome_orgao="é" * 250 + "x", km_total="1e3"),
            "too_long",
            "nome_orgao",
        ),
        (make_record(qru_corrida=str(2**63)), "bad_value", "qru_corrida"),
        (make_record(km_total="1\n"), "bad_value", "km_total"),
        (make_record(km_total=" "), "bad_value", "km_total"),
        (make_record(data_final="2022-02-29 10:00:00"), "bad_value", "data_final"),
        (make_record(data_final="2022-03-01 10:00:00Z"), "bad_value", "data_final"),
        (make_record()[:-1], "field_count", None),
        ([*make_record(), ""], "field_count", None),
        ([""] * 30_000, "field_count", None),
        (["  "], "field_count", None),
    ]
    records_df = read_csv_records(
        create_files_df(spark, "\n" + csv_text([case[0] for case in cases], "\n\n")),
        RIDES,
    )
    actual = collect_sorted(records_df, "record_number", "reason", "column_name")
    assert actual == [(number, *case[1:]) for number, case in enumerate(cases, 1)]
    assert collect_sorted(
        records_df.filter("record_number = 1"), "qru_corrida", "km_total"
    ) == [(7, Decimal("-1.01"))]


def test_quote_in_unquoted_field_does_not_affect_following_records(spark):
    content = csv_text([ride(origem_uf="5X wide"), ride(origem_uf="a,b")]).replace(
        "5X", '5"'
    )
    assert collect_sorted(
        read_csv_records(create_files_df(spark, content), RIDES), "origem_uf"
    ) == [('5" wide',), ("a,b",)]


@pytest.mark.parametrize("block_bytes", [61, 1000])
def test_large_archive_member_is_split_on_record_boundaries(unzip, block_bytes):
    texts = generate_edge_case_strings(200)
    content = csv_text([ride(conteste_info=text) for text in texts], "\r\n\r\n")
    blocks_df = unzip(
        make_zip({"corridas.csv": content}), block_bytes=block_bytes
    ).blocks
    assert blocks_df.count() > 10
    records_df = read_csv_records(blocks_df, RIDES)
    assert collect_sorted(records_df, "record_number", "conteste_info") == list(
        enumerate(texts, 1)
    )
    digest = hashlib.sha256(content.encode()).hexdigest()
    assert collect_sorted(verified_digests(blocks_df, "archive_id")) == [
        (0, len(content.encode()), digest)
    ]
    with pytest.raises(SparkRuntimeException, match="damaged snapshot"):
        verified_digests(
            blocks_df.replace({2: 3, 3: 2}, subset="block"), "archive_id"
        ).collect()


@pytest.mark.parametrize(
    "line",
    [b"a," * 99 + b"a\n", b"a" * 200, b"\r\n" * 100],
    ids=["records", "one line", "blank"],
)
def test_unclosed_quote_is_handled_in_linear_time_and_bounded_memory(line):
    line_count = 64 * 2**20 // len(line)
    content = b'header\n1,"unclosed\n' + line * line_count
    start_time = time.process_time()
    blocks = list(split_csv_blocks(io.BytesIO(content), BLOCK_BYTES))
    assert time.process_time() - start_time < 20
    assert b"".join(block for block, _ in blocks) == content
    assert max(len(block) for block, _ in blocks) <= 4 * MAX_RECORD_BYTES
    if line.startswith(b"a,"):
        assert (
            sum(record_count or block.count(b"\n") for block, record_count in blocks)
            == 2 + line_count
        )


def test_corrupt_archives_are_marked_unreadable_and_yield_no_blocks(unzip):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as writer:
        writer.writestr("corridas.csv", "line\n" * 5000 + "last\n")
    valid_zip = buffer.getvalue()
    corrupt_zips = [
        valid_zip.replace(b"last", b"lost"),
        valid_zip[:-10],
        b"",
        make_zip({"folder/corridas.csv": "line"}),
    ]
    unzipped = unzip(
        valid_zip, make_zip({"corridas.csv": ""}), *corrupt_zips, block_bytes=5000
    )
    assert collect_sorted(unzipped.unreadable) == [(2,), (3,), (4,), (5,)]
    assert collect_sorted(unzipped.blocks.select("archive_id").distinct()) == [
        (0,),
        (1,),
    ]


def test_single_byte_archive_corruption_does_not_fail_job(unzip):
    valid_zip = make_zip({"corridas.csv": "header\nrecord\n"})
    corrupt_zips = [
        valid_zip[:i] + bytes([byte]) + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
        for byte in (0, 1, 12, 14, 255)
    ]
    unzipped = unzip(*corrupt_zips)
    assert {row.content for row in unzipped.blocks.collect()} == {b"header\nrecord\n"}
    assert (
        0 < unzipped.unreadable.count() == len(corrupt_zips) - unzipped.blocks.count()
    )


def test_array_concatenated_and_line_delimited_json_split_identically(spark):
    objects = ['{"a": "[x] \\"},{\\\\"}', '{"a": {"b": [{"c": {}}]}, "n": 1.10}', "{}"]
    contents = ["[" + ", ".join(objects) + "]", "".join(objects), "\r\n".join(objects)]
    actual = collect_sorted(split_json_files(create_files_df(spark, *contents)))
    assert actual == [
        (file_id, number, text, None)
        for file_id in range(3)
        for number, text in enumerate(objects, 1)
    ]


def test_malformed_json_suffix_becomes_one_unreadable_record(spark):
    suffixes = ['{"a": 1', "{'a': 1} {}", '{"a": NaN} {}', "7 {}", '{"a":' * 100_000]
    actual = collect_sorted(
        split_json_files(
            create_files_df(spark, *("{} " + suffix for suffix in suffixes))
        ).filter("record_number > 1")
    )
    assert actual == [
        (file_id, 2, suffix, "unreadable") for file_id, suffix in enumerate(suffixes)
    ]


def test_json_values_are_parsed_from_raw_text(spark):
    cases = {
        '"va_custo": 99999999999999.994': (
            None,
            Decimal("99999999999999.99"),
            None,
            None,
        ),
        '"va_custo": 1e2': (None, None, "bad_value", "va_custo"),
        '"co_siorg_n04": 1.50': ("1.50", None, None, None),
        '"co_siorg_n04": "true"': ("true", None, None, None),
        '"co_siorg_n04": true': (None, None, "bad_value", "co_siorg_n04"),
        '"co_siorg_n04": [], "co_siorg_n04": " \\t"': (None, None, None, None),
        '"\\u0063o_siorg_n04": "\\ud83d\\ude95\\ud800"': ("🚕?", None, None, None),
        '"VA_CUSTO": {}, "me_referencia": ""': (None, None, "missing", "me_referencia"),
    }
    content = "".join(
        f'{{"me_referencia": "03", "an_referencia": 2022, {members}}}'
        for members in cases
    )
    records_df = read_json_records(create_files_df(spark, content), EXPENSES)
    actual = collect_sorted(
        records_df, "record_number", "co_siorg_n04", "va_custo", "reason", "column_name"
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize("offsets_per_stretch", [1, 5])
def test_resolves_pagination_across_many_offset_ranges(spark, offsets_per_stretch):
    rng = random.Random(2)
    page_sizes = [1, 2, 3, 7] * 9 + [0]
    responses = [
        make_response(
            response_id,
            rng.randint(-1, 20),
            [{}] * rng.choice(page_sizes),
            rng.random() < 0.9,
            mes=month,
        )
        for response_id, month in enumerate(rng.choices(range(30), k=1500))
    ]
    pagination = resolve_pagination(
        read_page_headers(table(spark, "expense_pages", responses)), offsets_per_stretch
    )
    expected = list(brute_force.fetch_reports(responses))
    assert {fetch[4] for fetch in expected} == {
        "complete",
        "missing_page",
        "no_progress",
    }
    assert_same_rows(pagination.fetches, expected)
    expected_page_counts = [
        (fetch[2], fetch[5]) for fetch in expected if fetch[4] == "complete"
    ]
    assert_same_rows(pagination.pages.groupBy("mes").count(), expected_page_counts)


def test_resolves_pagination_for_large_page_count(spark):
    page_count = 200_000
    headers_df = spark.range(page_count).selectExpr(
        "'A' AS organizacao",
        "2022 AS ano",
        "1 AS mes",
        "TIMESTAMP_NTZ '2023-01-02' AS fetched_at",
        "id AS response_id",
        "int(id * 3) AS page_offset",
        f"id < {page_count - 1} AS has_more",
        "3 AS item_count",
    )
    assert collect_sorted(
        resolve_pagination(headers_df).fetches, "outcome", "pages_read"
    ) == [("complete", page_count)]


def test_fetch_requests_all_pages_retries_and_records_every_response(spark, warehouse):
    seen_offsets = set()

    def fake_transport(params):
        organisation = params["organizacao"]
        offset = params["offset"]
        if organisation == "flaky" and offset not in seen_offsets:
            seen_offsets.add(offset)
            return None, None
        if organisation in ("down", "unknown"):
            return {"down": 503, "unknown": 404}[organisation], "no"
        items = ", ".join(["{}"] * min(2, 5 - offset))
        return (
            200,
            f'{{"items": [{items}], "hasMore": {"true" if offset < 4 else "false"}}}',
        )

    organisations_df = create_small_df(
        spark, zip(["fine", "flaky", "down", "unknown"]), "organizacao string"
    )
    for started_at in map(parse_timestamp, ("2023-01-09 06:00", "2023-01-09 07:00")):
        fetches_df = plan_fetches(organisations_df, (2022, 12), (2022, 12), started_at)
        responses_df = fetch_and_record_pages(
            fetches_df, fake_transport, warehouse, attempts=3, backoff_seconds=0
        )

    requests = brute_force.group_by(
        responses_df.orderBy("response_id").collect(), lambda row: row.organizacao
    )
    assert {
        name: [row.page_offset for row in rows] for name, rows in requests.items()
    } == {
        "fine": [0, 2, 4],
        "flaky": [0, 0, 2, 2, 4, 4],
        "down": [0, 0, 0],
        "unknown": [0],
    }
    assert warehouse.read(RECORDED_PAGES).select("response_id").distinct().count() == 26
    fetches_df = resolve_pagination(read_page_headers(responses_df)).fetches.filter(
        "outcome = 'complete'"
    )
    completed_fetches = collect_sorted(
        fetches_df, "organizacao", "ano", "mes", "items_read"
    )
    assert completed_fetches == [("fine", 2022, 12, 5), ("flaky", 2022, 12, 5)]


def test_http_transport_returns_errors_as_responses(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("offset=1"):
            raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"later"))
        if url.endswith("offset=2"):
            raise TimeoutError
        return urllib.response.addinfourl(io.BytesIO(url.encode()), {}, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [
        HttpTransport("https://feed.invalid/costs")({"organizacao": "a b", "offset": n})
        for n in range(3)
    ]
    assert responses == [
        (200, "https://feed.invalid/costs?organizacao=a+b&offset=0"),
        (503, "later"),
        (None, None),
    ]


def test_fetches_are_distributed_across_all_connections(spark):
    def fake_transport(_):
        return 404, str(TaskContext.get().partitionId())

    fetches_df = plan_fetches(
        create_small_df(spark, [("A",)], "organizacao string"), (2001, 1), (2020, 12)
    )
    responses_df = fetch_pages(fetches_df, fake_transport, connections=8)
    assert (responses_df.count(), responses_df.select("body").distinct().count()) == (
        240,
        8,
    )


def test_task_count_scales_with_fetches_within_connection_limit(spark, warehouse):
    def fake_transport(_):
        # Each synthetic response identifies the Spark task that made the request.
        context = TaskContext.get()
        return 404, f"{context.stageId()} {context.partitionId()}"

    organisations_df = spark.range(1000).selectExpr("string(id) AS organizacao")
    fetches_df = plan_fetches(organisations_df, (2022, 1), (2022, 10)).selectExpr(
        "*", "mes * 5 AS resume_offset"
    )
    responses_df = fetch_and_record_pages(
        fetches_df.union(fetches_df), fake_transport, warehouse, connections=2
    )

    requests = collect_sorted(responses_df, "organizacao", "mes", "page_offset")
    assert requests == collect_sorted(fetches_df, "organizacao", "mes", "resume_offset")
    assert responses_df.select("response_id").distinct().count() == 10_000
    assert (
        max(row["count"] for row in responses_df.groupBy("body").count().collect())
        < 2500
    )
    stage_ids, partition_ids = zip(
        *(
            map(int, row.body.split())
            for row in responses_df.orderBy("response_id").collect()
        )
    )
    assert list(stage_ids) == sorted(stage_ids) and set(partition_ids) == {0, 1}
    assert warehouse.snapshot().version == 1
