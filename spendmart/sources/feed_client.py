"""Client that fetches many organisations and months from the paginated expense API in parallel."""

import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.sources.arrow import expand_column
from spendmart.sources.paged_feed import FETCH_KEY, parse_page
from spendmart.storage.scratch import Workspace

# Takes a request (the fetch key and an `offset`) and returns the HTTP status and body. Both are None if no response
# was received.
Transport = Callable[[Mapping[str, object]], tuple[int | None, str | None]]

# All other 4xx errors are permanent and are not retried.
RETRYABLE_CLIENT_ERRORS = (408, 429)

CONNECTIONS = 8
# A task buffers its responses until all its fetches finish, and repeats every fetch if it is retried.
FETCHES_PER_TASK = 1500


@dataclass(frozen=True)
class HttpTransport:
    """A transport that sends GET requests to `url`."""

    url: str
    timeout_seconds: float = 60

    def __call__(self, request: Mapping[str, object]) -> tuple[int | None, str | None]:
        query_params = {
            name: value for name, value in request.items() if name != "fetched_at"
        }
        request_url = (
            self.url
            + ("&" if "?" in self.url else "?")
            + urllib.parse.urlencode(query_params)
        )
        try:
            try:
                response = urllib.request.urlopen(
                    request_url, timeout=self.timeout_seconds
                )
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


def batch_fetches(
    fetches: DataFrame, workspace: Workspace, connections: int = CONNECTIONS
) -> list[DataFrame]:
    """Split `fetches` into batches sized for `connections` tasks of up to about `FETCHES_PER_TASK` fetches each.

    Running the batches sequentially keeps tasks short without adding load on the API. Each fetch belongs to exactly
    one batch. Batches are range-partitioned by month so that each one writes few files.
    """
    start_offsets = workspace.stage(_get_start_offsets(fetches))
    num_batches = math.ceil(start_offsets.count() / (connections * FETCHES_PER_TASK))
    if num_batches <= 1:
        return [start_offsets]
    partitioned = start_offsets.repartitionByRange(
        num_batches, "ano", "mes", "organizacao", "fetched_at"
    )
    batched = workspace.stage(partitioned.withColumn("wave", F.spark_partition_id()))
    return [
        batched.filter(F.col("wave") == batch_id).drop("wave")
        for batch_id in range(num_batches)
    ]


def fetch_pages(
    fetches: DataFrame,
    transport: Transport,
    connections: int = CONNECTIONS,
    attempts: int = 4,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Paginate through each of `fetches` and return every response in the `expense_pages` schema.

    A fetch is keyed by `organizacao`, `ano`, `mes` and `fetched_at`. It starts from its `resume_offset`, if any.

    Fetches are distributed across `connections` tasks, which limits the load on the API. Each page is requested at an
    offset equal to the number of items read so far. Failed requests are retried with exponential backoff. Once
    `attempts` is exhausted the fetch ends incomplete, which ingestion reports instead of loading a partial month.

    Every action on the result calls the API again, so write it to a table before doing anything else with it.
    """

    def paginate(first_request: dict) -> Iterator[tuple]:
        offset, failures = first_request["offset"] or 0, 0
        while True:
            status, body = transport({**first_request, "offset": offset})
            yield offset, status, body
            has_more, items = parse_page(body if status == 200 else None)
            if has_more is False:
                return
            offset = offset + len(items)
            failures = 0 if items else failures + 1
            if failures >= attempts or (
                status in range(400, 500) and status not in RETRYABLE_CLIENT_ERRORS
            ):
                return
            if failures:
                time.sleep(backoff_seconds * 2 ** (failures - 1))

    start_offsets = _get_start_offsets(fetches).withColumnRenamed(
        "resume_offset", "offset"
    )
    # Hash the key, or Spark would reuse the `groupBy` shuffle and coalesce its few rows into a single task.
    repartitioned = start_offsets.repartition(connections, F.xxhash64(*FETCH_KEY))
    requests = repartitioned.select(
        *FETCH_KEY, F.struct(*FETCH_KEY, "offset").alias("request")
    )
    response_ddl = "page_offset int, status_code int, body string"
    responses = expand_column(
        requests, "request", paginate, response_ddl, batch_rows=64
    )
    # A fetch runs within one task, so its response IDs increase in arrival order.
    return responses.select(
        F.monotonically_increasing_id().alias("response_id"),
        *FETCH_KEY,
        "page_offset",
        "status_code",
        "body"
    )


def _get_start_offsets(fetches: DataFrame) -> DataFrame:
    """Deduplicate `fetches` by key, keeping the lowest `resume_offset` (0 if the column is absent)."""
    start_offset = (
        F.col("resume_offset") if "resume_offset" in fetches.columns else F.lit(0)
    )
    return fetches.groupBy(*FETCH_KEY).agg(F.min(start_offset).alias("resume_offset"))
