"""Extract CSV files from ZIP archives, which Spark's readers cannot open.

A full-history snapshot can be far larger than a task's memory, so an archive member is never loaded in full. It is
decompressed once and streamed as record-aligned blocks, which Spark then stores and parses like any other rows.
"""

import hashlib
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.joins import IdSet
from spendmart.sources.arrow import expand_column
from spendmart.sources.csv_records import RECORD_PATTERN
from spendmart.storage.scratch import Workspace

RIDE_MEMBER = "corridas.csv"
# Spark reads Parquet in batches of 4096 rows, so that many blocks must fit in a task's memory.
BLOCK_BYTES = 32 * 2**10
# A longer record is assumed to have an unclosed quote. It is split at its first newline to preserve later records.
MAX_RECORD_BYTES = 8 * 2**20

# `whole` is set only on a member's last block: total size, digest and the sum of the index-prefixed block checksums.
BLOCK_COLUMNS = "block int, records_before bigint, content binary, whole struct<size: bigint, sha256: string, checksum: bigint>"

# Raised by the standard library for a missing member and for truncated, corrupt, encrypted or unsupported archives.
ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    KeyError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
    lzma.LZMAError,
)


@dataclass(frozen=True)
class UnzipResult:
    """The `blocks` extracted from readable archives, and one row per `unreadable` archive."""

    blocks: DataFrame
    unreadable: DataFrame


def unzip_csv(
    archives: DataFrame,
    workspace: Workspace,
    member: str = RIDE_MEMBER,
    block_bytes: int = BLOCK_BYTES,
) -> UnzipResult:
    """Extract `member` from each archive (`archive_id`, `content`) and stage it in blocks of about `block_bytes`.

    The member name must match exactly. Each block has a zero-based `block` index and a `records_before` count.
    Concatenating the blocks reproduces the member byte for byte. Corruption may only be detected at the end of a
    member, in which case the blocks already emitted for it are discarded.
    """

    def extract_blocks(content: bytes) -> Iterator[tuple]:
        sha256 = hashlib.sha256()
        size = 0
        checksum = 0
        records_before = 0
        try:
            with zipfile.ZipFile(io.BytesIO(content)).open(member) as stream:
                for index, (block, record_count) in enumerate(
                    split_csv_blocks(stream, block_bytes)
                ):
                    sha256.update(block)
                    size, checksum = size + len(block), checksum + zlib.crc32(
                        b"%d:%b" % (index, block)
                    )
                    member_metadata = {
                        "size": size,
                        "sha256": sha256.hexdigest(),
                        "checksum": checksum,
                    }
                    yield index, records_before, block, (
                        member_metadata if record_count is None else None
                    )
                    records_before += record_count or 0
        except ARCHIVE_READ_ERRORS:
            yield None, None, None, None

    staged = workspace.stage(
        expand_column(
            archives, "content", extract_blocks, BLOCK_COLUMNS, batch_rows=256
        )
    )
    unreadable = staged.filter("block IS NULL").select(archives.drop("content").columns)
    return UnzipResult(IdSet(unreadable.select("archive_id")).drop(staged), unreadable)


def get_source_archives(blocks: DataFrame) -> DataFrame:
    """Return one row per source archive in `blocks`."""
    return blocks.filter("block = 0").drop(
        "block", "records_before", "content", "whole"
    )


def verified_digests(blocks: DataFrame, *keys: str) -> DataFrame:
    """Verify the stored blocks and return `csv_bytes` and `csv_sha256` for each archive identified by `keys`.

    Recomputing the SHA-256 would force an entire member through one task. Instead, reuse the digest computed during
    extraction and verify the block checksums in parallel. A missing, duplicated or modified block fails the job.
    """
    indexed_content = F.concat(
        F.format_string("%d:", "block").cast("binary"), "content"
    )
    members = blocks.groupBy(*keys).agg(
        F.sum(F.length("content")).alias("csv_bytes"),
        F.sum(F.crc32(indexed_content)).alias("sum"),
        F.max("whole").alias("whole"),
    )
    is_intact = (F.col("csv_bytes") == F.col("whole.size")) & (
        F.col("sum") == F.col("whole.checksum")
    )
    integrity_error = F.raise_error(F.concat_ws(" ", F.lit("damaged snapshot:"), *keys))
    digest = F.when(is_intact, F.col("whole.sha256")).otherwise(integrity_error)
    return members.select(*keys, "csv_bytes", digest.alias("csv_sha256"))


def split_csv_blocks(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[bytes, int | None]]:
    """Split a CSV stream losslessly on record boundaries, yielding each block and its record count (None for the last).

    While a record is incomplete, each read doubles the buffer, which keeps the running time linear for any input.
    """
    record_regex = re.compile(RECORD_PATTERN.encode())
    buffer, read_size = stream.read(block_bytes), block_bytes
    while chunk := stream.read(read_size):
        spans = [match.span() for match in record_regex.finditer(buffer)]
        block_end, record_count = len(buffer), len(spans)
        if spans and spans[-1][1] == len(buffer):
            partial_start = spans[-1][0]
            if len(buffer) - partial_start <= MAX_RECORD_BYTES:
                block_end = partial_start
                record_count = record_count - 1
            else:
                block_end = buffer.find(b"\n", partial_start) + 1 or len(buffer)
        if block_end:
            yield buffer[:block_end], record_count
        buffer = buffer[block_end:] + chunk
        read_size = block_bytes if block_end else len(buffer)
    yield buffer, None
