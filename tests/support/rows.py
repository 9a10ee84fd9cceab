"""Builders for test input. All names, places and amounts are synthetic."""

import csv
import datetime
import io
import json
import zipfile
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spendmart.schemas import AMOUNT, EXPENSES, RIDES, TIMESTAMP, Feed
from spendmart.session import create_small_df
from spendmart.sources.files import INPUT_TABLES

parse_timestamp = datetime.datetime.fromisoformat
day = datetime.date.fromisoformat


def ride(**overrides) -> dict:
    """Build a raw ride row. Amounts and timestamps may be passed as strings."""
    defaults = {
        "base_origem": "NORTH",
        "qru_corrida": 1,
        "nome_orgao": "Agency",
        "km_total": "5",
        "valor_corrida": "20",
        "data_abertura": "2022-03-01 09:50:00",
        "data_inicio": "2022-03-01 10:00:00",
    }
    return _make_typed_row(RIDES, defaults | overrides)


def expense(unit_path: str = "A", **overrides) -> dict:
    """Build a raw expense row for the unit hierarchy in `unit_path`, such as "A/-9/C"."""
    codes = zip(
        ("co_siorg_n04", "co_siorg_n05", "co_siorg_n06", "co_siorg_n07"),
        unit_path.split("/"),
    )
    defaults = {
        "an_referencia": 2022,
        "me_referencia": 1,
        "co_situacao_icc": "S",
        "co_natureza_despesa_deta": "N",
        "va_custo": "10",
    }
    return _make_typed_row(EXPENSES, defaults | dict(codes) | overrides)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the input table `name`."""
    columns = create_small_df(spark, [], INPUT_TABLES[name]).columns
    return create_small_df(
        spark, [[row[column] for column in columns] for row in rows], INPUT_TABLES[name]
    )


def csv_text(
    rides: list[dict | list],
    line_terminator: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    records = (
        [row[name] for name in RIDES.columns] if isinstance(row, dict) else row
        for row in rides
    )
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [RIDES.columns, *records]
    )
    return buffer.getvalue()


def make_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as writer:
        for name, text in members.items():
            writer.writestr(name, text)
    return buffer.getvalue()


def archive(
    archive_id: int,
    downloaded_at: str,
    rides: list[dict | list],
    file_name: str = "export.zip",
) -> dict:
    content = make_zip({"corridas.csv": csv_text(rides)})
    return {
        "archive_id": archive_id,
        "file_name": file_name,
        "downloaded_at": parse_timestamp(downloaded_at),
        "content": content,
    }


def json_text(value) -> str:
    return json.dumps(value, default=str)


def make_response(
    response_id: int, offset: int, items: list, has_more: bool, **overrides
) -> dict:
    return {
        "response_id": response_id,
        "organizacao": "A",
        "ano": 2022,
        "mes": 1,
        "fetched_at": parse_timestamp("2023-01-02 08:00:00"),
        "page_offset": offset,
        "status_code": 200,
        "body": json_text({"items": items, "hasMore": has_more}),
    } | overrides


def _make_typed_row(feed: Feed, values: dict) -> dict:
    parsers = {
        field.name: {AMOUNT: Decimal, TIMESTAMP: parse_timestamp}.get(field.type, str)
        for field in feed.fields
    }
    parsers["delivered_on"] = day
    typed_values = {
        name: parsers[name](value) if isinstance(value, str) else value
        for name, value in values.items()
    }
    return dict.fromkeys(feed.columns) | typed_values
