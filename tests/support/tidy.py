"""A small data set that passes every gate, before and after its deliveries. All of it is made up for the tests."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support.awkward import arrow_table
from tests.support.rows import archive, expense, make_response, ride


def make_ride_row(index: int, **overrides) -> dict:
    """Build a ride row. Each pair of consecutive indices (0 and 1, 2 and 3, ...) shares a request."""
    date = f"2022-{1 + index // 2 % 12:02d}-{1 + index // 24:02d}"
    times = {
        "data_abertura": "09:00",
        "data_despacho": "09:07",
        "data_inicio": "10:00",
        "data_final": "10:31",
    }
    defaults = {name: f"{date} {time}" for name, time in times.items()} | {
        "valor_corrida": f"{index}.25"
    }
    return ride(qru_corrida=index, **defaults | overrides)


def line(index: int, year: int, **overrides) -> dict:
    unit_path = ("A", "A/B", "A/B/C", "D/-9/E")[index % 4]
    defaults = {
        "me_referencia": 1 + index % 5,
        "co_natureza_despesa_deta": f"N{index}",
        "va_custo": f"{index + 1}.50",
    }
    return expense(unit_path, an_referencia=year, **defaults | overrides)


def write_clean_tables(output_dir: Path) -> None:
    january = [line(index, 2023, me_referencia=1) for index in range(6)]
    tables = {
        "raw_rides": [make_ride_row(index) for index in range(40)],
        "ride_updates": [
            make_ride_row(index, km_total="9", delivered_on="2023-01-02")
            for index in range(35, 50)
        ],
        "ride_archives": [
            archive(
                1,
                "2023-01-06",
                [make_ride_row(index, km_total="7") for index in range(30, 60)],
            )
        ],
        "ride_csv_files": [],
        "raw_expenses": [
            line(index, year)
            for year, count in ((2021, 3), (2022, 20))
            for index in range(count)
        ],
        "expense_updates": [],
        "expense_pages": [
            make_response(1, 0, january[:4], True, ano=2023),
            make_response(2, 4, january[4:], False, ano=2023),
        ],
        "expense_files": [],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
