"""Parse CSV files into numbered, validated records.

Spark's CSV parser does not expose a record's position, which the quarantine needs. It also drops some control
characters, and one record with too many fields fails the whole job. Records and fields are therefore split with
regular expressions, entirely within the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.validation import enforce_schema, clear_valid_raw_text
from spendmart.schemas import AMOUNT, TIMESTAMP, Feed, Field

# A record ends at the first unquoted line break; empty lines do not match. Only a quote at the start of a field
# opens a quoted value, so a stray quote cannot consume the following records.
RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+"?+)++|"|\r(?!\n))++'
# Matches a field and its trailing comma, capturing the value without its outer quotes.
FIELD_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'

RECORDS_PER_CHUNK = 1000

# Patterns and replacements that normalise Brazilian formats such as 'R$ 7,35' and '31/12/2022 23:59'.
LOCALE_FORMATS = {
    AMOUNT: (r"\A(?:R\$ )?([+-]?[0-9]+)(?:[.,]([0-9]+))?\z", r"$1.$2\0"),
    TIMESTAMP: (
        r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z",
        "$3-$2-$1 $4:00",
    ),
}


def read_csv_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse each file's `content` into one row per record, mapping fields to the feed's columns by position.

    The first record is the header and is skipped. The result has the other columns of `files`, `record_number`, the
    typed columns, `reason` and `column_name` from `enforce_schema`, and the raw `record` for invalid rows. Empty
    string fields stay empty; empty fields of other types become null.

    A large file may span several input rows, each with its starting record offset in `records_before`.
    """
    other_cols = [
        name for name in files.columns if name not in ("content", "records_before")
    ]
    raw_records = F.regexp_extract_all(
        F.col("content").cast("string"), F.lit(RECORD_PATTERN), 0
    )
    record_offset = (
        F.col("records_before")
        if "records_before" in files.columns
        else F.lit(0).cast("bigint")
    )
    records = (
        files.select("*", F.posexplode(raw_records).alias("position", "record"))
        .select(
            *other_cols,
            (record_offset + F.col("position")).alias("record_number"),
            "record",
        )
        .filter("record_number > 0")
    )
    # Parsing costs far more than splitting, so repartition first to distribute a large file's records across tasks.
    return parse_csv_records(
        records.repartition(
            *other_cols, F.expr(f"record_number div {RECORDS_PER_CHUNK}")
        ),
        feed,
    )


def parse_csv_records(
    records: DataFrame, feed: Feed, local_forms: bool = False
) -> DataFrame:
    """Parse and validate the CSV `record` in each row. With `local_forms`, also accept `LOCALE_FORMATS`."""
    field_exprs = (
        _unescape_field_sql(field, f"get(fields, {i})", local_forms)
        for i, field in enumerate(feed.fields)
    )
    split = records.withColumn(
        "fields",
        F.regexp_extract_all(F.concat("record", F.lit(",")), F.lit(FIELD_PATTERN), 1),
    )
    parsed = split.selectExpr(
        *records.columns,
        *(f"{expr} AS {name}" for expr, name in zip(field_exprs, feed.columns)),
        f"CASE WHEN size(fields) <> {len(feed.fields)} THEN 'field_count' END AS reason",
        "CAST(NULL AS string) AS column_name",
    )
    return clear_valid_raw_text(enforce_schema(parsed, feed))


def _unescape_field_sql(field: Field, expr: str, local_forms: bool) -> str:
    if local_forms and field.type in LOCALE_FORMATS:
        expr = "regexp_replace({}, r'{}', r'{}')".format(
            expr, *LOCALE_FORMATS[field.type]
        )
    return (
        f"""replace({expr}, '""', '"')"""
        if field.type == "string"
        else f"nullif({expr}, '')"
    )
