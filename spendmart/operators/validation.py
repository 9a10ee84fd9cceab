"""Schema validation for raw text fields: type casts, width and required-field checks, and the error budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.text import is_blank_sql
from spendmart.schemas import AMOUNT, TIMESTAMP, Feed, Field

# The accepted format of each type. Spark's casts alone would also allow exponents, padding, time zones and bare dates.
INTEGER_FORMAT = "[+-]?[0-9]+"
FORMATS = {
    "int": INTEGER_FORMAT,
    "bigint": INTEGER_FORMAT,
    AMOUNT: INTEGER_FORMAT + "([.][0-9]+)?",
    TIMESTAMP: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
}

LOADED, OVER_BUDGET = "loaded", "over_budget"
UNLIMITED_ERRORS = 2**63 - 1


def nullify_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty and whitespace-only strings with null; other values are not trimmed."""
    return df.withColumns(
        {name: F.expr(f"if({is_blank_sql(name)}, NULL, `{name}`)") for name in columns}
    )


def enforce_schema(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's columns to their declared types and tag invalid records with a rejection reason.

    `records` has each field as a string, plus any reader errors: only `reason` if the whole record is malformed, or only
    `column_name` for the first non-scalar field. In the result, `reason` is null for valid records. Otherwise it is the
    reader's reason, or one of 'bad_value', 'missing' and 'too_long', with `column_name` set to the first field that
    fails validation.
    """
    passthrough_cols = [
        name
        for name in records.columns
        if name not in {*feed.columns, "reason", "column_name"}
    ]
    typed = records.selectExpr(
        "*",
        *(f"{_cast_field_sql(field)} AS _typed_{field.name}" for field in feed.fields),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{reason}', '{field.name}')"
        for field in feed.fields
        for condition, reason in _validation_rules_sql(field)
    )
    error_sql = f"CASE WHEN reason IS NOT NULL THEN struct(reason AS col1, NULL) {when_clauses} END"
    # A generator is evaluated once. With a projection, pushdown would copy all casts into every later filter on `reason`.
    validated = typed.selectExpr(
        "*", f"inline_outer(array({error_sql})) AS (_reason, _column_name)"
    )
    typed_cols = (f"_typed_{name} AS {name}" for name in feed.columns)
    return validated.selectExpr(
        *passthrough_cols,
        *typed_cols,
        "_reason AS reason",
        "_column_name AS column_name",
    )


def clear_valid_raw_text(records: DataFrame) -> DataFrame:
    """Keep the raw `record` text only for quarantined rows, which more than halves the staged data."""
    return records.withColumn(
        "record", F.when(F.col("reason").isNotNull(), F.col("record"))
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull())


def invalid(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNotNull())


def count_records(
    records: DataFrame, loads: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `valid_records` and `invalid_records` counts to `loads`, defaulting to 0."""
    counts = records.groupBy(*keys).agg(
        F.count_if(F.col("reason").isNull()).alias("valid_records"),
        F.count("reason").alias("invalid_records"),
    )
    return loads.join(counts, list(keys), "left").fillna(
        0, ["valid_records", "invalid_records"]
    )


def budget_status(max_errors: int) -> Column:
    """Return 'over_budget' if `invalid_records` reaches `max_errors`, else 'loaded'. An error-free load always passes."""
    return F.when(F.col("invalid_records") < max(max_errors, 1), LOADED).otherwise(
        OVER_BUDGET
    )


def _cast_field_sql(field: Field) -> str:
    if field.type == "string":
        return field.name
    return rf"CASE WHEN {field.name} RLIKE r'\A{FORMATS[field.type]}\z' THEN try_cast({field.name} AS {field.type}) END"


def _validation_rules_sql(field: Field) -> list[tuple[str, str]]:
    """Return the field's validation rules as (SQL failure condition, reason) pairs."""
    rules = [(f"column_name = '{field.name}'", "bad_value")]
    if field.required:
        rules.append((f"{field.name} IS NULL", "missing"))
    if field.type == "string":
        rules.append((f"octet_length({field.name}) > {field.width}", "too_long"))
    else:
        rules.append(
            (f"{field.name} IS NOT NULL AND _typed_{field.name} IS NULL", "bad_value")
        )
    return rules
