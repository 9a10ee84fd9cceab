"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName

WHITESPACE = " \t\r\n"


def is_blank(column: str) -> Column:
    """Return whether the string is empty or contains only spaces, tabs and line breaks. Null input returns null."""
    return F.expr(is_blank_sql(column))


def is_blank_sql(column: str) -> str:
    """Return the SQL for `is_blank`. Trimming is slow, so it is skipped unless the string sorts before '!'."""
    return f"(`{column}` < '!' AND btrim(`{column}`, '{WHITESPACE}') = '')"


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase the text and trim surrounding spaces, so variants of the same name group together."""
    return F.trim(F.upper(text))
