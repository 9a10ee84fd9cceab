"""Expressions for ragged hierarchies, stored as one code column per level from the top down."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.schemas import ABSENT_LEVEL


def null_if_absent(
    code_col: str, value_col: str | None = None, absent: str = ABSENT_LEVEL
) -> Column:
    """Return `value_col` (default: `code_col`), or null if the code is null or equals the `absent` sentinel."""
    return F.when(F.col(code_col) != absent, F.col(value_col or code_col))


def deepest_level_value(
    code_cols: Sequence[str],
    value_cols: Sequence[str] | None = None,
    absent: str = ABSENT_LEVEL,
) -> Column:
    """Return the deepest non-null value (default: the code), ignoring absent levels."""
    levels = [
        null_if_absent(code_col, value_col, absent)
        for code_col, value_col in zip(code_cols, value_cols or code_cols, strict=True)
    ]
    return F.coalesce(*reversed(levels))


def forward_fill_levels(
    code_cols: Sequence[str], absent: str = ABSENT_LEVEL
) -> list[Column]:
    """Return one code per level, forward-filling absent levels from the level above. The top level is unchanged."""
    filled = [F.col(code_cols[0])]
    for code_col in code_cols[1:]:
        filled.append(F.coalesce(null_if_absent(code_col, absent=absent), filled[-1]))
    return filled


def parent_codes(code_cols: Sequence[str], absent: str = ABSENT_LEVEL) -> list[Column]:
    """Return the code of each level's nearest populated ancestor, or null if it has none."""
    return [
        F.lit(None).cast("string"),
        *(
            deepest_level_value(code_cols[:depth], absent=absent)
            for depth in range(1, len(code_cols))
        ),
    ]
