"""Keys derived from column values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName, as_column


def natural_key(*parts: ColumnOrName, separator: str = "") -> Column:
    """Concatenate the parts into a string key. Returns null if any part is null.

    Without a separator, ('1', '23') and ('12', '3') produce the same key.
    """
    first, *rest = (as_column(part).cast("string") for part in parts)
    if separator:
        rest = [F.concat(F.lit(separator), part) for part in rest]
    return F.concat(first, *rest)


def surrogate_key(*parts: ColumnOrName, separator: str = "") -> Column:
    """Return the hex-encoded SHA-256 hash of the natural key."""
    return F.sha2(natural_key(*parts, separator=separator), 256)


def key_to_binary(key: ColumnOrName) -> Column:
    """Convert a hex surrogate key to binary. Hashes do not compress, so this halves their shuffle size."""
    return F.unhex(key)


def key_to_hex(key: ColumnOrName) -> Column:
    return F.lower(F.hex(key))


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit row hash, so rows can be compared without shuffling them or storing them in state.

    The probability of any collision among a trillion distinct rows is below one in 10**14. `xxhash64` skips nulls,
    so a null indicator for each column is hashed too.
    """
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(
        f"struct(xxhash64('high', {hash_args}) AS high, xxhash64('low', {hash_args}) AS low)"
    )
