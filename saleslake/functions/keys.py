"""Hash keys. Each depends only on its row's values, so tasks need no shared key sequence."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    md5,
    sha2,
    substring,
    when,
    xxhash64,
)

NULL_PLACEHOLDER = "<null>"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns joined by ``-``. Null and empty values hash differently."""
    parts = [
        coalesce(col(name).cast("string"), lit(NULL_PLACEHOLDER)) for name in columns
    ]
    return md5(concat_ws("-", *parts))


def concat_hash_key(*columns: Column | str) -> Column:
    """Return the hex MD5 of the concatenated columns, or null if any of them is null."""
    return md5(concat(*columns))


def set_digest(value: Column) -> Column:
    """Aggregate distinct strings into a 128-bit hex digest, or null if there are none.

    Values are hashed and combined with XOR, so the digest is order-independent and each task's
    partial aggregate is just two numbers.
    """
    halves = [
        bit_xor(when(value.isNotNull(), xxhash64(substring(sha2(value, 256), pos, 32))))
        for pos in (1, 33)
    ]
    return concat(*[lpad(F.hex(half), 16, "0") for half in halves])
