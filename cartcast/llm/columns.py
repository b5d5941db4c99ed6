"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, or an empty string if it is null."""
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def digest(value: Column | str) -> Column:
    """Return a SHA-256 digest truncated to 16 bytes, for use as a compact shuffle and join key."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``folds``, equals ``fold``. Null ids belong to no fold."""
    return (crc32(col(id_column).cast("string")) % folds).eqNullSafe(fold)
