"""FracMinHash document sketches, implemented using only Spark built-in functions.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range (Irber et al., "Lightweight compositional
analysis of metagenomes with FracMinHash", 2022), so all documents sample the same shingles. Sketch size grows with text
length, which allows containment estimates such as how much of a paragraph appears in a book. Merging sketches gives
exactly the sketch of the union of their shingles. Sketches are comparable only if built with the same parameters.

A very short text may have no hash in the sampled range. It falls back to its minimum hash, since all such texts would
otherwise have identical sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cartcast.llm.columns import WORD, let, text_or_empty

SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def _max_sampled_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * 2**63) - 1


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    """Return the sorted distinct hashes in the lowest ``fraction`` of the range, falling back to the minimum hash."""
    max_hash = _max_sampled_hash(fraction)
    sampled = sort_array(
        array_distinct(F.filter(hashes, lambda value: value <= max_hash))
    )
    fallback = array_compact(array(array_min(hashes)))
    return let(sampled, lambda arr: when(size(arr) == 0, fallback).otherwise(arr))


def sketch(
    text: Column | str,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the sampled hashes of lowercased word shingles, sorted and distinct. Too few words form one shingle."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def sample_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - (shingle_words - 1), lit(1)))
        hashes = transform(
            starts,
            lambda i: shiftrightunsigned(xxhash64(F.slice(words, i, shingle_words)), 1),
        )
        return when(size(words) > 0, _sample_hashes(hashes, fraction)).otherwise(
            array()
        )

    return let(
        regexp_extract_all(lower(text_or_empty(text)), lit(WORD), 0), sample_shingles
    )


def merge(*sketches: Column | str, fraction: float = SAMPLE_FRACTION) -> Column:
    """Merge sketches into the sketch of their union. ``fraction`` must not exceed the one they were built with."""
    return _sample_hashes(concat(*sketches), fraction)


def containment(
    part: Column | str, whole: Column | str, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Estimate the fraction of ``part``'s shingles that are contained in ``whole``.

    Returns null if ``part`` is too short to have a hash in the sampled range, unless ``whole``'s minimum hash is equal
    or greater. A text with no words scores 1 against another text with no words and 0 against any other.
    """
    ratio = try_divide(size(array_intersect(part, whole)), size(part))
    is_unknown = (get(part, 0) > _max_sampled_hash(fraction)) & (
        get(whole, 0) < get(part, 0)
    )
    return when(is_unknown, None).otherwise(
        coalesce(ratio, (size(whole) == 0).cast("double"))
    )


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1 if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(array_union(left, right))), lit(1.0)
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return array_join(transform(hashes, lambda value: F.hex(value)), ",")


def fingerprint_documents(
    documents: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    text_column: str = "text",
    sketch_column: str = "sketch",
) -> DataFrame:
    """Add the sketch of each document's full text as ``sketch_column``, replacing any existing column of that name.

    Identical texts have identical sketches, and null, empty or blank text gives an empty sketch. This is a row-wise
    transformation with no shuffle, so nulls in other columns, duplicate rows and empty input pass through.
    """
    return documents.withColumn(
        sketch_column, sketch(text_column, fraction, shingle_words)
    )
