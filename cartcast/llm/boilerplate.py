"""Remove boilerplate lines that appear on a large fraction of a site's pages.

Only line hashes are counted and joined. Counts use map-side aggregation, and the joins are eligible for AQE skew
handling, so neither a large site nor a very common line overloads a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    ltrim,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartcast.llm.columns import digest, let
from cartcast.operators.joins import lookup_join
from cartcast.sources.store import materialize

# HTML elements that a browser renders on a new line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|caption|dd|details|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]"
    "|header|hr|legend|li|main|nav|ol|option|p|pre|section|summary|table|title|tr|ul"
)
# Quoted attribute values may contain angle brackets.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_HIDDEN = r"!--.*?(?:-->|\z)|(?<raw>script|style)\b.*?(?:</\k<raw>\s*>|\z)"
# Matches any markup. Group 1 captures the name of a block or table cell tag.
_MARKUP = rf"(?is)<(?:(/?(?:{_BLOCK_TAGS}|t[dh]))(?=[\s/>]){_ATTRIBUTES}>|{_HIDDEN}|[a-z/!?]{_ATTRIBUTES}>)"
# Each regex pass costs as much as reading the page twice. The first pass replaces markup with a marker containing both
# a tab and a newline, so one more pass can keep the tab for a cell, the newline for a run of block tags, or neither.
# A run at the end of the page is removed entirely, because a right trim would scan the whole text again.
_TAG_MARKER = "<$1\t\n>"
_REST_OF_RUN = r">(?:\s++|</?\w*+\t\n>)*+"
_BLOCKS = rf"/?\w++\t(?:\n{_REST_OF_RUN}\z|(\n){_REST_OF_RUN})"
_SEPARATORS = rf"(?i)<(?:\t\n>|(?:/t[dh]\t\n>\s*+<)?t[dh](\t)\n>|{_BLOCKS})"


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(host), lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip HTML markup, leaving one line per block element and tabs between cells. Entities are not decoded."""
    with_markers = regexp_replace(html, _MARKUP, _TAG_MARKER)
    return ltrim(regexp_replace(with_markers, _SEPARATORS, "$1$2"), lit("\n\t"))


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return let(
        btrim(line, lit(" \t\r")),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _find_boilerplate_lines(
    hashed_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``(site, line)`` pairs frequent enough to count as boilerplate."""
    site_totals_df = hashed_df.groupBy("site").agg(count("*").alias("site_pages"))
    lines_df = hashed_df.select(
        "site", explode(array_distinct("lines")).alias("line")
    ).dropna(subset="line")
    frequent_df = (
        lines_df.groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return (
        lookup_join(frequent_df, site_totals_df, ["site"])
        .filter(col("pages") / col("site_pages") > ratio)
        .select("site", "line")
    )


def _drop_lines_at(lines: Column, positions: Column) -> Column:
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
    return array_join(transform(keep_positions, lambda i: lines[i]), "\n")


def remove_boilerplate(
    pages: DataFrame,
    site_column: str,
    ratio: float = 0.05,
    min_pages: int = 3,
    text_column: str = "text",
    count_column: str | None = None,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than ``ratio`` of a site's pages and on at least ``min_pages`` of them.

    All rows and columns are preserved. If ``count_column`` is set, it holds the number of lines removed. Text is split
    on newlines, and lines are trimmed for comparison. A line counts once per page and is kept if its frequency is
    exactly ``ratio``. Blank lines are kept, and a page containing only boilerplate becomes empty.

    Every row counts toward its site's page total, including duplicates and rows with null or empty text. Rows with
    null or empty text, or a null site, are unchanged. Text is never truncated, and empty input gives empty output.

    With ``copies_count_once``, identical texts within a site count as one page. Use it on a corpus that has not been
    deduplicated, where the lines of a heavily duplicated article would otherwise be misclassified as boilerplate.
    """
    site = col(site_column).alias("site")
    page_digest = digest(text_column).alias("page")
    keyed_df = pages.select(struct("*").alias("row"), site, page_digest)
    text = col("row")[text_column]
    positions = col("places")
    lines = split(text, "\n")
    hashed_df = keyed_df.select(
        "site", "page", transform(lines, _line_hash).alias("lines")
    ).dropna(subset="site")
    hashed_df = materialize(hashed_df.distinct() if copies_count_once else hashed_df)

    lines_df = hashed_df.select(
        "site", "page", posexplode("lines").alias("place", "line")
    ).dropna(subset="line")
    matched_df = lookup_join(
        lines_df,
        _find_boilerplate_lines(hashed_df, ratio, min_pages),
        ["site", "line"],
        "left_semi",
    )
    positions_df = matched_df.groupBy("site", "page").agg(
        collect_set("place").alias("places")
    )

    cleaned_text = when(positions.isNull(), text).otherwise(
        let(lines, lambda arr: _drop_lines_at(arr, positions))
    )
    cleaned_row = col("row").withField(text_column, cleaned_text)
    if count_column:
        cleaned_row = cleaned_row.withField(
            count_column, coalesce(array_size(positions), lit(0)).cast("long")
        )
    return (
        lookup_join(keyed_df, positions_df, ["site", "page"], "left")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
