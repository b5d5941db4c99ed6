"""Extract the main text of web pages using per-host wrapper induction.

1. Summarize each page as its *shape* (its tag structure) and the sizes and hashes of its slots.
2. Aggregate the summaries by host and shape. Even large hosts have few shapes unless their pages differ structurally.
   In that case the shapes are hash-partitioned into *cohorts* of bounded size, so no host has to fit in one task.
3. Align each cohort's shapes into wrappers, most frequent first, and select each wrapper's article slots.
4. Join each page to its shape's mask and keep the blocks in those slots.

Every page contributes to its wrapper. Pages are read twice instead of materialized, and only step 4 can shuffle text.
"""

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cartcast.llm.articles import HASH_FIELDS, build_article_block_masks
from cartcast.llm.boilerplate import extract_host
from cartcast.llm.columns import text_or_empty
from cartcast.llm.markup import parse_page
from cartcast.llm.wrappers import Pattern, infer
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.sources.store import materialize

# Approximate total size, in characters, of the shapes aligned by one task.
COHORT_CHARS = 500_000

# Possible positions of a block within its slot: middle, first, last or only.
_POSITIONS = 4
_BYTES_IN_A_ROW = 32
_SHAPE_KEY = ["host", "shape_id"]

_SLOT_TYPE = pa.struct({name: pa.int64() for name in ("chars", *HASH_FIELDS)})
_SUMMARY_TYPE = pa.struct(
    {"shape_id": pa.binary(), "shape": pa.string(), "slots": pa.list_(_SLOT_TYPE)}
)
_BLOCKS_TYPE = pa.struct(
    {
        "shape_id": pa.binary(),
        "positions": pa.list_(pa.int32()),
        "blocks": pa.list_(pa.string()),
    }
)
_WRAPPER_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape_id": pa.binary(),
        "pages": pa.int64(),
        "wrapper_id": pa.binary(),
        "wrapper": pa.string(),
        "keep": pa.list_(pa.bool_()),
    }
)


def _compute_shape(page: Pattern) -> tuple[bytes, str]:
    shape = json.dumps(page.outline(), separators=(",", ":"))
    return xxh3_128_digest(shape.encode()), shape


def _summarize_page(html: str) -> tuple:
    page, blocks = parse_page(html)
    hashes = [xxh3_64_intdigest(block.encode()) >> 1 for block in blocks]
    _, longest_block_hash = max(zip(map(len, blocks), hashes), default=(0, 0))
    slots = []
    for slot in page.slots():
        num_chars = sum(len(blocks[i]) for i in slot.fills)
        slot_hash = sum(hashes[i] for i in slot.fills) % 2**63
        slots.append(
            (
                num_chars,
                hashes[min(slot.fills)],
                hashes[max(slot.fills)],
                slot_hash,
                longest_block_hash,
            )
        )
    return *_compute_shape(page), slots


def _extract_positioned_blocks(html: str) -> tuple:
    """Return a page's shape id, each block's index into the wrapper's ``keep`` mask, and the blocks."""
    page, blocks = parse_page(html)
    positions = [0] * len(blocks)
    for slot_index, slot in enumerate(page.slots()):
        for block_index in slot.fills:
            positions[block_index] = slot_index * _POSITIONS
        positions[min(slot.fills)] += 1
        positions[max(slot.fills)] += 2
    return _compute_shape(page)[0], positions, blocks


def _infer_cohort_wrappers(cohort: pa.Table) -> pa.Table:
    shapes = cohort.sort_by(
        [("pages", "descending"), ("shape_id", "ascending")]
    ).to_pylist()
    patterns = [Pattern.from_outline(json.loads(shape["shape"])) for shape in shapes]
    for shape, pattern in zip(shapes, patterns):
        for slot, summary in zip(pattern.slots(), shape["slots"]):
            slot.fills.append(summary)

    wrappers = infer(patterns)
    page_counts = Counter()
    representatives = {}
    for shape, wrapper in zip(shapes, wrappers):
        page_counts[wrapper] += shape["pages"]
        shape["wrapper_id"] = representatives.setdefault(wrapper, shape)["shape_id"]
    for wrapper, representative in representatives.items():
        representative["wrapper"] = str(wrapper)
        for slot, mask in build_article_block_masks(
            wrapper, page_counts[wrapper]
        ).items():
            for summary in slot.fills:
                summary["keep"] = mask
    for shape in shapes:
        shape["keep"] = [
            keep
            for summary in shape["slots"]
            for keep in summary.get("keep", [False] * _POSITIONS)
        ]
    return pa.Table.from_pylist(shapes, _WRAPPER_SCHEMA)


def _prepare_pages(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """Select ``host``, ``html`` and a ``row`` struct of the other columns. A missing host becomes an empty string."""
    host = coalesce(extract_host(url_column), lit(""))
    other_columns = struct("*").dropFields(html_column)
    return pages.select(
        host.alias("host"),
        text_or_empty(html_column).alias("html"),
        other_columns.alias("row"),
    )


def infer_wrappers(
    pages: DataFrame,
    cohort_chars: int = COHORT_CHARS,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ``pages`` count, ``wrapper_id`` and ``keep`` mask for each ``host`` and ``shape_id`` that has text.

    A wrapper takes the id of its most frequent shape, and that shape's row holds its string form in ``wrapper``.
    """

    @arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarize(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (_summarize_page(html.as_py()) for html in html_batch),
            _SUMMARY_TYPE,
            size=len(html_batch),
        )

    summaries = _prepare_pages(pages, url_column, html_column).select(
        "host", summarize("html").alias("page")
    )
    slots = summaries.selectExpr(
        "host", "page.*", "posexplode_outer(page.slots) AS (number, slot)"
    )
    hash_ranges = (
        array(F.min(f"slot.{name}"), F.max(f"slot.{name}")).alias(name)
        for name in HASH_FIELDS
    )
    sorted_slots = sort_array(
        collect_list(struct("number", "pages", "chars", *HASH_FIELDS))
    )
    shapes = materialize(
        slots.groupBy(
            *_SHAPE_KEY, "number", expr("if(number = 0, shape, NULL) AS shape")
        )
        .agg(
            count("*").alias("pages"), F.sum("slot.chars").alias("chars"), *hash_ranges
        )
        .groupBy(*_SHAPE_KEY)
        .agg(
            F.max("shape").alias("shape"),
            F.max("pages").alias("pages"),
            sorted_slots.alias("slots"),
        )
        .dropna(subset="shape")
    )
    cohort_counts = shapes.groupBy("host").agg(
        ceil(F.sum(length("shape")) / cohort_chars).alias("cohorts")
    )
    with_cohort = lookup_join(shapes, cohort_counts, ["host"]).withColumn(
        "cohort", pmod(xxhash64("shape_id"), "cohorts")
    )
    return with_cohort.groupBy("host", "cohort").applyInArrow(
        _infer_cohort_wrappers, from_arrow_schema(_WRAPPER_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame,
    cohort_chars: int = COHORT_CHARS,
    url_column: str = "url",
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Extract each page's main text into ``text_column``, overwriting it if present, and drop ``html_column``.

    The text contains the article's blocks in page order, one per line, with character references decoded and whitespace
    collapsed to single spaces. A line break ends a block. Pages are parsed in full, even if they are long, deeply
    nested or malformed.

    Null, empty and boilerplate-only pages produce empty text. Pages without a host are treated as one site. If a host
    has only one page, extraction relies on that page's markup alone. Duplicate rows get identical text, and duplicates
    of a page never cause its article to be classified as template content. Other columns are passed through, and empty
    input produces empty output.
    """

    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def extract_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_positioned_blocks(html.as_py()) for html in html_batch),
            _BLOCKS_TYPE,
            size=len(html_batch),
        )

    masks = materialize(
        infer_wrappers(pages, cohort_chars, url_column, html_column).select(
            *_SHAPE_KEY, "keep"
        )
    )
    (estimated_size,) = masks.selectExpr(
        f"sum(1 + (size(keep) + octet_length(host)) DIV {_BYTES_IN_A_ROW})"
    ).first()
    parsed = _prepare_pages(pages, url_column, html_column).select(
        "row", "host", extract_blocks("html").alias("page")
    )
    blocks = parsed.select("row", "host", "page.*")
    with_masks = lookup_join(
        blocks, masks, _SHAPE_KEY, "left", fits_broadcast(masks, estimated_size)
    )
    text = expr(r"array_join(filter(blocks, (block, at) -> keep[positions[at]]), '\n')")
    return with_masks.select(
        col("row").withField(text_column, text).alias("row")
    ).select("row.*")
