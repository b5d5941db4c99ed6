"""Main text extraction tests: render articles into several page templates and check that they are recovered."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.main_text import extract_main_text, infer_wrappers
from cartcast.llm.markup import parse_page
from cartcast.llm.queries import page_main_texts
from cartcast.llm.wrappers import GROUP, TEXT, infer
from tests.llm.corpus import table, with_conflicting_columns, words

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>if (a<b) x="</p>"</script></head>
        <body class="has-sidebar"><header><h1>The Site</h1><nav>{menu}</nav></header><div id="cookieBar">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="share-links">{menu}</div></article>
        <section id="comments"><h2>Comments</h2>{comments}<form><p>{noise}<button>Send</button></form></section></main>
        <aside><p>{noise}</p></aside><footer>{noise}</footer>""",
    "named": """<form id="page"><div class="topbar">{menu}</div><div class="layout with-sidebar"><div class="post">
        <div class="post-header"><h1>{title}</h1></div><div class="ad-slot-7">{noise}</div>
        <div class="post-body">{body}</div></div><div class="sidebar">{noise}</div></div></form>""",
    "nameless": """<div class="k1">{menu}</div><div class="qz">We store what you read. Do you agree?</div>
        <div class="xw"><div class="vb"><h1>{title}</h1>{body}<p>Sign up for more.</p></div>
        <div class="zt"><h3>Your say</h3>{comments}</div></div><div class="mm">{noise}</div>""",
    "tabular": """<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{body}<TD>{noise}</TABLE><CENTER>All rights kept</CENTER>""",
    "blog": """<h1>My Blog</h1><div id="main"><div class="e4"><h2><a href="/">{title}</a></h2>
        <div class="text left-side content">{body}</div></div>{comments}</div><div id="right">{noise}</div>""",
    "bare": """<div class="t">{noise}</div><h1>{title}</h1>{body}<div class="b">{noise}{menu}</div>""",
    "threaded": """<ul>{menu}</ul><article><h1>{title}</h1>{body}<h4>Your say</h4>{comments}</article>""",
}


def make_page(template, seed):
    """Return the HTML of a generated page and its expected article text."""
    rng = random.Random(seed)

    def make_sentence(min_words=8, max_words=60):
        return (
            " ".join(words(rng.randint(min_words, max_words), rng.random()))
            + " <&> end."
        )

    blocks, body = [make_sentence(3, 6)], []
    for tag in [
        "p",
        *rng.choices(["p", "p", "h2", "li", "blockquote"], k=rng.randint(1, 9)),
        "p",
    ]:
        blocks.append(make_sentence())
        first, rest = html.escape(blocks[-1]).split(" ", 1)
        element = f'<{tag}>\n <a href="/x" title="a>b">{first}</a>  {rest}</{tag}>'
        body.append(f"<ul>{element}</ul>" if tag == "li" else element)
    comment_template = '<div class="r9"><div class="u">{}</div><p>{}</p></div>'
    parts = {
        "title": html.escape(blocks[0]),
        "body": "".join(body),
        "menu": "".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in words(rng.randint(3, 6), seed)
        ),
        "noise": html.escape(make_sentence(4, 12)),
        "comments": "".join(
            comment_template.format(n, html.escape(make_sentence(40, 200)))
            for n in range(rng.randint(0, 4))
        ),
    }
    return TEMPLATES[template].format(**parts), "\n".join(blocks)


def run_text_extraction(spark, rows, **kwargs):
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)), **kwargs
    )
    return [row.text for row in result_df.orderBy("page_id").collect()]


@pytest.mark.parametrize("cohort_chars", [500_000, 20_000])
def test_extracts_articles_from_every_template(spark, cohort_chars):
    pages = [
        (name, *make_page(name, seed)) for name in TEMPLATES for seed in range(120)
    ]
    rows = [
        (page_id, f"https://{name}.example/{page_id}", source)
        for page_id, (name, source, _) in enumerate(pages)
    ]
    assert run_text_extraction(spark, rows, cohort_chars=cohort_chars) == [
        article for *_, article in pages
    ]


def test_handles_multiple_templates_per_host_and_splits_large_hosts(spark, as_if_large):
    pages = [
        make_page(name, seed)
        for name in ("semantic", "nameless", "tabular")
        for seed in range(100)
    ]
    rows = [
        (page_id, "//one.example", source) for page_id, (source, _) in enumerate(pages)
    ]
    assert run_text_extraction(spark, rows) == [article for _, article in pages]
    unsplit, split = (
        infer_wrappers(table(spark, rows, PAGES_SCHEMA), chars).toPandas()
        for chars in (10**6, 30_000)
    )
    assert (
        unsplit.wrapper.count() == 3 < split.wrapper.count()
        and unsplit.pages.sum() == split.pages.sum() == 300
    )


def test_mismatches_become_optional_and_repeated_patterns():
    sources = [
        "<h1>a</h1><p>b</p><dl><dt>c<dd>d</dl>",
        "<div class='note n7'>e</div><h1>f</h1><p>g<p>h</p><dl><dt>i<dd>j<dt>k<dd>l</dl>",
    ]
    first, second = infer([parse_page(source)[0] for source in sources])
    assert first is second
    assert (
        str(first)
        == "page(div.n.note(#text)? h1(#text) p(#text)+ dl((dt(#text) dd(#text))+))"
    )


def as_regex(pattern):
    inner = "".join(map(as_regex, pattern.parts))
    regex = {TEXT: "x<br>", GROUP: inner, "page": inner}.get(
        pattern.label, f"<{pattern.label}>{inner}</{pattern.label}>"
    )
    return f"(?:{regex})" + ("", "?", "+", "*")[pattern.optional + 2 * pattern.repeated]


def _element_strategy(inner):
    tags = st.sampled_from(["div", "ul", "pre"])
    children = st.lists(inner, min_size=1, max_size=5).map("".join)
    return st.builds("<{0}>{1}</{0}>".format, tags, children)


_HTML_SOURCES = st.lists(
    st.recursive(st.just("x<br>"), _element_strategy, max_leaves=5),
    min_size=1,
    max_size=6,
).map("".join)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(_HTML_SOURCES, min_size=1, max_size=4))
def test_wrapper_matches_its_source_pages_and_preserves_all_blocks(sources):
    wrappers = infer([parse_page(source)[0] for source in sources])
    assert all(
        re.fullmatch(as_regex(wrapper), source)
        for wrapper, source in zip(wrappers, sources)
    )
    block_count = sum(
        len(slot.fills) for wrapper in set(wrappers) for slot in wrapper.slots()
    )
    assert block_count == "".join(sources).count("x")


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a<b>b</b> &amp;lt; &#x1F642;&nbsp;\n c < d<br>e",
            ["ab &lt; 🙂 c < d", "e"],
        ),
        (
            "<td>price<td>12</td><!-- <p>no --><a title='x>y'>z</a>",
            ["price", "12", "z"],
        ),
        (
            "<script src=a />b<STYLE>p{}</STYLE >c<svg><svg>no</svg>no</svg>d<script>never closed <p>",
            ["bcd"],
        ),
        (
            'a<span hidden>no<span>no</span></span><i style="display: none">no</i>b</div></p>c',
            ["ab", "c"],
        ),
        ("<div><button>left open</div>a&#" + "9" * 5000 + ";<p class='cut off", ["a�"]),
    ],
    ids=["references", "cells", "raw text", "hidden", "broken"],
)
def test_parsed_blocks_match_browser_rendering(source, blocks):
    assert parse_page(source)[1] == blocks


def test_handles_edge_case_pages(spark):
    duplicate_html, article = make_page("semantic", 1)
    long_page_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        (None, None, ""),
        ("http://a.example", "", ""),
        ("no url", "just  text", "just text"),
        (
            "http://b.example",
            "<nav><p>only a menu</p></nav><footer>and a footer</footer>",
            "",
        ),
        (
            "http://c.example",
            "<article><p>" + "<p>".join(long_page_lines),
            "\n".join(long_page_lines),
        ),
        ("http://d.example", "<div>" * 5000 + "deep<p>down", "deep\ndown"),
        *[("http://copies.example", duplicate_html, article)] * 4,
        (None, duplicate_html, article),
    ]
    rows = [
        (min(i, 6) or None, url, source) for i, (url, source, _) in enumerate(cases)
    ]
    assert run_text_extraction(spark, rows) == [text for *_, text in cases]
    assert run_text_extraction(spark, []) == []


def test_malformed_html_yields_subsequence_of_parsed_blocks(spark):
    rng = random.Random(0)
    tags = "div p li ul table tr td h1 h2 article main header nav section a br form dl dt".split()
    start_tags = [
        f"<{tag}{attrs}>"
        for tag in tags
        for attrs in ("", "", " class=post", " class=x", " href=y")
    ]
    tokens = (
        start_tags + [f"</{tag}>" for tag in tags] * 4 + ["same"] * 10 + [None] * 70
    )
    samples = [rng.choices(tokens, k=rng.randint(0, 120)) for _ in range(1500)]
    sources = [
        "".join(token or f"{rng.random()} " for token in sample) for sample in samples
    ]
    texts = run_text_extraction(
        spark,
        [
            (page_id, f"//{page_id % 300}", source)
            for page_id, source in enumerate(sources)
        ],
    )
    for source, text in zip(sources, texts):
        blocks = iter(parse_page(source)[1])
        assert all(block in blocks for block in text.splitlines())


def test_preserves_extra_columns(spark):
    pages_df = with_conflicting_columns(
        table(spark, [(1, "//a", "<p>b")], PAGES_SCHEMA)
    ).selectExpr("*", "1 AS host", "2 AS text")
    (row,) = extract_main_text(pages_df).collect()
    assert row.asDict() == pages_df.drop("html").first().asDict() | {"text": "b"}


def test_query_extracts_article_from_every_page(spark, medium_data):
    def extract_article(source):
        inner = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", inner)
                ),
            )
        )

    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert sorted(map(tuple, page_main_texts(spark, medium_data).collect())) == sorted(
        expected
    )
