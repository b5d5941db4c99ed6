import random
import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from cartcast.llm.boilerplate import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)
from cartcast.llm.queries import pages_without_boilerplate
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def run_line_dedup(spark, rows, **kwargs):
    result_df = remove_boilerplate(
        table(spark, rows), "source", count_column="dropped", **kwargs
    )
    return [(row.text, row.dropped) for row in result_df.orderBy("doc_id").collect()]


def reference_line_dedup(rows, ratio):
    page_counts = Counter(site for *_, site in rows)
    doc_freq = Counter(
        (site, line)
        for _, text, site in rows
        for line in set(map(str.strip, text.split("\n")))
        if line
    )
    boilerplate = {
        key
        for key, count in doc_freq.items()
        if count >= 3 and count / page_counts[key[0]] > ratio
    }
    cleaned = [
        [line for line in text.split("\n") if (site, line.strip()) not in boilerplate]
        for _, text, site in rows
    ]
    return [
        ("\n".join(lines), text.count("\n") + 1 - len(lines))
        for lines, (_, text, _) in zip(cleaned, rows)
    ]


def test_line_dedup_matches_reference(spark):
    rng = random.Random(0)
    lines = ["", *(f"line {n}" for n in range(60))]
    weights = [1 / n**1.5 for n in range(1, 62)]
    rows = [
        (n, "\n".join(rng.choices(lines, weights, k=8)), rng.choice("aaaabbc"))
        for n in range(300)
    ]
    assert run_line_dedup(spark, rows, ratio=0.1) == reference_line_dedup(
        rows, ratio=0.1
    )


def test_line_frequency_is_per_site_and_must_exceed_ratio(spark):
    texts = ["menu\nhalf\nown", " menu\r\n\nhalf\nmenu", "menu", "twice\ntwice\ntwice"]
    rows = [
        *((n, text, "ours") for n, text in enumerate(texts)),
        (4, "menu", "theirs"),
        (5, "menu", None),
    ]
    expected = [
        ("half\nown", 1),
        ("\nhalf", 2),
        ("", 1),
        (texts[3], 0),
        ("menu", 0),
        ("menu", 0),
    ]
    assert run_line_dedup(spark, rows, ratio=0.5, min_pages=2) == expected


def test_removes_all_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(map(str, range(50_000)))
    rows = [(n, f"{boilerplate}\nown {n}\n{boilerplate}", "a") for n in range(3)]
    assert run_line_dedup(spark, rows) == [(f"own {n}", 100_000) for n in range(3)]


def test_handles_edge_case_rows_and_empty_input(spark):
    df = with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))
    assert Counter(remove_boilerplate(df, "source").collect()) == Counter(df.collect())
    assert (
        run_line_dedup(spark, [(1, "same", "a")] * 3 + [(2, "same", None)] * 3)
        == [("", 1)] * 3 + [("same", 0)] * 3
    )
    assert run_line_dedup(spark, []) == []


def test_extracts_host_and_visible_text(spark):
    html = '<html><script>t="</p>"</script><!-- <p>x --><P>a <b>b</b>\n<br/> c < d</p> <ul><li>e</ul><style>p{'
    urls = ["HTTPS://me:pw@Shop.Example.com:80/a@b", "//[::1]/x", "no url", None]
    actual = (
        table(spark, list(enumerate(urls)))
        .orderBy("doc_id")
        .select(extract_host("text"))
        .collect()
    )
    assert [host for (host,) in actual] == ["shop.example.com", "[::1]", None, None]
    assert (
        table(spark, [(1, html)]).select(extract_visible_text("text")).first()[0]
        == "a b\n\nc < d\ne"
    )


def test_separates_table_cells_and_ignores_brackets_in_quoted_attributes(spark):
    cases = {
        "<td>price</td><td>12</td>": "price\t12",
        "<table><tr><th>a</th> <TH>b<tr><td class=x>1</td><td></td><td>3</td></tr></table>c": "a\tb\n1\t\t3\nc",
        '<a title="x>y">z</a>': "z",
        """<p title="a<b" lang = '<!--'>it's "one"<p-badge data-x=5>!</p-badge><p alt='</p>'>2""": 'it\'s "one"!\n2',
    }
    actual = (
        table(spark, list(enumerate(cases)))
        .orderBy("doc_id")
        .select(extract_visible_text("text"))
        .collect()
    )
    assert [text for (text,) in actual] == list(cases.values())


def test_copies_count_once_preserves_duplicated_articles(spark):
    rows = [
        (n, f"own {n}\nmenu" if n < 40 else "an article\nmenu", "a") for n in range(43)
    ]
    assert run_line_dedup(spark, rows)[39:] == [("own 39", 1), *[("", 2)] * 3]
    assert run_line_dedup(spark, rows, copies_count_once=True)[39:] == [
        ("own 39", 1),
        *[("an article", 1)] * 3,
    ]


class ReferenceLineParser(HTMLParser):
    """Reference text extractor built on the standard library. Assumes ``a`` and ``b`` are the only inline elements."""

    def __init__(self, html):
        super().__init__(convert_charrefs=False)
        self.text = ""
        self.feed(html)
        self.text = re.sub(r"\0[\0\s]*", "\n", self.text).strip("\n")

    def handle_starttag(self, tag, attributes=()):
        self.text += "" if tag in ("a", "b") else "\0"

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.text += "" if self.cdata_elem in ("script", "style") else data

    def handle_entityref(self, name):
        self.text += f"&{name};"


def test_query_removes_boilerplate_per_host(spark, medium_data):
    records = (
        pq.read_table(f"{medium_data}/pages.parquet").sort_by("page_id").to_pylist()
    )
    pages = [
        (
            page["page_id"],
            ReferenceLineParser(page["html"]).text,
            urlsplit(page["url"]).hostname,
        )
        for page in records
    ]
    actual = [
        (page.text, page.n_dropped)
        for page in sorted(pages_without_boilerplate(spark, medium_data).collect())
    ]
    assert actual == reference_line_dedup(pages, ratio=0.05) and any(
        dropped for _, dropped in actual
    )


def test_query_handles_edge_case_pages_and_empty_input(spark, tmp_path):
    def run_query(name, rows):
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA)).write.parquet(
            str(tmp_path / name / "pages.parquet")
        )
        return sorted(
            map(tuple, pages_without_boilerplate(spark, str(tmp_path / name)).collect())
        )

    lines = list(map(str, range(50_000)))
    long_html = "<p>".join(lines) + "<img" + " a='>'" * 50_000 + ">"
    rows = [(1, "//a", None), (2, None, "<p>b"), (3, "//a", ""), (4, "//a", long_html)]
    assert run_query("odd", rows) == [
        (1, "a", None, 0),
        (2, None, "b", 0),
        (3, "a", "", 0),
        (4, "a", "\n".join(lines), 0),
    ]
    assert run_query("none", []) == []
