"""All pages in these tests are synthetic."""

import html
import re

import pytest

from duewatch.llm.corpus import SCHEMAS, read_corpus
from duewatch.llm.queries import page_main_texts
from duewatch.llm.style_tree import extract_main_text, build_site_style_trees
from duewatch.sources.tables import from_rows
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def run_text_extraction(spark, rows):
    pages = with_conflicting_columns(from_rows(spark, rows, SCHEMAS["pages"]))
    return collect_sorted_rows(
        extract_main_text(pages, build_site_style_trees(pages)), "page_id", "text"
    )


def make_unmarked_page(page_number):
    """Return (HTML, article text) for a page whose boilerplate is only detectable by comparing same-site pages."""
    paragraphs = [
        generate_text(100 * page_number + i, 30) for i in range(1 + page_number % 4)
    ]
    page = f"""<div>{generate_text(-1, 60)}</div><div>{"".join(f"<p>{text}" for text in paragraphs)}<p>The end.</div>
        <div><div>{generate_text(-2, 90)}</div><div>Today {generate_text(-page_number - 9, 2)}</div></div>
        <div>Visitor {page_number}, hello!</div>"""
    return page, " ".join([*paragraphs, "The end."])


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted_rows(read_corpus(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(page_main_texts(spark, sample_dir)) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_entropy_alone_removes_boilerplate_per_host(spark):
    rows = [
        (
            n,
            f"https://{'NEWS' if n % 2 else 'news'}.example/{n}",
            make_unmarked_page(n)[0],
        )
        for n in range(1, 25)
    ]
    *same_host_rows, (_, other_host_text) = run_text_extraction(
        spark, [*rows, (99, "https://other.example/", make_unmarked_page(1)[0])]
    )
    assert same_host_rows == [(n, make_unmarked_page(n)[1]) for n in range(1, 25)]
    assert generate_text(-1, 60) in other_host_text


def test_removes_boilerplate_from_rare_layout_within_host(spark):
    rare_layout_rows = [
        (n, "https://news.example/", make_unmarked_page(n)[0]) for n in range(1, 201)
    ]
    common_layout_rows = [
        (n, "https://news.example/", f"<section>{generate_text(n, 5)}</section>")
        for n in range(201, 4201)
    ]
    pages = from_rows(spark, rare_layout_rows + common_layout_rows, SCHEMAS["pages"])
    trees = build_site_style_trees(pages)
    result = collect_sorted_rows(extract_main_text(pages, trees), "page_id", "text")
    assert result == collect_sorted_rows(
        extract_main_text(pages, trees, min_page_share=0), "page_id", "text"
    )
    # Skip every fourth article: it is so short that a block on only 5% of pages outscores it under either plan.
    assert [row for row in result[:200] if row[0] % 4] == [
        (n, make_unmarked_page(n)[1]) for n in range(1, 201) if n % 4
    ]
    assert result[200:] == [(n, generate_text(n, 5)) for n in range(201, 4201)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_per_page_node_join_handles_null_and_duplicate_ids(spark):
    page_numbers = [*range(1, 25), 1]
    rows = [
        (n % 2 or None, "https://news.example/", make_unmarked_page(n)[0])
        for n in page_numbers
    ]
    pages = from_rows(spark, [*rows, (None, None, "<p>No host.")], SCHEMAS["pages"])
    result = extract_main_text(pages, build_site_style_trees(pages), min_page_share=2)
    assert collect_sorted_rows(result, "text") == sorted(
        [("No host.",), *[(make_unmarked_page(n)[1],) for n in page_numbers]]
    )


def test_markup_rules_remove_page_specific_boilerplate(spark):
    def make_page(n):
        return f"""<html><head><title>t{n}</title><style>p {{}}</style></head><body class="has-sidebar"><form>
            <header><a href="/">{generate_text(n, 3)}</a></header><ul><li><a href=x>{generate_text(n + 1, 4)}</a><li><a>b</a></ul>
            <div class="cookie-notice">{generate_text(n + 2, 20)}</div><div id="c{n}" title="a > b"><h1>Title {n}</h1>
            <p>One &amp; t<b>w</b>o&#33;<br>{generate_text(n + 3, 80)} <span class="ad">{generate_text(n + 4, 5)}</span>
            <script>if (a < b) say("</p>")</script><!-- <p>no</p> --><p hidden>no
            <ul><li>x{generate_text(n + 5, 4)}<li>3 < 4</ul>
            </div><aside>{generate_text(n + 6, 30)}</aside><section class="comments"><article>{generate_text(n + 7, 200)}</article>
            </section><footer>{generate_text(n + 8, 9)}</footer></form>"""

    rows = [
        (n, f"http://{host}.example", make_page(n))
        for n, host in [(10, "a"), (20, "a"), (30, "a"), (40, "alone")]
    ]
    expected = [
        (
            n,
            f"Title {n} One & two! {generate_text(n + 3, 80)} x{generate_text(n + 5, 4)} 3 < 4",
        )
        for n, _, _ in rows
    ]
    assert run_text_extraction(spark, rows) == expected


def test_ignores_teasers_and_keeps_content_of_duplicate_pages(spark):
    def make_page(seed, n_paragraphs):
        paragraphs = [generate_text(100 * seed + i, 40) for i in range(n_paragraphs)]
        body = "".join(f"<div class=part>{text}</div>" for text in paragraphs)
        boilerplate = f"<article>{generate_text(-seed, 8)}</article><div id=userComments>{generate_text(-seed - 50, 90)}</div>"
        title = generate_text(seed, 3)
        return f"<div class=story><h1>{title}</h1>{body}</div>{boilerplate}", " ".join(
            [title, *paragraphs]
        )

    pages = [
        *[make_page(seed, 2) for seed in range(1, 9)],
        make_page(9, 5),
        make_page(9, 5),
    ]
    rows = [
        (page_id, "http://a.example", markup)
        for page_id, (markup, _) in enumerate(pages)
    ]
    assert run_text_extraction(spark, rows) == [
        (page_id, text) for page_id, (_, text) in enumerate(pages)
    ]


def test_handles_edge_case_rows(spark):
    url = "http://a.example/"
    text = generate_text(1, 40)
    long_text = generate_text(2, 100_000)
    cases = [
        (None, url, f"<p>{text}", text),
        (1, url, None, ""),
        (2, url, "", ""),
        (3, None, text, text),
        (4, "no url", "<nav>only a menu</nav>", ""),
        (5, url, "<div>" * 5000 + long_text + "</span></p>", long_text),
        (6, url, f"<p>{text}<a href='", text),
        *[(7, "http://copies.example", f"<nav>menu</nav><div>{text}</div>", text)] * 5,
    ]
    assert run_text_extraction(spark, [case[:3] for case in cases]) == [
        (case[0], case[3]) for case in cases
    ]
    assert run_text_extraction(spark, []) == []
