"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import compress, islice

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paceline.llm import extraction, queries
from paceline.llm.html_blocks import parse_page
from tests.llm.corpus import to_multiset, prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(spark, html_pages, host: str = "site.test", **options) -> list[str]:
    rows = [
        (i, f"https://{host.format(i)}/{i}", page) for i, page in enumerate(html_pages)
    ]
    result_df = extraction.extract_main_text(
        spark.createDataFrame(rows, PAGE_SCHEMA), **options
    )
    return [row.text for row in result_df.orderBy("page_id").collect()]


def get_visible_text(markup: str) -> str:
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def unmarked_page(paragraphs: list[str], advert: str = "") -> str:
    """Build a page with no semantic tags or class names that identify the main content."""
    return (
        f"<div>Home</div><div>{prose('slogan', 12)}</div><div>{advert}</div>"
        f"<div>{''.join(f'<p>{text}</p>' for text in paragraphs)}</div>"
        f"<div>{prose('small print', 300)}</div>"
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
def test_suffix_array_is_sorted_and_grouped_to_given_depth(tokens, depth):
    order, intervals = extraction.build_suffix_array(np.array(tokens, int), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert list(intervals) == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a ", "b ", "<p>"]), max_size=20), min_size=1)
)
def test_block_repetition_matches_brute_force(page_fragments):
    pages = [parse_page("".join(fragments)) for fragments in page_fragments]
    streams = [
        " ".join(block.markup + block.text for block in page.blocks).split()
        for page in pages
    ]
    texts = [tuple(block.text for block in page.blocks) for page in pages]

    def count_pages_containing(ngram: list[str]) -> int:
        has_ngram = (
            any(ngram == tokens[i : i + 3] for i in range(len(tokens)))
            for tokens in streams
        )
        return len(set(compress(texts, has_ngram)))

    expected = []
    for page, stream in zip(pages, streams):
        counts = [
            0,
            0,
            *(
                count_pages_containing(stream[i : i + 3])
                for i in range(len(stream) - 2)
            ),
            0,
            0,
        ]
        max_counts = iter(map(max, counts, counts[1:], counts[2:]))
        expected.append([])
        for block in page.blocks:
            n_tags, n_words = len(block.markup.split()), len(block.text.split())
            page_counts = np.array(list(islice(max_counts, n_tags, n_tags + n_words)))
            thresholds = (2, max(4, 0.6 * len(set(texts))))
            expected[-1].append(
                sum(
                    (page_counts >= threshold).sum() >= 0.7 * n_words
                    for threshold in thresholds
                )
            )
    assert extraction.classify_block_repetition(pages, 3) == expected


TEASER = prose("teaser", 200)
MISLEADING_LAYOUTS = [
    "<div class='content-sidebar-wrap'><article><h1>{}</h1><p>{}<p>{}</article></div>",
    "<article class='post comments-open'><h1>{}</h1><p>{}<p>{}</article>",
    "<div class='site sticky-header'><article><h1>{}</h1><p>{}<p>{}</article></div>",
    "<div class='site header'><h1>{}</h1><div><p>{}<p>{}</div></div>",
    "<form><div><h1>{}</h1><p>{}<p>{}</div></form>",
    f"<div><h1>{{}}</h1><p>{{}}<p>{{}}</div><article><p>{TEASER}</article>",
    "<article><h2 id='related-work'>{}</h2><section id='social-history'>{}</section>{}</article>",
    "<article><h2 id=advertising>{}</h2><p>{}<pre><span class='comment'>{}</span></pre></article>",
    "<article><h1>{}</h1><h2>Ingredients</h2><p>{}<h2>How to make it at home</h2><p>{}</article>",
    "<div><div class=lead>{}</div><div class=story><p>{}</div><div class=end>{}</div></div>",
]


def test_keeps_unique_text_despite_misleading_class_names_and_teasers(spark):
    articles = {
        (host, i): layout.format(
            *(prose((host, i, size), size) for size in (6, 30, 40))
        )
        for host, layout in enumerate(MISLEADING_LAYOUTS)
        for i in range(12)
    }
    template = (
        f"<div>{prose('slogan', 12)}</div>{{}}<div>{prose('small print', 30)}</div>"
    )
    rows = [
        (i, f"http://{host}/", template.format(article))
        for (host, i), article in articles.items()
    ]
    result_df = extraction.extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    expected = (
        get_visible_text(article.replace(TEASER, "")) for article in articles.values()
    )
    assert to_multiset(result_df, "text") == Counter(zip(expected))


def test_removes_template_and_rotating_ads_by_repetition_alone(spark):
    articles = [[prose((page, i), 30) for i in range(3)] for page in range(12)]
    html_pages = [
        unmarked_page(article, prose(i % 4, 15)) for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, html_pages) == [
        " ".join(article) for article in articles
    ]
    # With one page per host, there are no other pages to detect boilerplate against.
    assert all(
        text.startswith("Home ")
        for text in extract_texts(spark, html_pages, "site{}.test")
    )


def test_partitioning_skewed_host_does_not_change_result(strained_spark):
    articles = [[prose((page, i), 30) for i in range(2)] for page in range(120)]
    actual = extract_texts(
        strained_spark, list(map(unmarked_page, articles)), part_pages=20
    )
    assert actual == [" ".join(article) for article in articles]


@pytest.mark.parametrize("limit", [{"part_pages": 4}, {"part_bytes": 15_000}])
def test_removes_rare_ads_regardless_of_host_partitioning(spark, limit):
    articles = [[prose((page, i), 30) for i in range(3)] for page in range(60)]
    html_pages = [
        unmarked_page(article, prose(i % 30, 15)) for i, article in enumerate(articles)
    ]
    expected = [" ".join(article) for article in articles]
    assert (
        extract_texts(spark, html_pages, **limit)
        == extract_texts(spark, html_pages)
        == expected
    )


def test_duplicate_pages_count_once_regardless_of_host_partitioning(strained_spark):
    quote = prose("quote", 20)
    html_pages = [
        unmarked_page(
            [prose((i, 1)), quote * (i < 6), prose((i, 2))], prose(i % 10, 15)
        )
        for i in range(12)
    ]
    html_pages += (
        [html_pages[5]] * 30 + [html_pages[5].replace("p>", "h2>")] * 5 + [None, ""]
    )
    assert extract_texts(strained_spark, html_pages, part_pages=3) == extract_texts(
        strained_spark, html_pages
    )


def test_keeps_quotes_and_duplicate_articles_but_removes_site_wide_notices(spark):
    quote = prose("quote", 60)
    notice = "Enjoying this? Tell a friend"
    articles = [[prose((page, 1)), prose((page, 2))] for page in range(10)]
    articles[0].insert(1, quote)
    articles[1].insert(1, quote)
    articles += [articles[2], articles[3]]
    html_pages = [
        unmarked_page([article[0], notice, *article[1:]]) for article in articles
    ]
    html_pages[-1] = html_pages[-1].replace("<div>Home</div>", "")
    assert extract_texts(spark, html_pages) == [
        " ".join(article) for article in articles
    ]


def test_keeps_text_around_inline_ad_and_removes_unmarked_comments(spark):
    articles = [[prose((page, i), 6 + 20 * i) for i in range(4)] for page in range(3)]
    html_pages = [
        f"<h1>{title}</h1><div>Print this page</div>"
        f"<div><div class=k>{first}</div><div class=k>{second}</div>"
        f"<div class=ad>{prose(title, 9)}</div><div class=k>{third}</div></div>"
        f"<div><h3>What readers say</h3><p>{prose(first, 30)}</p></div>"
        for title, first, second, third in articles
    ]
    assert extract_texts(spark, html_pages) == [
        " ".join(article) for article in articles
    ]


def test_keeps_article_duplicated_on_every_page_of_host(spark):
    article = f"<article><h1>Title</h1><p>{prose(1)}</p></article>"
    html_pages = [f"<div class=ad>{prose(i, 9)}</div>{article}" for i in range(8)]
    assert extract_texts(spark, html_pages) == [f"Title {prose(1)}"] * 8


MARKUP_CASES = {
    "<title>T</title><script>var p='</p>x';</script><style>p{}</style><p>a<!-- b -->c": "ac",
    "<p> A&amp;B&#33;\n\t&lt;i&gt;&nbsp;&eacute; </p>": "A&B! <i> é",
    "<p>in<b>li</b>ne<br>next": "inline next",
    "<header>h</header><nav>n</nav><p>text<aside>s</aside><form>f</form><footer>c</footer>": "text",
    "<div class='cookieNotice'>x</div><p>text</p><div id=comments><p>First!</p></div>": "text",
    "<p class=ad>buy<p>text <span class='sponsored'>now</span><p hidden>x": "text",
    "<div>Loose</div><article><header><h1>Head</h1><p>By X</header><p>Body</article>": "Head Body",
    "<article><p>Long body</p><article><p>A remark</p></article></article>": "Long body",
    "<article><p>Teaser</article><article><p>The real story</article>": "The real story",
    "<form><div class='page has-sidebar'><main><p>text</main><p>outside</div></form>": "text",
    "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><div><p>See <a href=x>it</a>": "See it",
    "<article><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>": "a b c d e",
    "</div></p><p>1 < 2 <unclosed": "1 < 2",
    "<nav>only a menu</nav><article></article>": "",
    "<div>" * 50_000 + "deep": "deep",
    f"<![bogus[ x ]]>a&#{'9' * 5000};b &amp": "a\N{REPLACEMENT CHARACTER}b &",
    "cut" + "<a " * 50_000: "cut",
    "plain text": "plain text",
    "": "",
    None: "",
}


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"<>/!?[]-&#;='\" x1\0", "<p", "<a", "<script", "<div class"])
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    for block in parse_page("".join(fragments)).blocks:
        assert block.text and block.text == " ".join(block.text.split())


def test_falls_back_to_markup_heuristics_for_single_page_hosts(spark):
    assert extract_texts(spark, MARKUP_CASES, "site{}.test") == list(
        MARKUP_CASES.values()
    )


def test_handles_nulls_duplicate_rows_long_pages_and_conflicting_columns(spark):
    short_text = prose(1)
    long_text = prose(2, 300_000)
    rows = [(1, "http://a.test/", short_text)] * 5 + [
        (None, None, short_text),
        (2, "no url", f"{short_text} x"),
    ]
    rows += [(3, "http://b.test", long_text), (4, "http://c.test", "😀é")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "host", "part", "n_chars"
    )
    actual = to_multiset(
        extraction.extract_main_text(pages_df), "page_id", "url", "text", "n_chars"
    )
    assert actual == Counter((*row, len(row[2])) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []


def get_article_text(page: str) -> str:
    return get_visible_text(re.search("<article>(.*)</article>", page, re.DOTALL)[1])


def test_extracts_sample_articles_without_semantic_tags_or_classes(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.1/pages.parquet"))
    div_only_expr = r"regexp_replace(html, '<(/?)(article|nav|header|footer|aside|div)[^>]*>', '<$1div>')"
    expected = Counter(
        (page.page_id, get_article_text(page.html)) for page in pages_df.collect()
    )

    def find_missed_articles(url_expr: str, html_expr: str) -> list[str]:
        stripped_df = pages_df.selectExpr(
            "page_id", f"{url_expr} AS url", f"{html_expr} AS html"
        )
        result_df = extraction.extract_main_text(stripped_df, part_pages=50)
        return [
            text for _, text in expected - to_multiset(result_df, "page_id", "text")
        ]

    # A one- or two-word article is indistinguishable from an adjacent ad that appears only once.
    assert all(len(text) < 40 for text in find_missed_articles("url", div_only_expr))
    # With menu links removed too, boilerplate is only detectable by comparing a host's pages.
    no_links_expr = f"replace({div_only_expr}, 'href', '')"
    assert len(find_missed_articles("url", no_links_expr)) < 0.2 * len(expected)
    assert len(find_missed_articles("NULL", no_links_expr)) == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_extracts_article_from_every_sample_page(spark, data_root, scale):
    pages = pq.read_table(data_root / scale / "pages.parquet").to_pylist()
    actual = to_multiset(
        queries.page_main_text(spark, str(data_root / scale)), "page_id", "text"
    )
    assert actual == Counter(
        (page["page_id"], get_article_text(page["html"])) for page in pages
    )
