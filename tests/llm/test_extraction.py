"""Tests for HTML text extraction. All sites, pages and reader comments are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fallwatch.llm.extraction import extract_text, page_texts
from fallwatch.llm.markup import parse_text_blocks
from fallwatch.llm.suffix_array import shingle_page_frequencies, build_suffix_array
from tests.llm.corpus import to_multiset, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(n, url, html) for n, (url, html) in enumerate(pages)], PAGE_SCHEMA
    )
    return [
        row.text
        for row in extract_text(pages_df, **options).orderBy("page_id").collect()
    ]


def make_templated_page(page_number, body):
    """Build a page whose boilerplate cannot be identified from its markup."""
    return (
        f"<div>Home</div><div>{generate_text(30, -1)}</div><div>{body}</div><div>Sponsored</div>"
        f"<div>{generate_text(12, -2)} {page_number} {generate_text(12, -3)}</div>"
    )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(tokens):
    assert build_suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda n: tokens[n:]
    )


@given(
    st.lists(st.lists(st.integers(0, 1), max_size=15), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_frequencies_count_distinct_pages(pages, length):
    pages = [[*page, 2 + page_id] for page_id, page in enumerate(pages)]
    page_shingles = [
        [tuple(page[start : start + length]) for start in range(len(page))]
        for page in pages
    ]
    actual = shingle_page_frequencies(
        np.concatenate(pages),
        np.repeat(range(len(pages)), list(map(len, pages))),
        length,
    )
    assert actual.tolist() == [
        sum(shingle in other for other in page_shingles)
        for page in page_shingles
        for shingle in page
    ]


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p>a",
            ["a"],
        ),
        (
            "<p> a\n <b>b</b>c &amp;lt; &eacute;&#33;&nbsp;1 < 2<br>d<p>e</div>",
            ["a bc &lt; é! 1 < 2", "d", "e"],
        ),
        ("<p title='a>b' x=it's>one</p><p>two", ["one", "two"]),
        (
            "<header>h</header><nav><ul><li>n</ul></nav><article><header><h1>t</h1></header>a</article>",
            ["t", "a"],
        ),
        (
            '<p class="ad">x<p class="read">a <span class=promo>y</span><ul><li id=shareBar>z<li>b',
            ["a", "b"],
        ),
        (
            'a<section id="comments"><article>c</article></section><form>f</form><aside>s</aside><footer>f',
            ["a"],
        ),
        (
            '<div hidden>x</div><p style="display: none">y</p><svg/>a<button>b</button>',
            ["a"],
        ),
        ("<form><nav>n</nav><h1>title</h1><p>story</p></form>", ["title", "story"]),
        ("a<script>never closed <p>b", ["a"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=range(10),
)
def test_parses_html_into_text_blocks(html, lines):
    assert [block.text for block in parse_text_blocks(html)] == lines


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<div>", "<!--", "</b>", "<a b='", "<p><b>", "&"]
)
def test_parser_handles_long_runs_of_malformed_html(piece):
    assert parse_text_blocks("kept<p>" + piece * 100_000)[0].text == "kept"


@pytest.mark.parametrize("group_pages", [256, 20])
def test_removes_unmarked_boilerplate_regardless_of_group_size(spark, group_pages):
    articles = [[generate_text(4, n), generate_text(40, 1_000 + n)] for n in range(120)]
    bodies = ["".join(f"<p>{line}</p>" for line in article) for article in articles]
    pages = [
        (f"https://user@Big.example:80/{n}", make_templated_page(n, body))
        for n, body in enumerate(bodies)
    ]
    actual = extract_page_texts(
        spark, [*pages, ("//other.example", pages[0][1])], group_pages=group_pages
    )
    assert actual[:-1] == ["\n".join(article) for article in articles]
    assert generate_text(30, -1) in actual[-1]


@pytest.mark.parametrize("group_pages", [256, 20, 1])
def test_frequency_thresholds_apply_per_host_and_count_duplicates_once(
    spark, group_pages
):
    notice, quote, motto, credit = (generate_text(12, -n) for n in range(10, 14))
    page_ids_by_line = {notice: range(20), quote: range(20, 39)}
    untagged = [
        [
            generate_text(40, n),
            *(line for line, page_ids in page_ids_by_line.items() if n in page_ids),
        ]
        for n in range(100)
    ]
    untagged += [untagged[25]] * 60
    tagged = [
        [
            generate_text(40, n),
            *[motto] * (n < 75),
            generate_text(9, 500 + n),
            *[credit] * (n < 74),
        ]
        for n in range(100)
    ]
    unrelated = [[generate_text(30, n)] for n in range(30)]
    pages = [
        ("//a", make_templated_page(0, "<p>" + "<p>".join(lines))) for lines in untagged
    ]
    pages += [("//b", "<article><p>" + "<p>".join(lines)) for lines in tagged]
    pages += [(None, lines[0]) for lines in unrelated] + [("//a", None)] * 9
    expected = [
        "\n".join(line for line in lines if line not in (notice, motto))
        for lines in untagged + tagged + unrelated
    ]
    assert (
        extract_page_texts(spark, pages, group_pages=group_pages) == expected + [""] * 9
    )


def test_duplicates_near_duplicates_and_quotes_are_not_boilerplate(spark):
    article = generate_text(200, 1)
    quote = generate_text(20, 2)
    bodies = [
        article,
        article,
        f"{article} more",
        *(generate_text(30, n) for n in range(3, 8)),
    ]
    pages = [
        ("http://a.example", make_templated_page(0, f"<p>{body}</p>"))
        for body in bodies
    ]
    pages += [
        (
            "http://b.example",
            f"<article><p>{generate_text(9, n)}<p>{quote}</article>loose",
        )
        for n in range(3)
    ]
    assert extract_page_texts(spark, pages) == bodies + [
        f"{generate_text(9, n)}\n{quote}" for n in range(3)
    ]


def test_drops_unique_text_far_from_headline_and_keeps_all_article_sections(spark):
    para1, para2, para3 = (generate_text(30, n) for n in range(3))
    sidebar_html = f"<div><p>teaser</p></div><div><h1>T</h1><div><p>{para1}<p>{para2}</div></div><div><p>first!</p></div>"
    sections_html = f"<div><div><h1>T</h1><p>{para1}</div><div><p>{para2}</div><p><a>more</a><div>{para3}</div></div><p>hi"
    actual = extract_page_texts(
        spark, [("//a", sidebar_html), ("//b", sections_html), ("//c", "<h1>T</h1>")]
    )
    assert actual == [f"T\n{para1}\n{para2}", f"T\n{para1}\n{para2}\n{para3}", "T"]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "no url", "<p>😀é"),
        (2, "no url", "<p>😀é"),
        (3, None, long_text),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS blocks", "4 AS group"
    )
    texts = ["", "", "😀é", "😀é", long_text]
    assert to_multiset(extract_text(pages_df)) == Counter(
        (n, url, text, len(text)) for (n, url, _), text in zip(rows, texts)
    )
    assert extract_text(pages_df.limit(0)).collect() == []


def test_page_texts_matches_sample_articles(spark, sample_dir, sample):
    result_df = page_texts(spark, sample_dir)
    assert result_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    pages = sample("pages").merge(result_df.toPandas(), on="page_id", how="left")
    articles = pages.html.str.extract("(?s)<article>(.*)</article>")[0].str.replace(
        "&amp;", "&"
    )
    articles = articles.str.replace("&quot;", '"').str.replace(
        "<[^>]*>", " ", regex=True
    )
    assert pages.text.str.split().tolist() == articles.str.split().tolist()
