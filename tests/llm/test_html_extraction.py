"""Tests for wrapper inference and article extraction on synthetic sites with known article text."""

from __future__ import annotations

import html
import random
import re
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftline.llm import html_extraction, queries, wrappers
from liftline.llm.corpus import read_table
from liftline.llm.html_extraction import extract_article
from tests.comparison import assert_rows
from tests.llm.texts import prose, add_conflicting_columns

MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
LAYOUTS = {
    "marked": """<header><h1>Site</h1>{menu}</header><div class="cookie-notice">{noise}</div><main class="with-sidebar">
        <article><header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div><form>Sign up</form></article>
        <aside>{noise}</aside><section id="comments">{comments}</section></main><footer>{noise}</footer>""",
    "nameless classes": """<div class="q1"><div class="zx">{menu}</div><div class="kk"><p>We use cookies to make this
        site work, and to count visits.</p></div><div class="mm"><div class="tt"><h1>{title}</h1>{body}
        <p>Like this? Tell a friend.</p></div><div class="uu">{comments}</div></div>
        <div class="ww">{noise}</div></div>""",
    "bare divs": """<div>{menu}</div><div><h1>{title}</h1><div>{body}</div></div><div>{comments}</div>
        <div><p>All rights reserved.</p></div>""",
    "title bar": """<div class="logo"><h1>Site</h1></div><div class="page has-sidebar"><div class="entry-header">
        <h1>{title}</h1><div>{noise}</div></div><div class="entry">{body}</div><div>{noise}</div></div>""",
    "one big form": """<form><div id="top">{menu}</div><main><h1>{title}</h1>{body}</main><div id="x">
        <h3>What readers say</h3><p>{noise} {noise} {noise}<p>{noise} {noise} {noise} {noise}</div></form>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td><p>{noise}<td><h1>{title}</h1>{body}<tr><td>Imprint</table>""",
}


def make_text_line(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words).split())


def make_page_and_article(layout: str, seed: int) -> tuple[str, str]:
    blocks = [("p", make_text_line(100 * seed + n, 40)) for n in range(2 + seed % 4)]
    if seed % 3 == 0:
        blocks.insert(1, ("h2", make_text_line(seed, 3)))
    comments = "".join(
        f"<div><div>{make_text_line(n, 2)}</div><p>{make_text_line(n + 7 * seed, 25)}</p></div>"
        for n in range(seed % 4)
    )
    body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
    title = make_text_line(seed + 5000, 5)
    noise = make_text_line(seed + 9000, 12)
    page = LAYOUTS[layout].format(
        menu=MENU, title=title, body=body, comments=comments, noise=noise
    )
    return page, "\n\n".join([title, *(text for _, text in blocks)])


def infer_wrapper(*pages: str) -> wrappers.Node:
    return reduce(wrappers.generalise, (wrappers.parse(page)[0] for page in pages))


@pytest.mark.parametrize(
    "pages, expected",
    [
        (["<p>a<p>b", "<p>c<p>d"], "<p>#text</p><p>#text</p>"),
        (["<ul><li>a<li>b</ul>", "<ul><li>c</ul>"], "<ul>(<li>#text</li>)+</ul>"),
        (
            ["<h1>a</h1><h2>b</h2><p>c", "<h1>d</h1><p>e"],
            "<h1>#text</h1>(<h2>#text</h2>)?<p>#text</p>",
        ),
        (
            ["<dl><dt>a<dd>b<dt>c<dd>d</dl>", "<dl><dt>e<dd>f</dl>"],
            "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>",
        ),
        (["<h1>a</h1><p>b<p>c", "<h1>d</h1>"], "<h1>#text</h1>(<p>#text</p>)*"),
        (["<p>a<h2>b</h2><p>c", "<p>d"], "((<p>#text</p>)?(<h2>#text</h2>)?)+"),
    ],
)
def test_mismatches_become_slots_and_repeated_or_optional_groups(pages, expected):
    assert str(infer_wrapper(*pages)) == str(infer_wrapper(*pages[::-1])) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, articles = zip(*(make_page_and_article(layout, seed) for seed in range(16)))
    wrapper = infer_wrapper(*pages[:12])
    assert tuple(extract_article(page, wrapper) for page in pages) == articles


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n <i>c</i>d<br>e<br> <br>f",
            "a &lt; b é cd e\n\nf",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><!-- <p>no --><P title="a>b">1 < 2</P><style>p{',
            "1 < 2",
        ),
        (
            "<article><p><b>open<br><p>next</div></p><p><a href='/'>only a link</a></article>",
            "open\n\nnext\n\nonly a link",
        ),
        ("<p hidden>no</p><p>yes</p><p class='cut", "yes"),
        (
            "<section><h1>a</h1><p>the longer part</section><section><p>end</section>",
            "a\n\nthe longer part\n\nend",
        ),
        ("<nav>only furniture</nav>", ""),
        ("no markup", "no markup"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "text",
        "not text",
        "unbalanced",
        "hidden and cut off",
        "sections",
        "no article",
        "plain",
        "deep",
    ],
)
def test_handles_malformed_and_unusual_markup(page, expected):
    assert (
        extract_article(page, None)
        == extract_article(page, infer_wrapper(page, page))
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <h1> <li> <nav> <article> <br> < a b".split()
            )
        ),
        min_size=1,
    )
)
def test_extracted_blocks_are_subsequence_of_page_texts(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    wrapper = infer_wrapper(*pages)
    for page in pages:
        texts = iter(wrappers.parse(page)[1])
        assert all(
            block in texts
            for block in filter(None, extract_article(page, wrapper).split("\n\n"))
        )


def test_wrapper_stays_small_with_random_block_order():
    block_templates = ["<p>{}</p>"] * 5 + [
        "<h2>{}</h2>",
        "<pre>{}</pre>",
        "<ul><li>{}</ul>",
        "<table><tr><td>{}</table>",
    ]
    rng, pages, articles = random.Random(0), [], []
    for seed in range(60):
        title, *texts = (
            make_text_line(100 * seed + n, 12) for n in range(rng.randint(3, 30))
        )
        body = "".join(rng.choice(block_templates).format(text) for text in texts)
        pages.append(
            LAYOUTS["bare divs"].format(menu=MENU, title=title, body=body, comments="")
        )
        articles.append("\n\n".join([title, *texts]))
    wrapper = infer_wrapper(*pages)
    assert len(list(wrapper.walk())) < 50
    assert [extract_article(page, wrapper) for page in pages] == articles


@pytest.mark.parametrize("layout", ["nameless classes", "bare divs"])
def test_removes_boilerplate_at_any_position_in_article(layout):
    closing_lines = ["Thanks for reading.", "Mistakes are ours.", "Come back soon."]
    pages, articles = [], []
    for seed in range(12):
        title, *texts = (
            make_text_line(100 * seed + n, 30) for n in range(7 + seed % 5)
        )
        ad_index = 3 + seed % 3
        body = "".join(
            f"<p>{text}</p>"
            for text in [
                *texts[:ad_index],
                "Advertisement",
                *texts[ad_index:],
                *closing_lines,
            ]
        )
        pages.append(
            LAYOUTS[layout].format(
                menu=MENU, title=title, body=body, comments="", noise=""
            )
        )
        articles.append("\n\n".join([title, *texts]))
    wrapper = infer_wrapper(*pages)
    assert [extract_article(page, wrapper) for page in pages] == articles


def test_keeps_heading_that_matches_menu_entry():
    pages, articles = zip(
        *(make_page_and_article("bare divs", seed) for seed in range(12))
    )
    page = pages[3].replace(f"<h2>{make_text_line(3, 3)}</h2>", "<h2>News</h2>")
    assert extract_article(page, infer_wrapper(page, *pages)) == articles[3].replace(
        f"\n{make_text_line(3, 3)}\n", "\nNews\n"
    )


def test_article_in_duplicate_pages_is_not_treated_as_boilerplate():
    page, article = make_page_and_article("marked", 1)
    assert extract_article(page, infer_wrapper(*[page] * 9)) == article


def test_extracts_elements_missing_from_wrapper():
    pages, articles = zip(*(make_page_and_article("marked", seed) for seed in range(9)))
    wrapper = infer_wrapper(*pages)._replace(children=())
    assert tuple(extract_article(page, wrapper) for page in pages) == articles


def test_infers_complete_wrapper_for_large_menu(spark):
    menu = (
        "<ul>"
        + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(600))
        + "</ul>"
    )
    samples = [make_page_and_article("nameless classes", seed) for seed in range(24)]
    rows = [
        (f"https://big.example/{n}", page.replace(MENU, menu), article)
        for n, (page, article) in enumerate(samples)
    ]
    pages_df = spark.createDataFrame(
        rows, "url string, html string, article string"
    ).coalesce(2)
    assert_rows(
        html_extraction.extract_main_text(pages_df).select("url", "text"),
        [(url, text) for url, _, text in rows],
    )
    assert (
        html_extraction.format_wrapper(
            html_extraction.infer_wrappers(pages_df).first().wrapper
        ).count("<li>")
        == 600
    )


def test_infers_wrapper_per_host_and_preserves_edge_case_rows(spark):
    rows = [
        (f"https://{layout[:4]}.example/{seed}", *make_page_and_article(layout, seed))
        for seed in range(30)
        for layout in LAYOUTS
    ]
    long_page_blocks = [make_text_line(n, 9) for n in range(5000)]
    rows += [
        rows[0],
        (None, None, ""),
        ("::", "", ""),
        (None, "<p>" + "<p>".join(long_page_blocks), "\n\n".join(long_page_blocks)),
    ]
    pages_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["url", "html", "article"])
    )
    results = html_extraction.extract_main_text(
        add_conflicting_columns(pages_df, "text", "host", "wrapper")
    ).collect()
    assert len(results) == len(rows)
    assert all(
        (row.text, row.n_chars, row.host) == (row.article, len(row.article), "host")
        for row in results
    )
    assert html_extraction.extract_main_text(pages_df.limit(0)).collect() == []
    (table_host_row,) = (
        html_extraction.infer_wrappers(pages_df)
        .filter("host = 'tabl.example'")
        .collect()
    )
    assert (
        "<h1>#text</h1>((<p>#text</p>)*(<h2>#text</h2>)?)+</td>"
        in html_extraction.format_wrapper(table_host_row.wrapper)
    )


def test_article_query_on_sample_data(spark, data_root):
    expected = []
    for page in read_table(spark, data_root / "sf0.01", "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.page_articles(spark, data_root / "sf0.01"), expected)
