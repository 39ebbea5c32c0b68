"""Test that main text extraction recovers the exact article from synthetic page layouts."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktill.llm.main_text import ScoredPage, extract_main_text
from clicktill.llm.queries import page_articles
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_sorted, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News</a><li><a href='/c'>About</a></ul>"
LONG_TEXT = "a run of text that is far longer than any other on its page"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article>{article}
        <aside>{noise}</aside><section id=comments><article><p>{comment}</article></section>
        </article></main><footer>{noise}</footer>""",
    "named": """<div class="wrap sidebar-left"><div class="cookie-notice">{noise}</div>
        <div class="post post-{serial} category-{noise_word}">{article}<p class=ad>{noise}
        <form><label>{noise}</label></form></div>
        <div class=userComments><p>{comment}</div></div>""",
    "opaque": """<div class=c1>{links}</div><div class=c2><div class=c3>{article}</div>
        <div class=c4><p>{comment}</p></div></div><div class=c5>{noise}</div>""",
    "table": """<form><table><tr><td class=l>{links}<td class=m>{article}<td class=r>{comment}
        <tr><td class=b>{noise}</table></form>""",
}


def extract_single_page(page):
    return ScoredPage(page).article([], [])[0]


def test_host_consensus_selects_article_over_longer_comments(spark, scattered):
    rng, pages, articles = random.Random(13), [], []
    for page_id, (host, layout) in enumerate([*LAYOUTS.items()] * 12, 100):
        has_long_comment = page_id >= 140
        paragraphs = (
            f"{generate_text(rng, 20)} & <é>"
            for _ in range(1 if has_long_comment else 4)
        )
        blocks = [generate_text(rng, 4), *paragraphs]
        body = "".join(f"<p>\n {html.escape(block)}</p>" for block in blocks[1:])
        page = layout.format(
            article=f"<h1>{blocks[0]}</h1>{body}",
            links=LINKS,
            noise=generate_text(rng, 12),
            noise_word=generate_text(rng, 1),
            comment=generate_text(rng, 300 if has_long_comment else 10),
            serial=page_id,
        )
        pages.append(
            (
                page_id,
                f"https://{'WWW.' * has_long_comment}{host}.example:80/{page_id}",
                page,
            )
        )
        articles.append((page_id, "\n".join(blocks)))
    assert any(
        extract_single_page(page) != text
        for (_, _, page), (_, text) in zip(pages, articles)
    )
    assert (
        collect_sorted(
            extract_main_text(create_df(spark, PAGES_SCHEMA, pages)), "page_id", "text"
        )
        == articles
    )


def test_handles_multiple_layouts_per_host(spark):
    generic_layouts = [
        "<div>{links}</div><div>{article}</div><div><div>{comment}</div></div><div>{noise}</div>",
        "<div><div>{links}</div><div>{article}</div><div>{noise}</div></div>",
        "<div>{noise}</div><div class=k>{article}</div>",
    ]
    rng, pages, articles = random.Random(15), [], []
    for page_id, layout in enumerate(
        [*generic_layouts[:1] * 6, *generic_layouts, *LAYOUTS.values()] * 3
    ):
        blocks = [generate_text(rng, n_words) for n_words in (4, 30, 5, 40)]
        fillers = {
            name: generate_text(rng, 12)
            for name in ("noise", "noise_word", "comment", "serial")
        }
        article = "<h1>{}</h1><p>{}<p>{}<p>{}</p>".format(*blocks)
        pages.append(
            (
                page_id,
                "//mixed/",
                layout.format(article=article, links=LINKS, **fillers),
            )
        )
        articles.append((page_id, "\n".join(blocks)))
    assert (
        collect_sorted(
            extract_main_text(create_df(spark, PAGES_SCHEMA, pages)), "page_id", "text"
        )
        == articles
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text, 1 < 2", "just text, 1 < 2"),
        ("<P>a<B>b</b> <a href='x>y'>c</a><br>d", "ab c\nd"),
        ("<p>&amp;lt; &#233;&#x41;&nbsp;e", "&lt; éA e"),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>x --><p>a",
            "a",
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span><i style='display: none'>e</i>f",
            "af",
        ),
        ("<pre><span class=comment># kept</span></pre>", "# kept"),
        ("<p>a<ins class=adsbygoogle>b</ins>", "a"),
        (
            "<article><header><h1>T</h1>By us</header><section>long</section><p>b",
            "T\nlong\nb",
        ),
        (
            "<div><h1>T</h1><div class=body><p>some text<p>more</div></div>",
            "T\nsome text\nmore",
        ),
        ("<article><h2 id=social-life>H</h2><ul><li>a<li>b</ul>", "H\na\nb"),
        ("<article><p>a<table><tr><td>c<td>d", "a\nc\nd"),
        (
            "<div class=part>long text</div><div class=ad>x</div><div class=part>b",
            "long text\nb",
        ),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        ("<p>cut off <a href=", "cut off"),
        ("</div></b><p>a<script>never closed", "a"),
        ("<script src=x /><p>a<script/src=y>b</script c><noframes>d</noframes>e", "ae"),
        ("<!--><p>a<!-- b --!><p>c", "a\nc"),
        ("<div role=Navigation>a long menu</div><div>a</div>", "a"),
        ("<div><a name=top><p>one<p>two<p>three</div><div>x</div>", "one\ntwo\nthree"),
        ("<article><header><div><h2>T</h2>By us</div></header><p>text", "T\ntext"),
        ("<article><h1>T</h1><section><header><h2>S</h2></header><p>a", "T\nS\na"),
        ("<article><p>a<div class=comments-header><h3>Two comments</h3></div>", "a"),
        ("<article><p>a<table><tr class=header><th>H<tr><td>c", "a\nH\nc"),
        (
            "<article class=comments-open><h1>T</h1>a</article><div id=comments>long text",
            "T\na",
        ),
        ("<div class=sidebar-left><article><h1>T</h1>a</div><footer>long text", "T\na"),
        (
            "<article>a</article><div class=related><article><h1>T</h1></div><footer>long",
            "a",
        ),
        (
            "<form><div class=menu>m</div><div><h2>T</h2><p>some text</div></form>",
            "T\nsome text",
        ),
        (
            "<div class=content-sidebar-wrap><div>some text</div><div id=sidebar>s",
            "some text",
        ),
        (
            "<div class=header><h1>Site</h1></div><form>Sign up for our letter</form>",
            "",
        ),
        (
            "<div><h1>T</h1><div class=lead>a</div><div class=k>the long body",
            "T\na\nthe long body",
        ),
        (
            "<div><h1>T</h1><div class=k>the long body</div><div class=z>a",
            "T\nthe long body",
        ),
        (
            "<div><h1>T</h1><div>a</div><div>the long body</div><div>b",
            "T\na\nthe long body",
        ),
        (
            "<div><h1>T</h1><section id=a>a</section><section>the long body",
            "T\na\nthe long body",
        ),
        (f"{LINKS}<h1><a href=/>T</a></h1><p>a</p>{LINKS}", "T\na"),
        ("<p><a href=a>A</a> | <a href=b>B</a> | <a href=c>C</a><h1>T</h1>a", "T\na"),
        ("<p>a<p><a href=a>A</a>, <a href=b>B</a> or <a href=c>C</a>", "a\nA, B or C"),
        ("<p>a<p><a href=a>Source</a>", "a\nSource"),
        (f"<p>a</p>{LINKS}<p>b", "a\nHome\nNews\nAbout\nb"),
        (f"<article><h1>T</h1>{LINKS}", "T\nHome\nNews\nAbout"),
        (
            "<article><h1>T</h1>a<section><h2>Said</h2><article>a long reply</article>",
            "T\na",
        ),
        ("<article><h1>T</h1><div><article>the body", "T\nthe body"),
        ("<article><h1>T</h1>a<article>an update</article>", "T\na\nan update"),
        (
            "<article>a<div class=adslot>b</div><div id=topnav>c</div><p class=address>d",
            "a\nd",
        ),
        ("<article>a<div itemprop=comment>b</div><div aria-label=Advertisement>c", "a"),
        ("<article aria-label='How to bake cookies'>a", "a"),
        (
            "<article><h2 class=section-header>H</h2>a<h3 class=comments-title>Three",
            "H\na",
        ),
        (f"<article><h1>T</h1>a</article><div class=z>{LONG_TEXT}", "T\na"),
        (f"<article><h1>T</h1>a</article><section><article>{LONG_TEXT}", "T\na"),
        (f"<article><h1>T</h1>a</article><article><h2>Next</h2>{LONG_TEXT}", "T\na"),
        (f"<main>a</main><div class=z>{LONG_TEXT}", "a"),
        (f"<main></main><div class=z>{LONG_TEXT}", LONG_TEXT),
        ("<div role=main>text</div><div>noise</div>", "text"),
        (
            f"<div><div class=t><h1>T</h1></div><div class=k>{LONG_TEXT}",
            f"T\n{LONG_TEXT}",
        ),
        (f"<div class=t><h1>Site</h1></div><div class=k>{LONG_TEXT}", LONG_TEXT),
        (
            f"<div class=content>a<table><tr><td>{LONG_TEXT}<td>b</table>c",
            f"a\n{LONG_TEXT}\nb\nc",
        ),
        (
            f"<div><h1>T</h1><section id=a>{LONG_TEXT}</section><section id=b>b",
            f"T\n{LONG_TEXT}\nb",
        ),
        (
            f"<div><div class=t><h1>Site</h1></div><nav>m</nav><div class=k>{LONG_TEXT}",
            LONG_TEXT,
        ),
        (
            f"<div><div class=t><h1>Site</h1></div><div class=k><h2>T</h2>{LONG_TEXT}",
            f"T\n{LONG_TEXT}",
        ),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA", id="overlong references"
        ),
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_single_page(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'!-& pa", *"td tr li div svg script class=ad".split()])
    )
)
def test_malformed_html_yields_normalized_whitespace(fragments):
    text = extract_single_page("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


ELEMENTS = "article main section header nav div td h1 p ul li a".split()
NAMES = ["", " class=lead", " class=content", " class=ad", " href=x"]
TAGS = [
    tag for e in ELEMENTS for tag in (f"</{e}>", *(f"<{e}{attr}>" for attr in NAMES))
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.tuples(st.sampled_from(TAGS), st.integers(0, 3))))
def test_arbitrary_nesting_preserves_word_order_without_duplicates(segments):
    page = "".join(
        f"{tag} {'x' * k}{n} " if k else tag for n, (tag, k) in enumerate(segments)
    )
    positions = [int(word.lstrip("x")) for word in extract_single_page(page).split()]
    assert positions == sorted(set(positions))


def test_main_element_overrides_host_consensus():
    page = ScoredPage("<main>a</main>")
    assert page.article([], [container.path for container in page.scores]) == (
        "a",
        "body > main",
    )


def test_extracts_articles_from_sample_pages(spark, samples):
    sf_dir = samples / "sf0.01"
    expected = []
    for page_id, page in collect_sorted(
        spark.read.parquet(f"{sf_dir}/pages.parquet"), "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted(page_articles(spark, str(sf_dir)), "page_id", "text", "n_chars")
        == expected
    )


def test_handles_nulls_duplicate_rows_large_pages_and_conflicting_columns(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "//h/", None),
        (3, "no url", ""),
        (None, "//h/", "<p>b"),
    ]
    rows += [
        rows[3],
        (4, "//deep/", "<div>" * 20_000 + "c"),
        (5, "//long/", "<p>d" * 100_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "text", "host", "consensus", "voting_host"
    )
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == [
        (1, "a"),
        (2, ""),
        (3, ""),
        (4, "c"),
        (5, "\n".join("d" * 100_000)),
        (None, "b"),
        (None, "b"),
    ]


def test_handles_empty_input(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []
