"""Test main text extraction on synthetic sites with known article text."""

import html
import math
import random
import re

import pytest

from starlode.llm.style_tree import (
    PruningSettings,
    extract_main_text,
    build_site_style_trees,
)
from tests.helpers import read_non_null_rows
from tests.llm.corpora import words
from tests.llm.plain_style_tree import reference_extract_texts

# Standalone pages, most with deliberately malformed HTML, mapped to their expected main text.
PAGES = {
    None: "",
    "": "",
    "no markup at all": "no markup at all",
    "<p>a &amp; b &lt;i&gt; &#233;&#x41;&nbsp;c &amp;amp;": "a & b <i> éA c &amp;",
    "<p>  un<b>bro</b>ken \n\t word<br>next</p><p></p><p>last": "unbroken word next last",
    "<script>x='</p><p>no'</script><style>p{}</style><title>no</title>yes<!-- <p>no -->": "yes",
    "<p title='a > b'>1 < 2</p><img alt=\"x>y\"></div></p>done<script>cut off": "1 < 2 done",
    "<header>h</header><nav><ul><li>m</ul></nav><p>text<aside>s</aside><footer>f": "text",
    "<div>outside</div><article><h1>T</h1><p><b>x<br><p>y</article><div>outside": "T x y",
    "<main>a<div class='ad-slot'>buy</div><form>q<button>go</button></form>b</main>": "a b",
    "<article>post</article><section id=comments><article>reply</article></section>": "post",
    "<div id=post>post</div><div class=userComments><article>reply</article></div>": "post",
    "<form><div class='has-sidebar'><article>wrapped</article></div></form>": "wrapped",
    "<div class=header-ad>x</div><div class='read shadow'>kept</div><p hidden>x": "kept",
    "<table><tr><td>a<td>b<tr><td>c</table><UL><LI>d<LI>e</UL>": "a b c d e",
    f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \ufffd",
    "<article></article><div class=ad>buy this now</div>": "",
    "<p><a href=/>only a link</a>": "only a link",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "long " * 200_000: " ".join(["long"] * 200_000),
}

# Common layouts with misleading tags, classes or IDs. The main text is ``a`` and ``b``; ``c`` is short.
LAYOUTS = [
    "<div class=content-sidebar-wrap><main><article><p>{a}<p>{b}</article></main><aside>{c}",
    "<article class='post comments-open'><p>{a}<p>{b}</article><div class=comment-list>{b}{a}",
    "<article><p>{a}<section id=social-impact><p>{b}</section><div class=share-bar>{c}</article>",
    "<div><p>{a}<p>{b}</div><div><article><a href=/next>{c}</a></article></div>",
    "<div><div><h1>{a}</h1></div><div>{c}</div><div><p>{b}</div></div>",
]


def table(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.selectExpr(
        "*", "'other' AS text", "'other' AS host", "'other' AS nodes"
    )


def texts(spark, rows, settings=PruningSettings()):
    return dict(extract_main_text(table(spark, rows), settings).drop("url").collect())


def make_unlabeled_page(page_number, paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    return (
        "<div><ul><li><a href=/>Home</a><li>Archive</ul></div>"
        f"<div>{''.join(f'<p>{paragraph}</p>' for paragraph in paragraphs)}<div>Tell a friend</div></div>"
        f"<div>Offer of the day: {'tea' if page_number % 2 else 'jam'}</div>"
        f"<div>Visitor {page_number} since 1999</div>"
    )


def test_extracts_main_text_from_standalone_pages(spark):
    rows = [
        (i, None if i % 2 else f"http://h{i}.test/", page)
        for i, page in enumerate(PAGES)
    ]
    assert texts(spark, rows) == dict(enumerate(PAGES.values()))


def test_entropy_removes_boilerplate_without_markup_hints(any_session):
    rng = random.Random(1)
    bodies = [
        ["Summary", *(" ".join(words(rng, 20)) for _ in range(1 + n % 3))]
        for n in range(60)
    ]
    bodies[40:] = [bodies[0]] * 20
    rows = [
        (n, f"https://Big.test:80/{n}", make_unlabeled_page(n, body))
        for n, body in enumerate(bodies)
    ]
    rows.append((60, "https://other.test/", make_unlabeled_page(0, ["alone"])))
    actual = texts(any_session, rows, PruningSettings(use_markup=False))
    assert actual.pop(60).startswith("Home Archive alone Tell a friend")
    assert actual == {i: " ".join(body) for i, body in enumerate(bodies)}


def test_removes_boilerplate_from_small_section_of_large_host(any_session):
    rng = random.Random(2)
    bodies = [" ".join(words(rng, 20)) for _ in range(1004)]
    section_pages = [
        f"<div class=jobs>{make_unlabeled_page(n, [bodies[n]])}</div>" for n in range(4)
    ]
    pages = [*section_pages, *(f"<div><p>{body}</div>" for body in bodies[4:])]
    rows = [(n, f"https://big.test/{n}", page) for n, page in enumerate(pages)]
    assert texts(any_session, rows) == dict(enumerate(bodies))


def make_synthetic_sites():
    """Return rows and expected texts for five pages per layout and five near-duplicate pages."""
    rng, rows, expected = random.Random(3), [], []
    for host, layout in enumerate(LAYOUTS):
        for _ in range(5):
            a, b, c = (" ".join(words(rng, n)) for n in (8, 60, 6))
            rows.append(
                (len(rows), f"http://h{host}.test/", layout.format(a=a, b=b, c=c))
            )
            expected.append(f"{a} {b}")
    for author in words(rng, 5):
        rows.append(
            (
                len(rows),
                "http://again.test/",
                f"<div>By {author}</div><div><p>{b}</div>",
            )
        )
        expected.append(f"By {author} {b}")
    return rows, dict(enumerate(expected))


def test_preserves_articles_despite_misleading_markup_and_near_duplicates(spark):
    rows, expected = make_synthetic_sites()
    assert (
        texts(spark, rows)
        == expected
        == reference_extract_texts(rows, PruningSettings())
    )


@pytest.mark.parametrize("use_markup, least_share", [(True, 1), (False, 0.85)])
def test_extracts_articles_from_stored_pages_with_and_without_markup_hints(
    spark, data_dir, use_markup, least_share
):
    def extract_article(page):
        inner_text = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return " ".join(html.unescape(inner_text).split())

    rows = read_non_null_rows(data_dir, "pages", "page_id", "url", "html")
    actual = texts(spark, rows, PruningSettings(use_markup=use_markup))
    assert actual == reference_extract_texts(
        rows, PruningSettings(use_markup=use_markup)
    )
    n_correct = sum(
        actual[page_id].split() == extract_article(page).split()
        for page_id, _, page in rows
    )
    assert n_correct >= least_share * len(rows)


def test_node_importance_matches_hand_computed_values(spark):
    pages = [
        "<div><p>same<p>a</div>",
        "<div><p>same<p>b</div>",
        "<div><h1>same<p>c</div>",
    ]
    rows = [(i, "http://h.test/", page) for i, page in enumerate(pages)]
    (node,) = build_site_style_trees(table(spark, rows)).where("path != 0").collect()
    assert (node.n_pages, node.n_styles) == (3, 2)
    assert node.presentation == pytest.approx(
        -sum(p * math.log(p, 3) for p in (1 / 3, 2 / 3))
    )
    assert node.content == pytest.approx(1 - 1 / 4)
    assert node.information == pytest.approx(2 * node.content)


def test_preserves_article_when_host_has_only_duplicate_pages(spark):
    rows = [(None, "http://h.test/", "<nav>menu</nav><div><p>the same</p></div>")] * 5
    assert [row.text for row in extract_main_text(table(spark, rows)).collect()] == [
        "the same"
    ] * 5


def test_empty_input(spark):
    assert texts(spark, []) == {}
