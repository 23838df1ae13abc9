from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.html_blocks import FEATURES, extract_text_blocks
from starload.llm.main_text import TreeNode, extract_main_text, fit_block_tree
from tests.llm.corpora import random_words, with_conflicting_columns


def feature(html: str, name: str) -> dict[str, float]:
    return {
        text: values[FEATURES.index(name)]
        for text, *values in extract_text_blocks(html)
    }


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return (html, main text) for a page with no semantic markup.

    Only block length, link density and neighbouring blocks identify the main text.
    """
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(random_words(rng, rng.randint(min_words, max_words)))

    menu = [f'<a href="/">{make_text(1, 3)}</a>' for _ in range(3)]
    main = [make_text(3, 6), make_text(30, 60), make_text(3, 6), make_text(30, 60)]
    blocks = [*menu, make_text(3, 6), *menu, *main, *menu, make_text(3, 6)]
    return "".join(f"<div>{block}</div>" for block in blocks), "\n".join(main)


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a <b>b</b>c<br>d\n&nbsp; e<p> &amp;lt; &#233;&copy</p>",
            ["a bc d e", "&lt; é©"],
        ),
        ('<title>t</title><script>x="</p><p>y"</SCRIPT ><style>p{}</style>z', ["z"]),
        ("<!DOCTYPE html><!-- <p>no --><p title='a>b'>1 < 2<!-- open", ["1 < 2"]),
        (
            "<ul><li>one<li>two</ul></div></p>three<table><td>4<td>5",
            ["one", "two", "three", "4", "5"],
        ),
        (
            '<p hidden>no<p style="display: none">no</p><svg/>yes<button>no</button>',
            ["yes"],
        ),
        (
            "<div><span>in<div>ner</span>most</div></div>end<p",
            ["in", "ner", "most", "end"],
        ),
        ("<p>&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["� A"]),
    ],
    ids=range(7),
)
def test_splits_html_into_plain_text_blocks(html, texts):
    assert [block[0] for block in extract_text_blocks(html)] == texts


def test_block_includes_neighbour_features():
    blocks = extract_text_blocks(
        '<li><a href="/">Home</a></li><p>ab <a href="/">cd</a></p><p>x y z</p>'
    )
    assert blocks[1][:7] == ("ab cd", 2, 0.5, 1, 1.0, 3, 0.0)


def test_flags_boilerplate_unless_it_wraps_the_page():
    html = (
        '<body class="sidebar"><form><header>site</header><div class="has-sidebar"><article>'
        '<header><h1>title</h1></header><p>a long enough text</p><div class="adSlot">buy</div>'
        '</article><div id="comments"><article>reply</article></div></div></form>'
    )
    assert feature(html, "in_furniture") == {
        "site": 1,
        "title": 0,
        "a long enough text": 0,
        "buy": 1,
        "reply": 1,
    }


def test_main_content_is_container_with_most_text():
    html = "<div>note</div><div><h1>title</h1><p>some more words</p><p>and others</p></div>"
    assert list(feature(html, "in_core").values()) == [0, 1, 1, 1]


def test_titled_text_outranks_longer_text_but_teaser_does_not():
    titled = "<h1>title</h1><p>two words</p>"
    long = "<div><p>one two three four five</p></div>"
    assert feature(f"<div>{titled}</div>{long}", "in_core")["two words"]
    assert not feature(f"<article>teaser</article>{long}", "in_core")["teaser"]


def extract_main_text_by_markup(html: str) -> list[str]:
    in_core = feature(html, "in_core")
    is_boilerplate = feature(html, "in_furniture")
    return [text for text in in_core if in_core[text] and not is_boilerplate[text]]


@pytest.mark.parametrize(
    "layout",
    [
        '<div role="main">{story}</div><div>{other} {other} {other}</div>',
        "<main><article>{story}</article><div>{other}</div></main>",
        "<article>{story}<h2>3 Comments</h2><p>{other}</p></article>",
        "<article>{story}<article>{other}</article></article>",
        '<div>{story}<div><p>{other}</p><a href="#">Reply</a></div>'
        '<div><p>so true</p><p><a href="#">Reply</a></div></div>',
        '<main>{story}<ol class="commentlist"><li>{other}</ol></main>',
        '<article>{story}<ins class="adsbygoogle">{other}</ins></article>',
        '<article>{story}<div aria-label="Advertisement">{other}</div></article>',
        "<article>{story}<cookie-banner>{other}</cookie-banner></article>",
        '<div class="sidebar-right">{story}</div><div id="comments">{other}</div>',
        "<table><tr><td>{story}<tr><td>small print</table>",
        "<div>{other} {other} {other}</div><div>{story}</div>",
        "{story}<p>&copy; someone",
    ],
)
def test_markup_separates_article_from_longer_surrounding_text(layout):
    text = " ".join(["word"] * 40)
    boilerplate = " ".join(["other"] * 90)
    html = layout.format(story=f"<h1>title</h1><p>{text}</p>", other=boilerplate)
    assert extract_main_text_by_markup(html) == ["title", text]


def test_keeps_article_content_that_resembles_boilerplate():
    html = (
        '<article><h1>title</h1><h2 id="legal-issues">Legal issues</h2><p class="commentary">a '
        '<span class="comment"># b</span><span class="ad">buy</span> c<h2>Related</h2><p>teaser'
        "<h2>Outlook</h2><p>d</article>"
    )
    assert extract_main_text_by_markup(html) == [
        "title",
        "Legal issues",
        "a # b c",
        "Outlook",
        "d",
    ]


@pytest.mark.parametrize(
    "html",
    [
        '<h1><a href="/">logo</a></h1><h1>title</h1><p>some more words',
        '<div><h1><a href="/">logo</a></h1></div><div><h2>title</h2><p>some more words</div>',
        '<h1>logo</h1><article><h1><a href="/a">title</a></h1><p>some more words</article>',
        "<h1>title</h1><article><h2>first part</h2><p>some more words</article>",
    ],
)
def test_detects_exactly_one_title_per_page(html):
    assert [
        text for text, is_title in feature(html, "is_title").items() if is_title
    ] == ["title"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;#!-ap", "<a href>", "<li>", "</p>", "<script"])
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(parts):
    for text, num_words, link_density, *_ in extract_text_blocks("".join(parts)):
        assert text == " ".join(text.split())
        assert num_words > 0 and 0 <= link_density <= 1


@pytest.mark.parametrize(
    "part",
    [
        "<div>x",
        "<b>x</p>",
        "<a b='",
        "<",
        "</",
        "<p a=",
        "<h1 class=no-",
        "<article>x",
        "<nav><h1>x",
        "<div><h2>Comments",
        "<div><a href>Reply",
    ],
)
def test_parses_pathological_html_in_linear_time(part):
    assert len(extract_text_blocks(part * 50_000)) <= 50_000


def test_tree_learns_neighbour_features_and_generalizes_to_unseen_pages(spark):
    pages = [unmarked_page(seed) for seed in range(80)]
    tree = fit_block_tree(
        spark.createDataFrame([*pages[:40], (None, None)], "html string, text string")
    )
    holdout_df = spark.createDataFrame(pages[40:], "html string, expected string")
    rows = extract_main_text(holdout_df, tree, ["expected"]).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def test_returns_one_row_per_input_row_for_edge_cases(spark):
    tree = TreeNode("link_density", 0.5, True, False)
    long_html = "<p>😀 word</p>" * 50_000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", '<a href="/">x</a>'),
        *[(4, "u", long_html)] * 2,
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    actual = extract_main_text(pages.withColumn("text", pages.url), tree).collect()
    expected_long_row = (4, "u", "\n".join(["😀 word"] * 50_000), 349_999)
    assert Counter(map(tuple, actual)) == Counter(
        [
            (1, "u", "", 0),
            (2, None, "", 0),
            (None, "u", "", 0),
            expected_long_row,
            expected_long_row,
        ]
    )
    assert extract_main_text(pages.limit(0), tree).count() == 0


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(spark.createDataFrame([], "html string, text string"))
