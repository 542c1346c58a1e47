"""Tests for HTML parsing, the linear-chain CRF and text extraction from unseen layouts. All pages are synthetic."""

import itertools

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.builders import (
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tickerloom.llm.crf import LinearChainCRF, LabelledSequences, fit_crf
from tickerloom.llm.html_blocks import Page
from tickerloom.llm.html_extraction import extract_main_text, fit_extractor, main_text
from tickerloom.llm.page_labels import bootstrap_labels

ARTICLE_BLOCKS = [
    "The bridge reopens",
    "After two years of repairs the old bridge reopened on Monday, and the first to cross were children.",
    "Not everyone came.",
    "The council expects traffic in the town centre to fall by a third, but shop owners doubt that it will help them.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1><p>{ARTICLE_BLOCKS[1]}<p>{ARTICLE_BLOCKS[2]}<p>{ARTICLE_BLOCKS[3].replace('council', '<a href=/c>council</a>')}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/s>Sport</a></ul>"
COMMENT_HTML = "<p>I have lived here for forty years and never thought I would see the day, well done to all involved.</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1></header><nav>{NAV_LINKS_HTML}</nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under news</footer></article>
        <section id=comments><article>{COMMENT_HTML}</article></section></main><aside>{COMMENT_HTML}</aside>""",
    "classes": f"""<div class=cookie-banner>We use cookies to improve our site.</div><div id=topNav>{NAV_LINKS_HTML}</div>
        <div class="page has-sidebar"><div class=post-body>{ARTICLE_HTML}<div class=ad>Buy shoes today.</div></div>
        <div class=sidebar>{COMMENT_HTML}</div></div><div id=footer>All rights reserved.</div>""",
    "nameless": f"<div>{NAV_LINKS_HTML}</div><div><div class=x1>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>&copy; The Daily</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><a href=/b>Buy shoes</a></table><p>&copy; The Daily</p>",
    "one form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div><footer>Imprint</footer></form>",
    "many comments": f"<article>{ARTICLE_HTML}<div class=comment-list>{COMMENT_HTML * 30}</div><form>{COMMENT_HTML}</form></article>",
    "article header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}<div hidden>Unseen.</div></article>",
    "nameless comments": f"<main><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 2}</div></main>",
    "bare": ARTICLE_HTML,
}

HEADLINES = {
    "h1": ARTICLE_HTML,
    "h2": ARTICLE_HTML.replace("h1>", "h2>"),
    "none": ARTICLE_HTML.partition("</h1>")[2],
}
MISLEADING_LAYOUTS = [
    "<div class=has-sticky-header><article>{}</article></div>",
    "<article class='post has-comments'>{}</article>",
    "<div class=overflow-hidden><article>{}</article></div>",
    "<article class=tag-social>{}</article>",
    "<div class=no-ads>{}</div>",
    "<main class=with-sidebar><div>{}</div></main>",
    "<article title='the hidden cost'>{}</article>",
]
UNMARKED_BOILERPLATE = [
    f"<div class=comentarios>{COMMENT_HTML}</div>",
    f"<section id=kommentare><h3>Kommentare</h3>{COMMENT_HTML * 3}</section>",
    f"<div><h3>Your views</h3>{f'<div><div>Ann</div>{COMMENT_HTML}</div>' * 4}</div>",
    f"<div>{COMMENT_HTML * 2}</div>",
    "<div class=publicidad>Compre zapatos hoy y ahorre la mitad.</div>",
    "<div class=publicidad><p>Compre zapatos hoy y ahorre la mitad.</p></div>",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [" ".join(random_words(seed, 30)) for seed in range(5)]
    pages = [
        (f"<nav><a href=/>{text[:9]}</a></nav><article><p>{text}</p></article>",)
        for text in texts
    ]
    return fit_extractor(
        bootstrap_labels(
            make_df(spark, "html string", [*pages, (None,), ("",), ("<br>",)])
        )
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<title>T</title><script>a='</p><p>x'</script><STYLE>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p>a<b>b</b>\n  c&amp;d &lt;p&gt; &#233;&eacute;&amp;amp;<p>next",
            ["ab c&d <p> éé&amp;", "next"],
        ),
        (
            "<div title='a>b'>1 < 2<br>same<br> <br/>new</div></span></div>tail<p",
            ["1 < 2 same", "new", "tail"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><svg/>e<script>never closed",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p title='is hidden; display:none'>c<div aria-hidden=true><p>d",
            ["c"],
        ),
        ("<div>" * 50_000 + "deep &#" + "9" * 5_000 + ";", ["deep �"]),
    ],
    ids=range(6),
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for _ in range(20):
        emissions, transitions, is_adjacent = (
            rng.normal(size=7),
            rng.normal(size=(2, 2, 2)),
            rng.integers(2, size=7),
        )
        best_labels = max(
            itertools.product([0, 1], repeat=7),
            key=lambda labels: emissions @ labels
            + transitions[is_adjacent[1:], labels[:-1], labels[1:]].sum(),
        )
        crf = LinearChainCRF(
            dict(zip("abcdefg", emissions.tolist())), transitions.tolist()
        )
        assert crf.decode(list("abcdefg"), is_adjacent.tolist()) == list(best_labels)


def test_crf_learns_that_adjacent_items_share_labels():
    labels = np.tile([1, 1, 1, 0, 0, 0], 30)
    features = np.tile([0, 2, 2, 1, 2, 2], 30)
    sequences = LabelledSequences(
        np.array([180]),
        features == 2,
        labels,
        np.arange(180),
        features,
        ["on", "off", "?"],
    )
    crf = fit_crf(sequences)
    assert crf.decode([["off"], ["?"], ["on"], ["?"]], [False, True, False, True]) == [
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model).split("\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize("headline", HEADLINES)
@pytest.mark.parametrize(
    "surroundings",
    ["{}", f"<nav>{NAV_LINKS_HTML}</nav>{{}}<footer>All rights reserved.</footer>"],
)
def test_extracts_article_despite_misleading_attributes_and_unmarked_boilerplate(
    model, headline, surroundings
):
    article_html = HEADLINES[headline]
    expected_text = "\n".join(ARTICLE_BLOCKS[headline == "none" :])
    pages = [template.format(article_html) for template in MISLEADING_LAYOUTS]
    for boilerplate in UNMARKED_BOILERPLATE:
        pages += [
            f"<article>{article_html}{boilerplate}</article>",
            f"<main><div class=texto>{article_html}</div>{boilerplate}</main>",
        ]
    pages += [
        f"<article>{article_html.replace('<p>Not', boilerplate + '<p>Not')}</article>"
        for boilerplate in UNMARKED_BOILERPLATE[-2:]
    ]
    assert [
        page
        for page in pages
        if main_text(surroundings.format(page), model) != expected_text
    ] == []


def test_malformed_html_yields_subset_of_parsed_blocks(model):
    fragments = "<p> </p> <div> </div> <h1> <article> </article> <li> <td> <a/href=x> </a> <hr> <p/hidden> word. é".split()
    for sample in np.random.default_rng(0).choice(fragments, (500, 30)):
        markup = "".join(sample)
        assert set(main_text(markup, model).splitlines()) <= {
            block.text for block in Page(markup).blocks
        }


def test_handles_null_duplicate_and_very_long_pages(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, f"<article>{ARTICLE_HTML * 5_000}"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, "page_id int, html string", rows)),
        model,
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (3, ""),
        (3, ""),
        (4, "\n".join(ARTICLE_BLOCKS * 5_000)),
    ]
    assert preserves_conflicting_columns(extracted_df.drop("text").collect())


def test_training_on_large_pages_uses_crawled_text(spark):
    large_page_df = make_df(
        spark,
        "html string",
        [(f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML * 1_000}",)],
    )
    labelled_df = bootstrap_labels(large_page_df, n_layouts=300)
    assert (
        labelled_df.filter("main_text LIKE '%lorem%'").isEmpty()
        and labelled_df.join(large_page_df, "html").count() == 1
    )
    extracted_df = extract_main_text(large_page_df, fit_extractor(labelled_df))
    assert collect_sorted_rows(extracted_df, "text") == [
        ("\n".join(ARTICLE_BLOCKS * 1_000),)
    ]


def test_model_trained_on_empty_input_extracts_nothing(spark):
    empty_df = make_df(spark, "html string, main_text string", [])
    untrained_model = fit_extractor(empty_df)
    assert (
        extract_main_text(empty_df, untrained_model).isEmpty()
        and main_text(ARTICLE_HTML, untrained_model) == ""
    )
