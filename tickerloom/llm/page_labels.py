"""Generate labelled training pages from an unlabelled crawl.

Pages with an ``<article>`` element can be labelled directly from their markup. A model trained only
on those would overfit to that tag, so words from the crawl are also rendered in synthetic layouts,
from semantic markup to plain tables, where the main text is known by construction. Elements in these
layouts have conventional, random or misleading class names, or none at all.
"""

from __future__ import annotations

import html
import math
import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tickerloom.llm.frames import stage
from tickerloom.llm.html_blocks import HEADINGS, Page
from tickerloom.operators.columns import require_columns

_FILLER_WORDS = "lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor.".split()

# Elements that appear between article paragraphs, as (container tag, item tag).
_EMBEDDED_TAG_PAIRS = (
    ("ul", "li"),
    ("ol", "li"),
    ("blockquote", "p"),
    ("div", "pre"),
    ("table", "td"),
    ("figure", "figcaption"),
)
_PLAIN_TAGS = frozenset(["blockquote", "li", "ol", "p", "pre", "ul", *HEADINGS])

# Common CSS class names for each page region.
_CLASS_NAMES = {
    "content": "article body content entry main post story text".split(),
    "advert": "ad ads adsbygoogle advert advertisement adverts banner promo sponsor sponsored".split(),
    "comments": "comment comments discussion disqus replies reply respond responses".split(),
    "footer": "contentinfo copyright foot footer".split(),
    "form": "login newsletter search signup subscribe".split(),
    "header": "header masthead toolbar topbar".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social tags".split(),
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup".split(),
    "sidebar": "aside complementary recommended related side sidebar widget".split(),
}


def sample_pages(pages: DataFrame, max_pages: int, pick_by: str = "html") -> DataFrame:
    """Sample the ``max_pages`` pages with the smallest ``key`` (a hash of ``pick_by``), then drop those without HTML.

    Only the keys are ranked, so no single task collects the pages themselves. Sampling by an ID
    column also avoids an extra scan of the HTML.
    """
    keyed = pages.withColumn("key", xxhash64(pick_by))
    max_key = (
        keyed.select("key")
        .distinct()
        .orderBy("key")
        .limit(max_pages)
        .agg(F.max("key"))
        .first()[0]
    )
    return stage(
        keyed.filter((col("key") <= lit(max_key)) & (col("html") != "")).dropDuplicates(
            ["key"]
        )
    )


def bootstrap_labels(
    pages: DataFrame,
    pick_by: str = "html",
    max_pages: int = 100,
    n_layouts: int = 2_400,
) -> DataFrame:
    """Generate ``html`` and ``main_text`` rows from a sample of at most ``max_pages`` pages of any size.

    The result contains the sampled pages with exactly one plain ``<article>``, plus about ``n_layouts``
    synthetic pages. Filler text is used only when the source page has no words.
    """
    require_columns(pages, "html", pick_by)
    sample = sample_pages(pages.select(*sorted({"html", pick_by})), max_pages, pick_by)
    if sample.isEmpty():
        sample = pages.sparkSession.range(1).select(
            lit("").alias("html"), col("id").alias("key")
        )
    layouts_per_page = math.ceil(n_layouts / sample.count())

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            if labelled := list(
                _generate_labelled_pages(
                    row["html"], random.Random(row["key"]), layouts_per_page
                )
            ):
                yield pa.record_batch(list(zip(*labelled)), names=["html", "main_text"])

    return stage(sample.mapInArrow(label_batches, "html string, main_text string"))


def _generate_labelled_pages(
    markup: str, rng: random.Random, n_layouts: int
) -> Iterator[tuple[str, str]]:
    page = Page(markup)
    articles = [element for element in page.elements if element.tag == "article"]
    descendants = [
        element
        for element in page.elements
        if "article" in element.ancestry and element.tag != "article"
    ]
    if len(articles) == 1 and all(
        element.tag in _PLAIN_TAGS and not element.words for element in descendants
    ):
        yield markup, "\n".join(
            block.text for block in page.blocks if "article" in block.element.ancestry
        )
    words = [
        word
        for block in page.blocks
        for word in block.text.replace("©", "").split()
        if len(word) < 40
    ]
    yield from (
        _SyntheticLayout(words or _FILLER_WORDS, rng).page() for _ in range(n_layouts)
    )


class _SyntheticLayout:
    """A random article page whose regions use semantic tags, common or random class names, or no markers."""

    def __init__(self, words: list[str], rng: random.Random):
        self._words = words
        self._chance = rng
        self._main = []
        styles = ["tags", "names", "foreign", "nameless"]
        self._styles = rng.choice(
            [styles, styles, styles, *[[style] for style in styles]]
        )
        class_attr = f'class="{self._foreign()}"'
        class_templates = [
            f"<p {class_attr}>{{}}</p>",
            f"<div {class_attr}>{{}}</div>",
            f"<div {class_attr}><p>{{}}</div>",
        ]
        self._paragraph = rng.choice(
            ["<p>{}</p>"] * 8 + ["<div>{}</div>", "<div><p>{}</div>", *class_templates]
        )
        self._most_words = rng.choice([15, 30, 30, 60, 120])
        self._clutter = rng.choice([0.1, 0.3, 0.55, 0.55])

    def page(self) -> tuple[str, str]:
        """Generate the HTML and its main text. A few pages have no main text, and many have little boilerplate."""
        if self._happens(0.03):
            self._styles = ["tags"]
            return (
                "".join(
                    [
                        self._menu(),
                        *self._some(self._notice, self._sidebar, self._footer),
                    ]
                ),
                "",
            )
        columns = [self._content(), *self._some(self._sidebar, self._advert)]
        self._chance.shuffle(columns)
        if self._happens(0.1):
            rows = [[self._text(1, 6)], columns, [f"&copy; {self._text(2, 10)}"]]
            columns = [
                "<table>",
                *["<tr><td>" + "<td>".join(cells) for cells in rows],
                "</table>",
            ]
        elif self._happens(0.4):
            columns = [self._part("main", "content", "".join(columns))]
        above = self._some(self._notice, self._masthead, self._menu, self._advert)
        below = self._some(self._comments, self._form, self._footer, self._notice)
        body = "".join([*above, *columns, *below])
        if self._happens(0.2):
            body = self._part("form", "content", body)
        return f"<html><body>{body}</body></html>", "\n".join(self._main)

    def _content(self) -> str:
        headline = (
            self._main_block(self._chance.choice(["h1", "h1", "h2"]), 2, 12)
            if self._happens(0.75)
            else ""
        )
        structure = self._chance.choice(["flat", "flat", "flat", "body", "sections"])
        if headline and self._happens(0.25):
            intro = self._main_block("p", 5, 25) if self._happens(0.4) else ""
            headline = self._part("header", "content", headline + intro)
        elif self._happens({"flat": 0, "body": 0.3, "sections": 0.6}[structure]):
            headline += self._main_block("p", 5, 30)
        n_sections = self._chance.choice([1, 1, 2, 3])
        sections = [
            self._section(structure == "sections" or i > 0) for i in range(n_sections)
        ]
        if structure == "sections":
            section_template = self._chance.choice(
                ["<section>{}</section>", self._part("section", "content", "{}")]
            )
            sections = map(section_template.format, sections)
        text = "".join(sections)
        text = headline + (
            self._part("div", "content", text) if structure == "body" else text
        )
        text += "".join(
            self._some(
                self._advert, self._menu, self._comments, self._tag_line, self._form
            )[:2]
        )
        if self._happens(0.1):
            return text
        article = self._part(
            self._chance.choice(["article", "article", "main"]), "content", text
        )
        return "".join(
            [article, *self._some(self._menu, self._comments, self._teasers)]
        )

    def _section(self, has_heading: bool) -> str:
        parts = (
            [self._main_block(self._chance.choice(["h2", "h3"]), 1, 8)]
            if has_heading
            else []
        )
        for i in range(self._chance.choice([1, 2, 2, 3, 3, 3, 4, 5])):
            if i and self._happens(0.1):
                parts.append(
                    self._chance.choice(
                        [self._advert, self._advert, self._menu, self._form]
                    )()
                )
            parts.append(
                self._paragraph.format(
                    self._main_text(2, self._most_words, sentence=True)
                )
            )
            if self._happens(0.12):
                container_tag, item_tag = self._chance.choice(_EMBEDDED_TAG_PAIRS)
                items = [
                    self._main_block(item_tag, 1, 14)
                    for _ in range(self._chance.randint(1, 4))
                ]
                class_attr = (
                    f' class="{self._foreign()}"' if self._happens(0.25) else ""
                )
                parts.append(
                    f"<{container_tag}{class_attr}>{''.join(items)}</{container_tag}>"
                )
            elif self._happens(0.04):
                parts.append(
                    self._main_block(self._chance.choice(["blockquote", "pre"]), 3, 20)
                )
        return "".join(parts)

    def _main_block(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self._main_text(min_words, max_words, sentence=tag == 'p' or self._happens(0.2))}</{tag}>"

    def _main_text(self, min_words: int, max_words: int, sentence: bool) -> str:
        fragments = [self._text(min_words, max_words, sentence)]
        if has_link := self._happens(0.12):
            fragments.insert(0, self._text(1, 3))
        self._main.append(html.unescape(" ".join(fragments)))
        return ('<a href="#">{}</a> {}' if has_link else "{}").format(*fragments)

    def _masthead(self) -> str:
        site_name = self._link(3) if self._happens(0.6) else self._text(1, 3)
        tagline = f"<p>{self._text(2, 9)}</p>" if self._happens(0.5) else ""
        title = self._chance.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(site_name)
        return self._part("header", "header", title + tagline)

    def _menu(self) -> str:
        links = [
            self._link(self._chance.choice([2, 9]))
            for _ in range(self._chance.randint(2, 5))
        ]
        link_list = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        if self._happens(0.1):
            return link_list
        return self._part(
            "nav", "menu", self._chance.choice([link_list, " | ".join(links)])
        )

    def _notice(self) -> str:
        text = " ".join([self._text(6, 30, sentence=True), *self._some(self._link)])
        return self._part(
            "dialog",
            "notice",
            self._maybe_paragraph(text) + "".join(self._some(self._button)),
        )

    def _advert(self) -> str:
        ad_body = self._maybe_paragraph(
            self._link(10) if self._happens(0.3) else self._text(3, 20, sentence=True)
        )
        label = (
            f"<{(tag := self._chance.choice(['h4', 'p']))}>{self._text(1, 2)}</{tag}>"
            if self._happens(0.2)
            else ""
        )
        return self._part("aside", "advert", label + ad_body)

    def _sidebar(self) -> str:
        paragraphs = [
            f"<p>{self._text(5, 40, sentence=True)}</p>"
            for _ in range(self._chance.randint(0, 3))
        ]
        return self._part(
            "aside",
            "sidebar",
            "".join([*self._some(self._caption), *paragraphs, *self._some(self._menu)]),
        )

    def _comments(self) -> str:
        wrapper = self._part(self._chance.choice(["article", "div"]), "comments", "{}")
        with_author = wrapper.format("<div>{}</div><p>{}</p>")
        post_template = self._chance.choice(
            ["<p>{1}</p>", wrapper.format("<p>{1}</p>"), with_author, with_author]
        )
        make_author = self._link if self._happens(0.4) else lambda: self._text(1, 4)
        n_posts = self._chance.choice([1, 1, 2, 2, 3, 4, 12])
        as_list = self._happens(0.15)
        posts = [
            post_template.format(make_author(), self._text(3, 40, sentence=True))
            for _ in range(n_posts)
        ]
        thread = f"<ol><li>{'<li>'.join(posts)}</ol>" if as_list else "".join(posts)
        return self._part(
            "div", "comments", (self._caption() if self._happens(0.5) else "") + thread
        )

    def _teasers(self) -> str:
        texts = [
            f"<p>{self._text(5, 20, sentence=True)}</p>"
            for _ in range(self._chance.randint(1, 3))
        ]
        teasers = "".join(
            f"<article><h3>{self._link(6)}</h3>{text}</article>" for text in texts
        )
        return self._part("aside", "sidebar", teasers) if self._happens(0.5) else ""

    def _form(self) -> str:
        fields = (
            f"<label>{self._text(1, 2)}</label><input>{self._button()}"
            if self._happens(0.7)
            else ""
        )
        form = f"<form><p>{self._text(3, 20, sentence=True)}</p>{fields}</form>"
        return self._part("div", "form", form) if self._happens(0.4) else form

    def _tag_line(self) -> str:
        return (
            f"<footer>{self._maybe_paragraph(self._text(2, 10))}</footer>"
            if self._happens(0.5)
            else ""
        )

    def _footer(self) -> str:
        copyright_sign = "&copy; " if self._happens(0.6) else ""
        footer_text = f"{copyright_sign}{self._text(2, 16, sentence=True)}"
        if copyright_sign and self._happens(0.25):
            return f"{self._chance.choice(['', '<hr>'])}<p>{footer_text}</p>"
        return self._part(
            "footer",
            "footer",
            "".join([self._maybe_paragraph(footer_text), *self._some(self._menu)]),
        )

    def _part(self, tag: str, region: str, inner_html: str) -> str:
        """Wrap a page region in an element. Content wrappers may get a misleading extra class from any region."""
        style = self._chance.choice(self._styles)
        classes = []
        if style == "names":
            pattern = self._chance.choice(["{}", "{}", "{}-{}", "{1}-{0}"])
            classes.append(
                pattern.format(
                    self._chance.choice(_CLASS_NAMES[region]), self._foreign()
                )
            )
        elif style == "foreign" or (style == "tags" and self._happens(0.2)):
            classes.append(self._foreign())
        if region == "content" and self._happens(0.35):
            classes.append(
                f"{self._foreign()}-{self._chance.choice(self._chance.choice(list(_CLASS_NAMES.values())))}"
            )
        tag = (
            tag
            if style == "tags"
            else self._chance.choice(
                ["div", "div", "div", "section" if classes else "div"]
            )
        )
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def _foreign(self) -> str:
        """Generate an out-of-vocabulary class name, simulating one from another language or a framework."""
        return "".join(self._chance.choices(string.ascii_lowercase, k=7))

    def _caption(self) -> str:
        tag = self._chance.choice(["h2", "h3", "h3", "h4"])
        return f"<{tag}>{self._text(1, 3)}</{tag}>"

    def _button(self) -> str:
        return f"<button>{self._text(1, 2)}</button>"

    def _maybe_paragraph(self, text: str) -> str:
        return f"<p>{text}</p>" if self._happens(0.5) else text

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="#">{self._text(1, max_words)}</a>'

    def _text(self, min_words: int, max_words: int, sentence: bool = False) -> str:
        words = " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(min_words, max_words)
            )
        )
        return html.escape(words) + ("." if sentence and self._happens(0.85) else "")

    def _some(self, *builders) -> list[str]:
        return [build() for build in builders if self._happens(self._clutter)]

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
