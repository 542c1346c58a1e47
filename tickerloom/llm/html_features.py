"""Feature extraction for the two models that identify a page's main text.

The first model selects the main container from all text containers. The second labels each block
using features relative to that container: where the block's DOM branch diverges from the container's
ancestors, and the class, id and role names on that branch. A name on a common ancestor, such as
``has-comments``, therefore affects no block. Name tokens are ordinary features with learned
weights, so text and structural features can outweigh them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from tickerloom.llm.html_blocks import HEADINGS, Block, Element, Page

# Maximum number of characters, such as a byline, allowed between a heading and its body text.
_MAX_BYLINE_CHARS = 60

# Number of DOM levels, from the element upwards, whose attribute tokens are used as features.
_MAX_ANCESTOR_LEVELS = 4


@dataclass(slots=True)
class TextContainer:
    """An element, the body text it directly contains, and the heading that precedes that text."""

    element: Element
    paragraphs: list[Block] = field(default_factory=list)
    heading: Block | None = None
    mass: int = 0

    @property
    def is_whole(self) -> bool:
        """Whether the container is a standalone article: it has its own ``h1`` and is not a ``section``."""
        title = self.heading and self.heading.element
        tag = self.element.tag
        return (
            bool(title)
            and title.tag == "h1"
            and title.holder is self.element
            and tag != "section"
        )


def holders(page: Page) -> list[TextContainer]:
    """Return the containers of a page's blocks, ordered by the position of their first body text."""
    containers = {}
    heading = None
    chars_since_heading = 0
    for block in page.blocks:
        container = containers.get(block.element.holder) or TextContainer(
            block.element.holder
        )
        if block.element.tag in HEADINGS:
            is_subtitle = (
                heading
                and chars_since_heading == 0
                and heading.element.tag < block.element.tag
            )
            if not is_subtitle or heading.n_link_chars:
                heading, chars_since_heading = block, 0
        if not container.mass:
            container.heading = (
                heading if chars_since_heading <= _MAX_BYLINE_CHARS else None
            )
            containers.pop(container.element, None)
            containers[container.element] = container
        if block.element.tag not in HEADINGS:
            container.paragraphs.append(block)
            container.mass += block.n_plain_chars
            chars_since_heading += len(block.text)
    return list(containers.values())


def container_features(candidates: list[TextContainer]) -> Iterator[list[str]]:
    """Yield features for each candidate container from its text, heading, attributes and preceding containers."""
    path_counts = Counter(container.element.shape for container in candidates)
    page_tags = {
        tag
        for container in candidates
        for tag in container.element.ancestry
        if tag in ("article", "main")
    }
    max_chars = max((container.mass for container in candidates), default=0)
    max_prior_chars, prior_headings, max_prior_sentences = 0, set(), 0
    for container in candidates:
        element, paragraphs = container.element, container.paragraphs
        n_sentences = sum(_ends_a_sentence(block) for block in paragraphs)
        heading = (
            container.heading
            and f"{container.heading.element.tag} {_heading_relation(container.heading.element.holder, element)}"
        )
        yield [
            f"mass:{min(container.mass.bit_length(), 11)}",
            f"of-heaviest:{min((max_chars // (container.mass + 1)).bit_length(), 6)}",
            f"of-earlier:{min((8 * max_prior_chars // (container.mass + 1)).bit_length(), 6)}",
            f"earlier-mass:{min(max_prior_chars.bit_length(), 10)}",
            f"earlier-sentences:{max_prior_sentences}",
            f"sentences:{min(n_sentences, 4)}",
            f"links:{4 * container.mass // (sum(len(block.text) for block in paragraphs) + 1)}",
            f"opening:{paragraphs and _length(paragraphs[0])}",
            f"heading:{heading}",
            f"heading:{heading} earlier-sentences:{max_prior_sentences}",
            f"alike:{min(path_counts[element.shape], 3)} {container.heading is not None}",
            f"tag:{element.tag}",
            *{f"of:{block.element.tag}" for block in paragraphs},
            *[f"after:{prior_heading}" for prior_heading in prior_headings],
            *[f"in:{tag}" for tag in element.ancestry],
            *[f"outside:{tag}" for tag in page_tags - element.ancestry],
            *{
                token
                for node in _iter_self_and_ancestors(element)
                for token in node.words
            },
        ]
        if element.ancestry.isdisjoint(("aside", "dialog", "header", "nav")):
            max_prior_chars = max(max_prior_chars, container.mass)
            max_prior_sentences = max(max_prior_sentences, min(n_sentences, 3))
            prior_headings |= {heading} if n_sentences else set()


@dataclass(frozen=True, slots=True)
class _Branch:
    """The part of an element's DOM path that is not shared with the main container."""

    fork: str
    shares_article: bool
    top: Element | None = None
    tags: frozenset[str] = frozenset()
    is_named: bool = False


def block_features(page: Page, main_container: TextContainer) -> Iterator[list[str]]:
    """Yield features for each block and its branch, mostly crossed with its position relative to the main container."""
    branches = _build_branches(page, main_container)
    in_article = "article" in main_container.element.ancestry
    in_main = [
        branches[block.element.holder] == branches[main_container.element]
        for block in page.blocks
    ]
    chars_by_path = defaultdict(int)
    path_counts = Counter(
        element.shape for element in page.elements if element.n_blocks > 1
    )
    for block in main_container.paragraphs:
        chars_by_path[block.element.shape] += block.n_plain_chars
    dominant_path = max(chars_by_path, key=chars_by_path.get, default=None)
    body_indices = [
        i
        for i, block in enumerate(page.blocks)
        if in_main[i] and block.element.shape == dominant_path
    ]
    first, last = (
        (body_indices[0], body_indices[-1])
        if body_indices
        else (in_main.index(True),) * 2
    )
    headline_index = _find_headline(page, branches, first)
    for i, block in enumerate(page.blocks):
        element, branch = block.element, branches[block.element]
        relation, branch_root = (
            "own" if in_main[i] else branch.fork
        ), branch.top or element
        position = (
            f"{relation} {'before' if i < first else 'after' if i > last else 'among'}"
        )
        has_dominant_path = element.shape == dominant_path and (
            in_main[i] or not main_container.is_whole
        )
        n_same_path = path_counts[element.holder.shape] - (
            element.holder.shape == main_container.element.shape
            and main_container.is_whole
        )
        wrapper_type = (
            "usual"
            if in_main[i] and has_dominant_path
            else f"{branch_root.tag} {branch.is_named}"
        )
        yield [
            position,
            f"article:{in_article} {branch.shares_article}",
            f"{position} article:{in_article} {branch.shares_article}",
            f"{position} tag:{element.tag} {wrapper_type == 'usual'}",
            f"{position} box:{wrapper_type}",
            f"{position} box:{wrapper_type} {min(branch_root.n_blocks, 2)}",
            f"{position} box:{wrapper_type} told:{min(len(body_indices), 2)}",
            f"{position} posts:{element.holder is not branch_root and not in_main[i]} {min(n_same_path, 2)}",
            f"{relation} usual:{has_dominant_path}",
            f"{relation} words:{_length(block)}",
            f"{relation} links:{min(-(-4 * block.n_link_chars // len(block.text)), 4)}",
            f"{element.tag} {wrapper_type == 'usual'} sentence:{_ends_a_sentence(block)}",
            f"box:{wrapper_type}",
            f"{relation} box:{wrapper_type} of:{element.tag}",
            f"loose:{main_container.element.parent is None} {position}",
            f"copyright:{'©' in block.text}",
            f"headline:{'none' if headline_index is None else min(max(i - headline_index, -1), 1)} {i < first}",
            *[f"via:{tag}" for tag in branch.tags],
            *[f"in:{tag}" for tag in element.ancestry],
            *{
                token
                for node in (branch_root, *_iter_self_and_ancestors(element))
                if branches[node].top
                for token in node.words
            },
        ]


def _build_branches(
    page: Page, main_container: TextContainer
) -> dict[Element, _Branch]:
    """Map each element to its branch.

    ``top`` is ``None`` for the main container, its ancestors and sections with the same DOM path.
    """
    main_path, element, fork_levels = (
        {},
        main_container.element,
        iter(("story", "parent", "grandparent")),
    )
    fork_level = next(fork_levels)
    while element is not None:
        main_path[element] = _Branch(fork_level, "article" in element.ancestry)
        if element.parent and element.parent.n_blocks > element.n_blocks:
            fork_level = next(fork_levels, "far")
        element = element.parent
    sections = {
        element.shape: branch
        for element, branch in main_path.items()
        if branch.fork == "story"
    }
    branches = {}
    for element in page.elements:
        parent_branch = branches.get(element.parent)
        is_sibling = (
            parent_branch
            and not parent_branch.top
            and element.parent.parent
            and element.tag not in ("article", "td", "tr")
        )
        is_section = (
            is_sibling
            and element.shape in sections
            and element.n_blocks > 1
            and not main_container.is_whole
        )
        if element in main_path or is_section:
            branches[element] = main_path.get(element) or sections[element.shape]
        else:
            tags = parent_branch.tags | {element.tag}
            is_named = parent_branch.is_named or bool(element.words)
            branches[element] = _Branch(
                parent_branch.fork,
                parent_branch.shares_article,
                parent_branch.top or element,
                tags,
                is_named,
            )
    return branches


def _find_headline(
    page: Page, branches: dict[Element, _Branch], first_paragraph_index: int
) -> int | None:
    """Return the index of the last highest-level heading before the body text.

    Headings in the same article take priority, followed by headings without links.
    """
    headings = [
        (
            not branches[block.element].shares_article,
            block.n_link_chars > 0,
            block.element.tag,
            -i,
        )
        for i, block in enumerate(page.blocks[: first_paragraph_index + 1])
        if block.element.tag in HEADINGS
    ]
    return -min(headings)[-1] if headings else None


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    for _ in range(_MAX_ANCESTOR_LEVELS):
        if element is not None:
            yield element
            element = element.parent


def _heading_relation(heading_container: Element, container: Element) -> str:
    """Classify a heading's container as the same as ``container``, near it in the DOM, or far from it."""
    ancestors = [
        element for element in _iter_self_and_ancestors(container) if element.parent
    ]
    return (
        "own"
        if heading_container is container
        else (
            "near"
            if heading_container in ancestors or heading_container.parent in ancestors
            else "far"
        )
    )


def _ends_a_sentence(block: Block) -> bool:
    return block.text[-1] in ".!?…。"


def _length(block: Block) -> int:
    return min((len(block.text) // 8).bit_length(), 6)
