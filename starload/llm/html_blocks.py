"""Flatten a page into text blocks, with features from each block, its neighbours and its markup.

Word counts and link densities follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate
Detection using Shallow Text Features" (2010). These cannot distinguish a long comment or notice
from the article, so each block also has structural features derived from its enclosing elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from starload.llm.html_markup import (
    BOILERPLATE_TAGS,
    HEADER_WORDS,
    Block,
    Element,
    Page,
)

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "before_title",
    "is_title",
    "in_furniture",
    "in_content",
    "in_core",
)

# Headings of comment and related-content sections, and reply link labels, in English, German,
# French and Spanish.
BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|you (?:may|might) also like|most (?:read|popular)"
    r"|share this|(?:leser)?kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
REPLY_LINKS = ("Reply", "Antworten", "Répondre", "Responder")

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Scoring weights. A word scores 1 for its container and less for the enclosing one. It scores more
# in an article or beside the title, much more in the main region, and most in a titled region.
_INDIRECT_CREDIT = 0.7
_HINT_CREDIT = 4
_MAIN_CREDIT = 100
_TITLE_CREDIT = 250

# A nested article is treated as a reply if at least this many words of the outer one precede it.
_WORDS_BEFORE_REPLY = 40


def extract_text_blocks(html: str) -> list[tuple]:
    """Return each block's text followed by its `FEATURES`, in document order. Accepts any markup.

    Character references are decoded and whitespace is collapsed. `in_furniture` and `in_content`
    indicate that an enclosing element or preceding heading marks the block as boilerplate or
    content, respectively. `in_core` indicates that the block is in the article (or, failing that,
    the container) with the most text outside links and boilerplate.
    """
    page = Page(html)
    is_boilerplate = _flag_boilerplate_blocks(page)
    candidate_blocks = {
        idx: block for idx, block in enumerate(page.blocks) if not is_boilerplate[idx]
    }
    core_elements = _with_descendants(
        page, _find_content_root(page, list(candidate_blocks.values()))
    )
    title_idx = _find_title_index(candidate_blocks, core_elements)
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0.0),
    ]

    def build_feature_row(idx: int, block: Block) -> tuple:
        element = block.element
        flags = (
            idx < title_idx,
            idx == title_idx,
            is_boilerplate[idx],
            element.in_content,
            element in core_elements,
        )
        return (
            block.text,
            *stats[idx + 1],
            *stats[idx],
            *stats[idx + 2],
            *map(int, flags),
        )

    return [build_feature_row(idx, block) for idx, block in enumerate(page.blocks)]


def _flag_boilerplate_blocks(page: Page) -> list[bool]:
    """Flag each block that is in a boilerplate element, a reply or a section under a boilerplate
    heading, or that is the page's trailing copyright line."""
    flagged = {element for element in page.elements if element.marks}
    boilerplate = _with_descendants(
        page, flagged - _find_content_wrappers(page, flagged)
    )
    boilerplate |= _with_descendants(
        page, _find_nested_articles(page, boilerplate) | _find_reply_containers(page)
    )
    section_indices = _find_boilerplate_section_blocks(page)
    flags = [
        block.element in boilerplate or idx in section_indices
        for idx, block in enumerate(page.blocks)
    ]
    for last_block in page.blocks[-1:]:
        flags[-1] |= (
            last_block.text.startswith("©") and not last_block.element.in_content
        )
    return flags


def _find_content_wrappers(page: Page, flagged: set[Element]) -> set[Element]:
    """Return the flagged elements that actually wrap the content, such as a page-wide form."""
    root = page.elements[0]
    word_counts = Counter()
    unflagged_counts = Counter()
    for block in page.blocks:
        word_counts[block.element] += block.plain_words
    unflagged_counts.update(word_counts)
    for element in reversed(page.elements):
        word_counts[element.parent] += word_counts[element]
        unflagged_counts[element.parent] += (
            0 if element.marks else unflagged_counts[element]
        )
    h1_or_main_ancestors = _with_ancestors(filter(_is_h1_or_main, page.elements))
    content_ancestors = _with_ancestors(node for node in page.elements if node.content)
    flagged_ancestors = _with_ancestors(node.parent for node in flagged)
    boundary_paths = [
        _with_ancestors([block.element])
        for block in (*page.blocks[:1], *page.blocks[-1:])
    ]

    def is_content_wrapper(element: Element) -> bool:
        if element in flagged_ancestors and all(
            element in path for path in boundary_paths
        ):
            return element.tag == "form" or element in h1_or_main_ancestors
        is_logo = element.marks & HEADER_WORDS and element not in content_ancestors
        if element not in h1_or_main_ancestors or is_logo:
            return False
        has_most_text = (
            element.tag not in BOILERPLATE_TAGS
            and unflagged_counts[element] > unflagged_counts[root]
        )
        return (
            bool(element.content)
            or has_most_text
            or 2 * word_counts[element] > word_counts[root]
        )

    return set(filter(is_content_wrapper, flagged))


def _find_nested_articles(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Return articles nested after an outer article's text, the HTML convention for comments."""
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    word_counts, replies = Counter(), set()
    for block in page.blocks:
        if (
            article := nearest_article[block.element]
        ) and block.element not in boilerplate:
            word_counts[article] += block.plain_words
            if word_counts[nearest_article[article.parent]] >= _WORDS_BEFORE_REPLY:
                replies.add(article)
    return replies


def _find_reply_containers(page: Page) -> set[Element]:
    """Return the containers of reply links, if there are at least two links to form a thread."""
    reply_links = [
        block
        for block in page.blocks
        if block.link_density and block.text in REPLY_LINKS
    ]
    if len(reply_links) < 2:
        return set()
    containers = _map_nearest_containers(page)
    h1_or_main_ancestors = _with_ancestors(filter(_is_h1_or_main, page.elements))
    return (
        {containers[link.element] for link in reply_links}
        - h1_or_main_ancestors
        - {page.elements[0]}
    )


def _find_boilerplate_section_blocks(page: Page) -> set[int]:
    """Return the indices of blocks in sections that start with a `BOILERPLATE_HEADING`.

    A section ends at the next heading of equal or higher rank, or at the end of its container.
    """
    heading_indices = {
        idx
        for idx, block in enumerate(page.blocks)
        if block.element.tag in _HEADING_TAGS[1:]
        and BOILERPLATE_HEADING.fullmatch(block.text)
    }
    if not heading_indices:
        return heading_indices
    last_block_idx = Counter(
        {block.element: idx for idx, block in enumerate(page.blocks)}
    )
    for element in reversed(page.elements):
        last_block_idx[element.parent] = max(
            last_block_idx[element.parent], last_block_idx[element]
        )

    section_indices = set()
    section_end = -1
    section_level = ""
    for idx, block in enumerate(page.blocks):
        block_element = block.element
        if block_element.tag in _HEADING_TAGS and block_element.tag <= section_level:
            section_end = -1
        if idx in heading_indices and idx > section_end:
            section_end = last_block_idx[block_element.parent]
            section_level = block_element.tag
        if idx <= section_end:
            section_indices.add(idx)
    return section_indices


def _find_content_root(page: Page, blocks: list[Block]) -> set[Element]:
    """Score elements by the non-link words in `blocks` and return the best, if any, as a set."""
    regions: dict[Element | None, Element | None] = {None: None}
    weights = {None: 1}
    for element in page.elements:
        regions[element] = parent_region = regions[element.parent]
        if element.content and (
            parent_region is None or parent_region.content == "main"
        ):
            role_weight = _MAIN_CREDIT if element.content == "main" else _HINT_CREDIT
            regions[element], weights[element] = (
                element,
                weights[parent_region] * role_weight,
            )
    h1_by_idx = {
        idx: block.element
        for idx, block in enumerate(blocks)
        if block.element.tag == "h1"
    }
    title_regions = {regions[h1] or h1.parent for h1 in h1_by_idx.values()}
    first_h1_idx = min(h1_by_idx, default=0)
    containers = _map_nearest_containers(page)

    scores = Counter()
    for idx, block in enumerate(blocks):
        node = block.element
        base_score = block.plain_words / (_HINT_CREDIT if idx < first_h1_idx else 1)
        if region := regions[node]:
            scores[region] += (
                base_score
                * weights[region]
                * (_TITLE_CREDIT if region in title_regions else 1)
            )
            continue
        if node.tag not in ("", "body", "div", "section", "td"):
            node = node.parent
        is_under_title = node in title_regions and block.element.tag == "p"
        scores[node] += base_score * (_HINT_CREDIT if is_under_title else 1)
        scores[containers[node.parent or node]] += base_score * _INDIRECT_CREDIT
    return {content_root for content_root, _ in scores.most_common(1)}


def _map_nearest_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self with multiple text-bearing children,
    falling back to the root."""
    root, *descendants = page.elements
    child_counts = Counter(block.element for block in page.blocks)
    child_counts.update(node.parent for node in _with_ancestors(child_counts))
    containers = {root: root}
    for element in descendants:
        containers[element] = (
            element if child_counts[element] > 1 else containers[element.parent]
        )
    return containers


def _find_title_index(blocks: dict[int, Block], core_elements: set[Element]) -> int:
    """Return the index of the title block, or -1 if there is none.

    Prefer an h1 in the core content, then an h1 before it, then a core heading with no body text
    before it. Linked headings have lower priority because they may be the site logo.
    """
    core_indices = [
        idx for idx, block in blocks.items() if block.element in core_elements
    ]
    if not core_indices:
        return -1
    h1_indices = [
        idx
        for idx, block in blocks.items()
        if block.element.tag == "h1" and block.plain_words
    ]
    first_text_idx = next(
        (idx for idx in core_indices if blocks[idx].plain_words), core_indices[-1]
    )
    candidates = [
        *(idx for idx in h1_indices if blocks[idx].element in core_elements),
        *(idx for idx in core_indices if blocks[idx].element.tag == "h1"),
        *(idx for idx in reversed(h1_indices) if idx < core_indices[0]),
        *(
            idx
            for idx in reversed(core_indices)
            if idx <= first_text_idx and blocks[idx].element.tag in _HEADING_TAGS
        ),
    ]
    return candidates[0] if candidates else -1


def _is_h1_or_main(element: Element) -> bool:
    return element.tag == "h1" or element.content == "main"


def _with_descendants(page: Page, roots: set[Element]) -> set[Element]:
    """Return `roots` and all their descendants."""
    result = set(roots)
    for element in page.elements if result else ():
        if element.parent in result:
            result.add(element)
    return result


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    """Return `elements` and all their ancestors."""
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result
