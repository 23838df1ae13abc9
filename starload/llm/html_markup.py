"""Lenient single-pass HTML parser that produces text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block tags end a text block, void tags have no end tag, raw text tags contain no markup, and
# non-text tags render no text. IMPLIED_END_TAGS maps a start tag to the open elements it closes.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and keywords (in class, id, role, etc.) that mark an element as boilerplate or content. Stems
# also match as substrings, as in "commentlist".
BOILERPLATE_TAGS = frozenset("aside dialog footer form header label menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
HEADER_WORDS = frozenset(
    "banner header logo masthead menu nav navbar navigation topbar".split()
)
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | HEADER_WORDS
    | frozenset(
        "alert alertdialog aside complementary consent contentinfo copyright dialog disclaimer "
        "discussion disqus foot gdpr legal login modal notice pager pagination popup rail recommended "
        "related replies reply respond responses share sharing side signup social subscribe trending "
        "widget".split()
    )
)
BOILERPLATE_STEMS = re.compile(
    "breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|sidebar"
)
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_WORDS = frozenset({"article", "entry", "post", "story"})

# Class names that describe the page's layout or topic rather than the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
          | (/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric character references: eight digits are enough to be out of range, and thousands
# would fail integer conversion.
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its own boilerplate `marks` and `content` role: "article", "main" or "".

    For an inline element, `block` is the nearest block-level ancestor, and `marked` is the nearest
    inline ancestor-or-self with boilerplate markers.
    """

    tag: str
    parent: Element | None
    block: Element | None = None
    marked: Element | None = None
    marks: frozenset[str] = frozenset()
    content: str = ""
    in_content: bool = False
    unseen: bool = False
    linked: bool = False


@dataclass(slots=True)
class Block:
    text: str
    words: int
    link_density: float
    element: Element

    @property
    def plain_words(self) -> int:
        return round(self.words * (1 - self.link_density))


class Page:
    """A parsed page: `blocks` and `elements` in document order. The first element is the root."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", None)]
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_size = 0
        self._marked: Element | None = None

        position = 0
        while markup_match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup_match.start()])
            closing_slash, name, attribute_text = markup_match.groups("")
            position, tag = markup_match.end(), name.lower()
            is_self_closing = (
                tag in VOID_TAGS
                or attribute_text == "/"
                or attribute_text.endswith((" /", '"/', "'/"))
            )
            if tag in BLOCK_TAGS:
                self._end_block()
            if tag == "br":
                self._add_text(" ")
            elif closing_slash:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not is_self_closing:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag and not is_self_closing:
                self._enter(tag, attribute_text)
        self._add_text(html[position:])
        self._end_block()

    def _enter(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
        while (
            open_tag := (self._open.block or self._open).tag
        ) in IMPLIED_END_TAGS.get(tag, ()):
            self._close(open_tag)
        matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        self._open = _build_element(tag, attributes, self._open)
        self.elements.append(self._open)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element, if any, along with its open descendants."""
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open.tag in BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def _add_text(self, raw_text: str) -> None:
        if not raw_text or self._open.unseen:
            return
        flagged_element = self._open.marked
        if flagged_element and flagged_element.marks & ADVERT_WORDS:
            return
        text = unescape(
            _LONG_CHAR_REF_PATTERN.sub(r"\1", raw_text)
            if "&#" in raw_text
            else raw_text
        )
        if text.strip():
            # Assign the block to a flagged inline element only if all its text is in such elements.
            self._marked = flagged_element if self._marked or not self._parts else None
        elif not self._parts:
            return
        self._parts.append(text)
        if self._open.linked:
            self._linked_size += len("".join(text.split()))

    def _end_block(self) -> None:
        if self._parts:
            words = "".join(self._parts).split()
            text = " ".join(words)
            link_density = self._linked_size / (len(text) - len(words) + 1)
            element = self._marked or self._open.block or self._open
            self.blocks.append(Block(text, len(words), link_density, element))
        self._parts, self._linked_size = [], 0


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        block=None if tag in BLOCK_TAGS else parent.block or parent,
        in_content=parent.in_content,
        unseen=parent.unseen or tag in NON_TEXT_TAGS,
        linked=parent.linked or (tag == "a" and "href" in attributes),
    )
    if tag in ("html", "body"):
        return element
    name_words = set()
    markers = BOILERPLATE_TAGS & {tag}
    if attributes or "-" in tag:
        name_words = _extract_name_words(tag, attributes)
        markers = markers.union(
            BOILERPLATE_WORDS & name_words,
            BOILERPLATE_STEMS.findall(" ".join(name_words)),
        )
        if attributes.get("aria-hidden") == "true":
            markers |= {"hidden"}
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            element.unseen = True
    roles = (
        tag,
        attributes.get("role"),
        attributes.get("itemprop", "").removesuffix("Body"),
    )
    element.content = next((role for role in roles if role in CONTENT_TAGS), "")
    element.in_content |= bool(element.content or name_words & CONTENT_WORDS)
    # An article's header contains its title, so it is not boilerplate.
    element.marks = markers - {"header"} if element.in_content else markers
    if element.block:
        element.marked = element if element.marks else parent.marked
    return element


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the lowercase words in the class, id, role, custom tag and any short `aria-label`."""
    names = [attributes.get(name, "") for name in ("class", "role")]
    # A heading's id is generated from its text and does not indicate its role.
    if not re.fullmatch("h[1-6]", tag):
        names.append(attributes.get("id", ""))
    if "-" in tag:
        names.append(tag)
    if (label := attributes.get("aria-label", "")).count(" ") < 2:
        names.append(label)
    return set(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", " ".join(names))
            ),
        )
    )
