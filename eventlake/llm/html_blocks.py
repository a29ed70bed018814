"""Parse HTML into visible text blocks, each tagged with its position in the page template."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block zones inferred from markup, ordered from least to most likely to be the main text.
FURNITURE, PLAIN, MAIN, ARTICLE = range(4)

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_PARAGRAPH_TAGS = set("blockquote br dd dt h1 h2 h3 h4 h5 h6 hr li p pre".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
_CONTAINER_TAGS = set(
    "address article body caption center details div dl fieldset figcaption figure hgroup html main"
    " ol section summary table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Class names, ids and ARIA roles that usually indicate boilerplate. Excludes names that only
# describe a layout or topic, such as "has-sidebar" and "tag-social".
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?!(?:has|with|no|tag|category)[-_])(?:\S*[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|dialog|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo|related|replies|share|sidebar|social|sponsor\w*|subscribe)(?![a-z])"
)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
# Numeric character references too long for Python to parse as an integer.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{1000,};?")


class Block(NamedTuple):
    """A block of text. Blocks with the same zone and container path share a ``slot``."""

    slot: int
    zone: int
    text: str


def extract_blocks(html: str) -> list[Block]:
    """Return blocks in document order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Append a tag to flush any trailing text in a truncated page.
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("�", html) + "<br>")
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    path: int = 0
    zone: int = PLAIN
    seen: bool = True


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._has_link = self._has_own_words = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        tags_to_close = (
            {"p", *_IMPLIED_END_TAGS.get(tag, ())} if tag in _BLOCK_TAGS else ()
        )
        while self._open[-1].block_tag in tags_to_close:
            self._close(self._open[-1].block_tag)
        self._open.append(_make_child_element(self._open[-1], tag, dict(attrs)))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].seen:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._has_link = True
            elif re.search(r"\w", data):
                self._has_own_words = True

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a bogus comment, as browsers do. HTMLParser fails on unknown types."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            is_link_only = self._has_link and not self._has_own_words
            zone = (
                FURNITURE if is_link_only and element.zone != ARTICLE else element.zone
            )
            self.blocks.append(Block(element.path * 4 + zone, zone, text))
        self._pieces = []
        self._has_link = self._has_own_words = False

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    names = " ".join(filter(None, map(attributes.get, ["class", "id", "role"]))).lower()
    is_hidden = "hidden" in attributes or _DISPLAY_NONE_PATTERN.search(
        attributes.get("style") or ""
    )
    is_visible = parent.seen and not is_hidden and tag not in _HIDDEN_TAGS
    if tag not in _BLOCK_TAGS:
        return _Element(tag, parent.block_tag, parent.path, parent.zone, is_visible)
    if tag in ("html", "body") or (tag in _PARAGRAPH_TAGS and not names):
        return _Element(tag, tag, parent.path, parent.zone, is_visible)

    zone = parent.zone
    if "main" in (tag, attributes.get("role")):
        zone = max(zone, MAIN)
    elif tag in _BOILERPLATE_TAGS or _BOILERPLATE_NAME_PATTERN.search(names):
        is_article_header = zone == ARTICLE and (
            tag == "header" or names.endswith("header")
        )
        zone = ARTICLE if is_article_header else FURNITURE
    elif "article" in (tag, attributes.get("role")) and zone != FURNITURE:
        zone = ARTICLE
    path_segment = re.sub(r"\d+", "", f"{tag} {names}")
    return _Element(
        tag, tag, zlib.crc32(path_segment.encode(), parent.path), zone, is_visible
    )
