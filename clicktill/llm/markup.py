"""Parse an HTML page, including malformed markup, into containers and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

# HTML elements and ARIA roles, grouped by their function in a page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center div form main section td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr li ol p
    pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# Words in a class or id that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer
    gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Common prefixes and suffixes of boilerplate words, as in "topnav" and "adslot".
_LAYOUT_AFFIX = re.compile(
    "^(?:bottom|left|main|page|right|site|top|user)"
    "|(?:area|bar|block|box|container|list|section|slot|unit|wrap|wrapper)$"
)
# Words in a tag, class or id that indicate the main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Words that indicate the lead paragraph, which templates often place outside the article body.
_LEAD_WORDS = frozenset(
    "abstract intro introduction lead lede standfirst subtitle summary".split()
)
# Classes that describe a single page's state or topic rather than the site's layout.
_TRANSIENT_CLASS = re.compile(
    r"(?:author|category|has|is|no|tag|with)-.*|active|even|first|last|odd"
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{2,}|\d{3,}")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
    | <(iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>])(?![^<>]*/>)
      .*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    "aria-label|class|hidden|id|itemprop|role|style", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TagLabel(NamedTuple):
    """Element features parsed from a start tag. ``step`` is the tag plus its normalised classes."""

    step: str
    classes: str = ""
    is_content: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    is_hidden: bool = False
    is_header: bool = False
    is_lead: bool = False

    @property
    def stands_apart(self) -> bool:
        return self.is_furniture or self.is_suspect


@dataclass(eq=False)
class Container:
    """An element that may contain the article. ``path`` hashes every step from the root to it.

    ``outer_article`` is the nearest ``article`` ancestor. Inside an article, the headings of a
    header are assigned to the container referenced by ``heads``.
    """

    tag: str
    label: TagLabel
    parent: Container | None
    path: int
    outer_article: Container | None = None
    heads: Container | None = None

    @property
    def article(self) -> Container | None:
        return self if self.tag == "article" else self.outer_article

    def child(self, tag: str, label: TagLabel) -> Container:
        path = xxhash.xxh64_intdigest(label.step.encode(), self.path) >> 1
        heading_owner = self.heads
        if label.is_header and self.article:
            heading_owner = heading_owner or self
        elif label.stands_apart:
            heading_owner = None
        return Container(tag, label, self, path, self.article, heading_owner)


class Block(NamedTuple):
    """A text block, such as a paragraph or heading, and its innermost container.

    ``bare_links`` is the link count, or 0 for headings and blocks with letters outside links.
    """

    container: Container
    text: str
    link_chars: int
    is_headline: bool
    is_heading: bool
    bare_links: int


class _OpenElement(NamedTuple):
    tag: str
    container: Container
    block_depth: int
    is_muted: bool
    is_link: bool


def parse_tag_label(tag: str, attributes: str) -> TagLabel:
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        flags = (
            tag in _CONTENT_WORDS,
            tag in _BOILERPLATE_TAGS,
            tag == "form",
            tag in _SKIPPED_TAGS,
        )
        return TagLabel(tag, "", *flags, is_header=tag == "header")
    values = {
        name.lower(): "".join(rest) for name, *rest in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        c for c in values.get("class", "").split() if not _TRANSIENT_CLASS.fullmatch(c)
    ]
    # A heading's id is derived from its text, so it carries no layout information.
    ids = [] if tag in _HEADING_TAGS else values.get("id", "").split()
    # A single-word aria-label names the element's purpose; a longer one describes its topic.
    aria_labels = filter(str.isalpha, [values.get("aria-label", "")])
    names = " ".join([*classes, *ids, *aria_labels, values.get("itemprop", "")])
    role = values.get("role", "").lower()
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    words |= {_LAYOUT_AFFIX.sub("", word) for word in words}
    normalised_names = sorted(
        {_SERIAL_NUMBER.sub("*", name.lower()) for name in classes or ids}
    )
    return TagLabel(
        step=".".join([tag, *normalised_names]),
        classes=" ".join(classes),
        is_content=not _CONTENT_WORDS.isdisjoint([tag, role, *words]),
        is_furniture=tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        is_suspect=tag == "form"
        or tag != "main"
        and not words.isdisjoint(_BOILERPLATE_WORDS),
        is_hidden=tag in _SKIPPED_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", "").lower())),
        is_header=_BOILERPLATE_WORDS.intersection([tag, *words]) == {"header"},
        is_lead=not words.isdisjoint(_LEAD_WORDS),
    )


class Outline:
    """A parsed page: ``containers`` (parents before children) and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.containers = [Container("body", TagLabel("body"), None, 0)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", self.containers[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._link_chars = 0
        self._links = 0
        self._has_prose = False
        parts = _MARKUP.split(html)
        self._add_text(parts[0].lstrip("\N{ZERO WIDTH NO-BREAK SPACE}"))
        for end_slash, tag, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if end_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._finish_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._finish_block()
            self._close_implied(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if not is_block and tag != "a" and attributes.endswith("/"):
            return
        label = parse_tag_label(tag, attributes)
        _, container, block_depth, skip_text, is_link = self._open[-1]
        if (
            tag in _CONTAINER_TAGS
            or is_block
            and label.stands_apart
            and tag not in _HEADING_TAGS
        ):
            container = container.child(tag, label)
            self.containers.append(container)
        elif label.stands_apart and not (self._depths["pre"] or self._depths["code"]):
            skip_text |= not is_block or not (
                tag == "h1" or label.is_header or label.is_content
            )
        depth = len(self._open)
        self._depths[tag].append(depth)
        block_depth = depth if is_block else block_depth
        if tag == "a" and "href" in attributes.lower():
            is_link = True
            self._links += 1
        self._open.append(
            _OpenElement(
                tag, container, block_depth, skip_text or label.is_hidden, is_link
            )
        )

    def _end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags close nothing; most inline tags can't close a block."""
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self._finish_block()
        if depths and (tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or tag == "a"):
            self._close_from(depths[-1])
        elif depths and depths[-1] > self._open[-1].block_depth:
            self._close_from(depths[-1])

    def _close_implied(self, tag: str) -> None:
        """Close an open paragraph at a new block, and a list item or cell at its next sibling."""
        if tag != "br" and self._block_tag() == "p":
            self._close_from(self._open[-1].block_depth)
        for siblings in (("li",), ("dd", "dt"), ("td", "th", "tr")):
            while tag in siblings and self._block_tag() in siblings:
                if self._block_tag() == "tr" != tag:
                    break
                self._close_from(self._open[-1].block_depth)

    def _block_tag(self) -> str:
        return self._open[self._open[-1].block_depth].tag

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_muted:
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._texts.append(text)
            if self._open[-1].is_link:
                self._link_chars += len(text.strip())
            elif not self._has_prose:
                self._has_prose = any(map(str.isalpha, text))

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            tag = self._block_tag()
            container = self._open[-1].container
            is_heading = tag in _HEADING_TAGS
            if container.heads and (is_heading or tag == "th"):
                container = container.heads
            link_chars = min(self._link_chars, len(text))
            bare_links = 0 if self._has_prose or is_heading else self._links
            self.blocks.append(
                Block(container, text, link_chars, tag == "h1", is_heading, bare_links)
            )
        self._texts, self._link_chars, self._links, self._has_prose = [], 0, 0, False
