"""Split an HTML page into text blocks, each annotated with its structural context in the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

# An element's span: the indices of its first and last block, and whether any of its blocks is an ``h1``.
_SPAN_TYPE = "struct<first: int, last: int, has_title: boolean, is_tag: boolean>"
# ``kind`` is a hash of the tag and class path to the parent. The other spans are the innermost content container
# (``holder``), boilerplate element (``mark``) and element whose name only suggests boilerplate (``doubt``), if any.
# ``is_tag`` means that a ``holder`` is an article, or that a ``mark`` is a semantic tag and not a possible wrapper.
BLOCK_SCHEMA = f"""text string, link_chars int, tag string, kind int,
            parent {_SPAN_TYPE}, holder {_SPAN_TYPE}, mark {_SPAN_TYPE}, doubt {_SPAN_TYPE}"""

# Void elements, elements with no readable text, and block-level elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Tags, and words in class names, ids or roles, that indicate boilerplate. Advert and strong words match in any name.
# The rest match only in names made up of boilerplate and layout words; otherwise the element is only suspected.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement promo sponsor sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "breadcrumb breadcrumbs comment comments consent cookie gdpr newsletter".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | set(
    "alert banner complementary contentinfo cookies dialog disclaimer foot footer header masthead menu modal nav "
    "navbar navigation notice pagination popup related replies reply search share sharing sidebar signup social "
    "subscribe toolbar topbar widget".split()
)
_LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container form inner item left legal links list outer page panel "
    "posts right section site stories top wrap wrapper".split()
)
# Modifier classes like "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]|[-_](?:open|closed|enabled|free)$"
)


def split_blocks(html: str) -> list[tuple]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    # The trailing space flushes buffered text. Closing the parser would also emit a truncated tag as text.
    parser.feed(html + " ")
    parser.end_block()
    h1_prefix_sums = list(
        accumulate(
            (element.block_tag == "h1" for *_, element in parser.blocks), initial=0
        )
    )

    def to_struct(span: _Span | None) -> tuple | None:
        stop = span and (len(parser.blocks) if span.stop is None else span.stop)
        return span and (
            span.start,
            stop - 1,
            h1_prefix_sums[stop] > h1_prefix_sums[span.start],
            span.is_tag,
        )

    return [
        (
            text,
            link_chars,
            el.block_tag,
            el.kinds[1],
            *map(to_struct, (el.lineage[1], el.holder, el.mark, el.doubt)),
        )
        for text, link_chars, el in parser.blocks
    ]


@dataclass
class _Span:
    start: int
    is_tag: bool = False
    stop: int | None = None


class _Element(NamedTuple):
    """Parser state for an open element.

    ``lineage`` and ``kinds`` describe the two nearest block-level elements. Headings use ``heading_mark`` as ``mark``.
    """

    span: _Span
    lineage: tuple[_Span, _Span]
    kinds: tuple[int, int] = (0, 0)
    tag: str = ""
    block_tag: str = ""
    is_link: bool = False
    is_unread: bool = False
    is_advert: bool = False
    holder: _Span | None = None
    mark: _Span | None = None
    heading_mark: _Span | None = None
    doubt: _Span | None = None


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, int, _Element]] = []
        self._path, self._open = [
            _Element(root_span := _Span(0), (root_span, root_span))
        ], Counter()
        self._parts = []
        self._link_chars = 0
        self._holder = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        open_tag = self._path[-1].block_tag
        if (open_tag == "p" and tag in _BLOCK_TAGS) or (
            open_tag == tag and tag in ("li", "td", "th", "dd", "dt")
        ):
            self.handle_endtag(open_tag)
        if tag not in _VOID_TAGS:
            self._open[tag] += 1
            self._path.append(
                _make_child_element(
                    self._path[-1], tag, dict(attrs), _Span(len(self.blocks))
                )
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open[tag]
        while self._open[tag] == open_count > 0:
            if (closed := self._path.pop()).tag in _BLOCK_TAGS:
                self.end_block()
            self._open[closed.tag] -= 1
            closed.span.stop = len(self.blocks)

    def handle_data(self, data: str) -> None:
        element = self._path[-1]
        if element.is_unread or element.is_advert:
            return
        self._parts.append(data)
        if not data.isspace():
            self._holder, self._after_break = element, False
            self._link_chars += len(" ".join(data.split())) if element.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. Some versions of the base class raise instead."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._holder:
            self.blocks.append(
                (" ".join("".join(self._parts).split()), self._link_chars, self._holder)
            )
        self._parts, self._link_chars, self._holder = [], 0, None


def _make_child_element(
    parent: _Element, tag: str, attributes: dict, span: _Span
) -> _Element:
    is_hidden = "hidden" in attributes or re.search(
        r"display\s*:\s*none", attributes.get("style") or ""
    )
    is_link = parent.is_link or (tag == "a" and "href" in attributes)
    is_skipped = bool(parent.is_unread or is_hidden or tag in _SKIPPED_TAGS)
    updates = {"span": span, "tag": tag, "is_link": is_link, "is_unread": is_skipped}
    word_sets = [
        set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name)))
        for name in " ".join(
            filter(None, map(attributes.get, ("class", "id", "role")))
        ).split()
        if tag not in ("html", "body") and not _MODIFIER_CLASS_PATTERN.search(name)
    ]
    if tag not in _BLOCK_TAGS:
        # Drop the text of an inline advert so that the surrounding paragraph stays a single block.
        ad_fields = {"is_advert": True, "mark": span, "heading_mark": span}
        return parent._replace(
            **(
                updates | ad_fields
                if any(words & _ADVERT_WORDS for words in word_sets)
                else updates
            )
        )

    hints = [words for words in word_sets if words & _BOILERPLATE_WORDS] + [{tag}] * (
        tag in _BOILERPLATE_TAGS
    )
    has_boilerplate_name = any(
        words & _STRONG_BOILERPLATE_WORDS or words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
        for words in hints
    )
    if tag in _BOILERPLATE_TAGS or has_boilerplate_name:
        # Some frameworks wrap the whole page in a form. An article's header is boilerplate, except for its headings.
        span.is_tag, updates["mark"] = tag in _BOILERPLATE_TAGS - {"form"}, span
        if not (parent.holder and all("header" in words for words in hints)):
            updates["heading_mark"] = span
    elif re.fullmatch(r"h\d", tag):
        updates |= {
            "mark": parent.heading_mark,
            "doubt": None if tag == "h1" else parent.doubt,
        }
    elif hints:
        updates["doubt"] = span
    is_article_body = attributes.get("itemprop") == "articleBody" and not parent.holder
    if is_article_body or "article" in (tag, attributes.get("role")):
        span.is_tag, updates["holder"] = True, span
    elif "main" in (tag, attributes.get("role")):
        updates["holder"] = span
    path_hashes = (
        crc32(f"{tag}.{attributes.get('class')}".encode(), parent.kinds[0]) >> 1,
        parent.kinds[0],
    )
    return parent._replace(
        **updates,
        block_tag=tag,
        is_advert=False,
        lineage=(span, parent.lineage[0]),
        kinds=path_hashes,
    )
