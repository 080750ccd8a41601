"""Parse an HTML page into text blocks, each with its root-to-leaf tag path.

The standard library's parser can take quadratic time or raise on malformed markup, so pages are
scanned with a single linear-time regex instead.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# HTML tags grouped by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate, a site header or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_HEADER_WORDS = frozenset("head header".split())
_ARTICLE_WORDS = frozenset(
    "article body content entry intro lead main para paragraph post story text".split()
)


@dataclass(eq=False, slots=True)
class TagPath:
    """A tree node representing all elements of a page that share the same path from the root."""

    parent: "TagPath | None" = None
    tag: str = ""
    is_chrome: bool = False
    in_article: bool = False
    in_named_content: bool = False
    is_named_box: bool = False
    is_layout_box: bool = False
    elements: int = 0
    children: dict = field(default_factory=dict)


@dataclass(slots=True)
class TextBlock:
    path: TagPath
    text: str
    link_chars: int


class ParsedPage:
    """A parsed page, with `blocks` in document order and `paths` ordered parents before children."""

    def __init__(self, html: str):
        self.paths = [TagPath()]
        self.blocks: list[TextBlock] = []
        self._open = [self.paths[0]]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by: str | None = None
        self._muted_tags = Counter()
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._muted_by:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._open[-1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        has_content = tag not in _VOID_TAGS and not attributes.endswith("/")
        if self._muted_by:
            self._muted_tags[tag] += has_content
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS:
            if has_content and (
                tag in _NON_TEXT_TAGS or _parse_attributes(attributes)[1]
            ):
                self._muted_by, self._muted_tags = tag, Counter([tag])
        else:
            self._end_block()
            if tag not in _VOID_TAGS:
                while self._open[-1].tag == "p" or self._open[
                    -1
                ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self._pop()
                self._open.append(self._step(tag, *_parse_attributes(attributes)))
                self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._muted_by and self._muted_tags[tag]:
            self._muted_tags[tag] -= 1
            if not self._muted_tags[self._muted_by]:
                self._muted_by = None
        elif tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_block()
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                tag = self._open[-1].tag
            if self._open_tags[tag]:
                while self._pop() != tag:
                    continue

    def _pop(self) -> str:
        """Pop the innermost open element and return its tag.

        Also ends any unclosed hidden span and, unless the element is a heading, any unclosed link.
        """
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link, self._muted_by = self._in_link and tag in _HEADING_TAGS, None
        return tag

    def _step(self, tag: str, name_tokens: frozenset[str], is_hidden: bool) -> TagPath:
        """Get or create a new element's path. Outside article content, unnamed containers are keyed by position."""
        parent = self._open[-1]
        is_layout_box = (
            tag in ("div", "td") and not name_tokens and not parent.in_named_content
        )
        key = (
            tag,
            name_tokens,
            is_hidden,
            len(parent.children) if is_layout_box else None,
        )
        if key not in parent.children:
            in_article = parent.in_article or tag == "article"
            name_tokens = frozenset() if tag in ("html", "body") else name_tokens
            in_content = (
                parent.in_named_content
                or tag in ("article", "main")
                or bool(name_tokens & _ARTICLE_WORDS)
            )
            is_site_header = not in_content and (
                tag == "header" or bool(name_tokens & _HEADER_WORDS)
            )
            is_boilerplate = (
                is_hidden
                or is_site_header
                or tag in _BOILERPLATE_TAGS
                or bool(name_tokens & _BOILERPLATE_WORDS)
            )
            is_named_box = (
                tag == "div" and bool(name_tokens) and not name_tokens & _ARTICLE_WORDS
            )
            parent.children[key] = TagPath(
                parent,
                tag,
                is_boilerplate,
                in_article,
                in_content,
                is_named_box,
                is_layout_box,
            )
            self.paths.append(parent.children[key])
        parent.children[key].elements += 1
        return parent.children[key]


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, role and non-numeric id tokens, and whether the element is hidden."""
    if not attributes:
        return frozenset(), False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    tokens = _NAME_TOKEN_PATTERN.findall(
        f"{values.get('class', '')} {values.get('role', '')}"
    )
    tokens += filter(str.isalpha, _NAME_TOKEN_PATTERN.findall(values.get("id", "")))
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return frozenset(map(str.lower, tokens)), is_hidden or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
