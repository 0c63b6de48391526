"""Single-pass, error-tolerant HTML tokenizer that splits a page into tags and text runs."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape


class TokenKind(IntEnum):
    """Token type. The first three are text runs and the rest are tags."""

    WORD = 0
    # A word inside the element that contains the headline and body text.
    STORY_WORD = 1
    LINK_WORD = 2
    INLINE = 3
    LINK = 4
    PARAGRAPH = 5
    LIST = 6
    # The tags of a container nested in the element that contains the headline.
    SECTION = 7
    TABLE = 8
    CONTAINER = 9
    # An entire boilerplate element, such as a menu, an ad or a comment section.
    FURNITURE = 10
    # The tags of the innermost container with both the headline and some body text.
    STORY = 11
    # The tags of an `article` or `main` element.
    ARTICLE = 12


@dataclass(slots=True)
class Token:
    """A tag or a run of `count` words. Runs with the same `block` number form one text block."""

    kind: TokenKind
    count: int = 1
    text: str = ""
    block: int = -1
    opens: bool = False


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by structural role. Unlisted elements are treated as inline.
_ARTICLE_TAGS = _parse_name_set("article main")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _parse_name_set(
    "html body div section header footer nav aside form center details fieldset dialog menu"
)
_TAG_KINDS = {
    "a": TokenKind.LINK,
    **dict.fromkeys(
        _HEADING_TAGS
        | _parse_name_set(
            "p hr pre blockquote address figure figcaption summary hgroup"
        ),
        TokenKind.PARAGRAPH,
    ),
    **dict.fromkeys(_parse_name_set("ul ol li dl dt dd"), TokenKind.LIST),
    **dict.fromkeys(
        _parse_name_set("table caption thead tbody tfoot tr td th"), TokenKind.TABLE
    ),
    **dict.fromkeys(_CONTAINER_TAGS, TokenKind.CONTAINER),
    **dict.fromkeys(_ARTICLE_TAGS, TokenKind.ARTICLE),
}
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SIBLING_TAGS = {
    name: group
    for group in map(_parse_name_set, ("li", "dt dd", "td th", "option", "a"))
    for name in group
}
_NON_TEXT_TAGS = _parse_name_set(
    "button select option label svg canvas object video audio template"
)

# Boilerplate indicators: tag names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = _parse_name_set("nav menu header footer aside form dialog")
_BOILERPLATE_ROLES = _parse_name_set(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert"
)
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead topbar footer sidebar aside widget "
    "related notice cookie cookies consent gdpr banner popup modal newsletter subscribe signup share social "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments reply replies disqus"
)
# Exempt classes: a layout prefix only describes the layout, and a content prefix with `header` marks the title.
_LAYOUT_PREFIXES = _parse_name_set("has with no without category tag")
_CONTENT_PREFIXES = _parse_name_set("article entry post story content")

# Minimum prose words alongside a headline to treat its container as the story, or suspected boilerplate as a wrapper.
_STORY_PROSE_WORDS, _WRAPPER_WORDS = 20, 50
_NON_ARTICLE_TAGS = _parse_name_set("html body header")

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Letters between digits, as in the generated class `x7ad3f`, do not count as a word.
_NAME_PART_PATTERN = re.compile(
    "(?:(?<![A-Za-z0-9])[a-z]++|[A-Z][a-z]++|[A-Z]++)(?![0-9]++[a-z])"
)
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def tokenize(
    html: str, boilerplate_hints: bool = True, article_hints: bool = True
) -> list[Token]:
    """Tokenize a page, dropping scripts, styles and comments and decoding character references.

    For training, disable the hints to treat the page as if it used only generic containers.
    """
    parser = _PageParser(boilerplate_hints, article_hints)
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        if match[2]:
            parser.close(match[3].lower())
        elif match[3]:
            parser.open(match[3].lower(), match[4])
    parser.add_text(html[position:])
    return parser.finish()


def get_block_texts(tokens: list[Token]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-empty block, keyed by block number."""
    runs_by_block: dict[int, list[str]] = {}
    for token in tokens:
        runs_by_block.setdefault(token.block, []).append(token.text)
    return {
        block: text
        for block, parts in runs_by_block.items()
        if (text := " ".join("".join(parts).split()))
    }


@dataclass(slots=True)
class _Element:
    name: str
    kind: TokenKind
    furniture: bool
    first_token: int
    block_before: int
    prose_before: int
    # Tag name of the nearest non-inline element: this one or an ancestor.
    holder: str


class _PageParser:
    """Tracks open elements and collapses each boilerplate element into a single token when it closes."""

    def __init__(self, boilerplate_hints: bool, article_hints: bool) -> None:
        self._furniture_hints = boilerplate_hints
        self._article_hints = article_hints
        self._tokens: list[Token] = []
        self._stack: list[_Element] = []
        self._depth: Counter[str] = Counter()
        self._block = self._prose = self._cleared = self._marked = 0
        self._headline = -1
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        word_count = len(text.split())
        kind = (
            TokenKind.LINK_WORD
            if self._depth["a"] and not self._depth["h1"]
            else TokenKind.WORD
        )
        self._tokens.append(Token(kind, word_count, text, self._block))
        self._prose += 0 if self._depth["a"] or self._depth["h1"] else word_count
        self._after_break &= not word_count

    def open(self, name: str, attributes: str) -> None:
        kind = _TAG_KINDS.get(name, TokenKind.INLINE)
        if kind == TokenKind.ARTICLE and not self._article_hints:
            kind = TokenKind.CONTAINER
        self._close_implied(name, kind)
        # Ignore hints inside code, where syntax highlighting uses classes such as `comment`.
        use_hints = self._furniture_hints and not (
            kind == TokenKind.INLINE and self._depth["pre"] + self._depth["code"]
        )
        is_boilerplate = (
            name in _NON_TEXT_TAGS or use_hints and _is_boilerplate(name, attributes)
        )
        block_tag = (
            name
            if kind != TokenKind.INLINE or not self._stack
            else self._stack[-1].holder
        )
        element = _Element(
            name,
            kind,
            is_boilerplate,
            len(self._tokens),
            self._block,
            self._prose,
            block_tag,
        )
        self._add_tag(kind, opens=True)
        if name == "br":
            self._block += self._after_break
            self.add_text(" ")
            self._after_break = True
        elif name not in _VOID_TAGS and not (
            attributes.endswith("/") and kind == TokenKind.INLINE
        ):
            self._note_content(name)
            self._stack.append(element)
            self._depth[name] += 1

    def close(self, name: str) -> None:
        if not self._depth[name]:
            self._add_tag(TokenKind.PARAGRAPH if name == "p" else TokenKind.INLINE)
            return
        while (element := self._stack.pop()).name != name:
            self._end(element)
        self._end(element)

    def finish(self) -> list[Token]:
        while self._stack:
            self._end(self._stack.pop())
        return self._tokens

    def _add_tag(self, kind: TokenKind, opens: bool = False) -> None:
        self._tokens.append(Token(kind, opens=opens))
        self._block += kind >= TokenKind.PARAGRAPH

    def _close_implied(self, name: str, kind: TokenKind) -> None:
        if kind >= TokenKind.PARAGRAPH and self._depth["p"]:
            self.close("p")
        if self._stack and self._stack[-1].holder in _SIBLING_TAGS.get(
            "td" if name == "tr" else name, ()
        ):
            self.close(self._stack[-1].holder)
        if name == "tr" and self._stack and self._stack[-1].holder == "tr":
            self.close("tr")

    def _note_content(self, name: str) -> None:
        """Treat ancestors of `main` or an article headline as wrappers or unclosed tags rather than boilerplate."""
        if name == "h1":
            self._headline = len(self._tokens)
        if (
            name == "main"
            or name == "h1"
            and (self._depth["article"] or self._depth["main"])
        ):
            self._clear_open_elements()

    def _clear_open_elements(self) -> None:
        for element in self._stack[self._cleared :]:
            element.furniture = False
        self._cleared = len(self._stack)

    def _end(self, element: _Element) -> None:
        self._depth[element.name] -= 1
        self._cleared = min(self._cleared, len(self._stack))
        has_headline = self._headline > element.first_token
        prose_words = self._prose - element.prose_before if has_headline else 0
        if element.furniture and not (
            prose_words >= _WRAPPER_WORDS and element.name in ("form", "div")
        ):
            self._tokens[element.first_token :] = [Token(TokenKind.FURNITURE)]
            self._prose, self._marked = element.prose_before, min(
                self._marked, element.first_token
            )
            self._block = (
                self._block + 1
                if element.kind >= TokenKind.PARAGRAPH
                else element.block_before
            )
            self._headline = -1 if has_headline else self._headline
            return
        in_article = self._article_hints and self._depth["article"]
        contains_story = (
            prose_words >= _STORY_PROSE_WORDS
            and element.kind >= TokenKind.TABLE
            and element.name not in _NON_ARTICLE_TAGS
        )
        if (
            contains_story
            and not in_article
            or has_headline
            and element.kind == TokenKind.ARTICLE
        ):
            self._mark_story(element)
        self._add_tag(element.kind)

    def _mark_story(self, element: _Element) -> None:
        self._headline = -1
        self._clear_open_elements()
        if element.kind != TokenKind.ARTICLE:
            element.kind = self._tokens[element.first_token].kind = TokenKind.STORY
        for token in self._tokens[max(element.first_token, self._marked) :]:
            if token.kind == TokenKind.WORD:
                token.kind = TokenKind.STORY_WORD
            elif token.kind == TokenKind.CONTAINER:
                token.kind = TokenKind.SECTION
        self._marked = len(self._tokens)


def _is_boilerplate(name: str, raw_attributes: str) -> bool:
    if name in _BOILERPLATE_TAGS:
        return True
    if not raw_attributes or name in ("html", "body", "main"):
        return False
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return True
    # Ignore a heading's class and id, which reflect its text or styling.
    identifiers = (
        []
        if name in _HEADING_TAGS
        else f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )
    return attributes.get("role") in _BOILERPLATE_ROLES or any(
        map(_is_boilerplate_class, identifiers)
    )


def _is_boilerplate_class(class_name: str) -> bool:
    parts = [part.lower() for part in _NAME_PART_PATTERN.findall(class_name)]
    keywords = _BOILERPLATE_KEYWORDS.intersection(parts)
    return (
        bool(keywords)
        and parts[0] not in _LAYOUT_PREFIXES
        and not (keywords == {"header"} and parts[0] in _CONTENT_PREFIXES)
    )
