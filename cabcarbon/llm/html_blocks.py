"""Parse HTML, including malformed markup, into text blocks within nested containers."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

_CONTAINERS = {"article", "center", "div", "main", "section", "td"}
_LANDMARKS = {"article", "main"}
_PROSE = {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "p",
    "pre",
}
_BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "fieldset",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
_LISTS_AND_TABLES = {
    "caption",
    "dl",
    "li",
    "ol",
    "table",
    "tbody",
    "th",
    "thead",
    "tr",
    "ul",
}
_OTHER_BLOCKS = {"address", "details", "figure", "hgroup", "hr", "summary"}
_BLOCKS = _CONTAINERS | _PROSE | _BOILERPLATE_TAGS | _LISTS_AND_TABLES | _OTHER_BLOCKS
_SKIPPED_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
_DOCUMENT_TAGS = {"body", "head", "html"}

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|adsbygoogle|advert\w*|alert|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|dialog|disqus|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|replies|share|sharing|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|(?<!article-)(?<!entry-)(?<!post-)header)(?![a-z])"
)
# Classes that describe an element's context or topic rather than the element itself.
_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:category|is|tag)[-_]"
)

_MARKUP = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?: </\1[^>]*> | \Z)
          | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?: > | \Z)
          | !-- .*? (?: --> | \Z)
          | [!?/] [^>]*+ (?: > | \Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_START = re.compile(r"(?<=[a-z])(?=[A-Z])")
_NUMBER = re.compile(r"\d+")

# Truncate to eight digits, already outside Unicode: Python rejects ints with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Link density at which a block outside prose and tables is treated as a menu entry.
_MENU_SHARE = 0.8


@dataclass
class Container:
    """A candidate main-content element, spanning blocks ``first_block`` to ``end_block``.

    ``step`` is its tag plus its classes, or its id as a fallback, with numbers masked. ``path`` is
    a hash of all steps from the root. ``letters`` is the length of its own non-link text.
    """

    parent: Container | None
    tag: str
    step: str
    path: int
    first_block: int
    end_block: int = 0
    letters: int = 0


class _Element(NamedTuple):
    tag: str
    block: str
    container: Container
    skipped: bool


class Page:
    """A parsed page: text ``blocks`` without boilerplate, and ``containers`` in pre-order."""

    def __init__(self, markup: str) -> None:
        parts = _MARKUP.split(markup)
        self._read(parts, trust_landmarks=False)
        # Some layouts wrap the whole page in a form, or in an element named after its sidebar.
        if not self.blocks and not any(
            container.tag in _LANDMARKS for container in self.containers
        ):
            self._read(parts, trust_landmarks=True)

    def _read(self, parts: list[str], trust_landmarks: bool) -> None:
        self._trust_landmarks = trust_landmarks
        self.blocks: list[str] = []
        self.containers = [Container(None, "body", "body", 0, 0)]
        self._open = [_Element("body", "body", self.containers[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked = 0

        self._text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for closing, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        while len(self._open) > 1:
            self._end(self._open[-1].tag)
        self._end_block()
        self.containers[0].end_block = len(self.blocks)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block)
        elif tag == "br":
            self._text(" ")
            return
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (attributes.endswith("/") and tag not in _BLOCKS)
        ):
            return
        _, block, container, skipped = self._open[-1]
        skipped = (
            (skipped and not self._resumes(tag))
            or tag in _BOILERPLATE_TAGS
            or tag in _SKIPPED_TAGS
        )
        if not skipped:
            selector, skipped = (
                _parse_attributes(attributes) if attributes else ("", False)
            )
            if tag in _CONTAINERS and not skipped:
                path = (
                    xxhash.xxh64_intdigest((tag + selector).encode(), container.path)
                    >> 1
                )
                container = Container(
                    container, tag, tag + selector, path, len(self.blocks)
                )
                self.containers.append(container)
        self._open.append(
            _Element(tag, tag if tag in _BLOCKS else block, container, skipped)
        )
        self._open_tags[tag] += 1

    def _resumes(self, tag: str) -> bool:
        """Return whether ``tag`` is extracted even inside boilerplate, e.g. an article headline."""
        parent = self._open[-1]
        if tag in _LANDMARKS:
            return self._trust_landmarks and not self.blocks
        in_content_header = parent.tag == "header" and not self._open[-2].skipped
        return tag == "h1" and in_content_header and parent.container.tag == "article"

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        if tag in _BLOCKS:
            self._end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1].tag in _BLOCKS:
                self._end_block()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.container.end_block = len(self.blocks)

    def _text(self, text: str) -> None:
        if not self._open[-1].skipped:
            if "&#" in text:
                text = _DECIMAL_REFERENCE.sub(r"&#\1", text)
            self._pending.append(text := html.unescape(text))
            if self._open_tags["a"]:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            text = " ".join("".join(self._pending).split())
            element = self._open[-1]
            is_prose = element.block in _PROSE or element.block in ("td", "th")
            if text and (
                is_prose or self._linked < _MENU_SHARE * (len(text) - text.count(" "))
            ):
                self.blocks.append(text)
                element.container.letters += max(1, len(text) - self._linked)
            self._pending, self._linked = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's normalised class or id selector and whether it is boilerplate or hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _INVISIBLE.search(values.get("style", "").lower()):
        return "", True
    classes, element_id, role = (
        (
            _NUMBER.sub("0", _WORD_START.sub("-", values[name])).lower()
            if name in values
            else ""
        )
        for name in ("class", "id", "role")
    )
    class_names = sorted(
        {name for name in classes.split() if not _MODIFIER_CLASS.search(name)}
    )
    is_boilerplate = bool(
        _BOILERPLATE_WORDS.search(" ".join([*class_names, element_id, role]))
    )
    return (
        "".join(f".{name}" for name in class_names)
        or (element_id and f"#{element_id}"),
        is_boilerplate,
    )
