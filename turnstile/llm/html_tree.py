"""A lenient HTML parser that builds an element tree and infers omitted tags."""

from __future__ import annotations

import html
import re

# Limit nesting depth, as browsers do. Deeper elements become siblings, so their text is preserved.
MAX_DEPTH = 120

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEAD_CONTENT_TAGS = frozenset(
    "base link meta noframes noscript script style template title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["tbody", "tfoot", "thead"])
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
FOREIGN_TAGS = frozenset(["math", "svg"])
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
    )
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}

DEFAULT_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
TABLE_SCOPE_TAGS = frozenset(["table", "template"])
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, DEFAULT_SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, DEFAULT_SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption", "colgroup"}, (TABLE_PART_TAGS, TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, DEFAULT_SCOPE_TAGS | BLOCK_TAGS)),
    "a": ({"a"}, DEFAULT_SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, DEFAULT_SCOPE_TAGS | LIST_TAGS),
    "optgroup": ({"optgroup", "option"}, DEFAULT_SCOPE_TAGS | {"select"}),
    "option": ({"option"}, DEFAULT_SCOPE_TAGS | {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, TABLE_SCOPE_TAGS),
}
# Block end tag -> scope boundaries that stop the search for the matching open element.
END_TAG_SCOPES = {
    **dict.fromkeys(BLOCK_TAGS | {"button", "object"}, DEFAULT_SCOPE_TAGS),
    **dict.fromkeys(TABLE_PART_TAGS | {"table"}, TABLE_SCOPE_TAGS),
    "li": DEFAULT_SCOPE_TAGS | LIST_TAGS,
    "template": frozenset(),
}


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag = tag
        self.attributes = attributes
        self.children = []


def parse(page: str) -> Element:
    """Parse HTML into an element tree. Accepts any string and runs in linear time."""
    builder, pos = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            builder.add_text(_unescape(page[pos : match.start()]))
        (closing_slash, tag, raw_attributes), pos = match.groups(), match.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif (
            element := builder.start(tag, raw_attributes)
        ) and tag in RAW_TEXT_END_PATTERNS:
            end_match = RAW_TEXT_END_PATTERNS[tag].search(page, pos)
            content = page[pos : end_match.start()]
            pos = end_match.end()
            element.children.append(
                _unescape(content) if tag in ("textarea", "title") else content
            )
            builder.open.pop()
    builder.add_text(_unescape(page[pos:]))
    return builder.open[0]


def _unescape(text: str) -> str:
    return (
        html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body", {})]

    def add_text(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip():
            self.open.pop()
        self.open[-1].children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> Element | None:
        """Handle a start tag. Return the new element if it remains open, otherwise None."""
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT_TAGS:
            self.open.pop()
        if tag in ("body", "html"):
            return None
        if tag in BLOCK_TAGS:
            self._close(("p",), DEFAULT_SCOPE_TAGS)
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
            if tag in CELL_TAGS and (
                self.open[-1].tag == "table" or self.open[-1].tag in ROW_GROUP_TAGS
            ):
                self.start("tr")
        matches = (
            reversed(ATTRIBUTE_PATTERN.findall(raw_attributes))
            if raw_attributes
            else ()
        )
        element = Element(
            tag, {name.lower(): _unescape("".join(value)) for name, *value in matches}
        )
        del self.open[MAX_DEPTH:]
        self.open[-1].children.append(element)
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/")
            and any(node.tag in FOREIGN_TAGS for node in [*self.open, element])
        ):
            return None
        self.open.append(element)
        return element

    def end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if self.open[-1].tag == tag:
            self.open.pop()
        elif tag == "br":
            self.start(tag)
        elif tag not in END_TAG_SCOPES:
            self._end_inline(tag)
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,), END_TAG_SCOPES[tag]
            )
            and tag == "p"
        ):
            self.open[-1].children.append(Element(tag, {}))

    def _find(self, tags: frozenset | tuple, scope: frozenset) -> int:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope:
                break
        return 0

    def _close(self, tags: frozenset | tuple, scope: frozenset) -> bool:
        if depth := self._find(tags, scope):
            del self.open[depth:]
        return depth > 0

    def _end_inline(self, tag: str) -> None:
        """Close an inline element, repairing misnested tags.

        Any block still open inside it is moved out, and the block's existing children are wrapped in a
        clone of the inline element.
        """
        while depth := self._find((tag,), DEFAULT_SCOPE_TAGS):
            inline, *descendants = self.open[depth:]
            del self.open[depth:]
            for index, (parent, block) in enumerate(
                zip([inline, *descendants], descendants)
            ):
                if block.tag in BLOCK_TAGS:
                    clone = Element(tag, inline.attributes)
                    clone.children, block.children = block.children, [clone]
                    self.open[-1].children.append(parent.children.pop())
                    self.open += [block, clone, *descendants[index + 1 :]]
                    break
            else:
                return
