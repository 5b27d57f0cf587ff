"""Parse HTML, including malformed markup, into a flat table of nodes in document order."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Tags grouped by semantic role. Any other non-inline tag is a "box".
TAGS_BY_KIND = {
    "page": "html body",
    "article": "article",
    "main": "main",
    "section": "section",
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
    "header": "header",
    "furniture": "nav menu footer aside dialog",
    "form": "form fieldset",
    "control": "button select option optgroup datalist label legend",
    "unrendered": "head noscript template svg canvas object video audio",
}
KINDS = ("text", "inline", "box", *TAGS_BY_KIND)

# Keywords in class, id and role attributes, grouped by the type of content they indicate.
WORDS_BY_CUE = {
    "content": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager "
    "pagination skip tabs toc toolbar topbar topnav",
    "header": "banner brand hdr head header logo masthead top",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "side": "aside complementary more popular rail recommended related side sidebar teaser "
    "trending widget",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr login modal newsletter notice "
    "notification overlay paywall popup signup subscribe",
    "comment": "comment comments discussion disqus feedback replies reply respond responses thread",
    "extra": "byline meta print search share sharing social tags",
    "hidden": "hidden invisible offscreen sr",
}
CUES = tuple(WORDS_BY_CUE)

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
# Maps each start tag to the open elements it implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# In labelled pages, this attribute is "1" on main content and "0" on boilerplate nested inside it.
LABEL_ATTRIBUTE = "data-main"

_KIND_BY_TAG = {
    tag: KINDS.index(kind)
    for kind, tags in TAGS_BY_KIND.items()
    for tag in tags.split()
}
_CUE_BIT_BY_WORD = {
    word: 1 << CUES.index(cue)
    for cue, words in WORDS_BY_CUE.items()
    for word in words.split()
}
_TEXT, _INLINE, _BOX = range(3)
_CONTENT_CUE = _CUE_BIT_BY_WORD["content"]
_HIDDEN_CUE = _CUE_BIT_BY_WORD["hidden"]
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


@dataclass
class Nodes:
    """Columnar DOM nodes for a batch of pages, in preorder. `ends` marks where each subtree ends.

    Each page starts with a root that is its own parent. Text is stored in leaf nodes, with
    character references decoded. Leaves with the same id in `blocks` form one contiguous text
    block. Inline elements get a node only if their attributes carry a cue other than "content".
    """

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    labels: dict[int, bool] = field(default_factory=dict)

    def add(
        self,
        parent: int,
        kind: int,
        cues: int = 0,
        text: str = "",
        link_chars: int = 0,
        block: int = 0,
    ) -> int:
        index = len(self.parents)
        self.parents.append(parent)
        self.ends.append(index + 1)
        self.kinds.append(kind)
        self.cues.append(cues)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.blocks.append(block)
        return index


def parse(pages: list[str | None]) -> Nodes:
    """Parse `pages` into one node table in linear time, treating null pages as empty."""
    nodes, attribute_cache = Nodes(), {}
    for page in pages:
        _PageParser(nodes, attribute_cache).read(page or "")
    return nodes


def _read_attributes(source: str) -> tuple[int, bool | None]:
    """Parse an element's attributes into a cue bitmask and an optional label."""
    cues, label = 0, None
    for name, value in _ATTRIBUTE.findall(source):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _NAME_PART.findall(value):
                cues |= _CUE_BIT_BY_WORD.get(word.lower(), 0)
        elif name == LABEL_ATTRIBUTE:
            label = value == "1"
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            cues |= _HIDDEN_CUE
        elif name == "style" and _HIDDEN_STYLE.search(value):
            cues |= _HIDDEN_CUE
    return cues, label


class _PageParser:
    def __init__(
        self, nodes: Nodes, attribute_cache: dict[str, tuple[int, bool | None]]
    ):
        self._nodes = nodes
        self._attributes = attribute_cache
        root = nodes.add(len(nodes.parents), _KIND_BY_TAG["html"])
        # Stack of open elements: (tag, parent node for its content, innermost block tag).
        self._stack = [("", root, "")]
        self._open = Counter({"": 1})
        self._pending = []
        self._linked = 0
        self._block = 0

    def read(self, page: str) -> None:
        position = 0
        while markup := _MARKUP.search(page, position):
            if markup.start() > position:
                self._text(page[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag not in _RAW_END:
                self._start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_END[tag].search(page, position).end()
        self._text(page[position:])
        self._close("")

    def _text(self, source: str) -> None:
        if self._stack[-1][0] == "head" and source.strip():
            self._close("head")
        text = html.unescape(source) if len(source) < 4000 else _unescape_long(source)
        self._pending.append(text)
        if self._open["a"]:
            self._linked += len(text)

    def _flush(self) -> None:
        """Flush the buffered text to a leaf node."""
        if not self._pending:
            return
        text, nodes = "".join(self._pending), self._nodes
        if text and not (text.isspace() and nodes.blocks[-1] != self._block):
            nodes.add(self._stack[-1][1], _TEXT, 0, text, self._linked, self._block)
        self._pending, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (attributes.endswith("/") and tag not in INLINE_TAGS):
            if tag in ("br", "hr") or tag not in VOID_TAGS:
                self._pending.append(" ")
            return
        if attributes not in self._attributes:
            self._attributes[attributes] = _read_attributes(attributes)
        cues, label = self._attributes[attributes]
        if tag in INLINE_TAGS:
            _, node, block_tag = self._stack[-1]
            if cues & ~_CONTENT_CUE:
                self._flush()
                node = self._nodes.add(node, _INLINE, cues, block=self._block)
        else:
            self._close("p")
            for implied_tag in IMPLIED_END_TAGS.get(
                tag, () if tag == "noscript" else ("head",)
            ):
                if self._stack[-1][2] == implied_tag:
                    self._close(implied_tag)
            self._flush()
            self._block += 1
            node = self._nodes.add(
                self._stack[-1][1], _KIND_BY_TAG.get(tag, _BOX), cues
            )
            block_tag = tag
        if label is not None and node != self._stack[-1][1]:
            self._nodes.labels[node] = label
        self._stack.append((tag, node, block_tag))
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open[tag]:
            self._pending.append(" ")
        elif (
            tag in INLINE_TAGS
            and self._open[tag]
            and self._stack[-1][0] not in INLINE_TAGS
        ):
            # A misnested inline end tag does not close the block opened inside that element.
            self._open[tag] -= 1
        else:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its open descendants."""
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag, node, _ = self._stack[-1]
            if len(self._stack) == 1 or node != self._stack[-2][1]:
                self._flush()
                self._nodes.ends[node] = len(self._nodes.parents)
                self._block += closed_tag not in INLINE_TAGS
            self._stack.pop()
            self._open[closed_tag] = max(self._open[closed_tag] - 1, 0)


def _unescape_long(source: str) -> str:
    """Unescape HTML, treating overlong numeric references as invalid to avoid Python's int digit limit."""
    return html.unescape(re.sub("&#[0-9]{1000,}", "&#0", source))
