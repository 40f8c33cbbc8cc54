"""Parse HTML into a tree of text blocks, tolerating malformed markup as a browser would.

Leaves are the runs of visible text between block-level tags. Elements without text are dropped, and an element with a
single child is merged into that child. Signals from the markup are stored on each node as a bitmask of cues.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# Cues from tag names.
TAG_CUES = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "aside": "aside dialog",
    "header": "header",
    "footer": "footer address",
    "form": "form fieldset legend search",
    "h1": "h1",
    "subheading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "quotation": "blockquote pre figure figcaption details summary",
    "section": "section hgroup",
    "division": "div center",
}

# Cues from words in the class, id, role and itemprop attributes, and from a single-word aria-label.
WORD_CUES = {
    "content": "article content main post entry story text body prose",
    "menu": "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar topnav skip",
    "masthead": "header masthead banner topbar logo brand hdr",
    "colophon": "footer foot contentinfo copyright legal colophon imprint ftr",
    "sidebar": "sidebar side aside complementary widget related recommended popular trending rail teaser",
    "notice": "cookie consent gdpr notice notification alert modal popup overlay dialog paywall disclaimer",
    "signup": "newsletter subscribe subscription signup login search form",
    "advert": "ad adv advert advertisement advertising adsbygoogle adslot sponsor sponsored promo promotion",
    "comments": "comment commentlist reply replies respond response discussion disqus feedback reaction",
    "extras": "share sharing social byline meta tags",
}

# Bit flag for each cue.
CUES = {
    name: 1 << bit
    for bit, name in enumerate([*TAG_CUES, *WORD_CUES, "link", "control", "hidden"])
}

# Beyond this depth, block elements with no cue other than their tag's are flattened.
MAX_DEPTH = 48


def _index_cues_by_word(cues: dict[str, str]) -> dict[str, int]:
    return {word: CUES[name] for name, words in cues.items() for word in words.split()}


_BLOCKS = _index_cues_by_word(TAG_CUES)
_WORDS = _index_cues_by_word(WORD_CUES)
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_CONTROL_TAGS = {"input", "button", "select", "textarea"}
_NON_TEXT_TAGS = {
    "template",
    "svg",
    "select",
    "button",
    "object",
    "canvas",
    "audio",
    "video",
    "datalist",
}
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I)
    for name in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noembed",
        "noframes",
    )
}

# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "heading": {"heading"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], {"td", "th"}) | dict.fromkeys(
    ["dt", "dd"], {"dt", "dd"}
)

_TAG_PATTERN = r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
_MARKUP_PATTERN = re.compile(
    rf"{_TAG_PATTERN}|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*>?", re.S
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes describe an element's contents or topic rather than its role.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*")
# Hash-generated names (letters following digits) contain words only by chance. Sizes such as 300x250 are excluded.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![a-z0-9])[a-z0-9]*[0-9](?!x[0-9])[a-z][a-z0-9]*", re.I
)
# Comment section headings in several common languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|commentaires|kommentare|comentarios|commenti|комментарии|留言|评论|コメント)"
    r"(?: ?\(\d+\))?:?|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply)",
    re.I,
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def normalise_text(raw_text: str) -> str:
    """Decode character references, collapse whitespace to single spaces, and trim the result."""
    return " ".join(_decode_entities(raw_text).split())


def _decode_entities(raw_text: str) -> str:
    # Truncate long references: eight digits already exceed Unicode, and Python rejects ints with thousands of digits.
    return (
        unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _word_cues(names: str) -> int:
    cues = 0
    for word in map(
        str.lower,
        _NAME_WORD_PATTERN.findall(
            _GENERATED_NAME_PATTERN.sub("", _MODIFIER_PATTERN.sub("", names))
        ),
    ):
        cues |= _WORDS.get(word) or _WORDS.get(word.removesuffix("s"), 0)
    return cues


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict, keeping the first value of a duplicate attribute."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs))
    }


def _slugify(text: str) -> str:
    return "".join(filter(str.isalpha, text.casefold()))


def _attribute_cues(attrs: dict[str, str], role_attrs: Collection[str]) -> int:
    cues = 0
    for name, value in attrs.items():
        if name in role_attrs and (name != "aria-label" or " " not in value):
            cues |= _word_cues(value)
        elif name == "href":
            cues |= CUES["link"]
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            cues |= CUES["hidden"]
    return cues


@dataclass
class Page:
    """The nodes of one page, with children before parents and leaves in document order. The root's parent is -1.

    Only leaves have text. `link_shares` is the fraction of that text inside links. `classes` is the class attribute
    of the outermost element that has one, among those merged into the node.
    """

    title: str = ""
    parents: list[int] = field(default_factory=list)
    cues: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_shares: list[float] = field(default_factory=list)
    classes: list[str] = field(default_factory=list)

    def add(self, cues: int, text: str = "", link_share: float = 0.0) -> int:
        """Append a node and return its index."""
        self.parents.append(-1)
        self.cues.append(cues)
        self.texts.append(text)
        self.link_shares.append(link_share)
        self.classes.append("")
        return len(self.cues) - 1


@dataclass
class _Element:
    """An open element. `style` holds the cues its text inherits, and `block` is an inline element's enclosing block.

    `overdue` is set if its end tag appeared inside a nested block. `topics` maps each child whose id matches its
    heading to the cues derived only from that id.
    """

    name: str
    cues: int
    style: int
    block: "_Element | None" = None
    values: dict[str, str] = field(default_factory=dict)
    children: list[int] = field(default_factory=list)
    topics: dict[int, int] = field(default_factory=dict)
    overdue: bool = False


class _PageBuilder:
    """Builds a `Page` from tags and text, tolerating missing or unmatched end tags."""

    def __init__(self):
        self.page = Page()
        self.stack = [_Element("", 0, 0)]
        self.run = []
        self.open = defaultdict(list, {"": self.stack.copy()})

    @property
    def block(self) -> _Element:
        return self.stack[-1].block or self.stack[-1]

    def text(self, raw_text: str) -> None:
        if not (style := self.stack[-1].style) & CUES["hidden"]:
            self.run.append((_decode_entities(raw_text), style))

    def end_run(self) -> None:
        """Flush the text since the last block boundary into a leaf, with the cues shared by all its fragments."""
        run, self.run = self.run, []
        if run and (
            text := " ".join("".join([fragment for fragment, _ in run]).split())
        ):
            cues, link_chars = -1, 0
            for fragment, style in run:
                if visible_chars := len(fragment.strip()):
                    cues = cues & style
                    link_chars = link_chars + visible_chars * bool(style & CUES["link"])
            self.block.children.append(
                self.page.add(cues, text, min(link_chars / len(text), 1))
            )

    def naming(self, tag: str) -> tuple[str, ...]:
        """Return the names of the attributes that indicate a new element's role.

        Classes inside code blocks are for syntax highlighting, and a heading's id is its topic, so neither counts.
        """
        if self.block.name == "pre":
            return ()
        if "heading" in (_tag_group(tag), self.block.name):
            return "class", "role", "itemprop"
        return "class", "id", "role", "itemprop", "aria-label"

    def start(self, tag: str, raw_attrs: str) -> None:
        cues = _word_cues(tag) if "-" in tag else _BLOCKS.get(tag, 0)
        is_block = cues > 0 or ("-" in tag and self.block.name not in ("p", "heading"))
        attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
        cues |= _attribute_cues(attrs, self.naming(tag)) if attrs else 0
        cues |= CUES["hidden"] * (tag in _NON_TEXT_TAGS)
        if cues & CUES["subheading"]:
            cues &= ~CUES["masthead"]
        tag = _tag_group(tag)
        if is_block:
            self.end_run()
            while self.block.name == "p" or self.block.name in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.pop()
            if len(self.stack) > MAX_DEPTH and cues == _BLOCKS.get(tag):
                is_block, cues = False, 0
        elif tag == "a":
            self.end(tag)
        style = self.stack[-1].style | (cues & CUES["hidden"] if is_block else cues)
        self.stack.append(
            _Element(tag, cues, style, None if is_block else self.block, attrs)
        )
        self.open[tag].append(self.stack[-1])

    def end(self, tag: str) -> None:
        """Close the innermost element with this tag. A visible inline element closes after its nested blocks do."""
        if tag in _BLOCKS:
            self.end_run()
        if not (open_elements := self.open[_tag_group(tag)]):
            return
        element = open_elements[-1]
        initial_count = len(open_elements)
        contains_block = element.block is not None and element.block is not self.block
        if contains_block and tag not in _BLOCKS and not element.cues & CUES["hidden"]:
            open_elements.pop().overdue = True
        while len(open_elements) == initial_count:
            self.pop()

    def pop(self) -> None:
        if self.stack[-1].block is None:
            self.end_run()
        element = self.stack.pop()
        self.open[element.name].pop()
        while self.stack and self.stack[-1].overdue:
            self.stack.pop()
        if element.children:
            node = (
                self.group(element)
                if len(element.children) > 1
                else element.children[0]
            )
            self.page.cues[node] |= element.cues
            self.page.classes[node] = (
                element.values.get("class") or self.page.classes[node]
            )
            if self.stack:
                self.block.children.append(node)

    def group(self, element: _Element) -> int:
        """Create the parent node for a closed element's children and return its index.

        When section ids are derived from headings, an id such as legal-status is a topic rather than a role. Telling
        this apart from a widget such as a newsletter box requires a sibling whose id is unambiguously a topic.
        """
        page, first_child = self.page, element.children[0]
        is_comments = not page.link_shares[
            first_child
        ] and _COMMENTS_HEADING_PATTERN.fullmatch(page.texts[first_child])
        node = page.add(CUES["comments"] if is_comments else 0)
        for child in element.children:
            page.parents[child] = node
        if not all(element.topics.values()):
            for section, cues in element.topics.items():
                page.cues[section] &= ~cues
        anchor = element.values.get("id", "")
        if (
            page.cues[first_child] & CUES["subheading"]
            and not is_comments
            and "" != _slugify(anchor) == _slugify(page.texts[first_child])
        ):
            self.block.topics[node] = _word_cues(anchor) & ~_attribute_cues(
                element.values, ("class", "role")
            )
        return node


def _tag_group(tag: str) -> str:
    """Map h1-h6 to "heading" so that any heading level closes any other. Other tags are unchanged."""
    return "heading" if _BLOCKS.get(tag) in (CUES["h1"], CUES["subheading"]) else tag


def parse_page(html: str) -> Page:
    """Parse an HTML document into a tree, ignoring text in scripts, styles, comments, controls and hidden elements."""
    builder = _PageBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        (closing, tag, raw_attrs), position = markup.groups(""), markup.end()
        tag = tag.lower()
        if tag in _CONTROL_TAGS and not closing:
            builder.block.cues |= CUES["control"]
        if tag in _BREAK_TAGS:
            builder.end_run()
        elif closing:
            builder.end(tag)
        elif (
            not tag
            or tag in _VOID_TAGS
            or (raw_attrs.endswith("/") and tag != "a" and tag not in _BLOCKS)
        ):
            continue
        elif tag in _RAW_TEXT_END:
            start = position
            position = _RAW_TEXT_END[tag].search(html, position).start()
            if tag == "title" and not builder.page.title:
                builder.page.title = normalise_text(html[start:position])
        else:
            builder.start(tag, raw_attrs)
    builder.text(html[position:])
    while builder.stack:
        builder.pop()
    return builder.page
