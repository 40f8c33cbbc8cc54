"""Synthetic labelled pages for training without manual labels: generated articles in common website layouts.

Each page randomises its markup style (semantic tags, class names or neither), its boilerplate elements and its text
lengths. The words are random filler, since the model never looks at them.
"""

import random
import string

from orderloom.llm.dom import WORD_CUES

# Semantic HTML tags for the roles that have them.
_ROLE_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "masthead": ["header"],
    "colophon": ["footer"],
    "sidebar": ["aside"],
}

# Class names for layout wrappers. Some suggest boilerplate even though the wrapper contains the article.
_WRAPPER_CLASSES = (
    "",
    "",
    "container",
    "row",
    "page",
    "content",
    "main",
    "layout sidebar-left",
    "site comments-open",
)


def _render_tag(tag: str, *children: str, classes: str = "") -> str:
    class_attr = f' class="{classes}"' if classes else ""
    return f"<{tag}{class_attr}>{''.join(children)}</{tag}>"


class _SyntheticPageBuilder:
    """Builds the HTML of one random page. `blocks` collects the article text, which serves as the label."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.markup = self.draw.choice(
            ["tags", "tags", "classes", "classes", "none", "mixed"]
        )
        self.blocks: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def some(self, min_count: int, max_count: int) -> range:
        return range(self.draw.randint(min_count, max_count))

    def words(self, min_words: int, max_words: int) -> str:
        lengths = [self.draw.randint(2, 9) for _ in self.some(min_words, max_words)]
        return " ".join(
            self.draw.choice(string.ascii_lowercase) * length for length in lengths
        )

    def prose(self) -> str:
        return self.words(1, self.draw.choice([4, 15, 40, 40, 90])) + "." * self.chance(
            0.9
        )

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        links = [self.link(max_words) for _ in self.some(2, 5)]
        if self.chance(0.6):
            return _render_tag("ul", *(_render_tag("li", link) for link in links))
        return _render_tag(
            self.draw.choice(["div", "p"]),
            self.draw.choice([" ", " | ", "<br>"]).join(links),
        )

    def box(self, role: str, *children: str, named: bool = False) -> str:
        """Render a container for `role` in the page's markup style. If `named`, a tag or class always marks the role."""
        markup = (
            self.draw.choice(["tags", "classes", "none"])
            if self.markup == "mixed"
            else self.markup
        )
        cue_word = self.draw.choice(WORD_CUES[role].split())
        if markup == "tags" and role in _ROLE_TAGS:
            return _render_tag(
                self.draw.choice(_ROLE_TAGS[role]),
                *children,
                classes=cue_word * self.chance(0.3),
            )
        classes = (cue_word + "-content" * self.chance(0.15)) * (
            named or markup != "none"
        )
        is_plain_text = not any("<" in child for child in children)
        tags = [
            "div",
            "div",
            "div",
            "section",
            *["p"] * bool(is_plain_text and classes),
        ]
        return _render_tag(self.draw.choice(tags), *children, classes=classes)

    def caption(self) -> str:
        return _render_tag(
            self.draw.choice(["h2", "h3", "div"]), self.words(1, 3)
        ) * self.chance(0.6)

    def blurb(self) -> str:
        text = (
            self.words(3, 25)
            + "." * self.chance(0.7)
            + f" {self.link()}" * self.chance(0.4)
        )
        return _render_tag("p", text) if self.chance(0.5) else text

    def masthead(self) -> str:
        site_name = _render_tag(
            self.draw.choice(["h1", "div", "div", "p"]),
            self.link() if self.chance(0.6) else self.words(1, 2),
        )
        return self.box(
            "masthead",
            site_name,
            self.blurb() * self.chance(0.3),
            self.menu() * self.chance(0.5),
        )

    def menu(self) -> str:
        return self.box("menu", self.links())

    def colophon(self) -> str:
        copyright_notice = _render_tag(
            "p", "© " * self.chance(0.7), self.words(2, 20)
        ) * self.chance(0.7)
        return self.box(
            "colophon",
            self.links() * self.chance(0.4),
            copyright_notice or self.blurb(),
        )

    def sidebar(self, named: bool = False) -> str:
        tag = self.draw.choice(["article", "div"]) if self.markup == "tags" else "div"
        teasers = [
            _render_tag(
                tag,
                _render_tag("h3", self.link(8)),
                _render_tag("p", self.words(8, 25)),
            )
            for _ in self.some(2, 3)
        ]
        children = self.draw.choice(
            [[self.links(8)], [self.links(8), self.blurb()], teasers, [self.blurb()]]
        )
        return self.box("sidebar", self.caption(), *children, named=named)

    def banner(self, named: bool = False) -> str:
        button = _render_tag("button", self.words(1, 2)) * self.chance(0.3)
        return self.box(
            self.draw.choice(["advert", "notice", "extras"]),
            self.blurb(),
            button,
            named=named,
        )

    def form(self) -> str:
        fields = (
            self.caption(),
            self.blurb() * self.chance(0.6),
            _render_tag("label", self.words(1, 5)),
            "<input>",
        )
        return (
            _render_tag("form", *fields)
            if self.chance(0.7)
            else self.box("signup", *fields)
        )

    def comments(self, named: bool = False) -> str:
        tag = self.draw.choice(
            ["div", "div", "li", *["article"] * (self.markup == "tags")]
        )
        has_role_markup = named or self.markup in ("tags", "classes")
        classes = "comment" * (has_role_markup and self.chance(0.7))
        has_author = not has_role_markup or self.chance(0.7)
        author_tag = self.draw.choice(["div", "p", "b"])
        has_reply_link = self.chance(0.4)

        def render_comment() -> str:
            paragraphs = [_render_tag("p", self.prose()) for _ in self.some(1, 2)]
            author = _render_tag(author_tag, self.words(1, 3)) * has_author
            return _render_tag(
                tag, author, *paragraphs, self.link(1) * has_reply_link, classes=classes
            )

        thread = "".join(render_comment() for _ in self.some(2 - has_role_markup, 6))
        if classes and self.chance(0.2):
            return thread
        return self.box(
            "comments",
            self.caption(),
            _render_tag("ol", thread) if tag == "li" else thread,
            named=has_role_markup,
        )

    def block(self, tag: str, text: str) -> str:
        """Record `text` as article content and render it, sometimes wrapping its start in a link."""
        self.blocks.append(text)
        if self.chance(0.2):
            link_end = self.draw.randint(0, min(len(text) * 2 // 3, 60))
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return f"{text}<br>" if tag == "br" else _render_tag(tag, text)

    def passage(self, paragraph_tag: str) -> str:
        """Render one random element of the article body, which may be inline boilerplate."""
        kind = self.draw.choices(
            ["text", "heading", "list", "quotation", "table", "inset"],
            [14, 2, 2, 1, 1, 2],
        )[0]
        if kind == "heading":
            return self.block("h2", self.words(1, 6)) + self.block(
                paragraph_tag, self.prose()
            )
        if kind == "list":
            max_words = self.draw.choice([2, 6, 15])
            return _render_tag(
                "ul",
                *(self.block("li", self.words(1, max_words)) for _ in self.some(1, 4)),
            )
        if kind == "quotation":
            inner_tag = self.draw.choice(["p", "br"])
            return _render_tag(
                "blockquote",
                *(self.block(inner_tag, self.prose()) for _ in self.some(1, 2)),
            )
        if kind == "table":
            rows = [
                [self.block("td", self.words(1, 3)) for _ in range(2)]
                for _ in self.some(1, 3)
            ]
            return _render_tag("table", *(_render_tag("tr", *cells) for cells in rows))
        if kind == "inset":
            return (
                self.form()
                if self.chance(0.2)
                else self.draw.choice([self.banner, self.banner, self.sidebar])(True)
            )
        return self.block(paragraph_tag, self.prose())

    def interrupted(self, *parts: str) -> str:
        """Wrap the article `parts` in divs of the same class, separated by a boilerplate banner."""
        use_content_class = self.markup != "none" and self.chance(0.5)
        classes = (
            self.draw.choice(WORD_CUES["content"].split())
            if use_content_class
            else "part"
        )
        return self.banner(named=True).join(
            _render_tag("div", part, classes=classes) for part in parts
        )

    def article(self, headline: str) -> str:
        paragraph_tag = self.draw.choice(["p"] * 6 + ["div", "br"])

        def render_passages(max_extra: int) -> str:
            return self.block(paragraph_tag, self.prose()) + "".join(
                self.passage(paragraph_tag) for _ in self.some(0, max_extra)
            )

        header = (
            self.block(self.draw.choice(["h1"] * 5 + ["h2", "div"]), headline)
            if self.chance(0.85)
            else ""
        )
        if header and self.chance(0.25):
            byline = self.box("extras", self.words(2, 5), named=True) * self.chance(0.5)
            header = _render_tag(
                "header" if self.markup == "tags" else "div", header, byline
            )
        intro = render_passages(1) if header and self.chance(0.2) else ""
        if self.chance(0.2):
            section_tag = self.draw.choice(["section", "div"])
            has_headings = self.chance(0.6)
            sections = [
                _render_tag(
                    section_tag,
                    self.block("h2", self.words(1, 5)) if has_headings else "",
                    render_passages(3),
                )
                for _ in self.some(2, 4)
            ]
            body = (self.banner(named=True) * self.chance(0.3)).join(sections)
        elif self.chance(0.06):
            is_plain_text = self.chance(0.5)
            nested_divs = [
                f"<div>{self.block('br', self.prose()) if is_plain_text else render_passages(1)}"
                for _ in self.some(2, 8)
            ]
            body = (
                "".join(nested_divs) + render_passages(10) + "</div>" * len(nested_divs)
            )
        else:
            body = render_passages(self.draw.choice([1, 5, 10]))
        if intro or self.chance(0.2):
            body = intro + _render_tag(
                "div",
                body,
                classes="entry-content" * (self.markup != "none" and self.chance(0.7)),
            )
        footer = [
            self.box("colophon", self.blurb(), named=True),
            self.comments(named=True),
            self.menu(),
        ]
        footer = "".join(part for part in footer if self.chance(0.15))
        if self.chance(0.1):
            return (
                self.interrupted(
                    header + body, *(render_passages(3) for _ in self.some(1, 2))
                )
                + footer
            )
        if self.chance(0.1):
            return header + body + footer
        return (
            header + self.box("content", body, footer)
            if self.chance(0.1)
            else self.box("content", header, body, footer)
        )

    def page(self) -> str:
        is_grid = self.chance(0.1)

        def wrap_grid_row(html: str) -> str:
            return _render_tag("div", html, classes="row") if is_grid else html

        def render_boilerplate(*components: tuple) -> str:
            return "".join(
                wrap_grid_row(render())
                for render, probability in components
                if self.chance(probability)
            )

        def maybe_wrap(html: str) -> str:
            tag = self.draw.choice(
                ["div"] * 9 + ["form", *["main"] * 3 * (self.markup == "tags")]
            )
            classes = self.draw.choice(_WRAPPER_CLASSES) * (self.markup != "none")
            return _render_tag(tag, html, classes=classes) if self.chance(0.4) else html

        headline = self.words(2, 10)
        article = (
            wrap_grid_row(self.article(headline))
            if self.markup in ("none", "mixed") or self.chance(0.94)
            else ""
        )
        middle = maybe_wrap(
            render_boilerplate((self.menu, 0.15), (self.banner, 0.3))
            + article
            + render_boilerplate((self.comments, 0.4))
        )
        left = render_boilerplate((self.sidebar, 0.2))
        right = render_boilerplate((self.sidebar, 0.4), (self.form, 0.2))
        if self.chance(0.1):
            columns = _render_tag(
                "table",
                _render_tag(
                    "tr",
                    *(_render_tag("td", column) for column in (left, middle, right)),
                ),
            )
        else:
            columns = maybe_wrap(left + middle + right)
        top = render_boilerplate(
            (self.banner, 0.2), (self.masthead, 0.6), (self.menu, 0.6)
        )
        bottom = render_boilerplate(
            (self.banner, 0.2), (self.colophon, 0.85), (self.banner, 0.1)
        )
        title = self.draw.choice(
            [headline, headline, f"{headline} | {self.words(1, 2)}", self.words(1, 4)]
        )
        return _render_tag("title", title) + (
            article if self.chance(0.05) else maybe_wrap(top + columns + bottom)
        )


def invented_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page from `seed` and return its HTML and main text."""
    builder = _SyntheticPageBuilder(seed)
    return builder.page(), "\n".join(builder.blocks)
