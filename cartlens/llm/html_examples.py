"""Generate training examples for the block labeller without manual annotation.

Pages with semantic markup are weakly labelled from it. To help the labeller generalise to pages
without it, words from the sampled pages are reused in synthetic layouts with known labels.
"""

import math
import random
from collections.abc import Callable, Sequence
from html import escape

from cartlens.llm.html_blocks import BIT, HINTS, Block, extract_blocks

Example = tuple[list[Block], list[float]]

_CONTENT_MASK = BIT["article"] | BIT["main"] | BIT[".content"]
_HEADER_MASK = BIT["header"] | BIT[".header"]
_BOILERPLATE_MASK = sum(
    BIT[tag] for tag in "aside button dialog footer form label menu nav".split()
)
_BOILERPLATE_MASK += sum(
    BIT[f".{kind}"] for kind in HINTS if kind not in ("content", "header")
)

# The semantic HTML element for each page section, where one exists.
_ELEMENTS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Typical boilerplate phrases for each page section.
_PHRASES = {
    "footer": (
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Contact us",
    ),
    "sidebar": ("Related articles", "Most read", "You may also like", "Share this"),
    "notice": (
        "We use cookies.",
        "By using this site you accept cookies.",
        "Enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now"),
    "form": ("Subscribe to our newsletter", "Sign in", "Search", "Your email"),
    "comments": ("Comments", "Reply", "says:", "wrote 2 days ago", "Leave a reply"),
}
# A private-use character that marks article blocks during page generation.
_MARK = ""


def label_from_markup(blocks: list[Block]) -> Example:
    """Label blocks from their markup: 1 for content, 0 for boilerplate and NaN if ambiguous."""
    in_content = [
        bool(block.path & _CONTENT_MASK and not block.path & _BOILERPLATE_MASK)
        for block in blocks
    ]
    if not any(in_content):
        return blocks, [math.nan] * len(blocks)
    in_article = [
        is_content and bool(b.path & BIT["article"])
        for b, is_content in zip(blocks, in_content)
    ]
    confident = in_article if any(in_article) else in_content
    ambiguous = [
        bool(block.path & _HEADER_MASK) or block.link_share > 0.5 for block in blocks
    ]
    return blocks, [
        (
            math.nan
            if is_content and (is_ambiguous or not is_confident)
            else float(is_content)
        )
        for is_content, is_confident, is_ambiguous in zip(
            in_content, confident, ambiguous
        )
    ]


class LayoutGenerator:
    """Generates random pages from ``words``, ranging from semantic HTML5 to generic containers."""

    def __init__(self, words: Sequence[str], seed: int = 0) -> None:
        self._words = [escape(word.replace(_MARK, "")) for word in words] or ["text"]
        self._random = random.Random(seed)
        self._explicit = self._named = 0.0

    def example(self) -> Example:
        """Generate a page and return its blocks and their labels."""
        self._explicit, self._named = self._pick(0, 0, 0.5, 1), self._pick(
            0, 0.5, 0.9, 1
        )
        column = self._some("menu", "advert") + (
            self._article() if self._chance(0.96) else ""
        )
        column += self._some("comments", "sidebar", "form", "advert")
        column = self._box("content", column, "main") if self._chance(0.4) else column
        columns = [column, self._some("sidebar", "advert", "menu")]
        page = "".join(columns if self._chance(0.6) else reversed(columns))
        page = self._anonymous(page) if self._chance(0.4) else page
        page = (
            self._some("notice", "header", "menu", "advert", "form", share=0.55) + page
        )
        page += self._some("footer", share=0.85) + self._some("notice", share=0.2)
        page = self._article() if self._chance(0.06) else page
        blocks = extract_blocks(self._anonymous(page) if self._chance(0.3) else page)
        unmarked = [
            block._replace(text=block.text.replace(_MARK, "")) for block in blocks
        ]
        return unmarked, [float(_MARK in block.text) for block in blocks]

    def _article(self) -> str:
        def make_content(tag: str, max_words: int) -> str:
            return _element(tag, _MARK + self._prose(max_words))

        title = (
            make_content(self._pick("h1", "h1", "h1", "h2"), 14)
            if self._chance(0.9)
            else ""
        )
        title = self._box("header", title) if self._chance(0.2) else title
        paragraph_tag = self._pick("p", "p", "p", "div")
        word_limit = self._pick(250, 250, 250, 60, 8)
        builders = (
            lambda: make_content(paragraph_tag, word_limit),
            lambda: make_content(self._pick("h2", "h3", "h4"), 10),
            lambda: make_content(
                self._pick("blockquote", "pre", "figcaption", "dd"), 50
            ),
            lambda: _element("ul", self._several(lambda: make_content("li", 30), 5)),
            lambda: _element(
                "table",
                self._several(lambda: make_content(self._pick("td", "th"), 8), 6),
            ),
            lambda: self._part(
                self._pick("advert", "advert", "sidebar", "form"), obvious=True
            ),
        )
        count = self._pick(1, 2, 3, 5, 8, 12, 20)
        body = "".join(
            build()
            for build in self._random.choices(builders, (30, 3, 2, 2, 1, 3), k=count)
        )
        body = self._anonymous(body) if self._chance(0.3) else body
        if self._chance(0.25):
            body += self._part(
                self._pick("comments", "footer", "menu", "notice"), obvious=True
            )
        return self._box("content", title + body)

    def _part(self, kind: str, obvious: bool = False) -> str:
        def make_line(max_words: int, *tags: str) -> str:
            phrase = (
                self._pick(*_PHRASES[kind])
                if kind in _PHRASES and self._chance(0.3)
                else ""
            )
            return _element(self._pick(*tags), f"{phrase} {self._prose(max_words)}")

        def make_comment() -> str:
            author = make_line(4, "div", "p", "h4", "span") if self._chance(0.8) else ""
            return _element(
                comment_tag,
                author + make_line(120, "p", "p", "div") + self._links(1, 2, 0.3),
            )

        comment_tag = self._pick("div", "div", "li", "article")
        heading = make_line(4, "h2", "h3", "h4") if self._chance(0.6) else ""
        if kind == "menu":
            inner = self._links(8, 2)
        elif kind == "header":
            inner = make_line(6, "div", "h1", "p") + self._links(6, 2, 0.5)
        elif kind == "sidebar":
            inner = (
                heading
                + self._links(6, 12, 0.8)
                + make_line(80, "p", "div") * self._chance(0.5)
            )
        elif kind == "form":
            inner = make_line(25, "p", "label", "div") + make_line(2, "button")
        elif kind == "comments":
            inner = heading + self._several(make_comment, 6)
        else:
            inner = make_line(50, "p", "div", "span", "span") + self._links(3, 3, 0.3)
        return self._box(kind, inner, obvious=obvious)

    def _box(self, kind: str, inner: str, tag: str = "", obvious: bool = False) -> str:
        tag = tag or _ELEMENTS.get(kind, "")
        hint = self._pick(*HINTS[kind].split())
        if tag and self._chance(self._explicit):
            return _element(tag, inner, self._pick("", "", hint, self._meaningless()))
        if obvious or self._chance(self._named):
            return _element(
                "div", inner, hint + self._pick("", "", f" {self._meaningless()}")
            )
        return self._anonymous(inner)

    def _anonymous(self, inner: str) -> str:
        tag = "td" if self._chance(0.05) else "div"
        return _element(tag, inner, self._pick("", self._meaningless()))

    def _meaningless(self) -> str:
        """Return a noise class name: random letters, or ``content``, which sidebars may use too."""
        return (
            "content"
            if self._chance(0.1)
            else "".join(self._random.choices("bcdfgkmpqxz", k=3))
        )

    def _some(self, *kinds: str, share: float = 0.35) -> str:
        selected = [kind for kind in kinds if self._chance(share)]
        return "".join(map(self._part, self._random.sample(selected, len(selected))))

    def _links(self, max_links: int, words: int, share: float = 1) -> str:
        tag = self._pick("li", "li", "div", "p", "span")
        links = self._several(
            lambda: _element(tag, _element("a", self._run(words))) + " ", max_links
        )
        return _element("ul", links) if self._chance(share) else ""

    def _prose(self, max_words: int) -> str:
        link = (
            " " + _element("a", self._run(3))
            if max_words > 20 and self._chance(0.15)
            else ""
        )
        return self._run(max_words) + link

    def _run(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(
            self._words[
                start : start + math.ceil(max_words * self._random.random() ** 2)
            ]
        )

    def _several(self, build: Callable[[], str], max_count: int) -> str:
        return "".join(build() for _ in range(self._random.randint(1, max_count)))

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, share: float) -> bool:
        return self._random.random() < share


def _element(tag: str, inner: str, class_name: str = "") -> str:
    return (
        f'<{tag} class="{class_name}">{inner}</{tag}>'
        if class_name
        else f"<{tag}>{inner}</{tag}>"
    )
