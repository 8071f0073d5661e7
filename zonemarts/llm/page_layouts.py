"""Synthetic labelled pages for training the extractor when a crawl has no labels.

Each page surrounds an article with boilerplate such as menus, adverts and comments. Layouts range
from semantic tags and descriptive class names to plain divs and tables. The extractor ignores
vocabulary, so the text is filler. Article text and boilerplate use different letters to keep the
labels unambiguous.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

from zonemarts.llm.dom import HINTS

# Class names that say nothing about an element's purpose.
_NEUTRAL_NAMES = (
    "block box col container grid inner item panel row wrap wrapper x1".split()
)
# Per layout style: (probability of a semantic tag, probability of a descriptive class name).
_STYLES = [(1, 0.9), (1, 0.5), (0.5, 0.8), (0, 1), (0, 0)]
_LINK = '<a href="#">{}</a>'
_SITE_NAMES = ["<h1>{}</h1>", f"<h1>{_LINK}</h1>", "<div>{}</div>", "<p>{}</p>", "{}"]
_OTHER_PARAGRAPHS = ["<div>{}</div>", "<div><div><p>{}</p></div></div>"]
_MISLEADING_WRAPPERS = [
    '<form id="page">{}</form>',
    '<div class="has-sidebar">{}</div>',
]


def generate_labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Generate ``count`` pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return (_LayoutGenerator(rng).page() for _ in range(count))


class _LayoutGenerator:
    def __init__(self, draw: random.Random) -> None:
        self._draw = draw
        self._pick = draw.choice
        self._count = draw.randint
        self._tag_rate, self._name_rate = self._pick(_STYLES)
        self._longest_paragraph = self._pick([6, 30, 100, 100, 200])
        self._paragraph = self._pick(["<p>{}</p>"] * 8 + _OTHER_PARAGRAPHS)
        self._blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        article = self._article()
        before = self._some(0.15, self._advert, self._menu, self._notice)
        after = self._some(
            0.3, self._advert, self._sidebar, self._comments, self._tools
        )
        main_column = (
            before + article + after + self._some(0.15, self._unmarked, self._teasers)
        )
        if self._chance(0.6):
            main_column = self._box("content", main_column, "main")
        columns = [
            main_column,
            self._some(0.5, self._sidebar),
            self._some(0.15, self._menu),
        ]
        self._draw.shuffle(columns)
        if not self._tag_rate and self._chance(0.3):
            cells = "".join(f"<td>{column}</td>" for column in columns if column)
            middle = f"<table><tr>{cells}</tr></table>"
        else:
            middle = self._wrapped("".join(columns))
        if self._chance(0.1):
            middle = self._pick(_MISLEADING_WRAPPERS).format(middle)
        top = self._some(0.55, self._masthead, self._menu)
        top += self._some(0.3, self._notice, self._advert)
        bottom = self._some(0.15, self._comments, self._notice) + self._some(
            0.85, self._footer
        )
        body = self._wrapped(top + middle + bottom)
        if self._chance(0.08):
            body = self._pick(_MISLEADING_WRAPPERS).format(body)
        return f"<html><body>{body}</body></html>", "\n\n".join(self._blocks)

    def _article(self) -> str:
        title = f"<{(tag := self._pick(['h1'] * 6 + ['h2']))}>{self._main(14)}</{tag}>"
        if self._chance(0.1):
            title, self._blocks = "", []
        elif self._chance(0.15):
            title = self._box("header", title, "header")
        parts = []
        for _ in range(self._pick([1, 1, 2, 3, 4, 6, 9, 14, 30])):
            parts.append(self._article_part())
            if self._name_rate:
                boilerplate_builders = (
                    self._advert,
                    self._tools,
                    self._sidebar,
                    self._notice,
                )
                parts.append(self._some(0.025, *boilerplate_builders))
        body = (
            self._box("content", "".join(parts))
            if self._chance(0.3)
            else "".join(parts)
        )
        extras = self._some(
            0.12 * self._name_rate, self._comments, self._footer, self._tools
        )
        if self._chance(0.1):
            return title + self._box("content", body + extras, "article")
        if self._chance(0.05):
            topic = self._pick(HINTS[self._pick(list(HINTS))].split())
            return (
                f'<article class="post topic-{topic}">{title}{body}{extras}</article>'
            )
        return self._box("content", title + body + extras, "article")

    def _article_part(self) -> str:
        kind = self._pick(["p"] * 16 + "h2 h3 pre div ul table quote section".split())
        if kind == "p":
            return self._paragraph.format(self._main(self._longest_paragraph))
        if kind == "ul":
            return f"<ul>{self._times(1, 6, lambda: f'<li>{self._main(15)}</li>')}</ul>"
        if kind == "table":
            rows = self._times(
                1, 4, lambda: f"<tr><td>{self._main(4)}<td>{self._main(8)}</tr>"
            )
            return f"<table>{rows}</table>"
        if kind in ("quote", "section"):
            tag = "blockquote" if kind == "quote" else self._pick(["section", "div"])
            return f"<{tag}>{self._times(1, 3, self._article_part)}</{tag}>"
        return f"<{kind}>{self._main(8 if kind[0] == 'h' else self._longest_paragraph)}</{kind}>"

    def _main(self, max_words: int) -> str:
        self._blocks.append(text := self._words(1, max_words, "a"))
        words = text.split(" ")
        if self._chance(0.15):
            start = self._draw.randrange(len(words))
            end = start + self._count(1, max(len(words) // 3, 1))
            words[start:end] = [f'<a href="#">{" ".join(words[start:end])}</a>']
        return " ".join(words)

    def _masthead(self) -> str:
        content = self._pick(_SITE_NAMES).format(self._words(1, 4))
        content += self._some(0.4, self._line, self._menu, self._tools)
        return self._box("header", content, "header")

    def _menu(self) -> str:
        return self._box("menu", self._links(2), "nav")

    def _sidebar(self) -> str:
        def build_widget() -> str:
            content = self._pick([self._links(8), self._line(), self._teaser()])
            return self._wrapped(self._some(0.6, self._heading) + content)

        return self._box("sidebar", self._times(1, 3, build_widget), "aside")

    def _teaser(self) -> str:
        headline = _LINK.format(self._words(2, 9))
        return self._box(None, f"<h3>{headline}</h3>{self._line()}", "article")

    def _teasers(self) -> str:
        return self._box(
            None, self._heading() + self._times(2, 5, self._teaser), "section"
        )

    def _unmarked(self) -> str:
        """Build comments or a sidebar with no tag or class hints, identifiable only by position."""
        saved_rates, self._tag_rate, self._name_rate = (
            (self._tag_rate, self._name_rate),
            0,
            0,
        )
        element = self._pick([self._comments, self._sidebar])()
        self._tag_rate, self._name_rate = saved_rates
        return element

    def _comments(self) -> str:
        tag = self._pick(["div", "div", "li", "article"])
        max_words = self._pick([20, 60, 150])

        def build_comment() -> str:
            author = self._pick(
                [_LINK, "<b>{}</b>", "<div>{}</div>", "<h4>{}</h4>", ""]
            )
            content = (
                f"{author.format(self._words(1, 3))}<p>{self._words(3, max_words)}</p>"
            )
            return self._box(
                self._pick(["comments", "comments", "content", None]), content, tag
            )

        content = self._some(0.7, self._heading) + self._times(1, 6, build_comment)
        content += self._some(0.3, self._form)
        return self._box("comments", content, "section", needs_name=True)

    def _advert(self) -> str:
        content = self._pick(
            [self._words(1, 25), self._line(), _LINK.format(self._words(2, 12))]
        )
        tag = "div" if "<p>" in content else self._pick(["div", "div", "p"])
        return self._box("advert", content, tag, needs_name=True)

    def _notice(self) -> str:
        if self._chance(0.15):
            return f"<{(tag := self._pick(['div', 'p']))} hidden>{self._words(2, 60)}</{tag}>"
        button = self._pick(["<button>{}</button>", _LINK, ""]).format(
            self._words(1, 2)
        )
        content = self._pick([self._line(), self._words(5, 40)]) + button
        return self._box("notice", content, needs_name=True)

    def _tools(self) -> str:
        if self._chance(0.4):
            return self._form()
        content = self._pick(
            [self._links(2), self._words(2, 10), self._line() + self._form()]
        )
        return self._box("tools", content, needs_name=True)

    def _form(self) -> str:
        label = self._pick(["<label>{}</label>", "<p>{}</p>", "{}"]).format(
            self._words(1, 20)
        )
        return f"<form>{label}<input><button>{self._words(1, 2)}</button></form>"

    def _footer(self) -> str:
        content = self._pick([self._words(2, 25), self._line()])
        content += self._some(0.35, self._menu, self._line)
        return self._box("footer", content, "footer")

    def _links(self, max_words: int) -> str:
        template = self._pick(
            ['<li><a href="#">{}</a></li>'] * 2 + ['<a href="#">{}</a> | ']
        )
        links = self._times(2, 8, lambda: template.format(self._words(1, max_words)))
        return f"<ul>{links}</ul>" if "<li>" in template else links

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _line(self) -> str:
        return f"<p>{self._words(3, self._pick([12, 30, 60]))}</p>"

    def _box(
        self, hint: str | None, content: str, tag: str = "div", needs_name: bool = False
    ) -> str:
        """Wrap ``content`` in an element, using a semantic tag and class at this layout's rates."""
        tag = tag if self._chance(self._tag_rate) else "div"
        name_rate = self._name_rate * (1 if tag == "div" else 0.4)
        if needs_name and name_rate:
            name_rate = 1
        class_parts = self._draw.sample(_NEUTRAL_NAMES, self._count(0, 1))
        if hint and self._chance(name_rate):
            class_parts.append(self._pick(HINTS[hint].split()))
            class_parts += self._draw.sample(
                HINTS["content"].split(), self._chance(0.15)
            )
        return f'<{tag} class="{"-".join(class_parts)}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        for _ in range(self._pick([0, 0, 0, 1, 1, 2, 4])):
            content = self._box(None, content)
        return content

    def _words(self, min_words: int, max_words: int, letter: str = "z") -> str:
        vocab = [
            letter * size + punct
            for size in (2, 4, 6, 8)
            for punct in [""] * 10 + [".", ","]
        ]
        words = self._draw.choices(vocab, k=self._count(min_words, max_words))
        return " ".join(words) + self._pick(["", "."])

    def _some(self, rate: float, *builders) -> str:
        selected = [build for build in builders if self._chance(rate)]
        return "".join(build() for build in self._draw.sample(selected, len(selected)))

    def _times(self, min_count: int, max_count: int, build) -> str:
        return "".join(build() for _ in range(self._count(min_count, max_count)))

    def _chance(self, rate: float) -> bool:
        return self._draw.random() < rate
