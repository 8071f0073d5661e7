"""A lenient, linear-time HTML parser that builds a tree of blocks and text runs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

# Maps each node kind to the block-level tags it represents.
KINDS = {
    "text": "",
    "box": "div center details dialog hgroup",
    "article": "article",
    "main": "main",
    "section": "section",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "paragraph": "p pre",
    "insert": "blockquote figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table caption thead tbody tfoot tr",
    "cell": "td th",
    "header": "header",
    "form": "form fieldset",
    "margin": "nav menu aside footer address",
    "control": "button label legend option",
}
# Keywords in class, id and role attributes that indicate an element's purpose.
HINTS = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "banner head header masthead top",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip toolbar topbar topnav",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending "
    "widget widgets",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts promo promotion "
    "sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "overlay paywall popup",
    "tools": "byline login meta newsletter search share sharing signup social subscribe tags",
}
KIND = {name: index for index, name in enumerate(KINDS)}
HINT = {name: 1 << bit for bit, name in enumerate([*HINTS, "hidden"])}

_KIND_OF_TAG = {tag: KIND[name] for name, tags in KINDS.items() for tag in tags.split()}
_HINT_OF_WORD = {
    word: HINT[name] for name, words in HINTS.items() for word in words.split()
}
# Elements whose content is never rendered as page text.
_NON_RENDERED_TAGS = (
    "script style title textarea noscript template iframe select svg".split()
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*+>?", re.I) for tag in _NON_RENDERED_TAGS
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_INLINE = ("a", "span", "ins")

_MARKUP = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z) | [!?][^>]*+>?
    | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >? )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Forest:
    """The nodes of several pages in document order, stored as parallel lists.

    A root is its own parent, and ``ends`` holds the exclusive end index of each node's subtree.
    ``runs`` holds the node index, block index, link flag and text of each text run.
    """

    def __init__(self, pages: list[str]) -> None:
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.kinds: list[int] = []
        self.hints: list[int] = []
        self.runs: list[tuple[int, int, bool, str]] = []
        self._open: list[tuple[str, int]] = []
        self._n_open: Counter[str] = Counter()
        self._block = 0
        for html in pages:
            self._read(html)

    def _read(self, html: str) -> None:
        self.roots.append(len(self.parents))
        self._open.append(("", len(self.parents)))
        self._add(KIND["box"], 0)
        for text, is_end, tag, attributes in _tokenize_html(html):
            if text:
                self._add_text(unescape(text))
            if tag == "br":
                self._add_text(" ")
            elif tag == "hr":
                self._block += 1
            elif tag == "a" and not is_end and "href" not in attributes.lower():
                continue
            elif tag in _KIND_OF_TAG or tag in _INLINE or "-" in tag:
                self._end(tag) if is_end else self._start(tag, _parse_hints(attributes))
        while self._open:
            self._close()
        self._block += 1

    def _add(self, kind: int, hints: int) -> int:
        self.parents.append(self._open[-1][1])
        self.ends.append(len(self.parents))
        self.kinds.append(kind)
        self.hints.append(hints)
        return len(self.parents) - 1

    def _add_text(self, text: str) -> None:
        node, block = self.runs[-1][:2] if self.runs else (0, -1)
        if block != self._block and text.isspace():
            return
        if block != self._block or self.parents[node] != self._open[-1][1]:
            node = self._add(KIND["text"], 0)
        self.runs.append((node, self._block, self._n_open["a"] > 0, text))

    def _start(self, tag: str, hints: int) -> None:
        """Handle a start tag. An inline element gets a node only if it has a non-content hint."""
        if tag in _INLINE:
            node = (
                self._add(KIND["box"], hints)
                if hints & ~HINT["content"]
                else self._open[-1][1]
            )
        else:
            kind = _KIND_OF_TAG.get(tag, KIND["box"])
            if not self._n_open["p"] or tag in _KIND_OF_TAG and kind != KIND["control"]:
                self._end("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            node = self._add(kind, hints)
        self._open.append((tag, node))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close() != tag:
                pass
        self._block += tag not in _INLINE and not self._n_open["p"]

    def _close(self) -> str:
        tag, node = self._open.pop()
        self._n_open[tag] -= 1
        self.ends[node] = len(self.parents)
        return tag


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text segment with the end-tag slash, name and attributes of the next tag."""
    position, unclosed_tags = 0, set()
    while markup := _MARKUP.search(html, position):
        slash, tag, attributes = markup.groups("")
        yield html[position : markup.start()], slash, (tag := tag.lower()), attributes
        position = markup.end()
        if tag in _NON_RENDERED_END_PATTERNS and not (
            slash or tag in unclosed_tags or attributes.endswith("/")
        ):
            if end_match := _NON_RENDERED_END_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                return
            else:
                unclosed_tags.add(tag)
    yield html[position:], "", "", ""


@lru_cache(maxsize=1024)
def _parse_hints(attributes: str) -> int:
    hints = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role", "itemprop"):
            for word in _WORD.findall(value):
                hints |= _HINT_OF_WORD.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            hints |= HINT["hidden"]
    return hints
