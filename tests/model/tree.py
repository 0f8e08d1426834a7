"""A minimal DOM supporting the subset of CSS selectors that the extraction rules need."""

import re
from html.parser import HTMLParser

from tests.model.text import resolve_url, tidy

HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
LINE_BREAK_TAGS = HEADING_TAGS | {
    "p",
    "div",
    "li",
    "br",
    "dt",
    "dd",
    "dl",
    "ul",
    "ol",
    "tr",
}
BLOCK_TAGS = LINE_BREAK_TAGS - {"br", "tr"} | {
    "main",
    "header",
    "footer",
    "nav",
    "article",
    "table",
}
CELL_TAGS = {"td", "table"}


class Node:
    def __init__(self, tag, attrs, parent, url):
        self.tag = tag
        self.parent = parent
        self.url = url
        self.content = []
        self.attrs = {name: value or "" for name, value in reversed(attrs)}

    def children(self):
        return [item for item in self.content if isinstance(item, Node)]

    def below(self):
        return [node for child in self.children() for node in (child, *child.below())]

    def above(self):
        return [self.parent, *self.parent.above()] if self.parent else []

    def siblings(self):
        """Return the preceding siblings and the following siblings as two lists."""
        nodes = self.parent.children() if self.parent else [self]
        return nodes[: nodes.index(self)], nodes[nodes.index(self) + 1 :]

    def next_dd(self):
        return next((node for node in self.siblings()[1] if node.tag == "dd"), None)

    def data(self, line_break=""):
        parts = (line_break if item is None else item for item in self.content)
        return "".join(
            part if isinstance(part, str) else part.data(line_break) for part in parts
        )

    @property
    def text(self):
        return tidy(self.data("\n"))

    @property
    def href(self):
        return self.attrs.get("href", "").strip()

    @property
    def link(self):
        return resolve_url(self.url, self.href) if self.href else None

    @property
    def selector(self):
        """A CSS selector built from the node's tag and classes.

        If the node has no class, the selector is scoped to the nearest ancestor that has one.
        """
        self_and_ancestors = self, *self.above()
        names = [
            [node.tag, *node.attrs.get("class", "").split()]
            for node in self_and_ancestors
        ]
        scope = [] if names[0][1:] else [name for name in names if name[1:]][:1]
        return " ".join(map(".".join, [*scope, names[0]]))

    def _is(self, selector):
        classes = self.attrs.get("class", "")
        values = {
            "": [self.tag],
            ".": classes.split(),
            "#": [self.attrs.get("id")],
            "*": classes,
        }
        return all(
            name in values[prefix]
            for prefix, name in re.findall(r"([.#*]?)([\w-]+)", selector)
        )

    def _matches(self, tokens):
        *rest, selector = tokens
        if not self._is(selector) or not rest:
            return not rest and self._is(selector)
        if rest[-1] not in ">+~":
            return any(node._matches(rest) for node in self.above())
        preceding = self.siblings()[0]
        candidates = {">": self.above()[:1], "+": preceding[-1:], "~": preceding}[
            rest[-1]
        ]
        return any(node._matches(rest[:-1]) for node in candidates)

    def all(self, selector):
        """Return the descendants matching a CSS selector.

        The non-standard ``*name`` syntax matches a substring of the class attribute.
        """
        return [node for node in self.below() if node._matches(selector.split())]

    def one(self, selector):
        return next(iter(self.all(selector)), None)

    def links(self, selector):
        return [node.link for node in self.all(selector) if node.href]


class _TreeBuilder(HTMLParser):
    def __init__(self, url):
        super().__init__()
        self.root = self.node = Node("", [], None, url)

    def leave(self, tags, boundary_tags):
        for node in (self.node, *self.node.above()):
            if node.tag in tags:
                self.node = node.parent
            if node.tag in tags or node.tag in boundary_tags:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "dt", "dd"):
            self.leave(
                {"li"} if tag == "li" else {"dt", "dd"},
                BLOCK_TAGS - {"div", "p"} | CELL_TAGS,
            )
        if tag in BLOCK_TAGS:
            self.leave({"p"}, CELL_TAGS)
        if {tag, self.node.tag} <= HEADING_TAGS or tag == self.node.tag == "option":
            self.node = self.node.parent
        node = Node(tag, attrs, self.node, self.root.url)
        self.node.content += [None, node] if tag in LINE_BREAK_TAGS else [node]
        if tag not in ("br", "img", "input", "meta"):
            self.node = node

    def handle_endtag(self, tag):
        if tag in ("table", "tr", "td"):
            self.leave({tag}, {"table"})
        elif tag not in ("body", "html"):
            boundary_tags = CELL_TAGS | {"span": BLOCK_TAGS, "li": {"ul", "ol"}}.get(
                tag, set()
            )
            self.leave(HEADING_TAGS if tag in HEADING_TAGS else {tag}, boundary_tags)
        if tag in LINE_BREAK_TAGS:
            self.node.content.append(None)

    def handle_data(self, data):
        if self.node.tag not in ("script", "style"):
            self.node.content.append(data)


def parse(html, url):
    builder = _TreeBuilder(url)
    builder.feed(html or "")
    if not re.match(
        "</?[a-zA-Z]", builder.rawdata
    ):  # Browsers discard a truncated trailing tag
        builder.close()
    return builder.root
