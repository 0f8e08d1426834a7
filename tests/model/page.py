"""Reference extraction logic for a single captured page."""

import re
from functools import cached_property
from itertools import takewhile

from tests.model import text, tree


def _plain(node, collapse=True):
    data = re.sub("[ \t\r\n]+", " ", node.data()) if collapse else node.data()
    return data.encode().lower().decode()


class Page:
    def __init__(self, page_id, url, html, host=None, captured_at=None):
        self.id = page_id
        self.url = url
        self.html = html
        self.host = host
        self.at = captured_at
        self.dom = tree.parse(html, url)

    @cached_property
    def title(self):
        """The title and the 1-based index of the selector that matched it."""
        selectors = ".pageTitle h1.corso-title", "h1.corso-title", ".pageTitle h1", "h1"
        matches = enumerate(map(self.dom.one, selectors), start=1)
        return next(
            ((node.text, i) for i, node in matches if node and node.text), (None, None)
        )

    @cached_property
    def checks(self):
        required = "h1.corso-title", ".insegnamento-accordion dl.accordion"
        return *(bool(self.dom.one(selector)) for selector in required), bool(
            self.title[0]
        )

    @cached_property
    def sections(self):
        def parse_entries(content):
            terms = [
                t
                for t in content.all("dt")
                if t.parent.tag == "dl" or "title" in t.attrs
            ]
            labels = [text.tidy(t.attrs.get("title") or t.text) for t in terms]
            values = [t.next_dd().text if t.next_dd() else "" for t in terms]
            return {label: value for label, value in zip(labels, values) if label}

        def get_header(term):
            return getattr(term.one(".flex-container"), "text", "") or term.text

        terms = self.dom.all(".insegnamento-accordion dl.accordion > dt")
        contents = {
            get_header(t): t.next_dd() for t in terms if get_header(t) and t.next_dd()
        }
        return {
            name: (
                (None, parse_entries(content))
                if parse_entries(content)
                else (content.text, None)
            )
            for name, content in contents.items()
        }

    @cached_property
    def record(self):
        """The teaching's ID, title, credits and fields, or None if the page fails validation."""
        if not all(self.checks):
            return None
        title = self.title[0]
        cfu = text.extract_credits(self.sections)[1]
        return text.short_hash("I-", title), title, cfu, *text.fields(self.sections)

    @cached_property
    def headings(self):
        return [node.text for node in self.dom.all(".u-filetto")]

    @cached_property
    def accordions(self):
        return self.dom.all(".accordion")

    @cached_property
    def zipped(self):
        return [list(zip(a.all("dt"), a.all("dd"))) for a in self.accordions]

    @cached_property
    def legacy(self):
        """The legacy (code, title, cells) record.

        Returns "no_data" if the page has no ``dd + dt`` element, or None if it is unreadable.
        """
        if not self.dom.one("dd + dt"):
            return "no_data"
        if not self.is_course:
            return None
        excluded_label = "Informazioni generali" if len(self.accordions) == 1 else None
        cells = {
            dt.text: dd.text for dt, dd in self.zipped[0] if dt.text != excluded_label
        }
        return (
            text.code(self.headings[-1]),
            text.get_second_field(self.headings[-1], "-"),
            [*cells.items()],
        )

    @property
    def is_course(self):
        return bool(self.headings and self.accordions)

    def _terms(self):
        return self.accordions[0].all("dt") if self.is_course else []

    @cached_property
    def general(self):
        """The general information section, as a mapping from label to (value, link)."""
        captions = [
            (term, div.text) for term in self._terms() for div in term.all("div")
        ]
        general_terms = [
            term for term, caption in captions if "Informazioni generali" in caption
        ]
        content = general_terms and general_terms[0].next_dd()
        blocks = (
            [block for block in content.all("dl") if block.one("dt")] if content else []
        )
        entries = {}
        for block in takewhile(lambda block: block.one("dd"), blocks):
            label = block.one("dt").text.replace("\n", " ")
            value = block.one("dd")
            link = (
                getattr(value.one("a"), "link", None)
                or entries.get(label, (None, None))[1]
            )
            entries[label] = (value.one("a") or value.one("span") or value).text, link
        return entries

    @cached_property
    def programme(self):
        values = [
            t.next_dd()
            for t in self._terms()
            if b"programma" in t.text.encode().lower()
        ]
        programme_text = values and values[0] and values[0].text
        return bool(programme_text), programme_text or "NON TROVATO"

    @cached_property
    def positional_cells(self):
        if not self.is_course or not self.accordions[0].one("dd"):
            return {}
        accordion = self.accordions[0]

        def find_last_of_type(tag):
            nodes = accordion.all(tag)
            return next(
                (n for n in nodes if all(s.tag != tag for s in n.siblings()[1])), None
            )

        pairs = [(dl.one("dt"), dl.one("dd")) for dl in accordion.one("dd").all("dl")]
        pairs.append((find_last_of_type("dt"), find_last_of_type("dd")))
        return {dt.text: dd.text for dt, dd in pairs if dt and dd}

    @cached_property
    def list_url(self):
        return getattr(self.dom.one(".active ~ li + li a"), "link", None)

    @cached_property
    def cards(self):
        def parse_card(card):
            anchors = [a for a in card.all("a") if "href" in a.attrs]
            footers = card.all("div*card-insegnamento-footer")
            cfu_divs = [
                div
                for footer in footers
                for div in footer.all("div*card-insegnamento-cfu")
            ]
            should_expand = any(
                re.search("(12|9) cfu", _plain(div)) for div in cfu_divs
            )
            return (
                anchors[0].link if anchors else None,
                cfu_divs[0].text if cfu_divs else None,
                should_expand,
            )

        return [parse_card(card) for card in self.dom.all(".card-insegnamento-right")]

    @cached_property
    def listed(self):
        return self.dom.links(".flex-container a")

    @cached_property
    def links(self):
        return self.dom.links("a")

    @cached_property
    def kind(self):
        matches_by_kind = {
            "teaching": all(self.checks),
            "home": self.dom.one("#offerta-formativa option"),
            "department": self.dom.one(".corsi-group-title"),
            "course": self.headings and self.list_url,
            "card_list": self.cards,
            "plain_list": self.listed,
            "legacy_teaching": isinstance(self.legacy, tuple),
        }
        return next(
            (kind for kind, matched in matches_by_kind.items() if matched), None
        )

    @cached_property
    def places(self):
        """A mapping from leaf element text to selector, omitting texts with multiple selectors."""
        leaves = [
            node
            for node in self.dom.below()
            if not node.children() and node.tag != "title"
        ]
        pairs = {(node.text, node.selector) for node in leaves if node.text}
        texts = [leaf_text for leaf_text, _ in pairs]
        return {
            leaf_text: selector
            for leaf_text, selector in pairs
            if texts.count(leaf_text) == 1
        }

    def modules(self, collapse=True):
        """Return the module links, or None if the teaching is not split into modules."""
        notices = self.dom.all("div*insegnamento-links p")
        is_split = any(
            "diviso in moduli" in _plain(notice, collapse) for notice in notices
        )
        return self.dom.links("div.insegnamento-links li a") if is_split else None
