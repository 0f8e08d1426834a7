"""Generate small input tables of edge-case rows.

All data is synthetic, including the deliberately malformed HTML and CSV. Values are drawn from
short lists, so that ties, duplicates, nulls and broken links are common.
"""

import random
from datetime import UTC, datetime, timedelta

from aulario.fields import FIELDS

LABELS = [
    *(
        "Crediti",
        "Crediti",
        "Crediti ",
        "CFU",
        "Lingua",
        "LINGUA:",
        "Ｌｉｎｇｕａ",
        "Sede",
        "sede",
    ),
    *(
        "Contenuti",
        "Programma del corso",
        "Accesso PROGRAMMAto",
        "Testi d'esame",
        "Testi d´esame",
    ),
    *(
        "Veriﬁca dell’apprendimento",
        "Modalita\N{COMBINING GRAVE ACCENT} didattica",
        "Contenuto",
    ),
    *("Lingwa", "Straße", "备注", "", " ", "titolo_insegnamento", "motivo", "a.b `c`"),
]
HEADERS = [
    *["Informazioni generali"] * 12,
    *("Informazioni generali del modulo", "Informazioni generali  del modulo") * 2,
    *LABELS,
]
VALUES = [
    *(
        "6 CFU",
        "9 cfu",
        "12\xa0CFU",
        "6.5 CFU",
        "03cfu",
        "6 crediti",
        "3000000000 CFU",
        "7\x1fCFU",
    ),
    *(
        "abc",
        "xyz",
        " abc ",
        "ab📚",
        "",
        " \n",
        "a\r\n\r\n\r\nb",
        "a \x85 b\N{EM SPACE}c\t d",
    ),
    *(
        'say "hi", \\ there',
        "NULL",
        "lone\rreturn",
        "\N{ZERO WIDTH SPACE}",
        "#x",
        '"',
        "end\\",
    ),
]
WORDS = [
    *("6 CFU", "3 CFU", "9 cfu", "abc", " xyz\n", "", " "),
    *("a&nbsp; b", "&lt;p&gt;", "1 < 2", "&#224;"),
]
CARD_CREDITS = ["9 CFU", "12\n cfu", "19 CFU", "9CFU", "12<br>CFU", "9&nbsp;CFU", "6"]
NOTICES = ["DIVISO in <b>moduli</b>", "diviso\n in moduli", "diviso<br>in moduli", ""]
ODD_URLS = [
    None,
    "",
    "no-scheme/x",
    "https://w.example",
    "https://w.example/a/b?q#f",
    "file:///x",
]
HEADINGS = [
    "[A1] Uno",
    " [[A1 ] Uno - Due - Tre",
    "[B-2] - Due] x",
    "senza codice",
    "[C3]",
    "",
]


class EdgeCaseGenerator(random.Random):
    def some(self, factory, min_count, max_count):
        return [factory() for _ in range(self.randint(min_count, max_count))]

    def several(self, factory, min_count, max_count):
        return "".join(self.some(factory, min_count, max_count))

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def instant(self):
        return datetime(2024, 2, 28, 23, tzinfo=UTC) + timedelta(
            minutes=20 * self.randrange(9)
        )

    def pairs(self):
        def make_pair():
            return self.mostly(
                (self.choice([*LABELS, None]), self.choice([*VALUES, None])), None
            )

        return self.mostly(self.some(make_pair, 0, 9), None)

    # HTML generators

    def tag(self, name, inner_html, attrs=""):
        end_tag_optional = name in ("p", "li", "dt", "dd", "option")
        end_tag = "" if end_tag_optional and self.random() < 0.25 else f"</{name}>"
        attrs = self.mostly(attrs, attrs.replace('"', "'"), f'data-x="a > b" {attrs}')
        return f"<{self.mostly(name, name.upper())} {attrs}>{inner_html}{end_tag}"

    def classed(self, name, cls, inner_html):
        encoded = cls.replace("-", "&#45;")
        cls = self.mostly(
            cls, f"x\n{cls}", f"{cls} y", encoded, f"{cls}-old", cls.upper()
        )
        return self.tag(name, inner_html, f'class="{cls}"')

    def anchor(self, prefix, page_count):
        page = f"{prefix}{self.randrange(page_count + 1)}"
        valid_urls = (
            f"/{page}",
            page,
            f"./x/../{page}#top",
            f" {page} ",
            f"//s0.example/{page}",
        )
        edge_case_hrefs = 'href=" "', "", "href=mailto:x", "href=?a"
        href = self.mostly(f'href="{self.choice(valid_urls)}"', *edge_case_hrefs)
        return self.tag("a", self.choice(WORDS), href)

    def content(self, depth=2):
        factories = [
            lambda: self.choice(WORDS),
            lambda: self.tag("span", self.choice(WORDS)),
            lambda: self.tag("p", self.choice(WORDS) + "<br>"),
            lambda: self.anchor("t", 3),
            lambda: "<!-- <dt>no</dt> --><script>x = '</dd><dt>';</script>",
        ]
        if depth:
            factories += (
                [lambda: self.tag("dl", self.terms(LABELS, depth - 1))] * depth**2 * 2
            )
            factories.append(lambda: self.tag("ul", self.terms(LABELS, 0)))
        return self.several(lambda: self.choice(factories)(), 0, 3)

    def terms(self, labels, depth):
        def make_item():
            label = self.choice(labels)
            caption = self.classed("div", "flex-container", self.mostly(label, ""))
            label_html = self.choice([label, caption])
            title = self.mostly(
                "", f'title="{self.choice(["", " ", "Sede", "Cred&#105;ti"])}"'
            )
            value = self.mostly(
                self.tag("dd", self.content(depth)), "", "<dd>1</dd><dd>2</dd>"
            )
            return (
                self.tag("dt", label_html + self.mostly("", "<br>bis"), title) + value
            )

        return self.several(make_item, 1, 2 + depth)

    def accordions(self):
        credits = f"<dl><dt>Crediti<dd>{self.choice([3, 3, 6])} CFU</dl>"
        general = (
            f"<dt><div>Informazioni generali</div><dd>{credits}{self.content()}</dd>"
        )

        def make_accordion():
            terms = self.terms(HEADERS, 2)
            inner_html = self.choice(
                [terms, general + terms, terms + general, terms + general]
            )
            return self.classed("dl", "accordion", inner_html)

        return self.mostly(
            make_accordion(),
            "",
            make_accordion() + make_accordion(),
            make_accordion() + make_accordion(),
        )

    def home(self):
        def make_option():
            label = self.choice(["2023/2024", " 2024/2025", "2025/2026", ""])
            return self.tag("option", label, self.mostly("", "selected"))

        def make_department_link():
            return self.anchor("d", 3).replace(" ", ' class="u-font-text" ', 1)

        years = self.tag(
            "select", self.several(make_option, 2, 5), 'id="offerta-formativa"'
        )
        return years + self.several(make_department_link, 2, 5)

    def department(self):
        name = self.classed(
            "h2", "corsi-group-title", self.choice(["Lettere", " Fisica", ""])
        )
        links = self.several(lambda: self.anchor("c", 6), 2, 6)
        return name + self.tag("div", links, 'id="main-content"') + self.anchor("c", 6)

    def course(self):
        tab_count = self.mostly(2, 1, 3)
        tabs = self.several(
            lambda: self.tag("li", self.anchor("l", 5)), tab_count, tab_count
        )
        heading = self.classed("h1", "u-filetto", self.choice(HEADINGS))
        menu = self.tag("ul", self.classed("li", "active", "Info") + tabs)
        return heading + menu + self.accordions()

    def listing(self):
        def make_card():
            credits = self.choice(CARD_CREDITS)
            boxes = self.several(
                lambda: self.classed("div", "card-insegnamento-cfu", credits), 0, 2
            )
            inner_html = self.anchor("t", 10) + self.classed(
                "div", "card-insegnamento-footer", boxes
            )
            return self.classed(
                "div", "card-insegnamento-right", inner_html + self.anchor("t", 10)
            )

        def make_entry():
            return self.classed("div", "flex-container", self.anchor("t", 10))

        plain_entries = self.several(make_entry, 0, 4)
        return self.several(make_card, 0, 5) + self.classed(
            "div", "flex-container", plain_entries
        )

    def teaching(self):
        def make_title():
            return self.classed("h1", "corso-title", self.choice(HEADINGS))

        titles = self.several(make_title, 1, 2)
        banner = self.classed(
            "div", "pageTitle", self.tag("h1", self.choice(WORDS)) + titles
        )
        legacy_titles = self.several(
            lambda: self.classed("h2", "u-filetto", self.choice(HEADINGS)), 0, 2
        )
        notice = self.choice(NOTICES)
        modules = self.tag(
            "ul", self.several(lambda: self.tag("li", self.anchor("t", 10)), 0, 3)
        )
        links = self.classed(
            "div", "insegnamento-links", self.tag("p", notice) + modules
        )
        sections = self.classed("div", "insegnamento-accordion", self.accordions())
        return self.choice([banner, titles]) + legacy_titles + links + sections

    # Table generators

    def catalog_sites(self):
        layouts = [*["cards", "plain"] * 12, "other", "cards"]
        return [
            (n, f"https://s{n}.example/", layout, None)
            for n, layout in enumerate(layouts)
        ]

    def recrawl_pages(self):
        return self.catalog_pages()

    def catalog_pages(self):
        page_types = {
            "d": (self.department, 3),
            "c": (self.course, 6),
            "l": (self.listing, 5),
        }
        page_types |= {"t": (self.teaching, 10), "?anno=": (self.home, 4)}
        paths = [
            (f"{k}{n}", factory)
            for k, (factory, count) in page_types.items()
            for n in range(count)
        ]
        rows = []
        for host in (f"s{n}.example" for n in range(25)):
            for path, factory in [("", self.home), *paths]:
                for _ in range(self.choice([1, 1, 2, 3])):
                    html = factory()
                    full_page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{html}</body>"
                    html = self.mostly(
                        full_page, html, html, html[: html.rfind("</dl>") + 5], None, ""
                    )
                    rows.append(
                        (
                            len(rows),
                            f"https://{host}/{path}",
                            host,
                            self.instant(),
                            html,
                        )
                    )
        return rows + self.sample(rows, 30)

    def pages(self):
        return [
            (row[0], self.choice(ODD_URLS), row[-1])
            for row in self.catalog_pages()[:80]
        ]

    def url(self):
        url = f"https://s{self.randrange(2)}.example/t{self.randrange(11)}"
        return self.mostly(url, f"{url}#x", url.upper(), "", "#only")

    def teaching_requests(self):
        courses = ["C-1", "C-2", "", None]
        return [
            (n, self.choice(courses), self.mostly(self.url(), None), self.instant())
            for n in range(90)
        ]

    def fetch_log(self):
        rows = [
            (
                n,
                self.randrange(100),
                self.url(),
                self.choice(["a", "A", ""]),
                self.randrange(3),
                self.instant(),
                self.choice([None, 0, 5, 900, 20_000, 20_001]),
                self.random() < 0.4,
                self.mostly(self.randrange(350), None),
                self.choice([None, "", "timeout\nagain"]),
            )
            for n in range(240)
        ]
        return rows + self.choices(rows, k=60)

    def section_sets(self):
        def make_section():
            header = self.choice([*HEADERS, None])
            body = self.choice([*VALUES, None])
            return self.mostly((header, body, self.choice([None, self.pairs()])), None)

        return [
            (n, None, self.mostly(self.some(make_section, 0, 9), None))
            for n in range(300)
        ]

    def line(self, row_id):
        return (
            row_id,
            self.randrange(2),
            self.randrange(4),
            self.randrange(3),
            self.instant(),
        )

    def course_exports(self):
        return [
            (
                *self.line(n),
                f"C-{self.randrange(8)}",
                self.choice([*HEADINGS, None]),
                self.choice(["2021", "2022", "2024", "", None]),
                self.choice(["D", "d", "", None]),
                self.pairs(),
                self.random() < 0.5,
                self.choice(VALUES),
            )
            for n in self.sample(range(1000), 120)
        ]

    def teaching_exports(self):
        credits = [
            "6",
            "6.0",
            "06",
            " 6",
            "6.5",
            "6\n",
            "999999999",
            "1234567890",
            "٦",
            "",
            None,
        ]

        def make_row(row_id):
            course = self.randrange(2, 11)
            url = f"u{course * 4 + self.randrange(self.mostly(4, 4, 5))}"
            ids_and_title = (
                f"I-{self.randrange(12)}",
                f"C-{course}",
                self.mostly("T", "É", None),
            )
            fields = [
                self.choice([*VALUES, None]) if self.random() < 0.03 else "v"
                for _ in FIELDS
            ]
            error = self.mostly(None, "", "failed\nbadly")
            return (
                *self.line(row_id),
                *ids_and_title,
                self.choice(credits),
                url,
                *fields,
                error,
            )

        return [make_row(n) for n in self.sample(range(5000), 500)]

    def course_csv_files(self):
        headers = [
            "id_corso,x,programma_disponibile\n",
            '\N{BOM}"id_corso",dipartimento,programma_disponibile,dipartimento\r\n',
            "\n\nid_corso,titolo_corso\n",
            "",
        ]
        fragments = [
            "C-1,,True\n",
            'C-2,"a,\r\n""b""",False\r\n',
            ',x"y,True,z\n',
            *',"\n\rq',
        ]

        def make_csv():
            return self.choice(headers) + self.several(
                lambda: self.choice(fragments), 0, 9
            )

        return [(n, 0, "corsi.csv", self.mostly(make_csv(), None)) for n in range(200)]

    def marker_log(self):
        kinds = [
            "year",
            "department",
            "course",
            "teaching",
            "teaching",
            "no_data",
            "Course",
            None,
        ]
        rows = [
            (
                self.mostly(0, 1, 2),
                n,
                self.choice(kinds),
                self.mostly(f"v{n}", None),
                self.pairs(),
            )
            for n in self.sample(range(-(10**12), 10**12), 300)
        ]
        return rows + self.choices(rows, k=40)


def generate_edge_case_rows(table, seed=0):
    """Generate the rows of one input table, deterministically for a given seed."""
    return getattr(EdgeCaseGenerator(f"{table}-{seed}"), table)()
