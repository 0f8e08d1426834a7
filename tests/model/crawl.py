"""Expected rows for every query over captured pages. Each query has a method of the same name."""

from collections import Counter, defaultdict, namedtuple
from datetime import UTC, datetime

from tests.model import text
from tests.model.page import Page
from tests.model.vocabulary import FIELDS, NO_SECTIONS_ERROR, SYNONYMS

Course = namedtuple(
    "Course",
    "site year_pos dept_pos pos year department url page_id status title id list_url",
)
MISSING_PAGE = Page(None, None, None)


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def bfs_distances(start_nodes, get_neighbours):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


class Crawl:
    def __init__(self, read_rows):
        self.rows_of = read_rows
        self.sites = {site["site_id"]: site for site in read_rows("catalog_sites")}
        self.by_id = {row["page_id"]: Page(**row) for row in read_rows("catalog_pages")}
        self.pages = sorted(self.by_id.values(), key=lambda page: (page.at, page.id))
        self.current = {page.url: page for page in self.pages if page.html is not None}

    def at(self, url):
        return self.current.get(text.cut(url), MISSING_PAGE)

    # Per-page extraction

    def page_text(self):
        for page in self.pages:
            yield page.id, (page.dom.one("body") or page.dom).text

    def page_links(self):
        for page in self.pages:
            for pos, anchor in enumerate(a for a in page.dom.all("a") if a.href):
                yield page.id, pos, anchor.href, anchor.link

    def web_page_summary(self):
        for page in (Page(**row) for row in self.rows_of("pages")):
            texts = [
                node.text
                for node in map(page.dom.one, ("h1", "title"))
                if node and node.text
            ]
            title = next(iter(texts), None)
            link = next(iter(page.links), None)
            yield page.id, title and text.short_hash("I-", title), title, len(
                page.links
            ), link

    def teaching_titles(self):
        for page in self.pages:
            yield page.id, *page.title, page.title[0] and text.short_hash(
                "I-", page.title[0]
            )

    def page_sections(self):
        for page in self.pages:
            for pos, (header, (body, entries)) in enumerate(page.sections.items()):
                yield page.id, pos, header, len(entries or ()), body

    def section_entries(self):
        for page in self.pages:
            for pos, (header, (_, entries)) in enumerate(page.sections.items()):
                for entry_pos, entry in enumerate((entries or {}).items()):
                    yield page.id, pos, entry_pos, header, *entry

    def teaching_page_records(self):
        return [
            (p.id, *p.record[:3], p.url, *p.record[3:]) for p in self.pages if p.record
        ]

    def _pairs(self, pages):
        for page in pages:
            for accordion_pos, pairs in enumerate(page.zipped):
                for pos, (dt, dd) in enumerate(pairs):
                    sibling_text = getattr(dt.next_dd(), "text", None)
                    yield page.id, accordion_pos, pos, dt.text, dd.text, sibling_text

    def positional_pairs(self):
        return [row[:-1] for row in self._pairs(self.pages)]

    def pairing_disagreements(self):
        return [row for row in self._pairs(self.current.values()) if row[-1] != row[-2]]

    def heading_parts(self):
        for page in (page for page in self.pages if page.headings):
            first, last = page.headings[0], page.headings[-1]
            course_parts = text.code(first), text.get_second_field(first, "]")
            yield page.id, *course_parts, text.code(last), text.get_second_field(
                last, "-"
            )

    def course_general_info(self):
        for page in self.pages:
            for pos, (label, value) in enumerate(page.general.items()):
                yield page.id, pos, label, *value

    def course_programme(self):
        return [(page.id, *page.programme) for page in self.pages if page.is_course]

    def prototype_course_cells(self):
        for page in self.pages:
            for pos, cell in enumerate(page.positional_cells.items()):
                yield page.id, pos, *cell

    def legacy_teaching_records(self):
        for page in self.pages:
            if page.legacy == "no_data":
                yield page.id, page.url, False, NO_SECTIONS_ERROR, None, None, None
            elif page.legacy:
                yield page.id, page.url, True, None, *page.legacy

    def unmapped_labels(self):
        usages = [
            (p, *pair)
            for p in self.current.values()
            for pair in text.iter_label_values(p.sections)
        ]
        for canonical_label, group in grouped(
            usages, lambda row: text.canonical(row[1])
        ).items():
            pages, labels, values = zip(*group)
            if canonical_label not in SYNONYMS:
                distinct_counts = len(set(pages)), len({page.host for page in pages})
                yield canonical_label, len(group), *distinct_counts, len(
                    "".join(values)
                ), min(labels)

    def recapture_field_changes(self):
        for url, pages in grouped(
            (p for p in self.pages if p.record), lambda p: p.url
        ).items():
            for old, new in zip(pages, pages[1:]):
                for field, a, b in zip(
                    ("title", "cfu", *FIELDS), old.record[1:], new.record[1:]
                ):
                    if a != b:
                        string_values = (
                            None if value is None else str(value) for value in (a, b)
                        )
                        yield new.id, field, url, old.id, *string_values

    # Recrawl comparison

    def _recrawled(self):
        """Yield (page, kind, outcome, selector pairs) for the latest recrawl of each URL.

        Each pair holds the old and new selector of a text present in both captures.
        """
        pages = [
            Page(**row)
            for row in self.rows_of("recrawl_pages")
            if row["html"] is not None
        ]
        for new in {
            page.url: page for page in sorted(pages, key=lambda p: (p.at, p.id))
        }.values():
            old = self.current.get(new.url, MISSING_PAGE)
            pairs = [
                (old.places[key], new.places[key])
                for key in old.places.keys() & new.places
            ]
            if new.kind:
                yield new, new.kind, "readable", []
            elif old.kind and pairs and sum(a != b for a, b in pairs) >= len(pairs) / 2:
                yield new, old.kind, "redesigned", pairs
            else:
                yield new, old.kind, "damaged" if old.kind else "never_read", pairs

    def recrawl_outcomes(self):
        for page, kind, outcome, pairs in self._recrawled():
            counts = (
                (len(pairs), sum(a != b for a, b in pairs)) if pairs else (None, None)
            )
            yield page.url, page.host, kind, outcome, *counts

    def redesign_selector_hints(self):
        redesigned = (row for row in self._recrawled() if row[2] == "redesigned")
        mappings = [(kind, *pair) for _, kind, _, pairs in redesigned for pair in pairs]
        for (kind, old_selector), group in grouped(
            sorted(mappings), lambda row: row[:2]
        ).items():
            ((new_selector, n_texts),) = Counter(row[2] for row in group).most_common(1)
            if new_selector != old_selector:
                yield kind, old_selector, new_selector, n_texts, n_texts / len(group)

    # Catalogue traversal

    def year_options(self):
        for site_id, site in self.sites.items():
            dropdown = self.at(site["home_url"]).dom.one("#offerta-formativa")
            options = dropdown.all("option") if dropdown else []
            for pos, option in enumerate(options):
                is_selected = (
                    option
                    is ([o for o in options if "selected" in o.attrs] + options)[0]
                )
                view_urls = {"cards": f"{site['home_url']}?anno={pos}"}
                view_urls["plain"] = site["home_url"] if is_selected else None
                yield site_id, pos, option.text, is_selected, view_urls.get(
                    site["layout"]
                )

    def department_links(self):
        for site_id, year_pos, year, _, view_url in self.year_options():
            for pos, url in enumerate(self.at(view_url).dom.links(".u-font-text")):
                name = getattr(self.at(url).dom.one(".corsi-group-title"), "text", None)
                yield site_id, year_pos, pos, year, url, name

    def course_links(self):
        for *dept_key, year, dept_url, name in self.department_links():
            urls = (
                [] if name is None else self.at(dept_url).dom.links("#main-content a")
            )
            for pos, url in enumerate(urls):
                page, details = self.at(url), (None, None, None)
                status = "no_accordion" if page.headings else "no_heading"
                if page.is_course:
                    natural_key = f"{text.code(page.headings[0]).strip()}|{year}"
                    details = (
                        page.headings[0],
                        text.short_hash("C-", natural_key),
                        page.list_url,
                    )
                status = (
                    "ok"
                    if page.is_course
                    else "missing" if page is MISSING_PAGE else status
                )
                yield Course(*dept_key, pos, year, name, url, page.id, status, *details)

    def catalog_dead_ends(self):
        dead_ends = Counter()
        for site_id, year_pos, _, _, url, name in self.department_links():
            reason = "missing" if self.at(url) is MISSING_PAGE else "no_heading"
            dead_ends[site_id, year_pos, "department", url, reason] += name is None
        for c in self.course_links():
            dead_ends[c.site, c.year_pos, "course", c.url, c.status] += c.status != "ok"
        return [(*key, count) for key, count in dead_ends.items() if count]

    def _courses(self, layout, year_pos=None):
        valid_courses = (c for c in self.course_links() if c.status == "ok")
        year_courses = (c for c in valid_courses if year_pos in (None, c.year_pos))
        return [c for c in year_courses if self.sites[c.site]["layout"] == layout]

    def teaching_cards(self):
        for url, page in self.current.items():
            yield from ((url, pos, *card) for pos, card in enumerate(page.cards))

    def module_links(self):
        rows = [(url, page.id, page.modules()) for url, page in self.current.items()]
        return [row for row in rows if row[2] is not None]

    @staticmethod
    def _expand(pos, url, modules):
        if modules is None:
            return [(pos, 0, url, False)]
        return [
            (pos, module_pos, module, True) for module_pos, module in enumerate(modules)
        ]

    def _gated(self, page):
        for pos, (url, _, should_expand) in enumerate(page.cards):
            if url is not None:
                yield from self._expand(
                    pos, url, self.at(url).modules() if should_expand else None
                )

    def _ungated(self, page):
        for pos, url in enumerate(page.listed):
            yield from self._expand(pos, url, self.at(url).modules(collapse=False))

    def module_expand_gated(self):
        return [
            (url, *row)
            for url, page in self.current.items()
            for row in self._gated(page)
        ]

    def module_expand_all(self):
        return [
            (url, *row)
            for url, page in self.current.items()
            for row in self._ungated(page)
        ]

    def catalog_hierarchy(self):
        for c in (c for c in self.course_links() if c.status == "ok"):
            page = self.at(c.list_url)
            card_urls = [card[0] for card in page.cards if card[0]]
            urls = card_urls if self.sites[c.site]["layout"] == "cards" else page.listed
            for pos, url in enumerate(urls):
                for module_pos, module in enumerate(self.at(url).modules() or [None]):
                    yield *c[
                        :4
                    ], pos, module_pos, c.year, c.department, c.id, url, module

    def courses_without_teachings(self):
        for c in self._courses("cards"):
            page = self.at(c.list_url)
            reasons = {"no_tab": not c.list_url, "list_missing": page is MISSING_PAGE}
            reasons |= {
                "no_cards": not page.cards,
                "no_links": not list(self._gated(page)),
            }
            if any(reasons.values()):
                yield *c[:4], c.id, c.title, next(filter(reasons.get, reasons))

    def gate_missed_modules(self):
        for *card, should_expand in self.teaching_cards():
            if not should_expand and (modules := self.at(card[2]).modules()):
                yield *card, len(modules), sum(
                    bool(self.at(url).record) for url in modules
                )

    def module_credit_check(self):
        def get_credits(url):
            return self.at(url).record and self.at(url).record[2]

        for url, _, modules in (row for row in self.module_links() if row[2]):
            module_cfus = [
                get_credits(module) for module in set(map(text.cut, modules))
            ]
            known_cfus = [cfu for cfu in module_cfus if cfu is not None]
            sum_matches = (
                None
                if None in (get_credits(url), *module_cfus)
                else get_credits(url) == sum(module_cfus)
            )
            yield url, get_credits(url), len(module_cfus), len(known_cfus), (
                sum(known_cfus) if known_cfus else None
            ), sum_matches

    def module_closure(self):
        for root, _, _ in self.module_links():
            depths = bfs_distances(
                [root], lambda url: map(text.cut, self.at(url).modules() or [])
            )
            for url, depth in depths.items():
                if self.at(url).modules() is None:
                    yield root, url, depth, url in self.current

    def crawl_depth(self):
        seed_urls = [site["home_url"] for site in self.sites.values()]
        seed_urls += [year[-1] for year in self.year_options()]
        depths = bfs_distances(
            map(self.at, seed_urls), lambda page: map(self.at, page.links)
        )
        return [(url, depths.get(page)) for url, page in self.current.items()]

    def crawl_frontier(self):
        links = [
            (text.cut(link), page)
            for page in self.current.values()
            for link in page.links
        ]
        attempted_urls = {page.url for page in self.pages}
        for target_url, group in grouped(links, lambda link: link[0]).items():
            urls = {page.url for _, page in group}
            hosts = {page.host for _, page in group}
            if (
                target_url.startswith(("http://", "https://"))
                and target_url not in self.current
            ):
                yield target_url, len(group), len(urls), len(hosts), min(
                    urls
                ), target_url in attempted_urls

    # End-to-end jobs

    def catalog_courses_export(self, year_pos=2):
        courses = sorted(self._courses("cards", year_pos))
        for key, (first, *_) in grouped(
            courses, lambda c: (c.site, c.id, c.department)
        ).items():
            page = self.by_id[first.page_id]
            attrs = [
                (f"corso_{label}", value) for label, (value, _) in page.general.items()
            ]
            yield *key, first.title, first.year, attrs, *page.programme

    @staticmethod
    def _teaching(id_corso, url, page, error=None):
        if page.record:
            return (
                page.record[0],
                id_corso,
                *page.record[1:3],
                url,
                *page.record[3:],
                None,
            )
        if error is None:
            error = (
                "not captured"
                if page is MISSING_PAGE
                else "not a complete teaching page"
            )
        return (
            text.short_hash("I-ERROR-", url),
            id_corso,
            None,
            None,
            url,
            *[None] * 28,
            error,
        )

    def _teaching_links(self, year_pos):
        return Counter(
            (c.site, c.id, link[2])
            for c in self._courses("cards", year_pos)
            for link in self._gated(self.at(c.list_url))
        )

    def catalog_teachings_export(self, year_pos=2):
        for site_id, id_corso, url in self._teaching_links(year_pos):
            yield site_id, *self._teaching(id_corso, url, self.at(url))

    def course_teaching_counts(self, year_pos=2):
        link_counts = self._teaching_links(year_pos)
        for course, keys in grouped(link_counts, lambda key: key[:2]).items():
            n_valid = sum(bool(self.at(key[2]).record) for key in keys)
            yield *course, sum(link_counts[key] for key in keys), n_valid, len(
                keys
            ) - n_valid

    def catalog_backfill_resume(self):
        counts = Counter(
            (r[0], r[2], r[-1] is None) for r in self.catalog_teachings_export(None)
        )
        courses = self.catalog_courses_export(None)
        for key, group in grouped(
            courses, lambda row: (row[0], row[4], row[2])
        ).items():
            totals = (
                sum(counts[row[0], row[1], ok] for row in group) for ok in (True, False)
            )
            yield *key, len(group), *totals

    def catalog_refresh(self, cutoff=datetime(2025, 9, 15, tzinfo=UTC)):
        def read_rows_before_cutoff(table):
            rows = self.rows_of(table)
            return [
                row
                for row in rows
                if "captured_at" not in row or row["captured_at"] < cutoff
            ]

        old, new = (
            {
                (row[0], row[2], row[5]): row
                for row in crawl.catalog_teachings_export(None)
            }
            for crawl in (Crawl(read_rows_before_cutoff), self)
        )
        field_indexes = {"title": 3, "cfu": 4} | {
            field: i for i, field in enumerate(FIELDS, start=6)
        }
        for key, row in (old | new).items():
            changed_fields = [
                name
                for name, i in field_indexes.items()
                if row[i] != old.get(key, row)[i]
            ]
            change_type = "changed" if changed_fields else "same"
            change_type = (
                "added"
                if key not in old
                else "removed" if key not in new else change_type
            )
            yield *key, change_type, changed_fields, row[1], row[3], row[4], row[
                -1
            ] is not None

    def catalog_incremental_append(self):
        rows_by_key = {
            (row[0], row[2], row[5]): (
                "new",
                row[1],
                row[3],
                row[4],
                row[-1] is not None,
            )
            for row in self.catalog_teachings_export()
        }
        records = self.rows_of("teaching_exports")
        for record in sorted(
            records, key=lambda record: (record["written_at"], record["row_id"])
        ):
            digits = (record["cfu"] or "").removesuffix(".0")
            cfu = (
                int(digits) if digits.encode().isdigit() and len(digits) < 10 else None
            )
            failed = record["error"] is not None
            stored_row = (
                "stored",
                record["id_insegnamento"],
                record["title"],
                cfu,
                failed,
            )
            rows_by_key[record["site_id"], record["id_corso"], record["source_url"]] = (
                stored_row
            )
        return [(*key, *row) for key, row in rows_by_key.items()]

    def _sheet_rows(self, overlaid):
        for site_id, _, year, is_selected, _ in self.year_options():
            if is_selected:
                yield (site_id,), "year", None, year, None, None
        for site_id, _, pos, _, _, name in self.department_links():
            if name is not None:
                yield (site_id, pos), "department", None, name, None, None
        for c in self._courses("plain"):
            page = self.by_id[c.page_id]
            course_key = (c.site, c.dept_pos, c.pos)
            cells = []
            for label, (value, link) in page.general.items():
                cells.append((f"generali_{label}", value))
                cells += [(f"generali_{label}_url", link)] if link else []
            cells += zip(
                ("programma_disponibile", "programma_testo"), map(str, page.programme)
            )
            cells = [*page.positional_cells.items()] if overlaid else cells
            name = text.code(c.title), text.get_second_field(c.title, "]")
            yield course_key, "course", *name, None, cells
            for *position, url, _ in self._ungated(self.at(c.list_url)):
                record = self.at(url).legacy
                sort_key = (*course_key, *position)
                if record == "no_data":
                    yield sort_key, "no_data", None, None, url, None
                elif record and overlaid:
                    yield sort_key, "teaching", *name, None, [
                        *dict(cells + record[2]).items()
                    ]
                elif record:
                    yield sort_key, "teaching", *record[:2], None, record[2]

    def legacy_catalog_sheet(self, overlaid=False):
        rows = sorted(self._sheet_rows(overlaid))
        for site_id, group in grouped(rows, lambda row: row[0][0]).items():
            if self.sites[site_id]["layout"] == "plain":
                yield from ((site_id, seq, *row[1:]) for seq, row in enumerate(group))

    def _spreadsheet(self):
        for site_id, seq, kind, code, title, url, cells in self.legacy_catalog_sheet():
            leading_cells = {
                "year": {"anno_immatricolazione": title},
                "department": {"dipartimento": title},
                "course": {"id_corso": code, "titolo_corso": title},
                "teaching": {"id_insegnamento": code, "titolo_insegnamento": title},
                "no_data": {
                    "dati_presenti": "False",
                    "motivo": NO_SECTIONS_ERROR,
                    "url": url,
                },
            }
            yield site_id, seq, leading_cells[kind] | dict(cells or [])

    def legacy_sheet_csv(self):
        for site_id, seq, row in self._spreadsheet():
            yield from (
                (site_id, seq, label, value) for label, value in row.items() if value
            )

    def legacy_runs_export(self, runs=1):
        for site_id, lines in grouped(
            self._spreadsheet(), lambda line: line[0]
        ).items():
            labels = {label for *_, row in lines for label in row}
            yield site_id, runs, runs * len(lines), len(labels)

    def unreadable_teachings(self):
        link_counts = Counter(
            (c.site, c.year_pos, link[2])
            for c in self._courses("plain")
            for link in self._ungated(self.at(c.list_url))
        )
        return [
            (*link, count)
            for link, count in link_counts.items()
            if self.at(link[2]).legacy is None
        ]

    def prototype_catalog_sheet(self):
        return self.legacy_catalog_sheet(overlaid=True)

    # Batch requests and streaming

    def _requests(self):
        return [
            request for request in self.rows_of("teaching_requests") if request["url"]
        ]

    def teaching_batch_extract(self):
        for r in self._requests():
            yield r["request_id"], *self._teaching(
                r["id_corso"], r["url"], self.at(r["url"])
            )

    def teaching_batch_retry(self):
        log = {(a["started_at"], a["attempt_id"]): a for a in self.rows_of("fetch_log")}
        attempts_by_request = grouped(
            (log[key] for key in sorted(log)), lambda a: a["request_id"]
        )
        for r in (
            r for r in self._requests() if r["request_id"] in attempts_by_request
        ):
            attempts = attempts_by_request[r["request_id"]]
            pages = [
                self.by_id.get(a["page_id"] if a["ok"] else None, MISSING_PAGE)
                for a in attempts
            ]
            successes = (
                (n, page) for n, page in enumerate(pages, start=1) if page.record
            )
            n, page = next(successes, (len(attempts), MISSING_PAGE))
            error = (
                "Unknown error"
                if attempts[-1]["error"] is None
                else attempts[-1]["error"]
            )
            yield r["request_id"], page.id, n, *self._teaching(
                r["id_corso"], r["url"], page, error
            )

    def teaching_page_check(self):
        for url, count in Counter(
            request["url"] for request in self._requests()
        ).items():
            yield url, count, self.at(url).id, *self.at(url).checks, all(
                self.at(url).checks
            )

    def stream_teaching_ingest(self):
        return [
            (row[0], self.by_id[row[0]].at, *row[1:])
            for row in self.teaching_page_records()
        ]

    def stream_teaching_upsert(self):
        return {
            p.url: (p.url, p.id, p.at, *p.record) for p in self.pages if p.record
        }.values()
