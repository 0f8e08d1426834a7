"""Expected rows for the queries over nested sections, sheets and CSV files."""

from collections import Counter
from functools import cache

from tests.model import text
from tests.model.crawl import bfs_distances, grouped
from tests.model.vocabulary import FIELDS, SYNONYMS, SYNONYMS_WITH_APOSTROPHES

COURSE_COLUMNS = (
    "id_corso titolo_corso anno_immatricolazione dipartimento "
    "programma_disponibile corso_descrizione"
).split()


@cache
def edit_distance(a, b, budget):
    """Return the Levenshtein distance if it is at most ``budget``, otherwise some larger value."""
    if budget < 0 or not a or not b:
        return len(a) + len(b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:], budget)
    edits = (a[1:], b), (a, b[1:]), (a[1:], b[1:])
    return 1 + min(edit_distance(*edit, budget - 1) for edit in edits)


def csv_records(csv_text):
    """Parse CSV text character by character, yielding (fields, is_truncated) for each record."""
    fields = [""]
    in_quotes = False
    at_field_start = True
    record_start = 0
    pos = 0
    while pos < len(csv_text):
        char = csv_text[pos]
        lookahead = csv_text[pos : pos + 2]
        step = 1
        was_field_start = at_field_start
        at_field_start = False
        if in_quotes and lookahead == '""':
            fields[-1], step = fields[-1] + '"', 2
        elif char == '"' and (in_quotes or was_field_start):
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields, at_field_start = [*fields, ""], True
        elif (char == "\n" or lookahead == "\r\n") and not in_quotes:
            if pos > record_start:
                yield fields, False
            step = 1 if char == "\n" else 2
            fields = [""]
            at_field_start = True
            record_start = pos + step
        else:
            fields[-1] += char
        pos += step
    if pos > record_start:
        yield fields, in_quotes


class Tables:
    def __init__(self, read_rows):
        self.rows_of = read_rows
        self.raw = {row["set_id"]: row["sections"] for row in read_rows("section_sets")}
        self.sets = {
            set_id: text.merge_sections(sections)
            for set_id, sections in self.raw.items()
        }

    def sections_flatten(self):
        return [
            (set_id, *text.fields(sections)) for set_id, sections in self.sets.items()
        ]

    def credits_extract(self):
        return [
            (set_id, *text.extract_credits(sections))
            for set_id, sections in self.sets.items()
        ]

    def sections_last_wins(self):
        for set_id, sections in self.sets.items():
            rows = [
                (h, b, e if e is None else [*e.items()])
                for h, (b, e) in sections.items()
            ]
            yield set_id, None if self.raw[set_id] is None else rows

    def text_normalize(self):
        for set_id, sections in self.raw.items():
            for pos, section in enumerate(sections or []):
                yield set_id, pos, text.tidy(section and section["body"])

    def field_conflicts(self):
        for set_id, sections in self.sets.items():
            for field, pairs in text.rivals(sections).items():
                lengths = sorted(map(len, {value.strip() for _, value in pairs}))
                if len(lengths) > 1:
                    is_tie = lengths[-1] == lengths[-2]
                    yield set_id, field, len(pairs), len(lengths), *text.best(
                        pairs
                    ), is_tie

    def flatten_apostrophe_repair(self):
        for set_id, sections in self.sets.items():
            variants = text.fields(sections), text.fields(
                sections, SYNONYMS_WITH_APOSTROPHES
            )
            yield from (
                (set_id, *row) for row in zip(FIELDS, *variants) if row[1] != row[2]
            )

    def label_canonical(self):
        counts = Counter()
        for section in (
            s for sections in self.raw.values() for s in sections or [] if s
        ):
            if section["entries"] is None:
                counts[section["header"]] += 1
            else:
                counts.update(entry["label"] for entry in section["entries"] if entry)
        return [
            (label, text.canonical(label), n)
            for label, n in counts.items()
            if label is not None
        ]

    def synonym_lookup(self):
        return [
            (label, canonical_label, SYNONYMS.get(canonical_label))
            for label, canonical_label, _ in self.label_canonical()
        ]

    def synonym_suggestions(self):
        for canonical_label, rows in grouped(
            self.label_canonical(), lambda row: row[1]
        ).items():
            distance, synonym = min(
                (edit_distance(canonical_label, s, 2), s) for s in SYNONYMS
            )
            if canonical_label and 0 < distance <= 2:
                yield canonical_label, synonym, SYNONYMS[synonym], distance, sum(
                    row[2] for row in rows
                )

    def sheet_runs_export(self):
        rows = {(row["log_id"], row["seq"]): row for row in self.rows_of("marker_log")}
        for log_id, keys in grouped(sorted(rows), lambda key: key[0]).items():
            cells_per_row = [filter(None, rows[key]["cells"] or []) for key in keys]
            lines = [
                {cell["label"]: cell["val"] for cell in row_cells}
                for row_cells in cells_per_row
            ]
            columns = {
                label: None for line in lines for label in line if label is not None
            }
            run_no = 0
            for line_no, (key, line) in enumerate(zip(keys, lines)):
                run_no += line_no > 0 and rows[key]["kind"] == "year"
                cells = [(label, line[label]) for label in columns if line.get(label)]
                yield log_id, line_no, run_no, len(columns), cells

    def teachings_union(self):
        columns = (
            "run_id",
            "row_id",
            "id_insegnamento",
            "id_corso",
            "title",
            "source_url",
            *FIELDS,
        )
        for record in self.rows_of("teaching_exports"):
            yield "current", *map(record.get, columns), record["error"]
        log = {(r["log_id"], r["seq"]): r for r in self.rows_of("marker_log")}
        course_by_log = {}
        for (log_id, seq), row in sorted(log.items()):
            sections = text.merge_sections(
                [{"header": "", "body": None, "entries": row["cells"] or []}]
            )
            cells = sections[""][1]
            row_key = ("legacy", log_id, seq)
            course = course_by_log.get(log_id)
            if row["kind"] == "course":
                course_by_log[log_id] = row["val"]
            elif row["kind"] == "teaching":
                title = cells.get("titolo_insegnamento")
                yield *row_key, row["val"], course, title, None, *text.fields(
                    sections
                ), None
            elif row["kind"] == "no_data":
                error = (
                    "Unknown error" if cells.get("motivo") is None else cells["motivo"]
                )
                yield *row_key, None, course, None, row["val"], *[None] * 28, error

    def course_csv_import(self):
        for file in self.rows_of("course_csv_files"):
            records = list(
                csv_records((file["csv_text"] or "").removeprefix("\N{BOM}"))
            )
            header = (
                records.pop(0)[0]
                if records and records[0][0][0] == "id_corso"
                else None
            )
            for record_no, (fields, is_truncated) in enumerate(records):
                cells = [*zip(header or [], fields)]
                row = dict(reversed(cells))
                has_programme = {"True": True, "False": False}.get(
                    row.get("programma_disponibile")
                )
                errors = {"cut": is_truncated, "no_header": not header}
                errors |= {
                    "wrong_width": len(fields) != len(header or []),
                    "shifted": has_programme is None,
                }
                status = next(filter(errors.get, errors), "ok")
                values = [None] * 7
                if status == "ok":
                    values = [row.get(column) or None for column in COURSE_COLUMNS]
                    values[4] = has_programme
                    values.append(
                        sum(bool(v) for h, v in cells if h not in COURSE_COLUMNS)
                    )
                yield file["file_id"], record_no, status, *values

    def course_sharing_groups(self):
        rows = self.rows_of("teaching_exports")
        edges = {((row["site_id"], row["id_corso"]), row["source_url"]) for row in rows}
        adjacency = grouped(
            [*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0]
        )
        unvisited = {course for course, _ in edges}
        while unvisited:
            root = min(unvisited)
            component = unvisited & set(
                bfs_distances([root], lambda node: (b for _, b in adjacency[node]))
            )
            yield from ((*course, *root, len(component)) for course in component)
            unvisited -= component
