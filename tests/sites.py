"""Small synthetic catalogues for tests: three years, each with one course and one teaching."""

from datetime import UTC, datetime

from tests.support import write_tables


def build_teaching_page(title, credits=6):
    general_section = (
        f"<dt>Informazioni generali<dd><dl><dt>Crediti<dd>{credits} CFU</dl>"
    )
    return (
        f'<h1 class="corso-title">{title}</h1>'
        f'<div class="insegnamento-accordion"><dl class="accordion">{general_section}</dl></div>'
    )


def build_list_page(*hrefs):
    return "".join(
        f'<div class="card-insegnamento-right"><a href="{h}">x</a></div>' for h in hrefs
    )


def build_site_pages(site_id, labels=("Sede",)):
    """Return HTML keyed by URL. Each course page lists ``labels``, with their indexes as values."""
    options = "".join(f"<option>{2023 + n}/{2024 + n}" for n in range(3))
    pairs = "".join(
        f"<dl><dt>{label}</dt><dd>{n}</dd></dl>" for n, label in enumerate(labels)
    )
    pages = {
        "": f'<select id="offerta-formativa">{options}</select><a class=u-font-text href=d0>'
    }
    for n in range(3):
        pages |= {
            f"?anno={n}": f'<a class="u-font-text" href="d{n}">x</a>',
            f"d{n}": f'<h2 class="corsi-group-title">Arte</h2><p id="main-content"><a href="c{n}">',
            f"c{n}": (
                f'<h1 class="u-filetto">[X] Uno</h1><ul><li class="active"><li><li><a href="l{n}">'
                '</a></ul><dl class="accordion"><dt><div>Informazioni generali</div></dt>'
                f"<dd>{pairs}</dd></dl>"
            ),
            f"l{n}": build_list_page(f"t{n}"),
            f"t{n}": build_teaching_page(f"Storia {n}"),
        }
    return {f"https://s{site_id}.example/{path}": html for path, html in pages.items()}


def write_crawl(data_dir, pages, site_ids=(1,), layout="cards", day=1):
    sites = [
        (site_id, f"https://s{site_id}.example/", layout, None) for site_id in site_ids
    ]
    captured_at = datetime(2025, 9, day, tzinfo=UTC)
    captures = [
        (day * 10**6 + n, url, "h", captured_at, pages[url])
        for n, url in enumerate(pages)
    ]
    return write_tables(data_dir, catalog_sites=sites, catalog_pages=captures)
