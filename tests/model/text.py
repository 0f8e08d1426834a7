"""Reference rules for text and label normalization, URL resolution and section flattening."""

import hashlib
import re
import unicodedata

from tests.model.vocabulary import CREDIT_SECTIONS, FIELDS, GENERAL_SECTION, SYNONYMS


def tidy(text):
    lines = (
        re.sub("[ \t\xa0]+", " ", line).strip() for line in (text or "").splitlines()
    )
    return re.sub("\n\n+", "\n\n", "\n".join(lines)).strip()


def canonical(label):
    decomposed = unicodedata.normalize("NFKD", re.sub("[’`]", "'", label.lower()))
    unaccented = "".join(
        c for c in decomposed if c != "'" and unicodedata.combining(c) == 0
    )
    return " ".join(re.findall("[a-z0-9]+", unaccented))


def short_hash(prefix, text):
    return prefix + hashlib.sha1(text.encode()).digest()[:5].hex()


def get_second_field(text, separator):
    """Return the second ``separator``-delimited field, or None if the separator is absent."""
    _, found, rest = text.partition(separator)
    return rest.partition(separator)[0] if found else None


def code(heading):
    return heading.partition("]")[0].strip("[")


def cut(url):
    return url and url.partition("#")[0]


def resolve_url(base, href):
    """Resolve ``href`` against ``base`` per RFC 3986 section 5.2, including dot-segment removal."""
    pattern = (
        r"(?s)(?:([a-zA-Z][a-zA-Z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*|)(#.*|)"
    )
    scheme, host, base_path, base_query, _ = re.fullmatch(pattern, base or "").groups()
    href_scheme, href_host, path, query, fragment = re.fullmatch(pattern, href).groups()
    if href_scheme or not scheme or not host:
        return href
    if href_host is not None:
        return f"{scheme}:{href}"
    if not path:
        return f"{scheme}://{host}{base_path}{query or base_query}{fragment}"
    remaining = path if path[0] == "/" else f"{base_path.rpartition('/')[0]}/{path}"
    resolved = ""
    while remaining:
        segment = re.match("/[^/]*", remaining)[0]
        remaining = remaining[len(segment) :]
        if segment in ("/.", "/.."):
            remaining = remaining or "/"
            resolved = resolved.rpartition("/")[0] if segment == "/.." else resolved
        else:
            resolved += segment
    return f"{scheme}://{host}{resolved}{query}{fragment}"


def merge_sections(sections):
    """Map each header to the (body, entries) of its last occurrence; entries is a dict or None."""
    result = {}
    for section in sections or []:
        header, body, entries = (section or dict.fromkeys("abc")).values()
        if entries is not None:
            entries = dict(tuple(e.values()) if e else (None, None) for e in entries)
        result[header] = body, entries
    return result


def iter_label_values(sections):
    for header in sorted(sections, key=lambda name: name != GENERAL_SECTION):
        body, entries = sections[header]
        yield from [(header, body)] if entries is None else entries.items()


def rivals(sections, synonyms=SYNONYMS):
    candidates = {field: [] for field in FIELDS}
    for label, value in iter_label_values(sections):
        if canonical(label or "") in synonyms and value and value.strip():
            candidates[synonyms[canonical(label)]].append((label, value))
    return candidates


def best(pairs):
    return max(pairs, key=lambda pair: len(pair[1].strip()), default=(None, None))


def fields(sections, synonyms=SYNONYMS):
    return [best(pairs)[1] for pairs in rivals(sections, synonyms).values()]


def extract_credits(sections):
    candidates = [sections.get(header, (None, None))[1] for header in CREDIT_SECTIONS]
    credit_entries = next(
        (entries for entries in candidates if entries is not None), {}
    )
    text = (
        credit_entries["Crediti"]
        if credit_entries.get("Crediti")
        else credit_entries.get("Crediti ")
    )
    numbers = re.findall(r"([0-9]+)[^\S\x1c-\x1f]*[cC][fF][uU]", text or "")
    return text, int(numbers[0]) if numbers and int(numbers[0]) < 2**31 else None
