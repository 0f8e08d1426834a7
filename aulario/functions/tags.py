"""Tokenize HTML and extract each token's text and attributes, entirely in the JVM.

A token is the raw source of a tag or a run of text. The start tag token of a script or other raw
text element includes the element's content. All loops in the patterns are possessive, so
tokenizing a page takes linear time and constant stack.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import let
from aulario.functions.references import decode

# Element categories from the HTML standard: escapable raw text, raw text (assuming scripting is
# enabled), code that is never rendered, and tags that end foreign content (SVG or MathML).
ESCAPABLE_RAW_TEXT_TAGS = ("title", "textarea")
RAW_TEXT_TAGS = ("noscript", "iframe", "noembed", "noframes", "xmp")
_CODE_TAGS = ("script", "style")
_HTML_ONLY_TAGS_PATTERN = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|"
    "menu|meta|nobr|ol|p|pre|ruby|s|small|span|strike|strong|sub|sup|table|tt|u|ul|var"
)

_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+>"""
_TAG_PATTERN = rf"</?[a-z][^\s/>]*+{_TAG_TAIL_PATTERN}"
_LITERAL_BRACKET_PATTERN = "<(?![a-z!?]|/.)"
_COMMENT_PATTERN = r"<!--(?:-?>|.*?(?:--!?>|\z))|<(?:[!?]|/(?=[^a-z]))[^>]*+>?"
_TRUNCATED_TAG_PATTERN = "</?[a-z].*+"
_FOREIGN_START_PATTERN = "<(?:svg|math|/foreignObject)"
_ATTRIBUTE_PATTERN = (
    r"""([^\s/=>]++)(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)["']?+)?"""
)


def _start_tag_pattern(names: str) -> str:
    return f"<(?:{names}){_TAG_NAME_END_PATTERN}{_TAG_TAIL_PATTERN}"


def _until_end_tag_pattern(names: str, skip_pattern: str = "(?!)") -> str:
    return f"(?:[^<]++|{skip_pattern}|<(?!/(?:{names}){_TAG_NAME_END_PATTERN}))*+"


def _script_pattern() -> str:
    """Build the script pattern. After ``<!--``, a nested script's end tag does not end the match."""
    escaped_char = f"(?!-->|</script{_TAG_NAME_END_PATTERN})."
    nested_script = f"<script{_TAG_NAME_END_PATTERN}(?:{escaped_char})*+(?:</script)?+"
    return _start_tag_pattern("script") + _until_end_tag_pattern(
        "script", f"<!(?=--)(?:{nested_script}|{escaped_char})*+"
    )


def _foreign_token_pattern() -> str:
    """Build the SVG/MathML token pattern: any tag may self-close, and only code tags hold raw text."""
    code_patterns = (
        f"{_start_tag_pattern(name)}(?<!/>){_until_end_tag_pattern(f'{name}|svg')}"
        for name in _CODE_TAGS
    )
    return "|".join(["[^<]++", *code_patterns, _TAG_PATTERN, _LITERAL_BRACKET_PATTERN])


def _foreign_content_pattern(nested_pattern: str = "(?!)", up_to: str = "(?!)") -> str:
    boundary = f"<(?:/?(?:{_HTML_ONLY_TAGS_PATTERN})|foreignObject|/svg|/math|{up_to}){_TAG_NAME_END_PATTERN}"
    return f"(?:(?!{boundary})(?:{nested_pattern}|{_foreign_token_pattern()}|{_COMMENT_PATTERN}))*+"


def _foreign_block_pattern() -> str:
    """Build the pattern for SVG or MathML, from its start tag or ``</foreignObject>`` until HTML resumes.

    A regex cannot track nesting depth, but an extra end tag shows that an outer block is still open.
    """
    start = f"{_start_tag_pattern('svg|math')}(?<!/>)"
    end = r"</(?:svg|math)\s*+>"
    content = _foreign_content_pattern(
        f"{start}{_foreign_content_pattern()}(?:{end})?+"
    )
    outer_ends = f"(?:{_foreign_content_pattern(up_to='svg|math')}{end})*+"
    return rf"(?:{start}|</foreignObject\s*+>){content}(?:{end}{outer_ends})?+"


def _split_tokens(text: Column, token_pattern: str) -> Column:
    pattern = rf"(?is)\A[\s\x{{FEFF}}]++|({token_pattern})|{_COMMENT_PATTERN}|{_TRUNCATED_TAG_PATTERN}"
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def tokenize(html: Column) -> Column:
    """Split a page into tokens, dropping comments, declarations and any truncated final tag."""

    def split_foreign_block(token: Column) -> Column:
        is_foreign = token.rlike(rf"(?i)\A{_FOREIGN_START_PATTERN}")
        return F.when(
            is_foreign, _split_tokens(token, _foreign_token_pattern())
        ).otherwise(F.array(token))

    def expand_foreign_blocks(tokens: Column) -> Column:
        has_foreign_content = html.rlike(f"(?i){_FOREIGN_START_PATTERN}")
        return F.when(
            has_foreign_content, F.flatten(F.transform(tokens, split_foreign_block))
        ).otherwise(tokens)

    raw_tags = ("style", *ESCAPABLE_RAW_TEXT_TAGS, *RAW_TEXT_TAGS)
    element_patterns = [
        _script_pattern(),
        _foreign_block_pattern(),
        *(_start_tag_pattern(n) + _until_end_tag_pattern(n) for n in raw_tags),
    ]
    initials = "".join(
        sorted({name[0] for name in ("script", "svg", "math", *raw_tags)})
    )
    token_pattern = f"[^<]++|(?=<[{initials}]|</foreign)(?:{'|'.join(element_patterns)})|{_TAG_PATTERN}|{_LITERAL_BRACKET_PATTERN}"
    return let(_split_tokens(html, token_pattern), expand_foreign_blocks)


def visible_text(tokens: Column) -> Column:
    """Return each token's visible text: its decoded text, or the content included with a start tag."""

    def to_escaped_text(token: Column) -> Column:
        content = F.regexp_replace(token, rf"(?i)\A{_TAG_PATTERN}", "")
        return (
            F.when(token.isNull() | ~token.startswith("<"), token)
            .when(
                token.rlike(rf"(?i)\A<(?:{'|'.join(ESCAPABLE_RAW_TEXT_TAGS)})"), content
            )
            .otherwise(F.replace(content, F.lit("&"), F.lit("&amp;")))
        )

    return F.transform(F.transform(tokens, to_escaped_text), lambda text: decode(text))


def parse_attributes(
    token: Column, func: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """Parse a start tag's attributes and return the result of calling ``func`` with a getter.

    The getter maps an attribute name to its decoded value, or null if it is missing. Names are
    matched in lowercase, and the first occurrence of a duplicate attribute is used.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(
            token, F.lit(rf"\G[\s/=]*+{_ATTRIBUTE_PATTERN}"), group
        )

    def call_with_getter(names: Column, values: Column) -> Column:
        return func(
            lambda name: F.get(values, (F.array_position(names, name) - 1).cast("int"))
        )

    values = F.transform(
        extract_group(2), lambda value: decode(value, in_attribute=True)
    )
    return F.zip_with(
        F.array(F.transform(extract_group(1), F.lower)),
        F.array(values),
        call_with_getter,
    )[0]
