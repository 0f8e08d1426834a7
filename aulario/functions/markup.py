"""Parse HTML into a flat array of elements.

Tokenization and text and attribute extraction run in the JVM (``tags``). Only tree construction,
which needs a stack, runs in Python (``nesting``). Interpreting the elements is left to ``dom`` and
``aulario.extract``. A parsed page consists of two arrays:

* ``texts``: its text nodes in document order, with null wherever a tag causes a line break;
* ``elements``, in document order. ``parent``, ``previous`` (sibling) and ``next_dd`` (the next
  dd sibling) are indices into this array, or -1. An element's descendants span ``pos + 1`` to
  ``last`` (inclusive), and its text spans ``text_from`` to ``text_to`` (exclusive). Each element
  also has its ``tag``, its space-padded ``classes``, and the attributes ``id``, ``href``,
  ``title`` and ``selected``.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions.nesting import ELEMENT_INT_FIELDS, OUTLINE_TYPE, nest_pages
from aulario.functions.tags import visible_text, tokenize, parse_attributes
from aulario.functions.text import strip


def _mask_text_token(token: Column) -> Column:
    """Replace non-blank text with a placeholder; ``nesting`` only needs to know if text is blank."""
    is_non_blank_text = ~token.startswith("<") & (
        (token >= "!") | token.rlike(r"[^ \t\n\f\r]")
    )
    return F.when(is_non_blank_text, "text").otherwise(token)


def _build_element(placed: Column) -> Column:
    outline_fields = [placed[name].alias(name) for name in (*ELEMENT_INT_FIELDS, "tag")]

    def build_struct(**attributes: Column) -> Column:
        return F.struct(
            *outline_fields, *(value.alias(name) for name, value in attributes.items())
        )

    def with_attributes(get_attribute: Callable[[str], Column]) -> Column:
        padded_classes = F.regexp_replace(
            F.concat(F.lit(" "), get_attribute("class"), F.lit(" ")), r"\s+", " "
        )
        return build_struct(
            classes=F.coalesce(padded_classes, F.lit("")),
            href=strip(get_attribute("href")),
            **{name: get_attribute(name) for name in ("id", "title", "selected")},
        )

    null_attributes = dict.fromkeys(
        ("href", "id", "title", "selected"), F.lit(None).cast("string")
    )
    without_attributes = F.when(
        placed["token"].isNull(), build_struct(classes=F.lit(""), **null_attributes)
    )
    return without_attributes.otherwise(
        parse_attributes(F.get("_tokens", placed["token"]), with_attributes)
    )


@cache
def _parse_steps() -> tuple[Column, Column, Column]:
    text_tokens = F.transform(
        "_outline.texts", lambda token_idx: F.get("_tokens", token_idx)
    )
    elements = F.transform("_outline.elements", _build_element)
    page = F.struct(
        visible_text(text_tokens).alias("texts"), elements.alias("elements")
    )
    return (
        tokenize(F.col("_html")),
        F.transform("_tokens", _mask_text_token),
        F.when(F.isnotnull("_outline"), page),
    )


def with_parsed_page(df: DataFrame, html: Column) -> DataFrame:
    """Add the parsed ``page`` column, which is null where ``html`` is null.

    The result is deterministic. The UDF is marked nondeterministic, and the page is produced by
    ``explode``, only to stop the optimizer from duplicating a step and evaluating it twice.
    """
    tokens, masked_tokens, page = _parse_steps()
    outline_udf = F.arrow_udf(nest_pages, OUTLINE_TYPE).asNondeterministic()
    return (
        df.withColumn("_html", html)
        .withColumn("_tokens", tokens)
        .withColumn("_outline", outline_udf(masked_tokens))
        .withColumn("page", F.explode(F.array(page)))
        .drop("_html", "_tokens", "_outline")
    )
