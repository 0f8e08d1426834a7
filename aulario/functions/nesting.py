"""HTML tree construction, the only step of parsing catalogue pages that runs in Python.

Takes a page's tokens and returns its structure as indices, using a stack of open elements. Unclosed
elements end where a browser would end them. Links and other formatting elements implicitly closed
by a block are reopened after it, and those that end inside a later block are split at its start.
"""

import re
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from aulario.functions.tags import ESCAPABLE_RAW_TEXT_TAGS, RAW_TEXT_TAGS


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard's tree construction rules.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_LINE_BREAK_TAGS = _HEADING_TAGS | _tag_set("p div li br dt dd dl ul ol tr")
_FRAME = _tag_set("html head body")
_FOREIGN = _tag_set("svg math")
_PRE_BODY_TAGS = _tag_set(
    "html head base link meta noframes noscript script style template title"
)
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_ROW_GROUPS = _tag_set("caption colgroup thead tbody tfoot")
_CELLS = _tag_set("caption td th")
_TABLE_PART_TAGS = _ROW_GROUPS | _CELLS | {"tr"}
_SCOPE_TAGS = _CELLS | _tag_set("applet marquee object table template")
_BLOCK_TAGS = _HEADING_TAGS | _tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre search section summary table ul"
)
_SPECIAL_TAGS = (
    _BLOCK_TAGS
    | _SCOPE_TAGS
    | _TABLE_PART_TAGS
    | _tag_set("body button head html select")
)
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - _tag_set("address div p")
_NON_INLINE_TAGS = (
    _BLOCK_TAGS
    | _TABLE_PART_TAGS
    | _PRE_BODY_TAGS
    | _tag_set("body col iframe noembed textarea")
)
_TEXT_CONTENT_TAGS = frozenset(ESCAPABLE_RAW_TEXT_TAGS + RAW_TEXT_TAGS)
# Browsers reopen at most three identical formatting elements and limit nesting depth to 512.
_MAX_EQUAL, _MAX_REOPENED = 3, 512
# The standard's adoption agency algorithm splits a formatting element across at most this many blocks.
_MAX_SPLITS = 8
# Number of tokens processed per slice, which takes a few megabytes of memory.
SLICE_TOKENS = 2**15

# Each close rule is a pair: (open elements to close, scope boundaries that stop the search).
_CLOSE_P = ({"p"}, _SCOPE_TAGS | {"button"})
_CLOSE_CELL = ({"td", "th"}, {"table"})
_CLOSE_ROW = ({"tr"}, {"table"})
_START_TAG_CLOSE_RULES = {
    **{name: [_CLOSE_P] for name in _BLOCK_TAGS},
    **{
        name: [_CLOSE_P, (_HEADING_TAGS, _SPECIAL_TAGS | _FORMATTING_TAGS | {"span"})]
        for name in _HEADING_TAGS
    },
    **{
        name: [({"dt", "dd"}, _LIST_ITEM_SCOPE_TAGS), _CLOSE_P] for name in ("dt", "dd")
    },
    **{name: [_CLOSE_CELL] for name in ("td", "th")},
    **{
        name: [_CLOSE_CELL, _CLOSE_ROW, (_ROW_GROUPS, {"table"})]
        for name in _ROW_GROUPS
    },
    **{name: [({"select"}, _SCOPE_TAGS)] for name in ("input", "select")},
    "tr": [_CLOSE_CELL, _CLOSE_ROW],
    "li": [({"li"}, _LIST_ITEM_SCOPE_TAGS), _CLOSE_P],
    "option": [({"option"}, _SPECIAL_TAGS)],
    "optgroup": [({"option"}, _SPECIAL_TAGS), ({"optgroup"}, _SPECIAL_TAGS)],
    "a": [({"a"}, _SCOPE_TAGS)],
    "button": [({"button"}, _SCOPE_TAGS)],
}
_END_TAG_CLOSE_RULES = {
    **{name: [({name}, _SCOPE_TAGS)] for name in _SPECIAL_TAGS | _FORMATTING_TAGS},
    **{name: [(_HEADING_TAGS, _SCOPE_TAGS)] for name in _HEADING_TAGS},
    **{name: [({name}, {"table"})] for name in _TABLE_PART_TAGS | {"table"}},
    "p": [_CLOSE_P],
    "li": [({"li"}, _SCOPE_TAGS | {"ul", "ol"})],
    "body": [],
    "html": [],
}

ELEMENT_INT_FIELDS = (
    "pos",
    "parent",
    "previous",
    "next_dd",
    "last",
    "text_from",
    "text_to",
)
_POS, _PARENT, _PREVIOUS, _NEXT_DD, _LAST, _TEXT_FROM, _TEXT_TO = range(
    len(ELEMENT_INT_FIELDS)
)
# Text nodes are referenced by token index, as are the start tags of elements with attributes.
_ELEMENT_SCHEMA = (
    f"{','.join(f'{name}:int' for name in ELEMENT_INT_FIELDS)},tag:string,token:int"
)
OUTLINE_TYPE = f"struct<texts:array<int>,elements:array<struct<{_ELEMENT_SCHEMA}>>>"

_TAG_NAME_PATTERN = re.compile(r"<(/?)([^\s/>]+)(>?)", re.ASCII)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A\S*|[\s"'])/>\Z""", re.ASCII)


class _Token(NamedTuple):
    """A classified token. Text tokens have an empty name, and ``opens`` is true unless blank."""

    name: str
    opens: bool
    closes: Sequence[tuple] = ()
    breaks_line: bool = False
    closes_itself: bool = False
    is_bare: bool = True
    number: int = -1


_IndexedTokens = Iterable[tuple[int, _Token]]


def _classify_token(tag_id: int, source: str) -> _Token:
    if not (tag_match := _TAG_NAME_PATTERN.match(source)):
        return _Token("", bool(source.strip(" \t\n\f\r")))
    name = sys.intern(tag_match[2].lower())
    opens = not tag_match[1]
    close_rules = (
        _START_TAG_CLOSE_RULES.get(name, ())
        if opens
        else _END_TAG_CLOSE_RULES.get(name)
    )
    close_rules = [({name}, _SPECIAL_TAGS)] if close_rules is None else close_rules
    is_self_closing = source[-2] == "/" and bool(_SELF_CLOSING_PATTERN.search(source))
    return _Token(
        name,
        opens,
        close_rules,
        name in _LINE_BREAK_TAGS,
        is_self_closing,
        bool(tag_match[3]),
        tag_id,
    )


def _skip_template_content(tokens: _IndexedTokens) -> Iterator[tuple[int, _Token]]:
    depth = 0
    for token_idx, token in tokens:
        previous_depth = depth
        if token.name == "template":
            depth = depth + 1 if token.opens else max(depth - 1, 0)
        if not (previous_depth and depth):
            yield token_idx, token


def _implied_end_tag(name: str) -> _Token:
    return _Token(name, False, [({name}, set())])


def _apply_foster_parenting(tokens: _IndexedTokens) -> _IndexedTokens:
    """Move content that is inside a table but outside its cells to just before the table."""
    segments, tables, fostered_tags = (
        [[]],
        [],
        [],
    )  # each table is (preceding segment, open parts)
    for token_idx, token in tokens:
        (name, opens, *_), target = token, segments[-1]
        before_table, open_parts = tables[-1] if tables else (target, ["td"])
        if name == "table" or (
            tables and name in (_TABLE_PART_TAGS if opens else open_parts)
        ):
            before_table += [
                (token_idx, _implied_end_tag(tag)) for tag in reversed(fostered_tags)
            ]
            fostered_tags.clear()
            if name == "table" and opens:
                if (
                    open_parts[-1] not in _CELLS
                ):  # only a cell can contain a nested table
                    target.append((token_idx, _implied_end_tag(name)))
                    tables.pop()
                tables.append((target, ["table"]))
                segments.append(target := [])
            elif name == "table":
                del tables[-1:]
            elif not opens:
                del open_parts[open_parts.index(name) :]
            elif name in _ROW_GROUPS:
                open_parts[1:] = [name]
            else:
                row_group = next(
                    (tag for tag in open_parts if tag in ("thead", "tfoot")), "tbody"
                )
                open_parts[1:] = dict.fromkeys([row_group, "tr", name])
        elif (
            open_parts[-1] not in _CELLS
            and name not in ("col", "form")
            and (opens or fostered_tags)
        ):
            target = (
                before_table if opens or name in ("", fostered_tags[-1]) else target
            )
            if opens and name and name not in _VOID_TAGS and not token.closes_itself:
                fostered_tags.append(name)
            elif not opens and name == fostered_tags[-1]:
                fostered_tags.pop()
        target.append((token_idx, token))
    return chain.from_iterable(segments)


class _Outline:
    """Parser state for one page. Elements are stored as ``[*ELEMENT_INT_FIELDS, token_idx, tag_id]``."""

    def __init__(self) -> None:
        self.texts: list[int] = []
        self.elements: list[list[int]] = []
        self.stack: list[tuple] = (
            []
        )  # open elements as (element, name, same-name ancestor position)
        self.innermost: dict[str, int] = (
            {}
        )  # tag name -> position of its innermost open element
        self.previous = -1
        self.cut_short: list[tuple[str, int, int]] = []  # formatting elements to reopen
        self.straddling: dict[int, list[tuple]] = (
            {}
        )  # block token index -> formatting ending inside it

    def start(self, name: str, token_idx: int, tag_id: int) -> None:
        elements, sibling = self.elements, self.previous
        pos, offset = len(elements), len(self.texts)
        parent = self.stack[-1][0][_POS] if self.stack else -1
        elements.append(
            [pos, parent, sibling, -1, pos, offset, offset, token_idx, tag_id]
        )
        while name == "dd" and sibling >= 0 and elements[sibling][_NEXT_DD] < 0:
            elements[sibling][_NEXT_DD] = pos
            sibling = elements[sibling][_PREVIOUS]
        if name in _VOID_TAGS:
            self.previous = pos
        else:
            self.stack.append((elements[pos], name, self.innermost.get(name)))
            self.innermost[name], self.previous = pos, -1

    def end(self, depth: int = -1) -> int:
        element, name, same_name_ancestor = self.stack.pop(depth)
        element[_LAST], element[_TEXT_TO] = len(self.elements) - 1, len(self.texts)
        if same_name_ancestor is None:
            del self.innermost[name]
        else:
            self.innermost[name] = same_name_ancestor
        return element[_POS]

    def close(self, target_tags: Set[str], boundary_tags: Set[str]) -> None:
        """Close the innermost open target element, unless a scope boundary is open inside it."""
        pos, name = max(
            (pos, name) for name, pos in self.innermost.items() if name in target_tags
        )
        nested_tags = [
            other for other, other_pos in self.innermost.items() if other_pos > pos
        ]
        if not boundary_tags.isdisjoint(nested_tags):
            return
        if name in _FORMATTING_TAGS and not _SPECIAL_TAGS.isdisjoint(nested_tags):
            # Closing a misnested formatting element leaves the blocks inside it open.
            depth = bisect_left(self.stack, pos, key=lambda entry: entry[0][_POS])
            self.end(depth)
            self.stack[depth][0][_PARENT] = self.elements[pos][_PARENT]
            still_open = self.stack[depth : depth + _MAX_REOPENED]
            blocks = [
                element
                for element, inner_name, _ in still_open
                if inner_name in _SPECIAL_TAGS
            ]
            for *_, token_idx, _ in blocks[:_MAX_SPLITS]:
                self.straddling.setdefault(token_idx, []).append(
                    (name, *self.elements[pos][-2:])
                )
            return
        pending_ids = [tag_id for *_, tag_id in self.cut_short]
        while self.previous != pos:
            (*_, token_idx, tag_id), inner_name, _ = self.stack[-1]
            self.previous = self.end()
            if inner_name in _SCOPE_TAGS:
                self.cut_short.clear()
            elif inner_name in _FORMATTING_TAGS and self.previous != pos:
                if (
                    len(pending_ids) < _MAX_REOPENED
                    and pending_ids.count(tag_id) < _MAX_EQUAL
                ):
                    pending_ids.append(tag_id)
                    self.cut_short.append((inner_name, token_idx, tag_id))

    def split(self, formatting: Sequence[tuple]) -> None:
        """Close the given elements before a block, and reopen other formatting elements around it."""
        for name, *_ in formatting:
            if name in self.innermost:
                self.close({name}, _SCOPE_TAGS)
            while self.cut_short:
                self.start(*self.cut_short.pop())

    def forget(self, name: str) -> bool:
        """Remove the innermost element with this name from the reopen list; return True if found."""
        if found := next((entry for entry in self.cut_short if entry[0] == name), None):
            self.cut_short.remove(found)
        return bool(found)


def _build_outline(
    tokens: _IndexedTokens, splits_by_block: Mapping[int, list[tuple]]
) -> _Outline:
    page, in_body = _Outline(), False
    texts = page.texts
    stack = page.stack
    innermost = page.innermost
    to_reopen = page.cut_short
    for token_idx, (
        name,
        opens,
        close_rules,
        breaks_line,
        is_self_closing,
        _,
        tag_id,
    ) in tokens:
        if not in_body and opens and name not in _PRE_BODY_TAGS:
            in_body = True
            if "head" in innermost:
                page.close({"head"}, set())
            page.start("body", token_idx, tag_id if name == "body" else -1)
        if to_reopen and (name == "a" or not opens) and page.forget(name):
            close_rules = ()
        if (
            close_rules
            and not opens
            and not to_reopen
            and stack
            and stack[-1][1] == name
        ):
            page.previous = page.end()
        else:
            for target_tags, boundary_tags in close_rules:
                if not target_tags.isdisjoint(innermost):
                    page.close(target_tags, boundary_tags)
                    opens = (
                        opens and name != "select"
                    )  # a nested select only closes the open one
        if to_split := splits_by_block and splits_by_block.get(token_idx):
            page.split(to_split)
        if breaks_line:
            texts.append(-1)
        while to_reopen and (opens or not name) and name not in _NON_INLINE_TAGS:
            page.start(*to_reopen.pop())
        if not name:
            if in_body:
                texts.append(token_idx)
        elif opens and not (in_body and name in _FRAME):
            if name not in _TABLE_PART_TAGS or "table" in innermost:
                page.start(name, token_idx, tag_id)
                if (
                    is_self_closing
                    and name not in _VOID_TAGS
                    and not _FOREIGN.isdisjoint(innermost)
                ):
                    page.previous = page.end()
                elif name in _TEXT_CONTENT_TAGS:
                    texts.append(token_idx)
                elif to_split:
                    for formatting in reversed(to_split):
                        page.start(*formatting)
    while stack:
        page.end()
    return page


def _outline(distinct_tokens: Sequence[_Token], token_ids: list[int]) -> _Outline:
    """Build a page's outline, making a second pass only if the first finds elements to split."""

    def preprocess_tokens() -> _IndexedTokens:
        tokens = enumerate(map(distinct_tokens.__getitem__, token_ids))
        tokens = _skip_template_content(tokens) if "template" in tag_names else tokens
        return _apply_foster_parenting(tokens) if "table" in tag_names else tokens

    tag_names = {distinct_tokens[token_id].name for token_id in set(token_ids)}
    page = _build_outline(preprocess_tokens(), {})
    return (
        _build_outline(preprocess_tokens(), page.straddling)
        if page.straddling
        else page
    )


def _to_arrow_ints(
    values: Sequence[int] | np.ndarray, present: np.ndarray | None = None
) -> pa.Array:
    """Convert values to an Arrow int32 array, with nulls where ``present`` is false.

    ``pa.array`` and ``to_numpy`` import pandas, which increases each worker's memory by over 50%,
    so this module reads and writes Arrow buffers directly.
    """
    data = pa.py_buffer(np.ascontiguousarray(values, np.int32))
    validity_bitmap = (
        None
        if present is None
        else pa.py_buffer(np.packbits(present, bitorder="little"))
    )
    return pa.Array.from_buffers(pa.int32(), len(values), [validity_bitmap, data])


def _to_arrow_strings(values: Sequence[str]) -> pa.Array:
    encoded = [value.encode() for value in values]
    offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(encoded))]
    return pa.Array.from_buffers(pa.string(), len(values), buffers)


def _token_counts(pages: pa.Array) -> list[int]:
    return [length or 0 for length in pages.value_lengths().to_pylist()]


def _build_outlines(pages: pa.Array) -> pa.Array:
    encoded = pages.flatten().dictionary_encode()
    distinct_tokens = [
        _classify_token(*entry)
        for entry in enumerate([*encoded.dictionary.to_pylist(), "<body>"])
    ]
    token_ids = np.frombuffer(
        encoded.indices.buffers()[1] or b"", np.int32, len(encoded)
    )
    texts = []
    element_chunks = [np.empty(0, np.int32)]
    text_offsets = [0]
    element_offsets = [0]
    for start, end in pairwise(accumulate(_token_counts(pages), initial=0)):
        page = _outline(distinct_tokens, token_ids[start:end].tolist())
        texts += page.texts
        element_chunks.append(np.fromiter(chain.from_iterable(page.elements), np.int32))
        text_offsets.append(len(texts))
        element_offsets.append(element_offsets[-1] + len(page.elements))
    *positions, token_indices, tag_ids = (
        np.concatenate(element_chunks).reshape(-1, len(ELEMENT_INT_FIELDS) + 2).T
    )
    columns = [
        *map(_to_arrow_ints, positions),
        _to_arrow_strings([token.name for token in distinct_tokens]).take(
            _to_arrow_ints(tag_ids % len(distinct_tokens))
        ),
        _to_arrow_ints(
            token_indices,
            np.array([not token.is_bare for token in distinct_tokens])[tag_ids],
        ),
    ]
    elements = pa.StructArray.from_arrays(
        columns, [*ELEMENT_INT_FIELDS, "tag", "token"]
    )
    text_indices = np.array(texts, np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(
            _to_arrow_ints(text_offsets),
            _to_arrow_ints(text_indices, text_indices >= 0),
        ),
        pa.ListArray.from_arrays(_to_arrow_ints(element_offsets), elements),
    ]
    return pa.StructArray.from_arrays(
        list_arrays, ["texts", "elements"], mask=pages.is_null()
    )


def _slice_pages(pages: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of at most ``SLICE_TOKENS`` tokens. A longer page gets its own slice."""
    start = n_tokens = 0
    for page_idx, length in enumerate(_token_counts(pages)):
        if page_idx > start and n_tokens + length > SLICE_TOKENS:
            yield pages[start:page_idx]
            start, n_tokens = page_idx, 0
        n_tokens += length
    yield pages[start:]


def nest_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Convert each token list to an ``OUTLINE_TYPE`` struct, preserving nulls.

    Outlines use far more memory than their tokens, and a worker retains its peak memory across
    tasks, so they are built and yielded one slice at a time regardless of Spark's batch size.
    """
    for pages in batches:
        yield from map(_build_outlines, _slice_pages(pages))
        del pages  # release this batch before the next one is read
        pa.default_memory_pool().release_unused()


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
