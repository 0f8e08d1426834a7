"""Tokenizing documents and cutting them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aulario.llm.batches import (
    to_code_points,
    decoded,
    map_slices,
    cache_per_worker,
    encode_utf8,
)

ID_DTYPE = np.dtype("<u4")
# Limits count bytes, since in a script without spaces a word is as long as a paragraph.
MAX_CACHE_BYTES = 56 * 2**20
_CHUNK_BYTES = 4096
_WORDS_PER_PART = 2**15
# The Latin blocks. Combining marks, which change the character before them, start at U+0300.
_LATIN_CODE_POINTS = range(0x21, 0x300)


class Encoder:
    """Turns texts into token ids with a ``tokenizers`` file, adding no special tokens."""

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, ID_DTYPE) for encoding in encodings]


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    """The words in order, in lists that are short but for their first word."""
    portion = pc.binary_length(words).to_numpy().cumsum() // _CHUNK_BYTES
    starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    return (
        words[start:end].to_pylist() for start, end in pairwise([*starts, len(words)])
    )


class _FastPathTokenizer:
    """A quicker way through a byte-level tokenizer, for words that it normalizes letter by letter.

    Much of the tokenizer's time goes into tracing tokens back to the text. If no character changes
    its size, the sizes of the tokens alone tell where each word ends.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = tokenizer.pre_tokenizer
        suffix = tokenizer.model.end_of_word_suffix or ""
        vocabulary = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_sizes = np.array(
            [len(token.removesuffix(suffix)) for token in vocabulary]
        )
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        reserved = {
            token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
        }
        self._normal = np.arange(_LATIN_CODE_POINTS.stop, dtype="<u4")
        alphabet = ""
        for char in map(chr, _LATIN_CODE_POINTS):
            form = normalize(char)
            keeps_size = len(form) == 1 and len(form.encode()) == len(char.encode())
            if keeps_size and not form.isspace() and reserved.isdisjoint(char + form):
                self._normal[ord(char)] = ord(form)
                alphabet += f"\\x{{{ord(char):x}}}"
        self._pattern = f"^[{alphabet}]*$"

    def accepts(self, words: pa.Array) -> np.ndarray:
        """For each word, whether it is plain."""
        return pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of each plain word."""
        parts = [np.empty(0, ID_DTYPE)]
        for portion in _batch_words(words):
            text = (
                self._normal.take(to_code_points(" ".join(portion)))
                .tobytes()
                .decode("utf-32-le")
            )
            parts.append(
                np.array(self._bare.encode_batch_fast([text])[0].ids, ID_DTYPE)
            )
        ids = np.concatenate(parts)
        token_borders = np.append(0, self._token_sizes[ids].cumsum())
        word_borders = np.append(0, pc.binary_length(words).to_numpy().cumsum())
        if token_borders[-1] != word_borders[-1]:
            raise ValueError(
                "this tokenizer adds or drops bytes within words; use Encoder"
            )
        return pa.ListArray.from_arrays(
            token_borders.searchsorted(word_borders).astype("i4"), ids
        )


class WordEncoder(Encoder):
    """An encoder for byte-level BPE tokenizers that drop white space and make no token across it.

    A word then has the same ids wherever it stands, so each worker encodes it once, as long as the
    words and their ids fit into ``max_bytes``.
    """

    def __init__(self, tokenizer_path: str, max_bytes: int = MAX_CACHE_BYTES) -> None:
        super().__init__(tokenizer_path)
        self._max_bytes = max_bytes
        # Held in matching parts, so that only the last part is copied when words are added.
        self._words = [pa.array([], pa.string())]
        self._ids = [pa.array([], pa.list_(pa.uint32()))]

    @property
    def remembered_bytes(self) -> int:
        """The size of the words that are known so far, with their ids."""
        return sum(part.nbytes for part in self._words + self._ids)

    @cached_property
    def _plain(self) -> _FastPathTokenizer:
        return _FastPathTokenizer(self._tokenizer)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        token_starts = [start for start, _ in encoding.offsets]
        borders = np.searchsorted(token_starts, word_starts).astype(np.int32)
        return pa.ListArray.from_arrays(borders, np.array(encoding.ids, ID_DTYPE))

    def _recall(self, distinct: pa.Array) -> tuple[np.ndarray, list[pa.ListArray]]:
        """The places of the known words among ``distinct``, and their ids in the same order."""
        places = pc.index_in(pa.chunked_array(self._words), value_set=distinct)
        ids = pa.chunked_array(self._ids).filter(places.is_valid())
        return places.drop_null().to_numpy(), ids.chunks

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        if self.remembered_bytes + words.nbytes + ids.nbytes > self._max_bytes:
            return
        if len(self._words[-1]) < _WORDS_PER_PART:
            words = pa.concat_arrays([self._words.pop(), words])
            ids = pa.concat_arrays([self._ids.pop(), ids])
        self._words.append(words)
        self._ids.append(ids)

    def _look_up(self, distinct: pa.Array) -> pa.ListArray:
        """The ids of each word. Those met first are remembered, the frequent ones among them."""
        known, known_ids = self._recall(distinct)
        unknown = np.delete(np.arange(len(distinct)), known)
        is_plain = self._plain.accepts(distinct.take(unknown))
        unknown = np.append(unknown[is_plain], unknown[~is_plain])
        n_plain = is_plain.sum()
        new = distinct.take(unknown)
        others = map(self._encode_words, _batch_words(new[n_plain:]))
        new_ids = pa.concat_arrays([self._plain.encode(new[:n_plain]), *others])
        self._remember(new, new_ids)
        return pa.concat_arrays([*known_ids, new_ids]).take(
            np.append(known, unknown).argsort()
        )

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        per_word = self._look_up(words.dictionary).take(words.indices)
        ids = per_word.values.to_numpy()
        borders = per_word.offsets.take(split.offsets).to_pylist()
        return [ids[start:end] for start, end in pairwise(borders)]


def tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, max_length: int, end_id: int = 0
) -> DataFrame:
    """Each row's token ids and then ``end_id``, cut into pieces of at most ``max_length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers). Only a last piece is shorter than the limit.

    A null text is empty and gives ``end_id`` alone. Every row is a document of its own, whether its
    id is null or repeated. Other columns are ignored; no rows give no rows.
    """
    own_encoder = cache_per_worker(docs.sparkSession, encoder)

    def cut(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, ids in zip(
            doc_ids, own_encoder().encode(list(map(decoded, texts)))
        ):
            ended = np.append(ids, ID_DTYPE.type(end_id))
            for piece, start in enumerate(range(0, len(ended), max_length)):
                own = ended[start : start + max_length]
                yield doc_id, piece, start, len(own), own.tobytes()

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(texts, cut, schema)
