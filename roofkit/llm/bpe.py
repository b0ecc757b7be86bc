"""BPE token ids of whole texts, and the texts decoded from them.

Words repeat, so each worker encodes a word once and looks it up afterwards;
a word here is a run without ASCII white space, across which no BPE merge,
normalisation or added token reaches.

A very long run cannot be split that way, and one pass over it costs more than
in proportion to its length.  Its halves, and theirs in turn, are encoded on
their own, the smallest pieces together in one call, which runs in parallel where
TOKENIZERS_PARALLELISM allows it.  Then the pieces
are joined again: a window around the join is encoded anew and widened until it
gives a token of the left piece and one of the right piece at the same places.
Tokens between these two come from the window, the others from the pieces.
BPE output is decided by neighbouring pairs, so this equals encoding the run as
a whole.

Defined cases: a null or empty text has no tokens and decodes to the empty
text; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roofkit.llm.texts import as_bytes, documents

LEAF_CHARS = 4096
#: A join must settle at least this many characters away: longer than any added token.
GUARD_CHARS = 64
CACHED_WORDS = 100_000
TEXTS_AT_ONCE = 300
#: New words in one call; the tokenizer needs about a kilobyte for each of them.
WORDS_AT_ONCE = 5_000

Token = tuple[int, int, int]


def _encode_at(tokenizer: Tokenizer, text: str, start: int) -> list[Token]:
    found = tokenizer.encode(text, add_special_tokens=False)
    return [(i, a + start, b + start) for i, (a, b) in zip(found.ids, found.offsets)]


def _join(tokenizer: Tokenizer, text: str, left: list[Token], right: list[Token],
          begin: int, cut: int, end: int) -> list[Token]:
    """The tokens of ``text[begin:end]`` from those of its parts before and after ``cut``."""
    reach = 4 * GUARD_CHARS
    while True:
        start = next((t[1] for t in reversed(left) if t[1] <= cut - reach), begin)
        stop = next((t[2] for t in right if t[2] >= cut + reach), end)
        window = _encode_at(tokenizer, text[start:stop], start)
        places = {t: i for i, t in enumerate(window)}
        first = last = None
        if start > begin:
            # the window's own first tokens may depend on where it starts
            first = next(((n, places[t]) for n, t in reversed(list(enumerate(left)))
                          if start + GUARD_CHARS <= t[1] and t[2] <= cut - GUARD_CHARS and t in places), None)
        if stop < end:
            last = next(((n, places[t]) for n, t in enumerate(right)
                         if cut + GUARD_CHARS <= t[1] and t[2] <= stop - GUARD_CHARS and t in places), None)
        if (first or start == begin) and (last or stop == end):
            head = left[:first[0]] if first else []
            tail = right[last[0]:] if last else []
            return head + window[first[1] if first else 0:last[1] if last else len(window)] + tail
        reach *= 2


def encode_long(tokenizer: Tokenizer, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of a long text by tree concatenation."""
    pieces = max(1, 2 ** max(0, (len(text) - 1) // leaf_chars).bit_length())
    cuts = [len(text) * i // pieces for i in range(pieces + 1)]
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)
    parts = [[(i, a + start, b + start) for i, (a, b) in zip(leaf.ids, leaf.offsets)]
             for leaf, start in zip(leaves, cuts)]
    while len(parts) > 1:
        parts = [_join(tokenizer, text, parts[i], parts[i + 1], cuts[i], cuts[i + 1], cuts[i + 2])
                 for i in range(0, len(parts), 2)]
        cuts = cuts[::2]
    return [t[0] for t in parts[0]]


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers, a ninth of what Python numbers take."""
    return np.array(ids, "<u4").tobytes()


class WordEncoder:
    """Encodes texts word by word, remembering the packed ids of the words it has seen."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The packed token ids of each text; words that are new are encoded together."""
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            split = [t.split() for t in texts[begin:begin + TEXTS_AT_ONCE]]
            words = set().union(*split)
            if len(self.known) > CACHED_WORDS:
                self.known = {w: self.known[w] for w in words.intersection(self.known)}
            self._learn(words.difference(self.known))
            for text in split:
                yield b"".join(map(self.known.__getitem__, text))

    def _learn(self, words: set[bytes]) -> None:
        short = [w for w in words if len(w) <= LEAF_CHARS]
        for begin in range(0, len(short), WORDS_AT_ONCE):
            some = short[begin:begin + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in some],
                                                     add_special_tokens=False)
            self.known.update((w, packed_ids(e.ids)) for w, e in zip(some, found))
        self.known.update((w, packed_ids(encode_long(self.tokenizer, w.decode("utf-8", "replace"))))
                          for w in words if len(w) > LEAF_CHARS)

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    # a task has one core; more threads cost time and keep memory of their own
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(model)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, which goes to the workers with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(model: str) -> Callable[[Column], Column]:
    """A column function from UTF-8 bytes to the array of token ids."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(_encoder(model).encode(texts.to_pylist()))
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
    return encode


def decoded_text(model: str) -> Callable[[Column], Column]:
    """A column function from token ids to the text they stand for."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        return pa.array([encoder.decode(i.as_py() or []) for i in ids], pa.string())
    return decode


def encoded(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids in place of the text."""
    encode = token_ids(read_tokenizer(tokenizer_path))
    return docs.select(*[encode(as_bytes(c)).alias(ids_col) if c == text_col else F.col(f"`{c}`")
                         for c in docs.columns])


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to.

    Encoding and decoding share one pass, so ids and decoded texts stay in the worker.
    """
    model = read_tokenizer(tokenizer_path)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        rows = []
        for ids in encoder.encode(texts.to_pylist()):
            rows.append((len(ids) // 4, sha256(ids).hexdigest(),
                         sha256(encoder.decode(np.frombuffer(ids, "<u4").tolist()).encode()).hexdigest()))
        n, by_ids, by_text = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(by_ids, pa.string()),
                                           pa.array(by_text, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents(docs, id_col, text_col).select("doc_id", digest(as_bytes("text")).alias("d"))
            .select("doc_id", "d.*"))
