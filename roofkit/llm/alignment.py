"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
the two are linked, and these common ends cut both sequences into groups.  How
often an id pair is linked in the whole corpus scores each link of a document.

The counts come from an inverted index.  The documents are taken in chunks, and
each id pair has a bitmap of the chunk's documents that link it, stored as a list
of positions while that is shorter.  How often a document links the pair, less
one, is a binary number, and each of its digits has a bitmap of its own, a
multiplicity plane.  Chunks share no documents, so counts are sums over bitmaps:
their sizes give the number of documents, and with the planes, weighted by their
digit, the number of links.  The same bitmaps carry the counts back to the
documents.

Defined cases: a null or empty text has no tokens; nor has a text that either
tokenizer does not give back unchanged.  Such documents have zeros and an empty
digest.  Rows with the same or no id are documents of their own; an empty table
gives an empty result.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roofkit.llm.texts import documents, stored

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A chunk ends with the document that reaches either number.
CHUNK_LINKS, CHUNK_DOCUMENTS = 2_000_000, 2 ** 16
ROWS_AT_ONCE = 10_000
REMEMBERED_WORDS = 200_000
TEXTS_AT_ONCE = 500
#: The plane of the documents that link a pair; plane 0 and up are the digits of how often they do, less one.
DOCUMENTS = -1

_INDEX = ("chunk long, no int, {id}, n_a long, n_b long, n_groups long, groups_sha256 string, "
          "a int, b int, plane int, n int, docs binary")

_DIGIT = "shiftleft(1L, greatest(plane, 0))"
_WIDE_SPACE = re.compile(r"\s\s")
_NO_LINKS = np.zeros(0, np.int64)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary with ranks and of a sentence-piece model."""

    def __init__(self, ranks: bytes, model: bytes):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.n_ids = max(max(known.values()) + 1, len(self.second_bytes))
        self.sizes, self.after_space = np.zeros((2, self.n_ids), np.int64), np.zeros((2, self.n_ids), bool)
        for side, tokens in enumerate((known.items(), zip(self.second_bytes, range(self.n_ids)))):
            for token, i in tokens:
                self.sizes[side, i], self.after_space[side, i] = len(token), token[:1] == b" "
        self.written = [f"{i}{end}" for end in ",|;" for i in range(self.n_ids)]
        self.words: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Both ids of a text; the first tokenizer gets a space before it, which the second adds by itself."""
        return (np.array(self.first.encode_ordinary(" " + text), np.int32),
                np.array(self.second.encode(text, num_threads=1), np.int32))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both ids of each text.  Words are encoded once where single spaces alone part them."""
        split = [None if _WIDE_SPACE.search(f" {text} ") else text.split(" ") for text in texts]
        words = set().union(*filter(None, split))
        if len(self.words[0]) > REMEMBERED_WORDS:
            self.words = tuple({w: known[w] for w in words.intersection(known)} for known in self.words)
        if new := list(words.difference(self.words[0])):
            for ids, known, starts in zip(self._encode(" ".join(new)), self.words, self.after_space):
                packed, cuts = ids.tobytes(), [*(4 * np.flatnonzero(starts[ids])).tolist(), 4 * len(ids)]
                known.update((word, packed[i:k]) for word, i, k in zip(new, cuts, cuts[1:]))
        for text, own in zip(texts, split):
            yield self._encode(text) if own is None else tuple(
                np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for known in self.words)

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, int, int]]:
        """Per text the linked id pairs in order, the groups as text and the numbers of tokens."""
        # the sign that stands for a space in the second vocabulary does not come back
        usable = [text if text and "▁" not in text else None for text in texts]
        for begin in range(0, len(usable), TEXTS_AT_ONCE):
            some = usable[begin:begin + TEXTS_AT_ONCE]
            encoded = self.encode([text for text in some if text])
            for text in some:
                yield text and self._align(text, *next(encoded)) or (_NO_LINKS, "", 0, 0)

    def _align(self, text: str, *ids: np.ndarray) -> tuple[np.ndarray, str, int, int] | None:
        """As :meth:`align`; None if bytes differ."""
        if b"".join(map(self.second_bytes.__getitem__, ids[1].tolist())) != b" " + text.encode():
            return None
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids)]
        common = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(common, end) for end in ends]
        last = [common[group] == end for group, end in zip(groups, ends)]
        # an id's text ends with what separates it from the next one
        texts = [own + self.n_ids * side * own_last for own, own_last, side in zip(ids, last, (1, 2))]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        written = "".join(map(self.written.__getitem__, np.concatenate(texts)[order].tolist()))
        return ids[0][last[0]].astype(np.int64) << 32 | ids[1][last[1]], written[:-1], len(ids[0]), len(ids[1])


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def packed_positions(positions: np.ndarray, n_documents: int) -> bytes:
    """Ascending positions as 16-bit numbers, or as a bitmap where that is shorter."""
    if 2 * len(positions) <= -(-n_documents // 8):
        return positions.astype("<u2").tobytes()
    bits = np.zeros(n_documents, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def unpacked_positions(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` positions that :func:`packed_positions` was given."""
    if len(packed) == 2 * n:
        return np.frombuffer(packed, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


def bitmaps(links: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[bytes]]]:
    """For each plane of a chunk the id pairs, the numbers of documents and the bitmaps."""
    counted = [np.unique(own, return_counts=True) for own in links]
    pairs = np.concatenate([_NO_LINKS, *[c[0] for c in counted]])
    more = np.concatenate([_NO_LINKS, *[c[1] for c in counted]]) - 1
    docs = np.repeat(np.arange(len(links)), [len(c[0]) for c in counted])
    order = np.argsort(pairs, kind="stable")
    pairs, more, docs = pairs[order], more[order], docs[order]
    for plane in range(DOCUMENTS, int(more.max(initial=0)).bit_length()):
        if plane > DOCUMENTS:
            in_plane = (more >> plane & 1).astype(bool)
            own_pairs, own_docs = pairs[in_plane], docs[in_plane]
        else:
            own_pairs, own_docs = pairs, docs
        begins = np.flatnonzero(np.diff(own_pairs, prepend=-1))
        ends = np.append(begins[1:], len(own_pairs))
        yield (plane, own_pairs[begins], ends - begins,
               [packed_positions(own_docs[i:k], len(links)) for i, k in zip(begins.tolist(), ends.tolist())])


def aligned(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """The stored index: a row for each document and one for each id pair, plane and chunk.

    ``ranks_path`` names a byte-level vocabulary with ranks, ``model_path`` a sentence-piece model.
    """
    texts = documents(docs, id_col, text_col)
    with open(ranks_path, "rb") as ranks_file, open(model_path, "rb") as model_file:
        ranks, model = ranks_file.read(), model_file.read()
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, model)
        chunk, links, n_links = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            rows = []
            for own, groups, n_a, n_b in aligner.align(batch["text"].to_pylist()):
                digest = sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((chunk, len(links), n_a, n_b, len(own), digest))
                links.append(own)
                n_links += len(own)
                if len(links) == CHUNK_DOCUMENTS or n_links >= CHUNK_LINKS:
                    yield from pair_rows(chunk, links)
                    chunk, links, n_links = chunk + 1, [], 0
            values = dict(zip(("chunk", "no", "n_a", "n_b", "n_groups", "groups_sha256"), zip(*rows)))
            yield _batch(schema, len(rows), doc_id=batch["doc_id"], **values)
        yield from pair_rows(chunk, links)

    def pair_rows(chunk: int, links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for plane, pairs, n, packed in bitmaps(links):
            for i in range(0, len(pairs), ROWS_AT_ONCE):
                own = pairs[i:i + ROWS_AT_ONCE]
                yield _batch(schema, len(own), chunk=np.full(len(own), chunk), a=own >> 32, b=own & 0xFFFFFFFF,
                             plane=np.full(len(own), plane), n=n[i:i + ROWS_AT_ONCE],
                             docs=packed[i:i + ROWS_AT_ONCE])

    columns = StructType.fromDDL(_INDEX.format(id=f"doc_id {id_type}"))
    schema = to_arrow_schema(columns)
    return stored(texts.mapInArrow(index, columns), "token-links")


def _batch(schema: pa.Schema, n_rows: int, **columns) -> pa.RecordBatch:
    """A batch of the index, null where a column isn't given."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns.get(f.name), pa.Array) else pa.nulls(n_rows, f.type) if c is None
         else pa.array(c, f.type) for f in schema], schema=schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n_documents`` and ``n_links`` of each linked id pair, and whether no other ``a`` has more with ``b``."""
    counts = (index.where("a IS NOT NULL").groupBy("a", "b")
              .agg(F.sum(F.when(F.col("plane") == DOCUMENTS, F.col("n"))).alias("n_documents"),
                   F.sum(F.col("n") * F.expr(_DIGIT)).alias("n_links")))
    most = counts.groupBy("b").agg(F.max("n_links").alias("most"))
    return counts.join(most, "b").select("a", "b", "n_documents", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def _sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per document, for bitmaps that come chunk by chunk."""
    chunk, sums = None, np.zeros((0, 2), np.int64)
    for batch in batches:
        chunks = batch["chunk"].to_numpy()
        begins = np.flatnonzero(np.diff(chunks, prepend=-1)).tolist()
        sizes, packed = batch["n"].to_numpy(), batch["docs"].to_pylist()
        scores = np.column_stack([batch["best"].to_numpy(), batch["score"].to_numpy()])
        for i, k in zip(begins, [*begins[1:], len(chunks)]):
            if chunks[i] != chunk:
                yield from _score_rows(chunk, sums)
                chunk, sums = chunks[i], np.zeros((CHUNK_DOCUMENTS, 2), np.int64)
            positions = np.concatenate([unpacked_positions(p, n) for p, n in zip(packed[i:k], sizes[i:k].tolist())])
            np.add.at(sums, positions, np.repeat(scores[i:k], sizes[i:k], axis=0))
    yield from _score_rows(chunk, sums)


def _score_rows(chunk: int | None, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    if chunk is not None:
        no = np.flatnonzero(sums[:, 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(no), chunk)), pa.array(no.astype(np.int32)), pa.array(sums[no, 0]), pa.array(sums[no, 1])],
            ["chunk", "no", "n_best", "count_sum"])


def document_scores(index: DataFrame, counts: DataFrame) -> DataFrame:
    """Each document's tokens, groups and links, ``n_best`` and ``count_sum`` by the counts of its links' pairs."""
    scored = (index.where("a IS NOT NULL").join(counts, ["a", "b"])
              .select("chunk", "n", "docs", (F.col("best").cast("long") * F.expr(_DIGIT)).alias("best"),
                      (F.col("n_links") * F.expr(_DIGIT)).alias("score"))
              .repartition("chunk").sortWithinPartitions("chunk")
              .mapInArrow(_sum_scores, "chunk long, no int, n_best long, count_sum long"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (index.where("a IS NULL").join(scored, ["chunk", "no"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), count("n_best"),
                    count("count_sum"), "groups_sha256"))
