"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Lines are paragraphs; a section ends at a blank line or after a paragraph whose
digest says so, so an edit does not move the sections after it.  The leaves are
the sentences of a paragraph, in pieces of 64 bytes at most.  Every node's
digest covers its children's, so equal roots mean equal texts, and a comparison
only goes down where digests differ, which is where the edits are.

Defined cases: a null text is the empty text; equal texts, two empty ones too,
have likeness 1; among rows with the same id the next one follows by content; a
table of one row is its own successor; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from roofkit.llm.texts import as_bytes, documents

SECTION_EVERY = 4
_PIECES = re.compile(rb"[^.!?]{1,64}[.!?]*|[.!?]+")
_OLDEST = -(2 ** 63)


class Node(NamedTuple):
    digest: bytes
    size: int
    children: tuple


def _parent(children: list[Node], level: bytes) -> Node:
    return Node(xxh3_128_digest(level + b"".join([c.digest for c in children])),
                sum([c.size for c in children]), tuple(children))


def merkle_tree(text: bytes) -> Node:
    """The root of a text's tree: sections, paragraphs, sentences."""
    sections, section = [], []
    for line in text.split(b"\n"):
        paragraph = _parent([Node(xxh3_128_digest(p), len(p), ()) for p in _PIECES.findall(line)], b"p")
        section.append(paragraph)
        if not line.strip() or paragraph.digest[0] % SECTION_EVERY == 0:
            sections.append(_parent(section, b"s"))
            section = []
    if section:
        sections.append(_parent(section, b"s"))
    return _parent(sections, b"r")


def fingerprint(root: Node) -> str:
    """The root's digest, and the first bytes of each section's to tell which ones changed."""
    return "-".join([root.digest.hex(), *[s.digest[:4].hex() for s in root.children]])


def _shared(left: list[Node], right: list[Node]) -> int:
    """Bytes under nodes that both sides have, going down only where they differ."""
    found = defaultdict(list)
    for node in right:
        found[node.digest].append(node)
    size, rest = 0, []
    for node in left:
        if found.get(node.digest):
            found[node.digest].pop()
            size += node.size
        else:
            rest.extend(node.children)
    other = [child for nodes in found.values() for node in nodes for child in node.children]
    return size + _shared(rest, other) if rest and other else size


def likeness(a: Node, b: Node) -> float:
    """1 for equal texts, else the part of both texts that lies under shared nodes, below 1."""
    if a.digest == b.digest:
        return 1.0
    return min(2 * _shared([a], [b]) / max(a.size + b.size, 1), 1 - 1e-9)


def first_change(a: Node, b: Node) -> int | None:
    """Bytes of text, line ends not counted, before the first leaf of ``a`` that differs in ``b``."""
    if a.digest == b.digest:
        return None
    at, nodes, others = 0, a.children, b.children
    while True:
        same = next((i for i, (x, y) in enumerate(zip(nodes, others)) if x.digest != y.digest),
                    min(len(nodes), len(others)))
        at += sum(n.size for n in nodes[:same])
        if same >= min(len(nodes), len(others)):
            return at
        nodes, others = nodes[same].children, others[same].children


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of the following text."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64()), ("changed_from", pa.int64())])


def _compare(doc_id: int | None, text: str, tree: Node, next_text: str, next_tree: Node) -> tuple:
    changed = edited(text, next_text).encode()
    changed_tree = merkle_tree(changed)
    return (doc_id, len(text), sha256(changed).hexdigest(), fingerprint(tree), fingerprint(changed_tree),
            likeness(tree, changed_tree), likeness(tree, next_tree), first_change(tree, changed_tree))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order within a slice; the last row of a slice only serves the one before it."""
    unpack = zstandard.ZstdDecompressor().decompress
    before, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if before and before[0] == row["slice"] and before[4]:
                continue  # further rows with the id that begins the next slice
            data = unpack(row["data"])
            text, tree = data.decode("utf-8", "replace"), merkle_tree(data)
            if before and before[0] == row["slice"]:
                rows.append(_compare(before[1], before[2], before[3], text, tree))
            before = (row["slice"], row["doc_id"], text, tree, row["borrowed"])
            if len(rows) == 1000:
                yield _batch(rows)
                rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RESULT.types)], schema=_RESULT)


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, and their likeness; ids descend.

    Documents are cut into slices of ids.  A slice begins with a known id, whose
    text is also sent to the slice before, so each text moves once (compressed)
    and every neighbour is at hand.
    """
    spark = docs.sparkSession
    source = documents(docs, id_col, text_col)
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(_OLDEST))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = source.agg(F.max(number).alias("top")).first()["top"]
    # quantiles are ids that occur; as doubles they are exact up to 2**53, larger ones are looked up
    cuts = source.select(number.alias("n")).approxQuantile("n", [i / slices for i in range(1, slices)], 0.1 / slices)
    bounds = ([] if not cuts else
              sorted({r["n"] for r in source.select(number.alias("n")).where(F.col("n").cast("double").isin(cuts))
                      .groupBy("n").agg(F.lit(1)).collect()}))
    firsts = np.array([b for b in bounds if b != top], np.int64)

    @F.arrow_udf("array<struct<slice: int, borrowed: boolean, data: binary>>")
    def placed(numbers: pa.Array, texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        out = []
        for n, text in zip(numbers.to_pylist(), texts):
            at = int(np.searchsorted(firsts, n))
            data = pack(text.as_py())
            rows = [{"slice": at, "borrowed": False, "data": data}]
            if at < len(firsts) and firsts[at] == n:
                rows.append({"slice": at + 1, "borrowed": True, "data": data})
            if n == top:
                rows.append({"slice": 0, "borrowed": True, "data": data})
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct([("slice", pa.int32()), ("borrowed", pa.bool_()),
                                                 ("data", pa.binary())])))

    return (source.select("doc_id", number.alias("n"), F.explode(placed(number, as_bytes("text"))).alias("p"))
            .select("doc_id", "n", "p.*").repartition(slices, "slice")
            .sortWithinPartitions("slice", "borrowed", F.col("n").desc(), "data")
            .select("doc_id", "slice", "borrowed", "data")
            .mapInArrow(_compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                        "edited_fingerprint string, near_edited double, near_next double, changed_from long"))
