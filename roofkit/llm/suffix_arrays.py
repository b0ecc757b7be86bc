"""Removal of byte strings that an earlier document, or the same one, has already.

Each byte in a string of 100 bytes that starts earlier too is removed.  The longest
previous factor of a place is the longest string there that also starts earlier.
In suffix order its earlier match is the nearest suffix before or after that starts
at a smaller position.  Places whose factor reaches 100 bytes are repeats, and the
first copy, having no earlier match, stays.  Lengths are followed up to 100 bytes.

One suffix array of all texts would be far larger than the texts.  Only strings
around repeated anchors (see ``passages``) can repeat, and equal strings have
equal anchors, so each anchor's surroundings get a suffix array of their own.
Surroundings that are equal as a whole are settled before, first among a
worker's own documents and then in the sorted stream, so a passage in very many
documents counts once.  An anchor in very many places, such as a common phrase,
would gather too many surroundings in one place: there each window goes by a hash
of its own 100 bytes, so equal ones still meet, and no others.

Defined cases: a null or empty text has no bytes; texts below 100 bytes stay
whole; rows with the same id and text do not repeat one another; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from xxhash import xxh3_128_digest

from roofkit.llm.passages import (anchor_of_windows, covered, later_copies, numbered, removed_windows, run_hashes,
                                  runs, with_texts, without_copies)
from roofkit.llm.texts import unpacked

WINDOW = 100
ANCHOR = 24
BYTES_AT_ONCE = 1_000_000
COMPARED_AT_ONCE = 500_000
FREQUENT = 10_000
_TO_48 = np.uint64(16)
_UNITS = np.random.default_rng(1).integers(0, 2 ** 64, 256, np.uint64)
_FOUND = pa.schema([("doc", pa.int64()), ("part", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                    ("anchor", pa.int64()), ("around", pa.binary())])


def _anchor_hashes(text: bytes) -> np.ndarray:
    """Hashes to find places by; as anchors they move with 48 bits, and chance matches only cost a comparison."""
    return run_hashes(run_hashes(_UNITS[np.frombuffer(text, np.uint8)], 4), ANCHOR // 4, 4)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            rows = batch.slice(begin, 1000)
            sizes, places, keys = [], [], []
            for text in rows["text"]:
                hashes = _anchor_hashes(text.as_py())
                at = np.unique(anchor_of_windows(hashes, WINDOW - ANCHOR + 1))
                sizes.append(len(at))
                places.append(at)
                keys.append(hashes[at] >> _TO_48)
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows["doc"].to_numpy(), sizes)),
                     pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(keys).view(np.int64))],
                    ["doc", "at", "anchor"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor, as far as the windows reach that have this anchor.

    Of equal surroundings among the texts at hand only the earliest is compared
    with others; the rest is settled, with no text to send.  Around a frequent
    anchor each window stands alone, by its digest and a negative key.
    """
    earliest: dict[tuple[int, bytes], tuple[int, int, int, int]] = {}
    later: list[tuple] = []
    held = 0
    for batch in batches:
        for row in zip(*(batch[c] for c in ("doc", "part", "text", "places", "frequent", "copied"))):
            doc, part, data, places, frequent, copied = (v.as_py() for v in row)
            if part in (copied or ()):
                continue
            text = unpacked(data)
            hashes = _anchor_hashes(text)
            anchor = anchor_of_windows(hashes, WINDOW - ANCHOR + 1)
            alive = np.isin(np.arange(len(hashes)), places)
            # windows with the same anchor are neighbours
            begin = np.flatnonzero(np.diff(anchor, prepend=-1))
            size = np.diff(np.append(begin, len(anchor)))
            chosen = alive[anchor[begin]]
            frequent = set(frequent)
            for start, n, key in zip(begin[chosen].tolist(), size[chosen].tolist(),
                                     (hashes[anchor[begin[chosen]]] >> _TO_48).tolist()):
                if key in frequent:
                    digests = [xxh3_128_digest(text[i:i + WINDOW]) for i in range(start, start + n)]
                    found = [(i, 1, -1 - (int.from_bytes(d[:8]) >> 1), d) for i, d in enumerate(digests, start)]
                else:
                    found = [(start, n, key, text[start:start + n - 1 + WINDOW])]
                for at, count, key_at, around in found:
                    mine = (doc, at, part, count)
                    other = earliest.setdefault((key_at, around), mine)
                    if mine[:2] < other[:2]:
                        earliest[key_at, around] = mine
                        mine, other = other, mine
                    if mine[:2] > other[:2]:
                        later.append(mine)
                    held += max(len(around), WINDOW)
        if held > 64 * BYTES_AT_ONCE:
            yield from _rows(earliest, later)
            earliest, later, held = {}, [], 0
    yield from _rows(earliest, later)


def _rows(earliest: dict, later: list[tuple]) -> Iterator[pa.RecordBatch]:
    rows = [(d, p, s, n, key, around) for (key, around), (d, s, p, n) in earliest.items()]
    rows += [(d, p, s, n, p, None) for d, p, s, n in _merged(later)]
    for i in range(0, len(rows), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 50_000]), _FOUND.types)],
                                         schema=_FOUND)


def _merged(later: list[tuple]) -> Iterator[tuple]:
    """Neighbouring runs ``(doc, start, part, n)`` of windows as one run."""
    doc, start, part, n = np.array(later, np.int64).reshape(-1, 4).T
    order = np.lexsort((start, part, doc))
    doc, start, part, n = (c[order] for c in (doc, start, part, n))
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1]) | (start[1:] != start[:-1] + n[:-1])
    begin = np.flatnonzero(new)
    sizes = np.add.reduceat(n, begin) if len(begin) else n
    return zip(*(c.tolist() for c in (doc[begin], part[begin], start[begin], sizes)))


def _ranks(high: np.ndarray, low: np.ndarray | None = None) -> np.ndarray:
    """Rank of each (high, low) among all; equal pairs have equal ranks."""
    key = high if low is None else (high << np.uint64(32)) | low
    order = np.argsort(key)
    ranks = np.empty(len(key), np.uint64)
    ranks[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
    return ranks


def suffix_ranks(text: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """Place of each suffix in suffix order by its first 8 bytes, 16, and so on to ``depth``.

    The end counts as zero bytes.  Ranks by 8 bytes give those by 16; the last step overlaps.
    """
    padded = np.concatenate([text, np.zeros(2 * depth + 8, np.uint8)])
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)
    ranks = _ranks(np.ascontiguousarray(first).view(">u8").ravel().astype(np.uint64))
    known, levels = 8, [(8, ranks.astype(np.uint32))]
    while known < depth:
        step = min(known, depth - known)
        ranks = _ranks(ranks[:-step], ranks[step:])
        known += step
        levels.append((known, ranks.astype(np.uint32)))
    return levels


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one, or -1.

    What lies between a value and its candidate is not smaller, so a candidate
    that is not smaller either hands on its own.
    """
    near = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        candidate = near[open_]
        open_ = open_[(candidate >= 0) & (values[candidate] >= values[open_])]
        near[open_] = near[near[open_]]
    return near


def _common_length(text: np.ndarray, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the suffixes at ``a`` and ``b``, up to the deepest level."""
    depth, ranks = levels[-1]
    length = np.where(ranks[a] == ranks[b], depth, 0)
    rest = np.flatnonzero(length == 0)
    a, b, n = a[rest], b[rest], np.zeros(len(rest), np.int64)
    for size, ranks in levels[-2::-1]:
        n += size * (ranks[a + n] == ranks[b + n])
    same = np.ones(len(rest), bool)
    for _ in range(7):
        same &= text[np.minimum(a + n, len(text) - 1)] == text[np.minimum(b + n, len(text) - 1)]
        n += same
    length[rest] = n
    return length


def previous_factors(text: np.ndarray, group: np.ndarray, starts: np.ndarray, position: np.ndarray,
                     depth: int = WINDOW) -> np.ndarray:
    """Length, up to ``depth``, of the longest previous factor of each start within its group.

    ``starts`` are offsets in ``text`` with ``depth`` bytes to follow; a smaller ``position`` is earlier.
    """
    levels = suffix_ranks(text, depth)
    order = np.lexsort((position, (group << 32) | levels[-1][1][starts].astype(np.int64)))
    position, group, at = position[order], group[order], starts[order]
    before = previous_smaller(position)
    after = len(order) - 1 - previous_smaller(position[::-1])[::-1]
    longest = np.zeros(len(order), np.int64)
    for match in (before, after):
        found = np.flatnonzero((match >= 0) & (match < len(order)))
        found = found[group[match[found]] == group[found]]
        longest[found] = np.maximum(longest[found], _common_length(text, levels, at[found], at[match[found]]))
    lengths = np.empty(len(order), np.int64)
    lengths[order] = longest
    return lengths


def _compared(groups: list[list[tuple]]) -> Iterator[tuple]:
    """Runs of windows in these surroundings that repeat earlier ones with the same anchor."""
    rows = [(i, *row) for i, group in enumerate(groups) for row in group]
    text = np.frombuffer(b"".join([r[5] for r in rows]), np.uint8)
    begin = np.cumsum([0] + [len(r[5]) for r in rows[:-1]])
    counts = np.array([r[4] for r in rows])
    of = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    group, doc, start = (np.array([r[i] for r in rows], np.int64) for i in (0, 1, 3))
    position = (np.unique(doc, return_inverse=True)[1].astype(np.int64) << 32) + start
    found = previous_factors(text, group[of], begin[of] + within, position[of] + within) >= WINDOW
    for i in np.unique(of[found]):
        first = int(np.searchsorted(of, i))
        for a, n in zip(*runs(found[first:first + counts[i]])):
            yield rows[i][1], rows[i][2], rows[i][3] + int(a), int(n)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that repeat an earlier one, from surroundings sorted by anchor, text and position."""
    groups: list[list[tuple]] = []
    held, anchor, last, first = 0, None, None, None
    for batch in batches:
        out = []
        for doc, part, start, n, key, around in zip(*(c.to_pylist() for c in batch.columns)):
            if around is None:
                out.append((doc, part, start, n))
                continue
            if key != anchor:
                if held > COMPARED_AT_ONCE:
                    out.extend(_compared([g for g in groups if len(g) > 1]))
                    groups, held = [], 0
                elif groups and len(groups[-1]) == 1:
                    held -= len(groups.pop()[0][4])
                groups.append([])
                anchor, last = key, None
            if around == last:
                if (doc, start) != first:
                    out.append((doc, part, start, n))
                continue
            last, first = around, (doc, start)
            groups[-1].append((doc, part, start, n, around))
            held += len(around)
        if out:
            yield _removed(out)
    out = list(_compared(several)) if (several := [g for g in groups if len(g) > 1]) else []
    if out:
        yield _removed(out)


def _removed(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _FOUND.types)], _FOUND.names[:4])


_RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                      StructField("n_spans", LongType()), StructField("text", BinaryType())])


@F.arrow_udf(_RESULT)
def _without(texts: pa.Array, found: pa.Array) -> pa.Array:
    rows = []
    for data, runs_found in zip(texts, found):
        text = unpacked(data.as_py())
        removed = runs_found.as_py()
        if not removed:
            rows.append((len(text), 0, 0, text))
            continue
        gone = covered(removed, len(text), WINDOW)
        rows.append((len(text), int(gone.sum()), len(runs(gone)[0]), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                      _RESULT.names)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes left as ``text``.

    Anchors in more than ``frequent`` places are compared window by window.
    """
    texts = numbered(docs, id_col, text_col)
    copies = later_copies(texts)
    anchors = texts.select("doc", "text").mapInArrow(_anchors, "doc long, at int, anchor long")
    often = (anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
             .select("anchor", (F.col("n") > frequent).alias("is_frequent")))
    places = anchors.join(often, "anchor").groupBy("doc").agg(
        F.collect_list("at").alias("places"), F.collect_set(F.when(F.col("is_frequent"), F.col("anchor"))).alias("frequent"))
    around = (with_texts(texts, without_copies(places, copies), "inner", ("doc",))
              .select("doc", "part", "text", "places", "frequent", "copied").mapInArrow(
                  _surroundings, "doc long, part long, start int, n int, anchor long, around binary"))
    found = (around.repartition("anchor").sortWithinPartitions("anchor", "around", "doc", "start")
             .mapInArrow(_repeats, "doc long, part long, start int, n int"))
    return (with_texts(texts, removed_windows(found, copies), "left")
            .select("doc_id", _without("text", "runs").alias("r")).select("doc_id", "r.*"))
