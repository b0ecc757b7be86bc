"""Language of whole texts and of the parts of mixed ones.

A word's letters give a score for each language: the log-probabilities of its
three-letter groups in the labelled texts.  The script of the word leaves only
languages that were seen in it.  The Viterbi path over a text's words, with a
penalty for every change of language, labels its parts; the text's language is
the one with most letters.

Training counts letter groups in a bounded number of labelled texts per
language; the counts have a fixed size, whatever the number of texts.

Defined cases: a null text, or one without a letter, is ``und`` with score 0;
without any labelled text every text is; ties go to the first language in
order; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofkit.llm.texts import as_bytes, documents

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 3000
GROUPS = 1 << 16
SWITCH_PENALTY = 12.0
CHARS_AT_ONCE = 1_000_000
#: Word scores held for one run of the path search.
WORDS_AT_ONCE = 1_500_000

# First and last code point of the scripts' main blocks; letters elsewhere belong to script 0.
SCRIPTS = {"Latin": (0x41, 0x24F), "Greek": (0x370, 0x3FF), "Cyrillic": (0x400, 0x52F), "Armenian": (0x530, 0x58F),
           "Hebrew": (0x590, 0x5FF), "Arabic": (0x600, 0x77F), "Devanagari": (0x900, 0x97F), "Bengali": (0x980, 0x9FF),
           "Tamil": (0xB80, 0xBFF), "Thai": (0xE00, 0xE7F), "Georgian": (0x10A0, 0x10FF), "Kana": (0x3040, 0x30FF),
           "Han": (0x4E00, 0x9FFF), "Hangul": (0xAC00, 0xD7AF)}


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter (0 if not a letter) and the script."""
    lower = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = c.lower()
            lower[i] = ord(low) if len(low) == 1 else i
    script = np.zeros(0x110000, np.uint8)
    for n, (first, last) in enumerate(SCRIPTS.values(), 1):
        script[first:last + 1] = n
    return lower, script


@dataclass
class Words:
    """The words of a text: where their letters begin among all letters, and each letter's group."""
    groups: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray


def _words(text: bytes) -> Words:
    lower, script = _letters()
    points = np.frombuffer(b"\0\0\0\0" + text.decode("utf-8", "replace").encode("utf-32-le") + b"\0\0\0\0", np.uint32)
    low = lower[points]
    at = np.flatnonzero(low)
    mixed = low[at - 1] * np.uint32(0x9E3779B1) + low[at] * np.uint32(0x85EBCA77) + low[at + 1] * np.uint32(0xC2B2AE3D)
    groups = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    starts = np.flatnonzero(low[at - 1] == 0)
    sizes = np.diff(np.append(starts, len(at)))
    return Words(groups, starts, sizes, script[points[at[starts]]], at[starts] - 1)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray   # GROUPS x languages
    barred: np.ndarray   # scripts x languages: what a word in a script loses for a language never seen in it


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, seed: int = 11) -> LanguageModel:
    """Fit the model to rows ``(doc_id, text, lang)``, at most about that many of each language."""
    counts = {r["lang"]: r["n"] for r in labelled.where("lang IS NOT NULL").groupBy("lang")
              .agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((GROUPS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) / float(2 ** 52)
    sample = labelled.where("lang IS NOT NULL").where(draw < F.element_at(share, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                words = _words(text.as_py())
                total = seen.setdefault(lang, np.zeros(GROUPS + len(SCRIPTS) + 1, np.int64))
                total[:GROUPS] += np.bincount(words.groups, minlength=GROUPS)
                total[GROUPS:] += np.bincount(words.scripts, minlength=len(SCRIPTS) + 1)
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()),
                                              pa.array(total[at])], ["lang", "at", "n"])

    rows = (sample.select("lang", as_bytes("text").alias("text")).mapInArrow(count, "lang string, at long, n long")
            .groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros((GROUPS + len(SCRIPTS) + 1, len(languages)))
    place = {lang: i for i, lang in enumerate(languages)}
    table[rows["at"].to_numpy(), [place[x] for x in rows["lang"].to_pylist()]] = rows["n"].to_numpy()
    groups, scripts = table[:GROUPS] + 0.5, table[GROUPS:]
    usual = scripts >= 0.001 * np.maximum(scripts.sum(axis=0), 1)
    barred = np.where(usual | ~usual.any(axis=1, keepdims=True), 0.0, -1e6)
    return LanguageModel(languages, np.log(groups / groups.sum(axis=0)).astype(np.float32), barred.astype(np.float32))


def word_scores(model: LanguageModel, words: Words) -> np.ndarray:
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    parts = []
    for a in range(0, len(words.starts), CHARS_AT_ONCE // 8):
        starts = words.starts[a:a + CHARS_AT_ONCE // 8]
        end = words.starts[a + len(starts)] if a + len(starts) < len(words.starts) else len(words.groups)
        parts.append(np.add.reduceat(model.scores[words.groups[starts[0]:end]], starts - starts[0], axis=0))
    return np.concatenate(parts) + model.barred[words.scripts]


def best_paths(scores: list[np.ndarray], penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """The best language of each word for many texts, which advance one word at a time together."""
    lengths = np.array([len(s) for s in scores])
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    every = np.concatenate([scores[i] for i in order]) if len(scores) else np.zeros((0, 1), np.float32)
    starts = np.cumsum(lengths) - lengths
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    came = np.zeros(every.shape, np.uint8)
    state = every[starts[:active[0]]].astype(np.float64) if steps else None
    ends = np.zeros(len(lengths), np.intp)
    for t in range(1, steps + 1):
        n = int(active[t]) if t < steps else 0
        if n < len(state):
            ends[n:len(state)] = state[n:].argmax(axis=1)
            state = state[:n]
        if not n:
            break
        top = state.argmax(axis=1)
        switched = state[np.arange(n), top][:, None] - penalty
        stay = state >= switched
        at = starts[:n] + t
        came[at] = np.where(stay, np.arange(state.shape[1]), top[:, None])
        state = np.where(stay, state, switched) + every[at]
    path = np.zeros(len(every), np.uint8)
    now = ends.copy()
    for t in range(steps - 1, -1, -1):
        at = starts[:active[t]] + t
        path[at] = now[:active[t]]
        if t:
            now[:active[t]] = came[at, now[:active[t]]]
    paths: list = [None] * len(scores)
    for place, i in enumerate(order):
        paths[i] = path[starts[place]:starts[place] + lengths[place]]
    return paths


def _spans(model: LanguageModel, words: Words, path: np.ndarray) -> list[dict]:
    first = np.flatnonzero(np.diff(path, prepend=255))
    begin = words.offsets[first]
    return [{"start": int(a), "lang": model.languages[path[i]]} for a, i in zip(begin, first)]


def identify(model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Callable[[Column], Column]:
    """A column function from UTF-8 bytes to language, score and the labelled parts.

    The score is the share of the text's letters in its language.  Parts begin
    at the given character and reach up to the next part.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("lang", pa.string())])))])

    def judge(words: list[Words], scores: list[np.ndarray]) -> Iterator[dict]:
        for w, path in zip(words, best_paths(scores, penalty)):
            if not len(path) or not model.languages:
                yield {"lang_pred": UNKNOWN, "score": 0.0, "spans": []}
                continue
            letters = np.bincount(path, w.sizes, len(model.languages))
            best = int(letters.argmax())
            yield {"lang_pred": model.languages[best], "score": float(letters[best] / letters.sum()),
                   "spans": _spans(model, w, path)}

    @F.arrow_udf("lang_pred string, score double, spans array<struct<start: int, lang: string>>")
    def run(texts: pa.Array) -> pa.Array:
        out, words, scores, held = [], [], [], 0
        for text in texts:
            found = _words(text.as_py())
            scores.append(word_scores(model, found))
            found.groups = found.starts = None  # only needed for the scores
            words.append(found)
            held += len(found.sizes)
            if held > WORDS_AT_ONCE:
                out.extend(judge(words, scores))
                words, scores, held = [], [], 0
        out.extend(judge(words, scores))
        return pa.array(out, kind)
    return run


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``lang_pred``, ``score`` and ``spans``."""
    return (documents(docs, id_col, text_col).select("doc_id", identify(model)(as_bytes("text")).alias("p"))
            .select("doc_id", "p.*"))
