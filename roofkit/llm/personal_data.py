"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict forms are always reported.  People also write looser ones, such as a phone
number without its country code or an address with "at" and "dot", which look
like order numbers or prose.  Nobody has labelled these, so four weak labelers vote
on every candidate, for, against or not at all:

* form: it has the strict form;
* check: its check digit, number of digits or range fits;
* gazetteer: its domain ending, issuer or dialling prefix is a known one;
* context: a word before it names this kind of data, or something else.

Expectation-maximisation estimates from all candidates how reliable each labeler is
and how likely each combination of votes means personal data.  These likelihoods are
the labels of the final classifier, a logistic regression on how a span is written and
what stands before it.  It decides on the looser candidates.  Both models read
counts of combinations, of which there are at most a few thousand whatever the input.

Defined cases: a null or empty text has no spans; a looser span never overlaps
another; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from roofkit.llm.texts import documents, stored

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_STRICT = {"ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
           "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
           "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}
_LOOSE = {
    "email": re.compile(r"(?<![\w.])\w[\w.+-]{0,63}(?: ?[(\[]at[)\]] ?| at |@)[A-Za-z0-9-]{1,63}"
                        r"(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[A-Za-z0-9-]{1,63}){1,5}(?!\w)"),
    "ip": re.compile(r"(?<![\w.:])(?:[0-9]{1,3}(?: ?[(\[](?:dot|\.)[)\]] ?[0-9]{1,3}){3}"
                     r"|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7})(?![\w:])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[._/  -]{0,2}[0-9]{2,6}){2,4}(?![\w])"),
    "phone": re.compile(r"(?<![\w.+])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,8}\)?){1,5}(?![\w])")}

# Endings of mail domains, beside those of two letters.
_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "biz", "name", "app", "dev"}
# Words that announce each kind of data, in English, German, French and Spanish.
_CUES = {
    "email": {"mail", "email", "e-mail", "contact", "write", "kontakt", "schreiben", "courriel", "contacter", "correo"},
    "ip": {"ip", "host", "server", "login", "client", "address", "adresse", "serveur", "servidor"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "karte", "kreditkarte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "fax", "mobile", "cell", "telefon", "anrufen", "handy", "téléphone",
              "appeler", "teléfono", "llamar", "móvil"}}
# Words that announce other numbers.
_OTHER_CUES = {"order", "invoice", "isbn", "issn", "version", "id", "no", "ref", "item", "part", "serial", "page", "total", "year",
               "date", "bestellung", "rechnung", "artikel", "seite", "commande", "facture", "pedido", "factura"}
_WORD = re.compile(r"[^\W\d_][\w-]*")
CONTEXT_CHARS = 30
N_VOTES = 4
_CANDIDATES = ArrayType(StructType([
    StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", IntegerType()),
    StructField("strict", BooleanType()), StructField("votes", StringType()), StructField("look", StringType())]))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fits(kind: str, text: str) -> bool:
    """Whether digits, check digit or ranges are those of the kind."""
    digits = _digits(text)
    if kind == "ip":
        return ":" in text or all(int(part) <= 255 for part in re.findall("[0-9]+", text))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses; each sign is looked at once, whatever stands before it."""
    begin = at = 0
    while (at := text.find("@", at)) >= 0:
        start = begin + len(text[begin:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        begin = at = found.end() if found else at + 1
        if found:
            yield start, begin


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the strict forms in order; only matches of one kind never overlap."""
    spans = [(start, 0, end) for start, end in _addresses(text)]
    for kind, pattern in _STRICT.items():
        spans += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if fits(kind, m.group())]
    return sorted(spans)


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates of looser forms that overlap neither ``taken`` nor each other."""
    found = sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in _LOOSE[kind].finditer(text)
                   if kind != "phone" or 7 <= len(_digits(m.group())) <= 15)
    used, result = sorted((start, end) for start, _, end in taken), []
    i = last = 0
    for start, kind, end in found:
        while i < len(used) and used[i][1] <= start:
            i += 1
        if start >= last and all(begin >= end for begin, _ in used[i:i + 1]):
            result.append((start, kind, end))
            last = end
    return result


def votes(kind: str, span: str, strict: bool, before: str) -> str:
    """One sign per labeler: ``+``, ``-`` or ``0`` for no vote."""
    words = [w.lower() for w in _WORD.findall(before)][-4:]
    cue = "+" if _CUES[kind].intersection(words) else "-" if _OTHER_CUES.intersection(words) else "0"
    digits = _digits(span)
    if kind == "email":
        ending = re.split(r"\W|_", span.rstrip(")] "))[-1].lower()
        known = len(ending) == 2 or ending in _ENDINGS
    elif kind == "ip":
        known = ":" in span or 0 < int(re.match("[0-9]+", span).group()) < 240
    elif kind == "card":
        known = digits[0] in "3456"
    else:
        known = span[0] in "+(" or digits[0] == "0"
    return ("+" if strict else "0") + ("+" if fits(kind, span) else "-") + ("+" if known else "-") + cue


def look(kind: str, span: str, before: str) -> str:
    """How a span is written: kind, separators, number of digits, first sign and what announces it."""
    marks = "".join(sorted(set(re.sub(r"\w", "", span))))[:4]
    cast = votes(kind, span, False, before)
    return "|".join([kind, f"marks {marks}", f"digits {min(len(_digits(span)), 20)}", f"starts {span[0] in '+(0'}",
                     f"fits {cast[1]}", f"known {cast[2]}", f"cue {cast[3]}"])


def _candidates(text: str) -> list[tuple]:
    if not _HINT.search(text):
        return []
    strict = strict_spans(text)
    rows = [(*s, True) for s in strict] + [(*s, False) for s in loose_spans(text, strict)]
    result = []
    for start, k, end, own in sorted(rows):
        span, before = text[start:end], text[max(0, start - CONTEXT_CHARS):start]
        result.append((start, end, k, own, votes(KINDS[k], span, own, before), look(KINDS[k], span, before)))
    return result


#: Without any of these a text has no candidate.
_HINT = re.compile(r"[0-9@]|[(\[]at[)\]]| at [A-Za-z0-9-]{1,63}(?: dot | ?[(\[]dot|\.)")


@F.arrow_udf(_CANDIDATES)
def _found(texts: pa.Array) -> pa.Array:
    names = _CANDIDATES.elementType.names
    return pa.array([[dict(zip(names, c)) for c in _candidates(t.as_py() or "")] for t in texts],
                    to_arrow_type(_CANDIDATES))


def reliabilities(cast: np.ndarray, n: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """By expectation-maximisation, how likely each combination of votes is personal data, and each labeler's habits.

    ``cast`` holds a vote of 0, 1 or 2 (against, none, for) per combination and labeler, ``n`` how often it occurs.
    The habits are the shares of each vote, for other text and for personal data.
    """
    likely = 1 / (1 + np.exp(-1.5 * (cast - 1).sum(axis=1)))
    one_hot = cast[:, :, None] == np.arange(3)
    for _ in range(steps):
        weights = np.stack([(1 - likely) * n, likely * n])
        habits = np.einsum("yc,clv->ylv", weights, one_hot) + 1
        habits /= habits.sum(axis=2, keepdims=True)
        log = np.log(weights.sum(axis=1) + 1)[:, None] + np.einsum("ylv,clv->yc", np.log(habits), one_hot)
        likely = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return likely, habits


def fit_classifier(looks: list[str], likely: np.ndarray, n: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on the parts of ``looks``; returns each one's probability."""
    parts = [look.split("|") for look in looks]
    columns = {part: i for i, part in enumerate(sorted({p for own in parts for p in own}))}
    x = np.zeros((len(looks), len(columns) + 1))
    x[:, -1] = 1
    for row, own in zip(x, parts):
        row[[columns[p] for p in own]] = 1
    # each look counts by the root of its number, so that rare ones are learned too
    weights, beta = np.sqrt(n) / np.sqrt(n).sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        error = likely - 1 / (1 + np.exp(-x @ beta))
        beta += 2 * (x.T @ (weights * error) - 1e-4 * beta)
    return 1 / (1 + np.exp(-x @ beta))


def accepted_looks(found: DataFrame, least: float = 0.5) -> list[str]:
    """The ways of writing that the classifier takes for personal data, learned from all candidates."""
    counts = (found.select(F.explode("found").alias("f")).groupBy("f.kind", "f.votes", "f.look")
              .agg(F.count("*").alias("n")).orderBy("kind", "votes", "look").collect())
    if not counts:
        return []
    n = np.array([r["n"] for r in counts], float)
    kinds, cast = np.array([r["kind"] for r in counts]), np.array([["-0+".index(v) for v in r["votes"]] for r in counts])
    likely = np.zeros(len(counts))
    for kind in set(kinds.tolist()):
        own = kinds == kind
        likely[own] = reliabilities(cast[own], n[own])[0]
    looks, place = np.unique([r["look"] for r in counts], return_inverse=True)
    total = np.bincount(place, n)
    chances = fit_classifier(looks.tolist(), np.bincount(place, n * likely) / total, total)
    return looks[chances >= least].tolist()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start``, ``end``, ``kind`` and ``strict``, in order."""
    found = stored(documents(docs, id_col, text_col).select("doc_id", _found("text").alias("found")), "candidates")
    looks = accepted_looks(found)
    spans = F.filter("found", lambda s: s["strict"] | s["look"].isin(looks))
    kinds = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), kinds[s["kind"]].alias("kind"), s["strict"].alias("strict"))).alias("spans"))
