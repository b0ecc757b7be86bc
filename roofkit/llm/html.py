"""Main text of web pages.

A page is read as a run of words and tags.  Words score above 0 and tags below,
and the contiguous stretch with the highest sum, found in one scan, is the
article: menus and link lists have too many tags for their words.  The weights
come from pages whose markup names the article (``article`` or ``main``): the
log-odds of a word, and of a tag, inside it.

The stretch grows to the whole of the element that holds it.  Where no markup
names the article, its title and parts can have elements of their own, so the
text around that element belongs to it too, except for lists of links, which
have more words in links than beside them.  What never belongs to an article is
left out: scripts, forms, menus, adverts, notices, comments and the like.  An
element named like one of these is kept where it holds the article itself, or
most of the page's words.

Defined cases: a null or empty page, or one without words, has the empty text;
unclosed elements end with the element around them; an empty table gives an
empty result; without labelled pages the default weights hold.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

LABELLED_PAGES = 5000

# Elements whose content is not text; annotations say in another notation what a formula shows.
_RAW = "script|style|template|noscript|svg|textarea|title|iframe|object|canvas|annotation-xml|annotation"
# Elements of formulas: they do not part the text around, nor weigh against it.
_FORMULA = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
                     "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtext mtr munder munderover "
                     "none semantics".split())
# Elements that never belong to an article.
_OUTSIDE = frozenset("nav aside form footer button select dialog menu head".split())
# Elements that enclose others and must be closed; only these are followed as a tree.
_HOLDERS = frozenset("html body main article section div table tbody tr td th header ul ol dl figure span "
                     "center blockquote details".split()) | _OUTSIDE
# Elements that can be an article's own.
_REGIONS = frozenset("main article section div td body center".split())
# Elements within a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Class, id or role names of what is not the article; a name counts as a whole, with only words of place or form beside.
_MARKS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer cookie cookies consent popup modal newsletter subscribe signup login comment comments replies "
    "disqus share sharing pagination pager contentinfo complementary".split())
# Names that also stand on parts of an article: they count only where most words are links.
_DOUBTFUL = frozenset("side foot notice discussion social related recommended widget search".split())
# Names of a page's head, but within an article of the article's own.
_HEADS = frozenset("header masthead banner".split())
_BESIDE = frozenset("site page global top bottom left right upper lower primary secondary mobile desktop list box bar "
                    "container wrapper wrap inner outer section block area item items link links slot unit post posts "
                    "article articles story stories button buttons thread".split())
# What can be longer than the article it goes with.
_LONG = frozenset("comment comments replies disqus cookie cookies consent popup modal".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=/>]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
# What follows a tag's name; a quote opens a value only right after the equals sign.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)*+"""
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b" + _ATTRIBUTES + r"(?<=/)>|<(?P<raw>" + _RAW + r")\b" + _ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|"
    r"<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<more>" + _ATTRIBUTES + r")>", re.S | re.I)


class Weights(NamedTuple):
    word: float = 1.0
    tag: float = -3.0


class Piece(NamedTuple):
    """A stretch of text or a tag; ``holder`` is the innermost element followed, ``outside`` what is never kept."""
    text: str | None
    name: str
    holder: int
    outside: bool
    linked: bool = False


def _mark(name: str, more: str, in_article: bool) -> str:
    """Why an element may be outside the article: ``tag``, ``name``, ``long``, ``doubtful``, ``hidden`` or nothing."""
    if name in _OUTSIDE and name != "form" or name == "header" and not in_article:
        return "tag"
    if name == "form":
        return "name"
    if not more or name in ("html", "body", "article", "main"):
        return ""
    if _HIDDEN.search(more):
        return "hidden"
    found = ""
    for own in " ".join(n.strip("\"'") for n in _NAMES.findall(more)).lower().split():
        words = set(re.split(r"[-_\d]+", own)) - {""} - _BESIDE
        if not words or not words <= _MARKS | _DOUBTFUL | _HEADS:
            continue
        if words & _LONG:
            return "long"
        if words & _MARKS or words & _HEADS and not in_article:
            found = "name"
        found = found or "doubtful"
    return found


def _outside(pieces: list[Piece], elements: list[tuple[str, int]], marks: list[str]) -> list[bool]:
    """Which elements are outside the article: those marked, and all in them, unless they hold the article itself."""
    plain, linked = [0] * len(elements), [0] * len(elements)
    for piece in pieces:
        if piece.text is not None:
            (linked if piece.linked else plain)[piece.holder] += len(piece.text.split())

    def spread() -> list[bool]:
        result = [False] * len(elements)
        for i, (_, parent) in enumerate(elements):  # parents come before their children
            result[i] = bool(marks[i]) or parent >= 0 and result[parent]
        return result

    by_tag = [m == "tag" for m in marks]
    for i, (_, parent) in enumerate(elements):
        by_tag[i] = by_tag[i] or parent >= 0 and by_tag[parent]
    text = [0 if out else n for n, out in zip(plain, by_tag)]
    holds = [{name} & {"article", "main"} if not out else set() for (name, _), out in zip(elements, by_tag)]
    for i in range(len(elements) - 1, 0, -1):
        parent = elements[i][1]
        plain[parent] += plain[i]
        linked[parent] += linked[i]
        text[parent] += text[i]
        holds[parent] |= holds[i]
    marks = ["" if m == "doubtful" and linked[i] <= plain[i] else m for i, m in enumerate(marks)]
    outside = spread()
    named = any(name in ("article", "main") and not out for (name, _), out in zip(elements, outside))
    for i, mark in enumerate(marks):
        if mark and mark != "tag":
            most = text[i] > (text[0] - text[i]) * (20 if mark == "long" else 1)
            # beside an article that is named as such, only what holds another can be a wrapper
            if "main" in holds[i] or (
                    most or mark != "long") and ("article" in holds[i]) + most + (not named) >= 2:
                marks[i] = ""
    return spread()


def _read(page: str) -> tuple[list[Piece], list[tuple[str, int]]]:
    """The pieces of a page, and the name and parent of each element followed."""
    pieces: list[Piece] = []
    elements: list[tuple[str, int]] = [("", -1)]
    marks = [""]
    stack, open_names = [(0, "")], Counter()
    at, linked, titled = 0, False, False
    for token in _TOKENS.finditer(page):
        if token.start() > at:
            pieces.append(Piece(page[at:token.start()], "", stack[-1][0], False, linked))
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "math" and marks[stack[-1][0]] == "hidden":
            marks[stack[-1][0]] = ""  # hidden from view only, as a picture shows the same formula
        if not name or name in _FORMULA:
            continue
        if name in ("h1", "h2"):
            titled = not token["close"]
        if name == "a" or titled:
            # a title is text, also where it leads to its own page
            linked = not titled and not token["close"] and "href" in token["more"].lower()
        if name not in _HOLDERS:
            pieces.append(Piece(None, name, stack[-1][0], False))
            continue
        if not token["close"]:
            more = token["more"]
            marks.append(_mark(name, more, open_names["article"] + open_names["main"] > 0))
            elements.append((name, stack[-1][0]))
            if not more.endswith("/"):
                stack.append((len(elements) - 1, name))
                open_names[name] += 1
            pieces.append(Piece(None, name, len(elements) - 1, False))
        else:
            pieces.append(Piece(None, name, stack[-1][0], False))
            closed = open_names[name] == 0
            while not closed:
                inner = stack.pop()[1]
                open_names[inner] -= 1
                closed = inner == name
    if at < len(page):
        pieces.append(Piece(page[at:], "", stack[-1][0], False, linked))
    if any(marks):
        outside = _outside(pieces, elements, marks)
        pieces = [Piece(p.text, p.name, p.holder, True, p.linked) if outside[p.holder] else p for p in pieces]
    return pieces, elements


def _best_stretch(pieces: list[Piece], weights: Weights) -> tuple[int, int]:
    """Begin and end of the stretch with the highest sum; words outside an article count as tags."""
    best, best_at, total, begin = 0.0, (0, 0), 0.0, 0
    for i, piece in enumerate(pieces):
        if piece.text is None:
            total += weights.tag
        else:
            total += len(piece.text.split()) * (weights.tag if piece.outside else weights.word)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, best_at = total, (begin, i + 1)
    return best_at


def _ancestors(element: int, elements: list[tuple[str, int]]) -> list[int]:
    line = [element]
    while elements[line[-1]][1] >= 0:
        line.append(elements[line[-1]][1])
    return line


def _below(tops: set[int], elements: list[tuple[str, int]]) -> set[int]:
    """These elements and all in them."""
    found = set(tops)
    for i, (_, parent) in enumerate(elements):  # parents come before their children
        if parent in found:
            found.add(i)
    return found


def _link_lists(pieces: list[Piece], elements: list[tuple[str, int]]) -> set[int]:
    """Elements with more words in links than beside them."""
    balance = [0] * len(elements)
    for piece in pieces:
        if piece.text is not None and not piece.outside:
            balance[piece.holder] += len(piece.text.split()) * (-1 if piece.linked else 1)
    for i in range(len(elements) - 1, 0, -1):
        balance[elements[i][1]] += balance[i]
    return {i for i, n in enumerate(balance) if n < 0}


def main_text(page: str, weights: Weights = Weights()) -> str:
    """The article's blocks, each with single spaces, joined by an empty line."""
    pieces, elements = _read(page)
    begin, end = _best_stretch(pieces, weights)
    held = {p.holder for p in pieces[begin:end] if p.text and not p.outside and p.text.strip()}
    if not held:
        return ""
    lines = [_ancestors(h, elements) for h in held]
    common = set(lines[0]).intersection(*lines[1:])
    named = [e for e in lines[0] if e in common and elements[e][0] in ("article", "main")]
    region = named[0] if named else next(
        (e for e in lines[0] if e in common and elements[e][0] in _REGIONS), 0)
    inside = _below({region}, elements)
    around: set[int] = set()
    if not any(elements[h][0] in ("article", "main") for h in {p.holder for p in pieces if not p.outside}):
        around = set(_ancestors(region, elements)[1:])
        for i, (name, parent) in enumerate(elements):
            if name == "span" and parent in around:
                around.add(i)
        beside = {i for i, (_, parent) in enumerate(elements) if parent in around} - around - {region}
        inside |= _below(beside - _link_lists(pieces, elements), elements)

    blocks, block, balance = [], [], 0
    for piece in [*pieces, Piece(None, "", 0, False)]:
        if piece.text is None:
            if piece.name in ("br", "mtd"):
                block.append(" ")
            elif piece.name not in _INLINE:
                if balance >= 0:
                    blocks.append("".join(block))
                block, balance = [], 0
        elif piece.outside:
            continue
        elif piece.holder in inside:
            block.append(piece.text)
        elif piece.holder in around:
            block.append(piece.text)
            balance += len(piece.text.split()) * (-1 if piece.linked else 1)
    clean = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n\n".join(b for b in clean if b)


@F.arrow_udf(StructType([StructField(n, LongType()) for n in ("words_in", "words_out", "tags_in", "tags_out")]))
def _label_counts(pages: pa.Array) -> pa.Array:
    """Words and tags inside and outside the element that a page's markup names as its article."""
    rows = []
    for page in pages.to_pylist():
        pieces, elements = _read(page or "")
        inside: set[int] = set()
        for i, (name, parent) in enumerate(elements):
            if name in ("article", "main") or parent in inside:
                inside.add(i)
        counts = [0, 0, 0, 0]
        if inside:
            for p in pieces:
                kept = p.holder in inside and not p.outside
                counts[(2 if p.text is None else 0) + (not kept)] += 1 if p.text is None else len(p.text.split())
        rows.append(counts)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                                      ["words_in", "words_out", "tags_in", "tags_out"])


def learn_weights(pages: DataFrame, html_col: str = "html", labelled_pages: int = LABELLED_PAGES,
                  seed: int = 5) -> Weights:
    """Weights from about ``labelled_pages`` of the pages whose markup names the article."""
    labelled = pages.where(F.col(f"`{html_col}`").rlike("(?i)<(article|main)[ >]")).select(F.col(f"`{html_col}`").alias("html"))
    share = min(1.0, labelled_pages / max(pages.count(), 1))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "html"), 12) / float(2 ** 52)
    counts = (labelled.where(draw < share).select(_label_counts("html").alias("c")).select("c.*")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("words_in", "words_out", "tags_in", "tags_out")])
              .first())
    if not counts["words_in"] or not counts["tags_out"]:
        return Weights()
    # odds of lying inside, of words against tags: a tag costs as many words as make up for it
    odds = ((counts["words_in"] + 1) / (counts["words_out"] + 1)) / ((counts["tags_in"] + 1) / (counts["tags_out"] + 1))
    return Weights(1.0, -min(max(odds ** 0.5, 1.0), 8.0))


def extracted(weights: Weights) -> Callable[[Column], Column]:
    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in pages], pa.string())
    return run


def extract(pages: DataFrame, weights: Weights, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the page's main ``text``."""
    return pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        extracted(weights)(F.col(f"`{html_col}`")).alias("text"))
