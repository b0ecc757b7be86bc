"""The text operators against brute-force versions on small rows, odd ones included."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roofkit.llm import (bpe, html, language, line_dedup, merkle, mixing, quality, similar, suffix_arrays,
                         word_windows)
from roofkit.llm.components import components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, part string, row int"


def made_up_documents() -> list[tuple]:
    """Invented texts: random words, copies, near copies, shared lines and passages, junk, nulls."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeéñ") for _ in range(rnd.randint(2, 9)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, passage = "Shared " + line(12), line(60)
    texts = [line(rnd.choice([3, 30, 120])) + "\n" + line(40) for _ in range(24)]
    texts += [t + "\n  " + shared.upper() + " \n" + line(9) for t in texts[:7]]
    texts += [line(20) + " " + passage + " " + line(20) for _ in range(4)]
    near = line(200).split()
    for i in range(5):
        texts.append(" ".join(near[:i * 30] + ["changed"] + near[i * 30 + 1:]))
    texts += [texts[3]] * 3 + ["same again " * 90, "", " \t\n ", "one", "x" * 400, None, None]
    rows = [(i, t) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    rows += [rows[0], rows[5], (None, "no id " + line(60))]
    return [(i, t, "en", None if n % 9 == 0 else f"s{n % 3}", len(t or ""), 1, "p", 2)
            for n, (i, t) in enumerate(rows)]


ROWS = made_up_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def key(doc_id):
    return -1 if doc_id is None else doc_id


def removed_by_hand(split, size, join):
    units = [(key(r[0]), split((r[1] or "").encode())) for r in ROWS]
    first = {}
    for doc, u in sorted(units, key=lambda x: x[0]):
        for i in range(len(u) - size + 1):
            first[u[i:i + size]] = min(first.get(u[i:i + size], (doc, i)), (doc, i))
    result = Counter()
    for doc, u in units:
        gone = set()
        for i in range(len(u) - size + 1):
            if first[u[i:i + size]] != (doc, i):
                gone.update(range(i, i + size))
        result[doc, len(u), len(gone), join([x for i, x in enumerate(u) if i not in gone])] += 1
    return result


def test_repeated_words(docs, no_docs):
    got = Counter((key(r.doc_id), r.n_words, r.n_removed, bytes(r.text))
                  for r in word_windows.drop_repeated_windows(docs).collect())
    assert got == removed_by_hand(lambda t: tuple(t.split()), 20, b" ".join)
    assert word_windows.drop_repeated_windows(no_docs).count() == 0


@pytest.mark.parametrize("frequent", [suffix_arrays.FREQUENT, 2])
def test_repeated_strings(docs, no_docs, frequent):
    got = Counter((key(r.doc_id), r.n_bytes, r.n_removed, bytes(r.text))
                  for r in suffix_arrays.drop_repeated_strings(docs, frequent=frequent).collect())
    assert got == removed_by_hand(lambda t: t, 100, bytes)
    assert suffix_arrays.drop_repeated_strings(no_docs).count() == 0


def test_windows_that_share_one_hash_are_told_apart():
    start, same = np.arange(2), np.array([7, 7], np.uint64)
    rows = [(1, 10, start, same, np.array([1, 2], np.uint64)), (2, 20, start, same, np.array([3, 2], np.uint64))]
    got = [r for batch in word_windows._settled(rows) for r in batch.to_pylist()]
    assert sorted((r["doc"], r["start"], r["settled"]) for r in got) == [
        (1, 0, False), (1, 1, False), (2, 0, False), (2, 1, True)]


def test_lengths_of_previous_factors():
    """Every length against a search by hand, in groups of made-up texts with many repeats and odd bytes."""
    rnd = random.Random(8)
    depth = 20
    texts = [bytes(rnd.choice(b"ab\0") for _ in range(rnd.randint(depth, 60))) for _ in range(12)]
    texts += [texts[2], b"a" * 50, texts[5][:30] + b"b" * 40, texts[2]]
    docs = [rnd.randint(-3, 9) for _ in texts]
    entries = [(t % 2, d, i, text, i + sum(map(len, texts[:t])))
               for t, (d, text) in enumerate(zip(docs, texts)) for i in range(len(text) - depth + 1)]
    common = lambda a, b: next((k for k in range(depth) if a[k] != b[k]), depth)
    want = [max((common(text[i:], t[k:]) for h, e, k, t, _ in entries if h == g and (e, k) < (d, i)), default=0)
            for g, d, i, text, _ in entries]
    group, doc, place, start = (np.array([e[c] for e in entries]) for c in (0, 1, 2, 4))
    position = doc * 1000 + place
    got = suffix_arrays.previous_factors(np.frombuffer(b"".join(texts), np.uint8), group, start, position, depth)
    assert got.tolist() == want
    assert max(want) == depth and len(set(want)) > 5


def test_a_common_phrase_does_not_gather_its_surroundings(spark, monkeypatch):
    # invented texts around one phrase
    rnd = random.Random(6)
    noise = lambda: "".join(rnd.choice("abcdefgh") for _ in range(120))
    texts = [noise() + " a phrase that very many documents have in them " + noise() for _ in range(200)]
    groups = []
    sort = type(spark.range(0)).sortWithinPartitions

    def counted(rows, *by):
        groups.append(max(r["count"] for r in rows.groupBy("anchor").count().collect()))
        return sort(rows, *by)
    monkeypatch.setattr(type(spark.range(0)), "sortWithinPartitions", counted)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    suffix_arrays.drop_repeated_strings(table, frequent=50)
    assert groups and max(groups) <= 50


@pytest.mark.parametrize("block_shingles", [similar.BLOCK_SHINGLES, 300])
def test_near_duplicates(docs, no_docs, block_shingles):
    def shingle_set(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [shingle_set(r[1]) for r in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[k]:
                group = [group[k] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for r, g in zip(ROWS, group):
        least[g] += [r[0]] if r[0] is not None else []
    want = Counter((r[0], len(s), min(least[g], default=None)) for r, s, g in zip(ROWS, sets, group))
    got = similar.near_duplicates(docs, block_shingles=block_shingles).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert similar.near_duplicates(no_docs).count() == 0


def test_texts_with_a_shared_template_are_not_sent_to_every_block(spark, monkeypatch):
    # invented texts: half of each is the same, and every tenth has a near copy
    rnd = random.Random(4)
    line = lambda n: " ".join(f"w{rnd.randrange(10 ** 6)}" for _ in range(n))
    template = line(60)
    texts = [template + " " + line(60) for _ in range(150)]
    texts += [t + " more" for t in texts[::10]]
    searched, sent = similar._searched, []

    def counted(texts, placed):
        sent.append(placed.select("set", similar.F.explode("blocks").alias("block")).count())
        return searched(texts, placed)
    monkeypatch.setattr(similar, "_searched", counted)
    got = similar.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                  block_shingles=1000).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i if i < 150 else (i - 150) * 10 for i in range(165)}
    assert sum(sent) < 2 * len(texts)


def test_one_document_of_each_group_stays(docs):
    kept = similar.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    again = similar.near_duplicates(kept).where("n_shingles > 0")
    assert again.count() == again.select("component_id").distinct().count()


def test_components_of_random_graphs(spark):
    rnd = random.Random(8)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    group = {n: n for e in edges for n in e}
    for a, b in edges * 50:
        group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: g for n, g in group.items() if n in linked}


def test_shared_lines(docs, no_docs):
    as_key = lambda x: x.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for r in ROWS:
        for x in (r[1] or "").split("\n"):
            holders[as_key(x)].add(key(r[0]))
    want = Counter()
    for r in ROWS:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(as_key(x)) < 40 or len(holders[as_key(x)]) < 5
                or max(holders[as_key(x)]) == key(r[0])]
        want[key(r[0]), len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    got = Counter((key(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(docs).collect())
    assert got == want and any(k[2] for k in want)
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_quality(docs, no_docs):
    for r in quality.quality_report(docs).collect():
        text = next(x[1] for x in ROWS if x[0] == r.doc_id) or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.quality_report(no_docs).count() == 0


def test_a_bad_host_takes_its_documents_along(spark):
    rows = [("bad", True)] * 190 + [("bad", False)] * 10 + [("good", False)] * 200 + [("few", True)] + [(None, True)]
    got = {r.host: r.rejected for r in quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert got["bad"] and not got["good"] and None not in got


def test_mix(spark, no_docs):
    rnd = random.Random(1)
    sizes = {"a": 300, "b": 20, "c": 200, None: 90}
    rows = [(i, "w " * rnd.randint(1, 60), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(table).collect()
    assert sorted(got) == sorted(mixing.mix_report(table.repartition(5)).collect())
    source = {i: s for i, _, s in rows}
    targets, taken, size = {}, Counter(), Counter()
    for r in got:
        assert r.taken <= 3 * r.size
        targets[source[r.doc_id]] = r.target
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    assert targets["b"] == 3 * size["b"]
    assert all(abs(taken[s] - t) <= 30 for s, t in targets.items())
    assert mixing.mix_report(no_docs).count() == 0


def test_tokens_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {r[0]: r[1] or "" for r in ROWS}
    for r in bpe.round_trip(docs, TOKENIZER).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.decoded_sha256) == (len(ids), hashlib.sha256(decoded.encode()).hexdigest())


def test_long_runs_are_encoded_in_parts():
    tokenizer, rnd = Tokenizer.from_file(TOKENIZER), random.Random(2)
    parts = ["a", "the", "ing", "'", "'s", "'re", "1", "é", "é", "J̌", "<|endoftext|>", "<|", "|>", "...", "語", " "]
    for n in range(120):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 2000)))
        assert bpe.encode_long(tokenizer, text, 300) == tokenizer.encode(text, add_special_tokens=False).ids


def test_fingerprints(docs, no_docs):
    got = merkle.compare_with_next(docs).collect()
    assert len(got) == len(ROWS) and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    prints = defaultdict(set)
    for r in got:
        prints[next(x[1] for x in ROWS if x[0] == r.doc_id) or ""].add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values()) and len(set.union(*prints.values())) == len(prints)
    assert merkle.compare_with_next(no_docs).count() == 0


def test_edited_texts_and_likeness_equal_plain_version(spark):
    texts = {i: t or "" for i, t, *_ in ROWS if i is not None}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in merkle.compare_with_next(rows).collect()}
    ids, like = sorted(texts, reverse=True), lambda a, b: merkle.likeness(*(merkle.merkle_tree(t.encode()) for t in (a, b)))
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, other, n = texts[i], texts[following], len(texts[i]) // 3
        edited = text[:len(text) - n] + other[:n]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].near_edited == pytest.approx(like(text, edited)) and got[i].near_next == pytest.approx(like(text, other))
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)


def test_an_edit_is_found_where_it_is():
    a = b"First line here.\nSecond one.\n\nThird part. It goes on.\nEnd."
    tree, changed = merkle.merkle_tree(a), merkle.merkle_tree(a.replace(b"goes", b"went"))
    assert merkle.likeness(tree, tree) == 1 and 0.6 < merkle.likeness(tree, changed) < 1
    assert merkle.first_change(tree, changed) == len(b"First line here.Second one.Third part.")


def test_languages(spark):
    # made-up sentences of two languages and one in another script
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog with this thing", "en"), ("der hund und die katze mit einem ding", "de"),
         ("кошка и собака", "ru")] * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, "this dog and that cat the thing " * 5 + "und einem hund mit der katze die " * 9), (2, "собака"), (3, None), (4, "12 !")]
    got = {r.doc_id: r for r in language.predict(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got[1].lang_pred == "de" and [s.lang for s in got[1].spans] == ["en", "de"]
    assert (got[2].lang_pred, got[3].lang_pred, got[4].lang_pred) == ("ru", "und", "und")


def test_main_text():
    # an invented page
    page = ("<html><head><title>No</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy this now</div><article>"
            "<h1>Title &amp; more</h1><p>First  <b>bold</b>\n text" + " word" * 30 + "<p>Second<br>part</p><form>Mail</form>"
            "<section class=\"comments\"><p>I like it</p></section></article><footer>End</footer>")
    assert html.main_text(page) == "Title & more\n\nFirst bold text" + " word" * 30 + "\n\nSecond part"
    assert html.main_text(page.replace("article>", "div>")) == html.main_text(page)
    assert html.main_text("") == "" == html.main_text("<p></p>")


@pytest.mark.parametrize("wrapper", ["class='with-sidebar'", "id=page class='no-sidebar'", "class='sidebar'", "id='search'"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_wrapper_named_like_a_side_part_keeps_the_article(wrapper, tag):
    # an invented page
    page = (f"<body><div {wrapper}><{tag}><header class='entry-header'><h1>Title</h1></header><p>Text{' word' * 30}</p>"
            f"</{tag}><div class='site-footer'>End</div></div></body>").replace("header", "header" if tag == "article" else "div")
    assert html.main_text(page) == "Title\n\nText" + " word" * 30


def test_sections_of_a_paper_stay_and_long_comments_go():
    # an invented paper
    paper = ("<article><p>Start" + " word" * 30 + "</p><section id='related-work'><p>Others did this</p></section>"
             "<section id='discussion'><p>It works</p></section><div class='related'><a href='x'>More papers</a></div></article>")
    comments = "<div id='comments'><article class='comment'><p>I like it" + " much" * 300 + "</p></article></div>"
    want = "Start" + " word" * 30 + "\n\nOthers did this\n\nIt works"
    assert html.main_text(paper + comments) == html.main_text(paper) == want
    assert html.main_text("<div>" + paper[9:-10] + "</div>" + comments) == want
    assert html.main_text("<div class='ad'>Buy this now</div><article>Short</article>") == "Short"


def test_title_and_paragraphs_in_elements_of_their_own():
    # an invented page
    page = ("<body><div><a href='/'>Home</a> <a href='/all'>All pages</a></div><div><div><h1><a href='/1'>A title</a></h1></div>"
            "<div><div><p>First" + " word" * 60 + "</p></div></div><div>Short end.</div></div><p>Last <span><a href='/3'>linked</a></span> line</p>"
            "<p><a href='/2'>Next page</a></p><div class='footer'>Imprint</div></body>")
    assert html.main_text(page) == "A title\n\nFirst" + " word" * 60 + "\n\nShort end.\n\nLast linked line"
    assert html.main_text(page, html.Weights(1.0, -8.0)) == html.main_text(page)


def test_formulas_stay_and_a_closed_drawing_ends():
    # an invented page
    formula = ("<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>a=2"
               "</annotation></semantics></math>")
    page = (f"<article><p>Where {formula} and <span style='display: none'>{formula}</span> hold</p><svg width='1' />"
            "<p>Next</p><svg><text>Drawn</text></svg><math/><p>Last</p></article>")
    assert html.main_text(page) == "Where a=2 and a=2 hold\n\nNext\n\nLast"


def test_pipeline_keeps_columns(spark, tmp_path, docs):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, now, str(tmp_path))
        assert after.columns == now.columns, name
        now = after
    assert corpus_pipeline.run(spark, str(tmp_path)).where("n_tokens > 0").count() > 0


@pytest.mark.parametrize("tag", ["<a href=/x title=it's>", '<a href=/x" title=y>', "<a title=\"a > b\" data-x='<p>'>", '<a = ">', "<a x='y\">"])
def test_no_markup_stays_in_the_text(tag):
    words = "plain words of an article that go on for a while " * 3
    page = f"<html><body><article><p>{words}{tag}link</a> {words}</p></article></body></html>"
    assert html.main_text(page) == f"{words}link {words}".strip()


def test_deep_nesting_takes_time_in_proportion():
    from time import process_time

    def seconds(depth):
        page, start = "<div>" * depth + "some words " * 50 + "</section>" * depth + "</div>" * depth, process_time()
        assert html.main_text(page).startswith("some words")
        return process_time() - start
    seconds(1000)
    assert seconds(40_000) < 30 * max(seconds(4_000), 0.01)
