"""Personal data: strict forms against plain patterns, looser ones by held-out accuracy. All data is made up."""

import random
import re

from roofkit.llm import personal_data as P

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_strict_forms_equal_plain_patterns():
    rnd = random.Random(4)
    texts = ["".join(rnd.choice("01945.-+@ ()aé_") for _ in range(rnd.randint(1, 200))) for _ in range(3000)]
    texts += ["a@b.c.@d.e@f.g", "4111 1111 1111 1111 4111-1111-1111-1111", "1.2.3.4.5.6.7.8", "256.1.1.1", "+49 (30) 1234-567."]
    for text in texts:
        want = sorted((m.start(), P.KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
                      for m in re.finditer(pattern, text) if P.fits(kind, m.group()))
        assert P.strict_spans(text) == want


def test_check_digit():
    assert P.luhn("4111111111111111") and not P.luhn("4111111111111112") and P.luhn("0")


def test_long_texts_take_time_in_proportion():
    for text in ("x" * 500_000, "1" * 500_000, "1 " * 250_000, "a@" * 250_000, "1." * 250_000, "+ " * 200_000, "a at b " * 70_000):
        P._candidates(text)


def number(rnd, shape):
    return "".join(str(rnd.randint(0, 9)) if c == "9" else c for c in shape)


def made_up_spans(rnd):
    """A text, and whether its looser span is personal data."""
    filler = " ".join(rnd.choice(["the", "roof", "was", "seen", "und", "dann", "le", "toit"]) for _ in range(9))
    if rnd.random() < 0.5:
        span = rnd.choice([("please call ", number(rnd, "(099) 999 9999")), ("tel ", number(rnd, "099 999 99 99")),
                           ("my mail ", number(rnd, "jo99 at mail9 dot com")), ("email ", number(rnd, "ann9 (at) post9 (dot) org"))])
        return f"{filler}. {span[0]}{span[1]} {filler}", True
    span = rnd.choice([("order ", number(rnd, "19-9999")), ("invoice no ", number(rnd, "7999 9999 9999 9999")),
                       ("version ", number(rnd, "19.9")), ("item ", number(rnd, "59 999"))])
    return f"{filler}. {span[0]}{span[1]} {filler}", False


def test_looser_forms_are_told_from_other_numbers(spark):
    rnd = random.Random(6)
    strict = [f"write to x{i}@mail.com or call +49 30 {1000000 + i} now" for i in range(100)]
    made = [made_up_spans(rnd) for _ in range(600)]
    rows = [(i, text, 1) for i, text in enumerate([t for t, _ in made] + strict + ["", None, "no data"])]
    found = {r.doc_id: r.spans for r in P.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(3)).collect()}
    assert len(found) == len(rows)
    right = sum(bool(found[i]) == personal for i, (_, personal) in enumerate(made))
    assert right >= 0.95 * len(made)
    assert all(sum(s.strict for s in found[600 + i]) == 2 for i in range(100))
    assert not any(found[700 + i] for i in range(3))


def test_no_documents(spark):
    assert P.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_labelers_that_agree_are_found_reliable():
    import numpy as np
    rnd = np.random.default_rng(3)
    truth = rnd.random(5000) < 0.3
    votes = np.stack([np.where(rnd.random(5000) < good, truth, ~truth) * 2 for good in (0.95, 0.9, 0.85, 0.5)], axis=1)
    cast, place, n = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely, habits = P.reliabilities(cast, n.astype(float))
    assert ((likely[place.ravel()] > 0.5) == truth).mean() > 0.93
    assert abs(habits[1, 0, 2] - 0.95) < 0.03 and abs(habits[1, 3, 2] - 0.5) < 0.05
