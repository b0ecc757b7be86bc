"""Token alignment against a plain version over all texts at once."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roofkit.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def made_up_texts() -> list[tuple]:
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("aeiotrnsñ漢1.") for _ in range(rnd.randint(1, 9)))
    texts = [rnd.choice([" ", " ", "  ", "\n", " \r\n"]).join(word() for _ in range(rnd.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[0] + " ", " " + texts[1], "", None, " ", "\n\n", "\xa0    x", "a ▁ b", "x" * 3000, "word " * 3000,
              "<|endoftext|> and </s> are plain text", "\x00\x01 tab\there", "'s don't  we'll"]
    return [(i, text, 7) for i, text in enumerate(texts)] + [(3, "an id again", 7), (None, "no id", 7)]


def aligned_by_hand(rows):
    """Per row the ids' numbers, groups and links, by single bytes."""
    first, second = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    for doc_id, text, _ in rows:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, map(second.id_to_piece, b))]
        # each byte-level sign stands for one byte
        sizes = [len(t) for t in a.tokens] if text else []
        if not text or b"".join(pieces) != (" " + text).encode():
            yield doc_id, 0, 0, "", []
            continue
        ends_a, ends_b = np.cumsum(sizes).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
        groups, links, begin = [], [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            own = [[i for i, e in zip(ids, ends) if begin < e <= end] for ids, ends in ((a.ids, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
            begin = end
        yield doc_id, len(a.ids), len(b), sha256(";".join(groups).encode()).hexdigest(), links


@pytest.mark.parametrize("chunk_links", [alignment.CHUNK_LINKS, 200])
def test_alignment_equals_plain_version(spark, monkeypatch, chunk_links):
    monkeypatch.setattr(alignment, "CHUNK_LINKS", chunk_links)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk int").repartition(3)
    index = alignment.aligned(docs, *FILES)
    counts = alignment.pair_counts(index)
    want = list(aligned_by_hand(rows))
    n_links, n_documents, most = Counter(), Counter(), Counter()
    for *_, links in want:
        n_links.update(links)
        n_documents.update(set(links))
    for (a, b), n in n_links.items():
        most[b] = max(most[b], n)
    assert {(r.a, r.b): (r.n_documents, r.n_links, r.best) for r in counts.collect()} == {
        pair: (n_documents[pair], n, n == most[pair[1]]) for pair, n in n_links.items()}
    assert Counter(map(tuple, alignment.document_scores(index, counts).collect())) == Counter(
        (i, n_a, n_b, len(links), len(links), sum(n_links[x] == most[x[1]] for x in links), sum(n_links[x] for x in links), digest)
        for i, n_a, n_b, digest, links in want)


def test_no_documents(spark):
    index = alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert alignment.document_scores(index, alignment.pair_counts(index)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 60, 62, 63, 999, 1000])
def test_positions_come_back(n):
    positions = np.sort(np.random.default_rng(n).permutation(1000)[:n])
    packed = alignment.packed_positions(positions, 1000)
    assert alignment.unpacked_positions(packed, n).tolist() == positions.tolist() and len(packed) <= 126
