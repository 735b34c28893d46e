"""Removal of repeated strings against a plain search, byte by byte."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from zonalytics.llm import repeats
from zonalytics.llm.repeats import remove_repeats, repeat_removal, repeated_windows


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield len(d), int(gone.sum()), spans, hashlib.sha256(bytes(x for x, g in zip(d, gone) if not g)).hexdigest()


def digest(df):
    return sorted((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in df.collect())


def make(rng, n):
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(2, 7))) for _ in range(300)]
    pool = [" ".join(rng.choices(words, k=rng.choice([30, 60, 200]))) for _ in range(8)]
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(pool) if rng.random() < 0.6 else " ".join(rng.choices(words, k=40))
            cut = rng.randrange(len(part))
            parts.append(part[cut:] if rng.random() < 0.4 else part[:cut] + rng.choice(words) + part[cut:] if rng.random() < 0.4 else part)
        yield " ".join(parts)


@pytest.mark.parametrize("length", [40, 77])
def test_index_finds_repeated_windows(length):
    rng = random.Random(length)
    for _ in range(20):
        strips = [np.frombuffer("".join(rng.choices("ab", [9, 1], k=rng.randrange(length, 3 * length))).encode(), np.uint8) for _ in range(rng.randrange(1, 12))]
        count = Counter(s[i : i + length].tobytes() for s in strips for i in range(len(s) - length + 1))
        expected = [i + length <= len(s) and count[s[i : i + length].tobytes()] > 1 for s in strips for i in range(len(s))]
        assert repeated_windows(strips, length).tolist() == expected


@pytest.mark.parametrize("most", [repeats.MOST_STRIPS, 2])
def test_matches_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_STRIPS", most)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 3000)
    # Made up for the test: empty, periodic, long, just long enough and repeated texts.
    texts = [None, "", "short", "ab" * 400, "x" * 199, "y" * 200, "y" * 201, "z" * 200, "q" * 9000, *make(random.Random(4), 60)]
    texts += [texts[-1], texts[-2][:230], "é" + texts[-3]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int").repartition(3)
    assert digest(remove_repeats(docs)) == sorted((i, *x) for i, x in enumerate(plain(texts, 200)))


def test_whole_table_and_empty_table(spark, data_dir):
    root = str(data_dir / "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    expected = Counter((r.doc_id, *x) for r, x in zip(rows, plain([r.text for r in rows], 200)))
    assert Counter(tuple(r) for r in repeat_removal(spark, root).collect()) == expected
    assert remove_repeats(docs.limit(0)).count() == 0
