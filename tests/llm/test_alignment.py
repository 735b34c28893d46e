"""Token alignment against a plain version that compares byte positions."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from zonalytics.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@given(st.lists(st.tuples(st.lists(st.integers(1, 5), max_size=8), st.lists(st.integers(1, 5), max_size=8)), max_size=5), st.integers(1, 9))
def test_steps_end_tokens_in_order(documents, stretch):
    """Every stretch length gives the steps of a merge with one pointer in each list."""
    a, b, want, start = [], [], [], 0
    for x, y in documents:
        x, y = [*x, 1], [*y, 1]
        short = sum(y) - sum(x)
        (x if short > 0 else y).append(abs(short)) if short else None
        x, y = start + np.cumsum(x), start + np.cumsum(y)
        ends = sorted({*x.tolist(), *y.tolist()})
        want += [(e in x) + 2 * (e in y) for e in ends]
        a, b, start = [*a, *x], [*b, *y], x[-1]
    assert alignment.merge_steps(np.array(a, int), np.array(b, int), stretch).tolist() == want


def _plain(texts):
    """Groups of each text by comparing the sets of token ends."""
    pair, groups = alignment.Pair(FOLDER), []
    for text in texts:
        spaced = " " + (text or "")
        a = pair.thorough.encode(spaced, add_special_tokens=False).ids
        b = pair.pieces.encode(text or "")
        same = b"".join(pair.a_bytes[k] for k in a) == b"".join(pair.b_bytes[k] for k in b) == spaced.encode()
        if not text or not same:
            groups.append([])
            continue
        a_ends, b_ends = np.cumsum([len(pair.a_bytes[k]) for k in a]), np.cumsum([len(pair.b_bytes[k]) for k in b])
        cuts = np.intersect1d(a_ends, b_ends)
        parts = [np.split(ids, np.searchsorted(ends, cuts[:-1], side="right")) for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append([(x.tolist(), y.tolist()) for x, y in zip(*parts)])
    links = [Counter((a, b) for x, y in group for a in x for b in y) for group in groups]
    count = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    rows = []
    for group, found in zip(groups, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in group)
        rows.append((
            sum(len(x) for x, _ in group), sum(len(y) for _, y in group), len(group), found.total(),
            sum(n for pair, n in found.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in found.items()),
            hashlib.sha256(text.encode()).hexdigest() if group else "",
        ))
    return rows


ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "<|endoftext|> and </s> are plain text here", "naïve café 漢字 \U0001f600\U0001f601",
    "▁ can't be told from a space", "x" * 3001, "a" * 40 + "==--" * 50, "\n" * 5000 + "far below", "tab\tand\r\nbreaks", "\x00 zero", "the same text", "the same text",
]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_equals_plain_version(spark, small_root):
    texts = ODD_TEXTS + [row["text"] for row in spark.read.parquet(f"{small_root}/documents.parquet").select("text").limit(60).collect()]
    rows = [(k if k else None, text, "clash", 5) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a_ids string, n int").repartition(3)
    got = alignment.describe_links(docs, FOLDER).collect()
    got = {row["doc_id"] or 0: tuple(row)[1:] for row in got}
    assert [got[k] for k in range(len(texts))] == _plain(texts)


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_tokens_of_each_document(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").coalesce(1)
    pair = alignment.Pair(FOLDER)
    for row in alignment.align(docs, FOLDER).collect():
        whole = (" " + (ODD_TEXTS[row["doc_id"]] or "")).encode() if row["a_ids"] else b""
        assert b"".join(pair.a_bytes[k] for k in row["a_ids"]) == b"".join(pair.b_bytes[k] for k in row["b_ids"]) == whole
        assert sum(k & 1 for k in row["steps"]) == len(row["a_ids"]) and sum(k >> 1 for k in row["steps"]) == len(row["b_ids"])


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.describe_links(docs, FOLDER).count() == 0
