"""Leaks against a plain search for every item in every document."""

import numpy as np

from zonalytics.llm import contamination
from zonalytics.llm.contamination import benchmark_leaks, drop_leaking, find_leaks, ordered_overlap


def test_ordered_overlap_is_longest_common_subsequence():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 5, rng.integers(1, 30)), rng.integers(0, 5, 40)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert ordered_overlap(a, b.tolist()) == 1 - (len(a) - table[-1, -1]) / len(a)


def test_small_rows(spark):
    question, answer = "Which river runs through the old town of Velm near the mill? ", "The narrow Osk runs there."
    other = " ".join(f"filler{i}" for i in range(70))
    # Made up for the test: leaks at any place, with small edits, in parts, in capitals.
    docs = [
        (1, question + answer),
        (2, f"{other} {question}{answer} {other}"),
        (3, f"{other}\n{question.upper()}\n\n{answer} {other}"),
        (4, f"{other} {question.replace('old', 'new')}{answer}"),
        (5, f"{other} {question} {other} {other}"),
        (6, "the river runs near the town through the mill"),
        (7, None),
        (8, ""),
        (9, f"{'word ' * 30_000}{question}{answer}"),
        (2, question + answer),
    ]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, question + answer), (2, "A quite different item. Nothing shared."), (3, None), (4, " "), (1, question + answer)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 1), (9, 1)]
    assert sorted(r.doc_id for r in drop_leaking(docs, items).collect()) == [5, 6, 7, 8]
    assert find_leaks(docs, items.limit(0)).count() == 0 == find_leaks(docs.limit(0), items).count()


def test_long_items_leave_short_ones_alone(spark):
    # Made up for the test: one long reading text, and a short item whose words lie scattered in a clean document.
    short = "Which bird sings near the old mill in early spring? It is the small brown wren."
    reading = " ".join(f"part{k}" for k in range(5000)) + ". The end."
    scattered = " ".join(f"{word} {' '.join(f'x{k}y{j}' for j in range(150))}" for k, word in enumerate(short.split()))
    docs = spark.createDataFrame([(1, scattered), (2, f"{scattered} {short}"), (3, f"{scattered} {reading}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, short), (2, reading)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(2, 1), (3, 2)]
    assert [r.doc_id for r in drop_leaking(docs, items).collect()] == [1]


def test_scores_do_not_depend_on_how_items_are_split(spark, data_dir, monkeypatch):
    root = str(data_dir / "sf0.001")
    items = spark.read.parquet(f"{root}/benchmark.parquet").limit(6)
    # Made up for the test: each item without its second and fifth word.
    docs = items.selectExpr("item_id AS doc_id", "array_join(filter(split(text, ' '), (w, k) -> k NOT IN (1, 4)), ' ') AS text")
    whole = {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, items).collect()}
    monkeypatch.setattr(contamination, "INDEX_BYTES", 300)
    assert whole and {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, items).collect()} == whole


def test_finds_every_verbatim_item(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    verbatim = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, root).collect()}
    assert verbatim and found == verbatim
