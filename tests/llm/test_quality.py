"""Quality measures against a plain word-by-word version, and the classifier on held-out labels."""

import re
import tracemalloc
from collections import Counter

import numpy as np

from zonalytics.llm.linear import fit_logistic
from zonalytics.llm.quality import fit_quality, judge_quality, keep_good, quality_verdicts

# Made up for the test: repeats, blank lines, symbols, other scripts and empty texts.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c\na b c\n\n  \n a b c\na b c",
    "x " * 40,
    "l'été où déjà 数据 ##$$ <tag>\x0bend\xa0same " * 3,
    " ".join(f"w{i}" for i in range(300)) + "\n" + " ".join(f"w{i}" for i in range(100, 130)),
    "a b c\na b c\n\n  \n a b c\na b c",
    "long " + "word" * 50_000,
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("x", "n_words")
    got = {r.doc_id: tuple(r)[1:7] for r in judge_quality(docs, None).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_keeps_columns_even_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(50))), "mine"), (2, "short", "mine")], "doc_id long, text string, kept string")
    assert [tuple(r)[::2] for r in keep_good(docs, None).collect()] == [(1, "mine")]
    assert keep_good(docs.limit(0), None).count() == 0


def test_no_labels_gives_no_classifier(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int")) is None


def test_held_out_accuracy(spark, data_dir):
    root = str(data_dir / "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 > 0"))
    held = judge_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").where("not base_failed")
    right = held.where("(probability >= 0.5) = (quality = 1)").count()
    assert right >= 0.95 * held.count() > 0
    assert quality_verdicts(spark, root).count() == docs.count()


def test_fit_in_blocks_needs_little_memory_besides_the_rows():
    rng = np.random.default_rng(1)
    blocks = [(np.arange(0, 50_001, 100), rng.integers(0, 1000, 50_000).astype(np.int32), rng.random(50_000)) for _ in range(20)]
    target = (rng.random(10_000) < 0.5).astype(float)
    whole = np.arange(0, 1_000_001, 100), *(np.concatenate([b[k] for b in blocks]) for k in (1, 2))
    expected = fit_logistic([whole], target, 1000, steps=5)
    tracemalloc.start()
    weights, bias = fit_logistic(blocks, target, 1000, steps=5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(weights, expected[0]) and np.isclose(bias, expected[1])
    assert peak < whole[2].nbytes / 2
