"""Groups of near copies against a comparison of all pairs."""

import random
import re

import pytest

from zonalytics.llm import similarity
from zonalytics.llm.arrays import BATCH_BYTES
from zonalytics.llm.similarity import connected, keep_first, near_copies, similar_groups


def plain(rows, percent=90):
    """Set size and smallest linked id for each row, by comparing every pair of sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    group = list(range(len(rows)))

    def top(k):
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and percent * len(x) <= 100 * len(y) and percent * len(y) <= 100 * len(x) and 100 * len(x & y) >= percent * len(x | y):
                group[top(i)] = top(j)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[top(k)] = min(least.get(top(k), doc_id), doc_id)
    return sorted((doc_id, len(sets[k]), least[top(k)]) for k, (doc_id, _) in enumerate(rows))


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(100), rng.randrange(100)) for _ in range(60)] + [(999, k) for k in range(500, 600)]
    group = {k: k for pair in links for k in pair}
    for _ in range(200):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.id: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: got.get(k, k) for k in group} == group


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    common = rng.choices(vocabulary, k=60)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one\ttwo"), (1005, "one"), (1006, "a b c"), (1007, "A B  C")]
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([12, 40, 150, 400])) + common * (family % 3 == 0)
        for _ in range(rng.choice([2, 5, 25])):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((rng.randrange(10**6) * 100 + len(rows), " ".join(words)))
    rows += [(5, rows[-1][1]), (5, rows[-1][1]), (7, "x " * 3), (7, rows[20][1])]
    got = similar_groups(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(4))
    assert sorted(tuple(r) for r in got.collect()) == plain(rows)


def test_whole_table_and_empty_table(spark, data_dir):
    root = str(data_dir / "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.where("doc_id is not null").collect()]
    got = near_copies(spark, root)
    assert got.count() == docs.count()
    assert sorted(tuple(r) for r in got.where("doc_id is not null").collect()) == plain(rows)
    assert similar_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Repeated and missing ids don't hide copies or cost clean texts; long texts are compared whole."""
    rng = random.Random(3)
    long = rng.choices([f"w{i}" for i in range(5000)], k=60_000)
    other = [*long[:30_000], *rng.choices([f"v{i}" for i in range(5000)], k=30_000)]
    rows = [
        (9, " ".join(long)), (4, " ".join(long + ["end"])), (5, " ".join(other)),
        (7, "the same row twice over here"), (7, "the same row twice over here"), (7, "another clean text with this id"),
        (None, "the same row twice over here"), (None, "a clean text without any id"), (8, None), (8, None), (6, ""),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string").repartition(3)
    got = keep_first(docs)
    assert got.columns == docs.columns
    kept = [r.text for r in got.collect()]
    want = [" ".join(long + ["end"]), " ".join(other), "the same row twice over here", "another clean text with this id", "a clean text without any id", None, None, ""]
    assert sorted(map(str, kept)) == sorted(map(str, want))


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch):
    """Long texts that are compared in full never come in one large Arrow batch."""
    rng = random.Random(4)
    words = rng.choices([f"w{i}" for i in range(5000)], k=20_000)
    rows = [(k, " ".join([*words[:-1], f"end{k}"])) for k in range(120)]
    before = spark.conf.get(BATCH_BYTES)
    seen, large = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    cut = similarity.slices

    def measured(batches, **limits):
        for batch in batches:
            seen.add(1)
            large.add(int(batch.nbytes > 6 << 20))
            yield from cut(iter([batch]), **limits)

    monkeypatch.setattr(similarity, "slices", measured)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 120
    assert seen.value > 0 and large.value == 0
    assert spark.conf.get(BATCH_BYTES) == before
