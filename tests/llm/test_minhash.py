"""Near-duplicate groups against a comparison of all pairs, and signatures against their law."""

import random

import numpy as np
import pytest

from tests.llm.test_similarity import plain
from zonalytics.llm.minhash import SLOTS, duplicate_groups, near_duplicates, signatures


def _checked(got, rows):
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert sorted(tuple(r)[:3] for r in got) == plain(rows, percent=85)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for size, common in [(1, 1), (8, 4), (90, 60), (2000, 1500)]:
        x = rng.integers(0, 2**64, (50, size), np.uint64)
        y = np.hstack([x[:, :common], rng.integers(0, 2**64, (50, size - common), np.uint64)])
        at = np.arange(51) * size
        same = signatures(x.ravel(), at) == signatures(y.ravel(), at)
        similarity = common / (2 * size - common)
        spread = (similarity * (1 - similarity) / SLOTS / 50) ** 0.5
        assert abs(same.mean() - similarity) <= 4 * spread


def test_signature_of_one_shingle_uses_each_rank_once():
    values = signatures(np.array([12345], np.uint64), np.array([0, 1, 1]))
    assert sorted(values[0] >> np.uint64(56)) == list(range(SLOTS))
    assert (values[1] == 2**64 - 1).all()


def test_long_sets_are_signed_in_parts(monkeypatch):
    hashes, at = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64), np.array([0, 10, 4000, 5000])
    whole = signatures(hashes, at)
    monkeypatch.setattr("zonalytics.llm.minhash.ELEMENTS", 700)
    assert (signatures(hashes, at) == whole).all()


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    """Families drift apart, so that many sets are similar to others but not to their leader."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one\ttwo"), (1005, "one"), (1006, "a b c"), (1007, "A B  C")]
    for family in range(8):
        drift = [rng.choices(vocabulary, k=rng.choice([15, 60, 200]))]
        for _ in range(rng.choice([3, 40])):
            words = list(rng.choice(drift[-6:]))
            for _ in range(rng.randrange(2 + len(words) // 30)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            drift.append(words)
        rows += [(rng.randrange(10**6) * 1000 + len(rows) + k, " ".join(words)) for k, words in enumerate(drift)]
    rows += [(5, rows[-1][1]), (5, rows[-1][1]), (7, "x " * 3), (7, rows[20][1]), (9, " ".join(rng.choices(vocabulary, k=30_000)))]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, bands string").repartition(4)
    _checked(duplicate_groups(docs).collect(), rows)


def test_whole_table_and_empty_table(spark, data_dir):
    root = str(data_dir / "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    got = near_duplicates(spark, root)
    assert got.count() == docs.count()
    _checked(got.where("doc_id is not null").collect(), [tuple(r) for r in docs.where("doc_id is not null").collect()])
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_lower_similarity_is_refused(spark):
    with pytest.raises(ValueError):
        duplicate_groups(spark.createDataFrame([], "doc_id long, text string"), percent=60)
