"""Mixing: deadlines hold, shares stay within a block, and every document appears."""

from collections import Counter
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st

from zonalytics.llm.mixing import mix_sources, mixing_order, schedule, whole_weights


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_no_source_is_a_block_away_from_its_share(shares):
    period, seen = sum(shares), Counter()
    for slot, (at, k, number) in enumerate(schedule(shares, shares, shares), 1):
        assert (at, number) == (slot - 1, seen[k])
        seen[k] += 1
        assert all(abs(seen[j] - slot * x / period) < 1 for j, x in enumerate(shares))
    assert [seen[j] for j in range(len(shares))] == shares


def test_weights_stay_exact():
    weights = [5.0, 1e-9, 3.3, 1 / 3]
    whole = whole_weights(weights)
    assert all(Fraction(w) * whole[0] == Fraction(weights[0]) * x for w, x in zip(weights, whole))


def test_long_mix_of_many_sources_keeps_the_given_weights(spark):
    weights = {"big": 1 / 3} | {f"s{k}": 2 / 357 for k in range(119)}
    rows = [(i, "big") for i in range(1000)] + [(1000 + i, f"s{i % 119}") for i in range(119 * 17)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block=1).orderBy("position").collect()
    seen = Counter()
    for n, r in enumerate(mixed, 1):
        seen[r.source] += 1
        assert r.position == n - 1 and all(abs(seen[s] - n * w) < 1 + 1e-9 for s, w in weights.items())
    assert len(mixed) > 3000


def test_sources_with_little_or_no_weight_appear(spark):
    rows = [(i, "abc"[i % 3]) for i in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 1.0, "b": 1e-6}, block=8).collect()
    assert {r.doc_id for r in mixed} == set(range(300)) and len({r.position for r in mixed}) == len(mixed)


def test_mix_follows_weights_and_loses_nothing(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None), "t") for i in range(3000)] + [(1, "big", "t")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, epoch string")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.25, None: 0.25}, block=4).orderBy("position").collect()
    assert {r.doc_id for r in mixed} == set(range(3000))
    assert [r.position for r in mixed] == list(range(len(mixed)))
    assert Counter(r.doc_id for r in mixed if r.epoch == 0) == Counter(r[0] for r in rows)
    seen = Counter()
    for n, r in enumerate(mixed, 1):
        seen[r.source] += 1
        assert abs(seen["big"] - n / 2) < 4
    assert mix_sources(docs.limit(0)).count() == 0


def test_whole_table(spark, data_dir):
    root = str(data_dir / "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert mixing_order(spark, root).where("epoch = 0").count() == docs.count()
