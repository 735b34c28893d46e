"""Pseudo-likelihood: real word order must score above shuffled words."""

import math
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from zonalytics.llm.language_model import PLACES, Network, score_texts, train_network


def test_order_matters_and_odd_rows(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.1" / "documents.parquet"))
    network = train_network(docs.where("doc_id % 10 > 0"))
    texts = [r.text for r in docs.where("doc_id % 10 = 0 and n_chars > 600 and lang = 'en'").select("text").limit(200).collect()]
    rows = []
    for k, text in enumerate(texts):
        words = text.split()
        random.Random(k).shuffle(words)
        rows += [(2 * k, text, 0.0), (2 * k + 1, " ".join(words), 0.0)]
    # Made up for the test: empty, blank and one-word texts.
    rows += [(-1, None, 0.0), (-2, "", 0.0), (-3, " \n", 0.0), (-4, "the", 0.0), (None, "the " * 50_000, 0.0)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, per_word double"), network).collect()}
    right = sum(got[2 * k].per_word > got[2 * k + 1].per_word for k in range(len(texts)))
    assert right >= 0.9 * len(texts) > 50
    assert all((got[k].n_words, got[k].log_likelihood, got[k].per_word) == (0, 0.0, None) for k in (-1, -2, -3))
    assert got[-4].n_words == 1 and math.isfinite(got[-4].log_likelihood) and got[None].n_words == 50_000


def test_empty_corpus(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert score_texts(docs, train_network(docs)).first().n_words == 0
    assert score_texts(docs.limit(0), train_network(docs.limit(0))).count() == 0


def test_probabilities_of_all_words_add_up(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("doc_id", "text")
    network = train_network(docs)
    words = docs.select(F.explode(F.split("text", r"[ \t-\r]+")).alias("text")).where("text != ''").distinct()
    alone = score_texts(words.withColumn("doc_id", F.lit(1)), network)
    assert 0.95 < alone.agg(F.sum(F.exp("log_likelihood"))).first()[0] < 1.0001

    # Made up for the test: words that no document holds.
    junk = spark.createDataFrame([(k, " ".join(f"zqx{k}v{j}" for j in range(100))) for k in range(20)], "doc_id long, text string")
    assert score_texts(junk, network).agg(F.max("per_word")).first()[0] < score_texts(docs, network).agg(F.avg("per_word")).first()[0] - 3


def test_a_training_step_never_holds_all_outputs(spark):
    network = Network(spark.range(90_000).select(F.xxhash64("id").alias("word"), F.lit(1000).alias("n")))
    rng, n = np.random.default_rng(1), 1 << 16
    word, around = rng.integers(0, network.edge, n), rng.integers(0, network.edge, (n, len(PLACES))).astype(np.int32)
    tracemalloc.start()
    network.run(word, around, 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < n * network.size * 4


def test_learns_every_word_of_a_text(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two three four five six seven " * 50).alias("text")).coalesce(1)
    assert score_texts(docs.limit(1), train_network(docs)).first().per_word > -0.5
