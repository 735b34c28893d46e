"""Token files: exact round trip against the tokenizers library on whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from zonalytics.llm.token_files import VOCABULARY, Encoder, pack, read_token_files, unpack, write_token_files

# Made up for the test: odd spacing, special tokens as text, empty and long texts, repeats.
TEXTS = [None, "", " ", "a", " a  b", "it's a  b \n c", "x <|endoftext|> y<|endoftext|> ", "tab\t x \x1c y", "déjà vu 数据 " * 9, "one two three " * 60_000, "a"]


@pytest.fixture
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_planes_round_trip():
    for n in (0, 1, 65_536, 200_001):
        ids = np.random.default_rng(n).integers(0, 2**32, n).astype("<u4").tobytes()
        assert unpack(pack(ids)) == ids


def test_pieces_encode_like_whole_texts(vocabulary, data_dir, spark):
    encoder = Encoder(vocabulary)
    rows = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).select("text").limit(100).collect()
    for text in [*TEXTS[1:], *(r.text for r in rows)]:
        assert encoder(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_are_encoded_once_whatever_follows_them(vocabulary):
    encoder = Encoder(vocabulary)
    encoder("The cat, the dog.")  # made up for the test
    met = len(encoder.known)
    encoder("The dog, the cat.")
    assert len(encoder.known) == met > 0


def test_any_characters_encode_like_whole_texts(vocabulary):
    # Made up for the test: white space of all kinds, marks, scripts and special tokens in random order.
    parts = [*" \t\n\r\x0b\x0c  \x1c\x00abZ\u00e9\u00d7\u2019',.<|>_09\u00b2\u0436\u0301\u00a0\u0085\u2003\u3000\u6570\u0939\U0001f600", "'s", "<|endoftext|>", " the"]
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(5000))]
    encoder = Encoder(vocabulary)
    ids, ends = encoder.encode(pa.array(texts))
    for text, begin, end in zip(texts, ends, ends[1:]):
        assert ids[begin:end].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_hold_every_document_in_order(vocabulary, spark, tmp_path):
    docs = spark.createDataFrame([(3 * i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0)], "doc_id long, text string, start int")
    write_token_files(docs.repartition(3), vocabulary, str(tmp_path / "t"))
    got = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "t"), with_ids=True).collect()}
    encoder, start = Encoder(vocabulary), 0
    for doc_id, text in [(None, "no id"), *((3 * i, t) for i, t in enumerate(TEXTS))]:
        ids = encoder(text) + bytes(4)
        r = got.pop(doc_id)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        assert np.array(r.ids, "<u4").tobytes() == ids
        start += r.n_tokens
    assert not got


def test_empty_table(vocabulary, spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary, str(tmp_path / "t"))
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0
