"""Alignment of two tokenizers: which of their tokens cover the same text, document by document.

Both token streams of a document cover the same bytes. A merge walks along them: at each step
the current tokens overlap, which links them, and the one that ends first gives way to the next;
where both end together the text is cut. All documents of a batch take their steps at once, as
one numpy vector of positions, and finished ones leave it. Long documents take part as several
stretches, between places where both tokenizers end a token.

Over the whole corpus, the number of documents that link two token ids tells how well the ids
match.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.arrays import slices, stored
from zonalytics.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The splitter of the faster encoder can't go through much longer runs of white space.
LONG_GAP = re.compile(r"\s{4096}")
#: Bytes after which a document's next stretch may begin.
STRETCH = 512
#: What a step ends: the token of the first tokenizer, of the second, or both.
FIRST, SECOND, BOTH = 1, 2, 3
TOKENS = "doc_id long, a_ids array<int>, b_ids array<int>, steps array<tinyint>"


def byte_characters() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [k for k in range(256) if k not in set(plain)]
    return {chr(k): k for k in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Pair:
    """Two tokenizers and the bytes of their tokens."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken
        import tokenizers

        path, characters = os.path.join(folder, BYTE_LEVEL), byte_characters()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(map(characters.__getitem__, token)): k for token, k in vocabulary.items()}
        self.a_bytes = {k: token for token, k in ranks.items()}
        # The ids are in the order of the merges, so that they serve as ranks.
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.thorough = tokenizers.Tokenizer.from_file(path)
        self.thorough.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        names = [(k, self.pieces.id_to_piece(k)) for k in range(len(self.pieces))]
        self.b_bytes = [bytes([int(x[3:-1], 16)]) if self.pieces.is_byte(k) else x.replace("▁", " ").encode() for k, x in names]
        self.a_lengths = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_lengths[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_lengths = np.array(list(map(len, self.b_bytes)))

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """The token ids of each text; none where the tokens don't give back its bytes."""
        texts = [x or "" for x in texts]
        firsts, seconds = [], self.pieces.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            spaced = " " + text
            whole = spaced.encode()
            if text and b"".join(map(self.b_bytes.__getitem__, seconds[k])) == whole:
                ids = self.thorough.encode(spaced, add_special_tokens=False).ids if LONG_GAP.search(text) else self.fast.encode_ordinary(spaced)
                if b"".join(map(self.a_bytes.__getitem__, ids)) == whole:
                    firsts.append(ids)
                    continue
            firsts.append([])
            seconds[k] = []
        return firsts, seconds


@lru_cache(maxsize=1)
def tokenizer_pair(folder: str) -> Pair:
    return Pair(folder)


def merge_steps(a_ends: np.ndarray, b_ends: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """The steps of the merge: ``FIRST``, ``SECOND`` or ``BOTH`` for what ends at each.

    The arguments are the ends of all tokens of a batch, in bytes from the batch's start. A
    document's last tokens end together.
    """
    if not len(a_ends):
        return np.zeros(0, np.int8)
    # Stretches begin after the first token from each multiple of the length on, if a token of
    # the other tokenizer ends there too.
    a = np.unique(np.searchsorted(a_ends, np.arange(stretch, a_ends[-1], stretch)))
    b = np.searchsorted(b_ends, a_ends[a])
    both = b_ends[b] == a_ends[a]
    a, b = np.append(0, a[both] + 1), np.append(0, b[both] + 1)
    inside = a < len(a_ends)
    a, b = a[inside], b[inside]
    stop = np.append(a[1:], len(a_ends))
    steps = np.zeros(len(a_ends) + len(b_ends), np.int8)
    while len(a):
        first, second = a_ends[a], b_ends[b]
        a_ended, b_ended = first <= second, second <= first
        steps[a + b] = a_ended + SECOND * b_ended  # the places rise along a stretch, by two after a cut
        a, b = a + a_ended, b + b_ended
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return steps[steps > 0]


def aligned(batches: Iterator[pa.RecordBatch], tokenizer_dir: str) -> Iterator[pa.RecordBatch]:
    """What ``align`` returns, for each slice of some Arrow batches."""
    pair = tokenizer_pair(tokenizer_dir)
    for batch in slices(batches, rows=5000):
        both = pair.encode(batch.column("text").to_pylist())
        ids = [np.fromiter((k for x in lists for k in x), np.int32, sum(map(len, lists))) for lists in both]
        ends = [np.cumsum(lengths[x]) for lengths, x in zip((pair.a_lengths, pair.b_lengths), ids)]
        firsts = [np.cumsum([0, *map(len, lists)]) for lists in both]
        steps = merge_steps(*ends)
        # A document's steps follow those that end the last token of the one before.
        taken = np.append(0, np.flatnonzero(steps & FIRST) + 1)[firsts[0]]
        lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for at, x in ((firsts[0], ids[0]), (firsts[1], ids[1]), (taken, steps))]
        yield pa.record_batch([batch.column("doc_id"), *lists], ["doc_id", "a_ids", "b_ids", "steps"])


def align(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Each document's token ids by both tokenizers, and the steps that align them.

    At step ``k`` the current tokens of both overlap; the entry says which of them end there (1
    the first tokenizer's, 2 the second's, 3 both, a cut). The space that the second one puts
    before each text belongs to the text of both. Null and empty texts have no tokens, nor have
    texts that the second tokenizer can't give back byte for byte. Repeated rows and rows
    without an id each get a row; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: aligned(batches, tokenizer_dir), TOKENS)


def _sizes(ends: np.ndarray) -> np.ndarray:
    return np.diff(ends, prepend=0)


def linked_ids(a_ids: np.ndarray, b_ids: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens between the same two cuts: group, both ids, and how often.

    Where a group has one token on either side, the steps hold all its pairs. In other groups
    equal ids are counted first, so that long ones stay small.
    """
    a_at, b_at = np.cumsum(steps & FIRST > 0) - (steps & FIRST > 0), np.cumsum(steps & SECOND > 0) - (steps & SECOND > 0)
    cuts = steps == BOTH
    group = np.cumsum(cuts) - cuts
    a_sizes, b_sizes = _sizes(a_at[cuts] + 1), _sizes(b_at[cuts] + 1)
    tangled = (a_sizes > 1) & (b_sizes > 1)
    plain = ~tangled[group] if len(group) else np.zeros(0, bool)
    found = [(group[plain], a_ids[a_at[plain]], b_ids[b_at[plain]], np.ones(plain.sum(), np.int64))]
    if tangled.any():
        sides = []
        for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes)):
            of = np.repeat(np.arange(len(sizes)), sizes)
            some = tangled[of]
            keys, n = np.unique((of[some].astype(np.int64) << 32) | ids[some], return_counts=True)
            sides.append((keys >> 32, keys & 0xFFFFFFFF, n))
        (a_of, a, a_n), (b_of, b, b_n) = sides
        first, last = np.searchsorted(b_of, a_of), np.searchsorted(b_of, a_of, side="right")
        left = np.repeat(np.arange(len(a)), last - first)
        right = np.arange(len(left)) - np.repeat(np.cumsum(last - first) - last, last - first)
        found.append((a_of[left], a[left], b[right], a_n[left] * b_n[right]))
    return tuple(np.concatenate(x) for x in zip(*found))


class Decimals:
    """Writes many numbers as decimal text in a few numpy calls."""

    def __init__(self, most: int):
        width = len(str(most))
        self.digits = np.array([np.arange(most + 1) // 10**k % 10 + ord("0") for k in range(width)], np.uint8)
        self.lengths = np.maximum(sum(np.arange(most + 1) >= 10**k for k in range(width)), 1)

    def __call__(self, numbers: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All numbers, each followed by its character of ``after``, and where each one ends."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths + 1)
        out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
        out[ends - 1] = after
        for k, digits in enumerate(self.digits):
            some = lengths > k
            out[ends[some] - 2 - k] = digits[numbers[some]]
        return out, ends


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, steps: np.ndarray, decimals: Decimals) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2,b3;``, and where the text of each group ends."""
    a_ends, b_ends = np.cumsum(steps & FIRST > 0)[steps == BOTH], np.cumsum(steps & SECOND > 0)[steps == BOTH]
    numbers, after = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    a_sizes, b_sizes = _sizes(a_ends), _sizes(b_ends)
    numbers[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_ids
    numbers[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_ids
    after[a_ends + b_ends - b_sizes - 1] = ord("|")
    after[a_ends + b_ends - 1] = ord(";")
    text, ends = decimals(numbers, after)
    return text, ends[a_ends + b_ends - 1]


def describe_links(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """What the links of each document say, and how usual they are in the whole corpus.

    For each row of ``align``, whose rows are used as they arise: ``n_a`` and ``n_b`` tokens, ``n_groups`` between cuts, ``n_links``
    (all pairs of tokens in one group), ``n_best`` (links between an id and the one that most
    documents link it to, ties included), ``count_sum`` (over links, the number of documents that
    link these ids) and ``groups_sha256``, a hash of the groups' ids as text. Documents without
    tokens have zeros and an empty text.
    """
    chunk_schema = (
        "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
        "links binary, a array<int>, b array<int>, n_docs array<long>"
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, decimals, chunk = zstandard.ZstdCompressor(level=1), None, TaskContext.get().partitionId() << 32
        for batch in aligned(batches, tokenizer_dir):
            lists = [batch.column(name) for name in ("a_ids", "b_ids", "steps")]
            a_ids, b_ids, steps = (np.asarray(x.flatten()) for x in lists)
            n_a, n_b, n_steps = (np.asarray(x.value_lengths()).astype(np.int64) for x in lists)
            most = int(max(a_ids.max(initial=0), b_ids.max(initial=0)))
            if decimals is None or len(decimals.lengths) <= most:
                decimals = Decimals(most)
            cuts = np.append(0, np.cumsum(steps == BOTH))
            groups = np.append(0, cuts[np.cumsum(n_steps)])
            n_groups = np.diff(groups)

            text, ends = group_texts(a_ids, b_ids, steps, decimals)
            ends = np.append(0, ends)
            digests = [hashlib.sha256(text[ends[i] : ends[j] - 1]).hexdigest() if j > i else "" for i, j in zip(groups, groups[1:])]

            # Each document's distinct pairs of ids, as places in the chunk's list of them.
            group, a, b, n = linked_ids(a_ids, b_ids, steps)
            doc = np.repeat(np.arange(batch.num_rows), n_groups)[group]
            pairs, place = np.unique((a.astype(np.int64) << 32) | b, return_inverse=True)
            keys, at = np.unique(doc * len(pairs) + place, return_inverse=True)
            times = np.bincount(at, n, len(keys)).astype(np.int64)
            doc, place = np.divmod(keys, max(len(pairs), 1))
            links = press.compress(np.stack([doc, place, times]).astype(np.int64).tobytes())
            facts = {
                "doc_id": batch.column("doc_id"), "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(doc, times, batch.num_rows).astype(np.int64),
                "groups_sha256": pa.array(digests, pa.string()), "a": pa.array(pairs >> 32, pa.int32()), "b": pa.array(pairs & 0xFFFFFFFF, pa.int32()), "n_docs": np.bincount(place, minlength=len(pairs)),
            }
            whole = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for name, x in facts.items()}
            columns = {"chunk": pa.array([chunk]), "links": pa.array([links], pa.binary())} | whole
            yield pa.record_batch([columns[name] for name in names], names)
            chunk += 1

    names = [field.split()[0] for field in chunk_schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = stored(texts.mapInArrow(gather, chunk_schema), "link_chunks")
    counts = chunks.select(F.explode(F.arrays_zip("a", "b", "n_docs")).alias("x")).groupBy("x.a", "x.b").agg(F.sum("x.n_docs").alias("n"))
    counts = stored(counts, "link_counts")
    # One row for each token id of the first vocabulary.
    best = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    counts = counts.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("a", "b")).alias("at", "x")).select("chunk", "at", "x.a", "x.b")
    told = asked.join(counts, ["a", "b"]).groupBy("chunk").agg(F.collect_list(F.struct("at", "n", "best")).alias("told"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                facts = {name: batch.column(name)[row].values for name in names[1:7]}
                doc, place, times = np.frombuffer(expand.decompress(batch.column("links")[row].as_py()), np.int64).reshape(3, -1)
                told = batch.column("told")[row].values
                n, best = np.zeros(len(told or []), np.int64), np.zeros(len(told or []), bool)
                if told is not None:
                    at = np.asarray(told.field("at"))
                    n[at], best[at] = np.asarray(told.field("n")), np.asarray(told.field("best").cast(pa.int8()))
                size = len(facts["doc_id"])
                for name, x in (("n_best", best), ("count_sum", n)):
                    total = np.zeros(size, np.int64)
                    np.add.at(total, doc, x[place] * times)
                    facts[name] = pa.array(total)
                yield pa.record_batch(facts).select(result)

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in result)
    return chunks.select("chunk", *names[1:8]).join(told, "chunk", "left").mapInArrow(score, schema)


def tokenizer_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align every document's tokens and describe its links."""
    return describe_links(read_table(spark, root, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
