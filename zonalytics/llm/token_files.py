"""Token ids of a corpus in compact files: byte planes of fixed-size blocks, and a chunk index.

The corpus is sorted by document id and encoded in place. Each row of the chunk files holds
the ids of some whole documents, cut into blocks of ``BLOCK`` ids. A block is transposed into
its four byte planes, so that equal high bytes lie side by side, and each plane is compressed
with zstandard. The files are Parquet, so any store that Spark writes to can hold them, and
a lost task leaves no half-written file. The chunk index gives each chunk's place in the
stream of all ids.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.llm.alignment import byte_characters
from zonalytics.llm.arrays import Texts, slices
from zonalytics.session import fresh_output
from zonalytics.sources.tables import read_table

BLOCK = 1 << 16
CHUNK_IDS = 1 << 19
PART_BYTES = 24 << 20
VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Text encoded at a time.
SLICE = 4 << 20
#: Memory for pieces that an encoder has met, what a piece takes besides its text and ids, and the longest one kept.
KEPT_BYTES = 64 << 20
PIECE_BYTES = 220
LONGEST = 64
CHUNKS = "part int, chunk int, offset long, n_ids long, doc_ids array<long>, n_tokens array<long>, planes array<binary>"
#: What a byte says about its character. White space that isn't ASCII counts as unknown.
UNKNOWN, SPACE, VISIBLE, LETTER, MARK, LEADS_2, LEADS_3 = range(7)
KINDS = np.full(256, UNKNOWN, np.uint8)
KINDS[0x21:0x7F] = [LETTER if chr(k).isalnum() else MARK for k in range(0x21, 0x7F)]
KINDS[[0x20, *range(0x09, 0x0E)]] = SPACE
KINDS[0xC3:0xE0] = LEADS_2
KINDS[[0xE0, *range(0xE4, 0xF0)]] = LEADS_3
#: Pieces that the vocabulary doesn't split before merging: letters or digits, with a space before them or not.
UNSPLIT = re.compile(rb" ?(?:(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[0-9]+)")


def piece_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether byte-level BPE surely begins a token there.

    Tokens hold white space only at their beginning, and no letter or digit before a punctuation mark.
    """
    kinds = KINDS[data]
    for lead, more in ((LEADS_2, 1), (LEADS_3, 2)):
        kinds[np.flatnonzero(kinds == lead) + more] = VISIBLE
    before, kinds = kinds[:-1], kinds[1:]
    starts = np.zeros(len(data), bool)
    starts[1:] = (kinds == SPACE) & (before >= VISIBLE) | (kinds == MARK) & (before == LETTER)
    return starts


class Encoder:
    """Encodes texts piece by piece, with a bounded memory of the pieces met first.

    Usual pieces are met early, so that later ones needn't displace them. The texts of a batch
    are cut where a token surely begins, and each different piece is encoded once; the joined
    ids equal those of the whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.whole = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.characters = {byte: ord(character) for character, byte in byte_characters().items()}
        self.known: dict[bytes, bytes] = {}
        self.free = KEPT_BYTES

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return self.encode(pa.array([text]))[0].tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids begin and end. Null texts have none."""
        texts = Texts(column)
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        starts = piece_starts(data)
        for token in self.whole:
            # Special tokens may hold any characters: texts with one are encoded in one piece.
            for k in np.flatnonzero(pc.fill_null(pc.match_substring(column, token), False)):
                starts[offsets[k] : offsets[k + 1]] = False
        starts[offsets[offsets < len(data)]] = True
        at = np.append(np.flatnonzero(starts), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
        codes = self._codes(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(codes), "<u4"), np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        which = pieces.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[which]))
        place = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])
        return ids[place], ends[np.searchsorted(at, offsets)]

    def _codes(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, from memory where it is known."""
        codes = list(map(self.known.get, pieces))
        for k, code in enumerate(codes):
            if code is None:
                piece = pieces[k]
                codes[k] = code = self._one(piece)
                size = len(piece) + len(code) + PIECE_BYTES
                if len(piece) <= LONGEST and size <= self.free:
                    self.known[piece] = code
                    self.free -= size
        return codes

    def _one(self, piece: bytes) -> bytes:
        if UNSPLIT.fullmatch(piece):
            ids = [token.id for token in self.model.tokenize(piece.decode("latin-1").translate(self.characters))]
        else:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the usual pieces."""
    return Encoder(path)


def pack(ids: bytes) -> list[bytes]:
    """Compressed byte planes of each block of ids: four entries a block, lowest bytes first."""
    press = zstandard.ZstdCompressor(level=3)
    blocks = (np.frombuffer(ids[k : k + 4 * BLOCK], np.uint8).reshape(-1, 4) for k in range(0, len(ids), 4 * BLOCK))
    return [press.compress(np.ascontiguousarray(block[:, k]).tobytes()) for block in blocks for k in range(4)]


def unpack(planes: list[bytes]) -> bytes:
    """The ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor()
    blocks = (np.stack([np.frombuffer(expand.decompress(x), np.uint8) for x in planes[k : k + 4]], axis=1) for k in range(0, len(planes), 4))
    return b"".join(block.tobytes() for block in blocks)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID, order: str | Column = "doc_id") -> DataFrame:
    """Encode every whole text into chunk files under ``path`` and return the chunk index.

    Documents follow each other by ``order`` (nulls first, ties by text); each ends with
    ``end_id``. A null or empty text has that id alone. The index has a row for each chunk:
    the part and chunk number and the place of its first id in the whole stream.
    """
    spark = docs.sparkSession
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, size // PART_BYTES + 1)
    ends = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(vocabulary), TaskContext.get().partitionId()
        ids, doc_ids, counts, held, chunk, offset = [], [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            columns = [[part], [chunk], [offset], [held], [doc_ids], [counts], [pack(b"".join(ids))]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "chunk", "offset", "n_ids", "doc_ids", "n_tokens", "planes"])

        for batch in slices(batches, size=SLICE):
            found, at = encode.encode(batch.column("text"))
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), at.tolist(), at[1:].tolist()):
                code = found[begin:end].tobytes() + ends
                ids.append(code)
                doc_ids.append(doc_id)
                counts.append(len(code) // 4)
                held += counts[-1]
                if held >= CHUNK_IDS:
                    yield row()
                    ids, doc_ids, counts, chunk, offset, held = [], [], [], chunk + 1, offset + held, 0
        if doc_ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (F.col(order) if isinstance(order, str) else order).alias("_order"))
    ordered = ordered.repartitionByRange(parts, "_order").sortWithinPartitions("_order", F.xxhash64("text"))
    ordered.select("doc_id", "text").mapInArrow(run, CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    # One row a part goes through the running sum; its chunks then add their place in the part.
    totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    index = chunks.select("part", "chunk", "offset", "n_ids").join(before, "part")
    index.select("part", "chunk", (F.col("before") + F.col("offset")).alias("start"), "n_ids").write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Each document's place, length and checksum in token files, and its ids if asked for."""
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    index = spark.read.schema("part int, chunk int, start long, n_ids long").parquet(f"{path}/index")
    # One row for each part of PART_BYTES or more, so that it can be sent to every executor.
    bases = F.broadcast(index.where("chunk = 0").select("part", F.col("start").alias("base")))
    placed = chunks.join(bases, "part").select((F.col("base") + F.col("offset")).alias("start"), "doc_ids", "n_tokens", "planes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts = memoryview(unpack(row["planes"])), np.array(row["n_tokens"])
                ends = np.cumsum(counts)
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends, counts)]
                columns = {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": ends - counts + row["start"], "n_tokens": counts, "ids_crc32": pa.array([zlib.crc32(x) for x in texts], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in texts], pa.list_(pa.int32()))
                yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.mapInArrow(run, schema)


def encode_in_file_order(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files in the order in which the rows of stored ``docs`` lie in their files."""
    spark, path = docs.sparkSession, fresh_output(docs.sparkSession, "token_files")
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    write_token_files(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), path, order=place)
    return read_token_files(spark, path)


def token_file_digest(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the corpus into token files, read them back, and describe each document's ids."""
    path = fresh_output(spark, "token_files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, root, "documents"), os.path.join(folder, VOCABULARY), path)
    return read_token_files(spark, path)
