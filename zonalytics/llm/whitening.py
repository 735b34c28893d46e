"""Embedding whitening: project vectors on their principal components, each scaled to unit variance.

The distinct vectors form one distributed block matrix. Its transpose times itself is the
scatter matrix, small enough for a local eigendecomposition; the matrix times the scaled
eigenvectors gives the projections.

Vectors are rounded down to whole multiples of ``1 / SCALE`` and centred on the whole number
nearest to each dimension's mean. All products are then sums of whole numbers, which doubles
hold exactly, and the blocks compress well. What is left of the mean, at most one half, is
taken off the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from zonalytics.llm.arrays import stored
from zonalytics.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
BLOCK_VALUES = 1 << 19
_ID = StructType([StructField("row", LongType()), StructField("column", LongType())])
_HASHES = ["hash_a", "hash_b"]


def grid_vector(vector: str, width: int) -> Column:
    """A vector in whole steps of ``1 / SCALE``; a shorter one has zeros beyond its end."""
    steps = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * SCALE))
    return F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))


def _matrix(batch_column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(batch_column.flatten()).reshape(-1, width)


def _block_rows(width: int) -> int:
    return max(BLOCK_VALUES // width, 1)


def _sums(distinct: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors, and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.append(_matrix(batch.column("x"), width).sum(axis=0), batch.num_rows)
            yield pa.record_batch({"at": pa.array(range(width + 1), pa.int32()), "total": totals})

    parts = distinct.select("x").mapInArrow(run, "at int, total long")
    totals = {at: int(total) for at, total in parts.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()}
    return totals[width], [totals[at] for at in range(width)]


def _blocks(distinct: DataFrame, width: int, n: int, sums: list[int]) -> tuple[DataFrame, np.ndarray]:
    """The centred vectors as matrix blocks of equal size, filled up with zero rows.

    Each block also carries its rows' hashes, and what their exact deviations are made of. The
    second result is what centring on whole numbers leaves of each sum.
    """
    rows, centre = _block_rows(width), np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.int64)
    parts = distinct.rdd.getNumPartitions()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId(), pa.table({name: pa.array([], kind) for name, kind in [("hash_a", pa.int64()), ("hash_b", pa.int64()), ("x", pa.list_(pa.int64()))]})

        def pack(table: pa.Table, block: int) -> pa.RecordBatch:
            x = _matrix(table["x"].combine_chunks(), width) - centre
            size = np.abs(x.astype(float))
            fits = ((size**2).sum(axis=1) < 2**62) & (size @ np.abs(rest.astype(float)) < 2**62)
            squares, products = ((x * other).sum(axis=1) for other in (x, rest))
            values = np.zeros((rows, width))
            values[: len(x)] = x
            none = pa.array([None], pa.list_(pa.int32()))
            matrix = [pa.array([1], pa.int8()), pa.array([rows], pa.int32()), pa.array([width], pa.int32()), none, none, pa.array([values.ravel()], pa.list_(pa.float64())), pa.array([True])]
            columns = {
                "id": pa.StructArray.from_arrays([pa.array([block]), pa.array([0])], ["row", "column"]),
                "matrix": pa.StructArray.from_arrays(matrix, MatrixUDT.sqlType().names),
                **{name: pa.array([table[name].to_numpy()], pa.list_(pa.int64())) for name in _HASHES},
                "squares": pa.array([pa.array(squares, mask=~fits)], pa.list_(pa.int64())),
                "products": pa.array([pa.array(products, mask=~fits)], pa.list_(pa.int64())),
            }
            return pa.record_batch(columns)

        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch.cast(held.schema)])])
            while len(held) >= rows:
                yield pack(held.slice(0, rows), block)
                held, block = held.slice(rows), block + parts
        if len(held):
            yield pack(held, block)

    lists = [StructField(name, ArrayType(LongType())) for name in (*_HASHES, "squares", "products")]
    schema = StructType([StructField("id", _ID), StructField("matrix", MatrixUDT()), *lists])
    return stored(distinct.select(*_HASHES, "x").mapInArrow(run, schema), "vector_blocks"), rest


def _block_matrix(blocks: DataFrame, rows: int, columns: int) -> BlockMatrix:
    """A distributed matrix of stored blocks, which go to the JVM without Python objects."""
    return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks, rows, columns, 0, 0), rows, columns)


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose times the matrix, with the sum over its rows split among ``splits`` tasks.

    Python's ``multiply`` lacks that argument and would send all blocks to one task.
    """
    left, right = matrix.transpose()._java_matrix_wrapper._java_model, matrix._java_matrix_wrapper._java_model
    return BlockMatrix(left.multiply(right, splits), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each vector on the first principal components.

    Means and covariances count each distinct vector once, with divisor ``n``. The result has
    the columns ``key``, ``n``, ``deviation`` (exact sum of the squares of ``n * x - sums``; null
    where a long can't hold it), ``whitened`` and ``explained`` (arrays with an entry for each
    component) and ``identity_error``, the largest difference between the covariance of the
    whitened vectors and the identity matrix.

    Rows are left out if their vector is null or holds a null or non-finite entry. Repeated rows
    and rows without a key each get a row. Components without variance are left out, and a table
    whose vectors are all equal gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c * 0.0))  # an infinity times 0 is NaN
    valid = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable)
    width = valid.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = valid.select("key", grid_vector("vector", width).alias("x"))
    rows = stored(rows.select("key", F.xxhash64("x").alias("hash_a"), F.xxhash64(F.reverse("x")).alias("hash_b"), "x"), "grid_vectors")
    nothing = spark.createDataFrame([], f"{key} {rows.schema['key'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    if not width:
        return nothing

    # Equal vectors are told by 128 bits of hashes.
    distinct = stored(rows.groupBy(*_HASHES).agg(F.first("x").alias("x")), "distinct_vectors")
    n, sums = _sums(distinct, width)
    blocks, rest = _blocks(distinct, width, n, sums)
    matrix = _block_matrix(blocks.select("id", "matrix"), _block_rows(width), width)
    covariance = _scatter(matrix, blocks.rdd.getNumPartitions()) / n - np.outer(rest / n, rest / n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > variances.max() * width * np.finfo(float).eps]
    if not len(order) or variances.max() <= 0:
        return nothing
    scaled = directions[:, order] / np.sqrt(variances[order])
    explained = (variances[order] / np.trace(covariance)).tolist()

    one = spark.createDataFrame([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel(order="F")))])
    projected = matrix.multiply(_block_matrix(one, width, len(order)))
    projected = callMLlibFunc("getMatrixBlocks", projected._java_matrix_wrapper._java_model).toDF("id", "projected")
    projected = projected.select(F.col("id._1").cast("long").alias("block"), "projected")
    carried = blocks.select(F.col("id.row").alias("block"), *_HASHES, "squares", "products")
    offset = rest / n @ scaled

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                columns = {name: batch.column(name)[row].values for name in (*_HASHES, "squares", "products")}
                values = np.asarray(batch.column("projected").field("values")[row].values).reshape(len(order), -1).T
                white = values[: len(columns["squares"])] - offset
                columns["whitened"] = pa.array(list(white), pa.list_(pa.float64()))
                yield pa.record_batch(columns)

    schema = "hash_a long, hash_b long, squares long, products long, whitened array<double>"
    white = stored(projected.join(carried, "block").mapInArrow(unpack, schema), "whitened_vectors")
    pairs = [(i, j) for i in range(len(order)) for j in range(i + 1)]
    error = max(abs(x - (i == j)) for x, (i, j) in zip(white.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first(), pairs))

    squares, products = (F.col(name).cast("decimal(20,0)") for name in ("squares", "products"))
    deviation = F.try_multiply(F.lit(Decimal(n) ** 2), squares) - F.try_multiply(F.lit(Decimal(2 * n)), products) + F.lit(Decimal(sum(int(r) ** 2 for r in rest)))
    white = white.select(*_HASHES, F.lit(n).cast("long").alias("n"), deviation.try_cast("long").alias("deviation"), "whitened")
    facts = [F.array(*map(F.lit, explained)).alias("explained"), F.lit(float(error)).alias("identity_error")]
    return rows.select(F.col("key").alias(key), *_HASHES).join(white, _HASHES).select(key, "n", "deviation", "whitened", *facts)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's whitened coordinates, one row for each component."""
    white = whiten(read_table(spark, root, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    white = white.select("vec_id", "n", "deviation", "identity_error", parts)
    component = (F.col("at") + 1).alias("component")
    return white.select("vec_id", component, "n", "deviation", "part.whitened", "part.explained", "identity_error")
