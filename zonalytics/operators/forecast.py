"""Graph recurrent forecaster trained with data-parallel full-batch gradient descent.

The cell is the gated diffusion recurrent unit with a zero hidden state, which reduces
to ``h = (1 - sigmoid(f Wz + bz)) * tanh(f Wh + bh)`` over diffusion features ``f`` (the
node's lags and their neighbour means), followed by ReLU and a linear head. Rows are
independent given ``f``, so every epoch is one Spark pass: each partition returns the
sum of its rows' gradients, the driver adds the partials (one small vector per
partition) and takes an Adam step. Only weights travel; the signal stays cached on
the executors.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Executors need this module's cell code inside the per-partition functions; ship it by
# value so workers do not have to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class CellWeights:
    wz: np.ndarray
    bz: np.ndarray
    wh: np.ndarray
    bh: np.ndarray
    w: np.ndarray
    b: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.wz.ravel(), self.bz, self.wh.ravel(), self.bh, self.w, self.b])

    @staticmethod
    def from_flat(v: np.ndarray, n_in: int, hidden: int) -> "CellWeights":
        i = 0
        parts = []
        for shape in [(n_in, hidden), (hidden,), (n_in, hidden), (hidden,), (hidden,), (1,)]:
            size = int(np.prod(shape))
            parts.append(v[i : i + size].reshape(shape))
            i += size
        return CellWeights(*parts)

    @staticmethod
    def init(n_in: int, hidden: int, seed: int) -> "CellWeights":
        rng = np.random.default_rng(seed)
        lim_in = np.sqrt(6.0 / (n_in + hidden))
        lim_out = np.sqrt(6.0 / (hidden + 1))
        return CellWeights(
            rng.uniform(-lim_in, lim_in, (n_in, hidden)),
            np.zeros(hidden),
            rng.uniform(-lim_in, lim_in, (n_in, hidden)),
            np.zeros(hidden),
            rng.uniform(-lim_out, lim_out, hidden),
            np.zeros(1),
        )


def cell_forward(f: np.ndarray, p: CellWeights):
    """Raw output and the intermediate values needed for the gradient."""
    z = 1.0 / (1.0 + np.exp(-(f @ p.wz + p.bz)))
    c = np.tanh(f @ p.wh + p.bh)
    h = (1.0 - z) * c
    r = np.maximum(h, 0.0)
    out = r @ p.w + p.b[0]
    return out, (z, c, h, r)


def cell_gradient(f: np.ndarray, t: np.ndarray, p: CellWeights, scale: float) -> tuple[np.ndarray, float]:
    """Sum over rows of d/dtheta of scale * (out - t)^2, and the summed squared error."""
    out, (z, c, h, r) = cell_forward(f, p)
    err = out - t
    d_out = 2.0 * scale * err
    d_w = r.T @ d_out
    d_b = np.array([d_out.sum()])
    d_h = np.outer(d_out, p.w) * (h > 0)
    d_az = d_h * (-c) * z * (1.0 - z)
    d_ah = d_h * (1.0 - z) * (1.0 - c * c)
    grad = CellWeights(f.T @ d_az, d_az.sum(axis=0), f.T @ d_ah, d_ah.sum(axis=0), d_w, d_b)
    return grad.flat(), float((err * err).sum())


def _features(pdf: pd.DataFrame, n_in: int, mean: np.ndarray, sd: np.ndarray) -> np.ndarray:
    f = np.vstack(pdf["f"].to_numpy()).astype(float).reshape(len(pdf), n_in)
    return (f - mean) / sd


def train_cell(
    rows: DataFrame,
    n_in: int,
    hidden: int = 32,
    epochs: int = 200,
    lr: float = 0.01,
    seed: int = 7,
) -> tuple[CellWeights, dict]:
    """Fits the cell on ``rows`` (columns f: array<double> of width n_in, y: double).

    Inputs and target are standardised with the training rows' mean and population
    deviation (kept in the returned scaling dict); the loss is the row-wise mean squared
    error of the standardised target. Adam with the usual moment decays.
    """
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("ym"),
        F.stddev_pop("y").alias("ys"),
        *[F.avg(F.col("f")[i]).alias(f"m{i}") for i in range(n_in)],
        *[F.stddev_pop(F.col("f")[i]).alias(f"s{i}") for i in range(n_in)],
    ).first()
    n = stats["n"]
    mean = np.array([stats[f"m{i}"] or 0.0 for i in range(n_in)])
    sd = np.array([stats[f"s{i}"] or 0.0 for i in range(n_in)])
    sd[sd == 0] = 1.0
    y_mean = stats["ym"] or 0.0
    y_sd = stats["ys"] or 1.0
    if y_sd == 0:
        y_sd = 1.0
    scaling = {"mean": mean, "sd": sd, "y_mean": y_mean, "y_sd": y_sd}
    params = CellWeights.init(n_in, hidden, seed)
    theta = params.flat()
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    b1, b2, eps = 0.9, 0.999, 1e-8
    schema = StructType([StructField("k", LongType()), StructField("v", DoubleType())])
    size = theta.size
    for epoch in range(1, epochs + 1):
        current = theta.copy()

        def partial(batches, current=current):
            p = CellWeights.from_flat(current, n_in, hidden)
            g = np.zeros(size)
            loss = 0.0
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                f = _features(pdf, n_in, mean, sd)
                t = (pdf["y"].to_numpy(dtype=float) - y_mean) / y_sd
                gi, li = cell_gradient(f, t, p, 1.0 / n)
                g += gi
                loss += li
            yield pd.DataFrame({"k": np.arange(size + 1, dtype=np.int64), "v": np.append(g, loss)})

        total = np.zeros(size + 1)
        for part in rows.select("f", "y").mapInPandas(partial, schema).collect():
            total[part["k"]] += part["v"]
        grad = total[:size]
        m = b1 * m + (1 - b1) * grad
        v = b2 * v + (1 - b2) * grad * grad
        theta = theta - lr * (m / (1 - b1**epoch)) / (np.sqrt(v / (1 - b2**epoch)) + eps)
        scaling["last_loss"] = total[size] / n
    return CellWeights.from_flat(theta, n_in, hidden), scaling


def predict_cell(rows: DataFrame, weights: CellWeights, scaling: dict, n_in: int, keep: list[str]) -> DataFrame:
    """Adds ``y_hat`` (never negative) to ``rows`` in one vectorised pass."""
    hidden = weights.bz.size
    flat = weights.flat()
    mean, sd, y_mean, y_sd = scaling["mean"], scaling["sd"], scaling["y_mean"], scaling["y_sd"]
    fields = [f for f in rows.select(*keep).schema.fields]
    schema = StructType(fields + [StructField("y_hat", DoubleType())])

    def score(batches):
        p = CellWeights.from_flat(flat, n_in, hidden)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            out, _ = cell_forward(_features(pdf, n_in, mean, sd), p)
            res = pdf[keep].copy()
            res["y_hat"] = np.maximum(out * y_sd + y_mean, 0.0)
            yield res

    return rows.select(*keep, "f").mapInPandas(score, schema)

