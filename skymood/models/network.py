"""Feed-forward sigmoid regression network (weather -> sentiment).

* **Prediction** is plain column arithmetic: every unit is
  ``1 / (1 + exp(-(b + sum w * a)))`` over the previous layer's columns, one
  projection per layer. It runs inside whole-stage code generation with no
  Python worker, on tables and streams.
* **Training** minimises the mean squared error with L-BFGS. Each loss and
  gradient evaluation is one pass over the cached training table: a
  ``mapInPandas`` task folds its rows through NumPy in Arrow batches and
  returns one ``(n, loss, gradient)`` row. The number of tasks is bounded, so a
  bounded number of small rows reaches the driver, which keeps the weights (271
  numbers for 3-10-10-10-1) and takes the optimisation step.

Weights are one flat vector: for each layer in turn, the ``out x in`` matrix in
row-major order followed by the ``out`` biases.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasMaxIter, HasOutputCol, HasSeed, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def weight_count(layers: list[int]) -> int:
    """Number of weights and biases of a network with these layer sizes."""
    return sum(layers[i + 1] * (layers[i] + 1) for i in range(len(layers) - 1))


def unpack(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Flat vector -> [(W_l of shape out x in, b_l of shape out)]."""
    out, pos = [], 0
    for i in range(len(layers) - 1):
        n_in, n_out = layers[i], layers[i + 1]
        w = weights[pos:pos + n_in * n_out].reshape(n_out, n_in)
        pos += n_in * n_out
        b = weights[pos:pos + n_out]
        pos += n_out
        out.append((w, b))
    return out


def pack(params: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """[(W_l, b_l)] -> flat weight vector, the inverse of ``unpack``."""
    return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in params])


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500.0, 500.0)))


def loss_and_gradient(x: np.ndarray, y: np.ndarray, weights: np.ndarray,
                      layers: list[int]) -> tuple[float, np.ndarray]:
    """Sum over rows of ``0.5 * |out - y|^2`` and its gradient (not averaged)."""
    params = unpack(weights, layers)
    acts = [x]
    for w, b in params:
        acts.append(_sigmoid(acts[-1] @ w.T + b))
    err = acts[-1] - y
    loss = 0.5 * float(np.sum(err * err))
    delta = err * acts[-1] * (1 - acts[-1])
    grads = []
    for i in range(len(params) - 1, -1, -1):
        w, _ = params[i]
        grads.append((delta.T @ acts[i], delta.sum(axis=0)))
        if i > 0:
            delta = (delta @ w) * acts[i] * (1 - acts[i])
    return loss, pack(list(reversed(grads)))


GRADIENT_TASKS = 4096  # of a pass, at most: each returns one gradient to the driver, 9 MB in all
GRADIENT_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("grad", T.ArrayType(T.DoubleType())),
])


def gradient_pass(data: DataFrame, weights: np.ndarray, layers: list[int],
                  x_cols: list[str], y_cols: list[str]) -> tuple[int, float, np.ndarray]:
    """One distributed pass: total rows, summed loss and summed gradient."""
    import pandas as pd

    w = np.asarray(weights, dtype=float)
    dims = list(layers)

    def fold(batches):
        n, loss, grad = 0, 0.0, np.zeros(len(w))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[x_cols].to_numpy(dtype=float)
            y = pdf[y_cols].to_numpy(dtype=float)
            part_loss, part_grad = loss_and_gradient(x, y, w, dims)
            n, loss, grad = n + len(pdf), loss + part_loss, grad + part_grad
        yield pd.DataFrame({"n": [n], "loss": [loss], "grad": [grad.tolist()]})

    # Tasks beyond the bound take several partitions each, without a shuffle.
    rows = data.select(*x_cols, *y_cols).coalesce(GRADIENT_TASKS).mapInPandas(fold, GRADIENT_SCHEMA).collect()
    n = sum(r["n"] for r in rows)
    loss = sum(r["loss"] for r in rows)
    grad = np.sum([np.asarray(r["grad"]) for r in rows], axis=0) if rows else np.zeros(len(w))
    return n, loss, grad


def lbfgs(fun, w0: np.ndarray, max_iter: int, tol: float, memory: int = 10,
          window: int = 10) -> tuple[np.ndarray, int, float]:
    """Minimise ``fun(w) -> (f, g)`` with limited-memory BFGS and a backtracking
    line search. Stops when the loss improved by less than ``tol`` (relative)
    over the last ``window`` iterations, at a vanishing gradient, or after
    ``max_iter`` iterations. Returns (weights, iterations, loss)."""
    w = np.array(w0, dtype=float)
    f, g = fun(w)
    history = [f]
    s_list, y_list = [], []
    it = 0
    for it in range(1, max_iter + 1):
        q = g.copy()
        coeffs = []
        for s, y in reversed(list(zip(s_list, y_list))):
            rho = 1.0 / float(y @ s)
            a = rho * float(s @ q)
            q -= a * y
            coeffs.append((rho, a))
        if s_list:
            gamma = float(s_list[-1] @ y_list[-1]) / float(y_list[-1] @ y_list[-1])
        else:
            gamma = 1.0 / max(float(np.linalg.norm(g)), 1e-12)
        r = gamma * q
        for (s, y), (rho, a) in zip(zip(s_list, y_list), reversed(coeffs)):
            r += s * (a - rho * float(y @ r))
        d = -r
        slope = float(g @ d)
        if slope >= 0:
            d, slope = -g, -float(g @ g)
            s_list, y_list = [], []
        step = 1.0
        while True:
            w_new = w + step * d
            f_new, g_new = fun(w_new)
            if f_new <= f + 1e-4 * step * slope or step < 1e-10:
                break
            step *= 0.5
        s_vec, y_vec = w_new - w, g_new - g
        if float(s_vec @ y_vec) > 1e-12:
            s_list.append(s_vec)
            y_list.append(y_vec)
            if len(s_list) > memory:
                s_list.pop(0)
                y_list.pop(0)
        w, f, g = w_new, f_new, g_new
        history.append(f)
        if float(np.linalg.norm(g)) < 1e-10:
            break
        if len(history) > window and history[-1 - window] - f <= tol * max(abs(f), 1e-12):
            break
    return w, it, f


def initial_weights(layers: list[int], seed: int) -> np.ndarray:
    """Seeded uniform weights scaled by fan-in and fan-out; zero biases."""
    rng = np.random.default_rng(seed)
    params = []
    for i in range(len(layers) - 1):
        n_in, n_out = layers[i], layers[i + 1]
        limit = np.sqrt(6.0 / (n_in + n_out))
        params.append((rng.uniform(-limit, limit, size=(n_out, n_in)), np.zeros(n_out)))
    return pack(params)


def predict(df: DataFrame, inputs: list[Column], weights, layers: list[int],
            output_col: str = "prediction") -> DataFrame:
    """Append the network output, computed layer by layer as native columns.

    One projection per layer keeps each unit computed once; a single output
    gives a double column, several give an array.
    """
    params = unpack(np.asarray(weights, dtype=float), layers)
    base = df.columns
    tmp = "_mlp"
    prev = [f"{tmp}0_{i}" for i in range(len(inputs))]
    out = df.select("*", *[c.alias(n) for c, n in zip(inputs, prev)])
    for li, (w, b) in enumerate(params, start=1):
        names = [f"{tmp}{li}_{j}" for j in range(len(b))]
        units = []
        for j in range(len(b)):
            z = F.lit(float(b[j]))
            for i, name in enumerate(prev):
                z = z + F.lit(float(w[j, i])) * F.col(name)
            units.append((F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias(names[j]))
        out = out.select(*base, *units)
        prev = names
    result = F.col(prev[0]) if len(prev) == 1 else F.array(*[F.col(p) for p in prev])
    return out.select(*base, result.alias(output_col))


class _NetworkParams(HasInputCol, HasOutputCol, HasMaxIter, HasTol, HasSeed):
    layers = Param(Params._dummy(), "layers", "sizes of all layers, input first",
                   typeConverter=TypeConverters.toListInt)
    labelCol = Param(Params._dummy(), "labelCol", "target column (double or vector)",
                     typeConverter=TypeConverters.toString)


class WeatherNetwork(Estimator, _NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator: fits the sigmoid regression network on a vector input column."""

    @keyword_only
    def __init__(self, *, inputCol="input", labelCol="polarity", outputCol="prediction",
                 layers=(3, 10, 10, 10, 1), maxIter=100, tol=1e-4, seed=42):
        super().__init__()
        self._setDefault(inputCol="input", labelCol="polarity", outputCol="prediction",
                         layers=[3, 10, 10, 10, 1], maxIter=100, tol=1e-4, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "WeatherNetworkModel":
        layers = list(self.getOrDefault(self.layers))
        n_in, n_out = layers[0], layers[-1]
        x_cols = [f"_x{i}" for i in range(n_in)]
        y_cols = [f"_y{i}" for i in range(n_out)]
        arr = vector_to_array(F.col(self.getInputCol()))
        label = F.col(self.getOrDefault(self.labelCol))
        label_type = dataset.schema[self.getOrDefault(self.labelCol)].dataType
        y_exprs = ([label.cast("double").alias(y_cols[0])] if isinstance(label_type, T.NumericType)
                   else [vector_to_array(label)[i].alias(y_cols[i]) for i in range(n_out)])
        data = dataset.select(*[arr[i].alias(x_cols[i]) for i in range(n_in)], *y_exprs).persist()
        try:
            def fun(w):
                n, loss, grad = gradient_pass(data, w, layers, x_cols, y_cols)
                n = max(n, 1)
                return loss / n, grad / n

            w0 = initial_weights(layers, self.getOrDefault(self.seed))
            weights, iterations, loss = lbfgs(fun, w0, self.getMaxIter(), self.getTol())
        finally:
            data.unpersist()
        model = WeatherNetworkModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                    layers=layers, weights=[float(v) for v in weights])
        model.iterations, model.training_loss = iterations, loss
        return self._copyValues(model)


class WeatherNetworkModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted network; weights are a param, so the default writer saves them."""

    layers = Param(Params._dummy(), "layers", "sizes of all layers, input first",
                   typeConverter=TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "flat weight vector",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol="input", outputCol="prediction", layers=None, weights=None):
        super().__init__()
        self._setDefault(inputCol="input", outputCol="prediction")
        self._set(**self._input_kwargs)
        self.iterations, self.training_loss = None, None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = list(self.getOrDefault(self.layers))
        arr = vector_to_array(F.col(self.getInputCol()))
        inputs = [arr[i] for i in range(layers[0])]
        return predict(dataset, inputs, self.getOrDefault(self.weights), layers, self.getOutputCol())

    def weight_rows(self) -> list[tuple[int, int, int, float]]:
        """(layer, unit, input, weight) with input -1 for the bias."""
        layers = list(self.getOrDefault(self.layers))
        rows = []
        for li, (w, b) in enumerate(unpack(np.asarray(self.getOrDefault(self.weights)), layers), start=1):
            for j in range(w.shape[0]):
                rows.extend((li, j, i, float(w[j, i])) for i in range(w.shape[1]))
                rows.append((li, j, -1, float(b[j])))
        return rows
