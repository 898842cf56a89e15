"""Main text of web pages, by a conditional random field over their blocks.

A page is a chain of leaf blocks. A block's label (main text or not) depends on
its own features and on the label before it; weights are fitted to labelled
pages by maximum likelihood, and Viterbi decoding finds the best labelling.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skymood.llm.page_blocks import Block, page_blocks
from skymood.llm.page_examples import labelled_pages

TRAINING_PAGES = 600


@dataclass
class BlockField:
    """Weights of features for label 1 against 0, and of one label after another."""

    weights: dict[str, float]
    steps: list[list[float]]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most probable labels of a page's blocks."""
        weights, steps = self.weights, self.steps
        zero, one, back = 0.0, 0.0, []
        for at, block in enumerate(blocks):
            gain = sum(weights.get(name, 0.0) * value for name, value in block.features.items())
            if at:
                from_zero = (zero >= one + steps[1][0] - steps[0][0], zero + steps[0][1] >= one + steps[1][1])
                back.append(from_zero)
                zero, one = (zero + steps[0][0] if from_zero[0] else one + steps[1][0],
                             zero + steps[0][1] if from_zero[1] else one + steps[1][1])
            one += gain
        labels = [int(one > zero)] if blocks else []
        for from_zero in reversed(back):
            labels.append(0 if from_zero[labels[-1]] else 1)
        return labels[::-1]


def fit_field(pages: list[tuple[list[Block], list[int]]], rounds: int = 300, rate: float = 0.1,
              penalty: float = 1e-3) -> BlockField:
    """Maximise the penalised likelihood of the labels by gradient steps over all pages at once."""
    pages = [page for page in pages if page[0]]
    names = sorted({name for blocks, _ in pages for block in blocks for name in block.features})
    column = {name: i for i, name in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names)))
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for p, (blocks, labels) in enumerate(pages):
        real[p, :len(blocks)], y[p, :len(blocks)] = True, labels
        for t, block in enumerate(blocks):
            for name, value in block.features.items():
                x[p, t, column[name]] = value
    follows = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)])
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros(len(names) + 4), np.zeros(len(names) + 4)]
    for turn in range(1, rounds + 1):
        own = np.stack([np.zeros(x.shape[:2]), x @ w], axis=2)
        ahead, behind = own.copy(), np.zeros_like(own)  # log sums up to and after a block
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, 0, None] + steps[0], ahead[:, t - 1, 1, None] + steps[1])
        for t in range(longest - 2, -1, -1):
            later = own[:, t + 1] + behind[:, t + 1]
            sums = np.logaddexp(later[:, 0, None] + steps[:, 0], later[:, 1, None] + steps[:, 1])
            behind[:, t] = np.where(real[:, t + 1, None], sums, 0)
        total = np.logaddexp(*(ahead + behind)[:, 0].T)
        chance = np.exp((ahead + behind)[:, :, 1] - total[:, None]) * real
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
        gradient = np.concatenate([np.einsum("pt,ptf->f", (y - chance) * real, x) - penalty * len(pages) * w,
                                   (seen - (pairs * follows[:, :, None, None]).sum(axis=(0, 1))).ravel()]) / len(pages)
        # Adaptive steps: each weight moves by its gradient over the gradient's usual size.
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        move = rate * (moments[0] / (1 - 0.9 ** turn)) / (np.sqrt(moments[1] / (1 - 0.99 ** turn)) + 1e-8)
        w, steps = w + move[:-4], steps + move[-4:].reshape(2, 2)
    return BlockField(dict(zip(names, w.tolist())), steps.tolist())


@functools.cache
def default_field() -> BlockField:
    """The field fitted to made pages; a few seconds, once per process."""
    return fit_field(labelled_pages(TRAINING_PAGES))


def main_text(html: str, field: BlockField) -> str:
    """Blocks of the main text in page order, joined by one space."""
    blocks = page_blocks(html)
    return " ".join(block.text for block, label in zip(blocks, field.decode(blocks)) if label)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text", field: BlockField | None = None) -> DataFrame:
    """Add the main text of every page, from its whole HTML.

    A null, empty or textless page gives an empty text. Other columns stay; an
    existing column ``into`` is replaced.
    """
    field = field or default_field()

    @F.arrow_udf(T.StringType())
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array([main_text(body or "", field) for body in documents.to_pylist()], pa.string())

    return pages.withColumn(into, extract(F.col(html).cast("string")))
