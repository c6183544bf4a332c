"""Scores documents for quality with a kernel model over statistics of their text.

Random Fourier features approximate a Gaussian kernel, so a ridge regression on them is a
kernel machine whose cost does not grow with the labelled rows. Its normal equations are
sums over rows, which partitions add up on their own. Isotonic regression on labelled rows
that the ridge has not seen turns its output into a share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1_000_000
STATISTICS = 12
SYMBOLS = np.frombuffer(b"!#$%&*?@~^_<>{}[]\\=+", np.uint8)


def text_statistics(text: str | None) -> list[float]:
    """Length, word and line statistics and the shares of kinds of bytes; zeros without text."""
    bytes_seen, words, distinct, lines = np.zeros(256), 0, set(), text.split("\n") if text else []
    for start in range(0, len(text or ""), BLOCK_CHARS):
        block = text[start : start + BLOCK_CHARS]
        bytes_seen += np.bincount(np.frombuffer(block.encode("utf-8", "replace"), np.uint8), minlength=256)
        found = block.split()
        words += len(found)
        distinct.update(found)
    if not text:
        return [0.0] * STATISTICS
    share = lambda values: float(values.sum() / bytes_seen.sum())
    return [
        np.log1p(len(text)), len(text) / max(words, 1), len(distinct) / max(words, 1), len(set(lines)) / len(lines),
        share(bytes_seen[65:91]), share(bytes_seen[48:58]), share(bytes_seen[SYMBOLS]), share(bytes_seen[[124]]),
        share(bytes_seen[[44, 46]]), share(bytes_seen[[10]]), share(bytes_seen[[32]]), share(bytes_seen[128:]),
    ]


@dataclass
class QualityModel:
    """Everything that scoring needs; without labelled rows every score is 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosines of random projections, and a constant."""
        scaled = np.clip((statistics - self.mean) / self.scale, -5, 5)
        return np.column_stack([np.cos(scaled @ self.directions + self.phases), np.ones(len(scaled))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing fit: neighbours that fall are pooled until none do."""
    blocks: list[list[float]] = []  # sums of raw values and labels, and the rows
    for x, y in sorted(zip(raw.tolist(), label.tolist())):
        blocks.append([x, y, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    x, y, rows = np.array(blocks).T
    return x / rows, y / rows


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 256, width: float = 0.2, ridge: float = 1e-4, seed: int = 7
) -> QualityModel:
    """Fits on about ``sample`` of the labelled documents, chosen by a hash of their id.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1); other columns are
    ignored, and so are labels that are null. ``width`` is the inverse width of the kernel in
    standard deviations. Only the sampled ids are broadcast and only their statistics move.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna()
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([text_statistics(text.as_py()) for text in batch["text"]], pa.list_(pa.float64()))
            yield pa.record_batch([batch["label"], batch["calibrates"], rows], ["label", "calibrates", "statistics"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    labelled = labelled.select("label", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("calibrates"), "text")
    measured = labelled.mapInArrow(measure, "label double, calibrates boolean, statistics array<double>").checkpoint()

    column = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = measured.agg(*[F.avg(c) for c in column], *[F.stddev_pop(c) for c in column], F.count("*")).first()
    if not moments[-1]:
        return QualityModel(*[np.zeros(STATISTICS)] * 2, np.zeros((STATISTICS, 1)), *[np.zeros(n) for n in (1, 2, 1)], np.full(1, 0.5))
    random = np.random.default_rng(seed)
    model = QualityModel(
        np.array(moments[:STATISTICS]),
        np.array(moments[STATISTICS:-1]) + 1e-9,
        random.normal(scale=width, size=(STATISTICS, features)),
        random.uniform(0, 2 * np.pi, features),
        *[np.zeros(1)] * 3,
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            found = model.features(np.array(batch["statistics"].to_pylist()).reshape(-1, STATISTICS))
            total += found.T @ np.column_stack([found, np.asarray(batch["label"])])
        yield pa.record_batch([[total.tobytes()]], ["total"])

    fitted = measured.where(~F.col("calibrates")).repartition(8).mapInArrow(add_up, "total binary")
    total = sum(np.frombuffer(row.total).reshape(features + 1, features + 2) for row in fitted.collect())
    model.weights = np.linalg.solve(total[:, :-1] + (ridge * moments[-1] + 1e-9) * np.eye(features + 1), total[:, -1])
    unseen = measured.where("calibrates").collect() or measured.collect()
    raw = model.features(np.array([row.statistics for row in unseen])) @ model.weights
    model.raw, model.calibrated = isotonic(raw, np.array([row.label for row in unseen]))
    return model


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """From 0 to 1, higher where a document is more likely good; null and empty texts are scored too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([text_statistics(text.as_py()) for text in texts]).reshape(-1, STATISTICS)))

    return score(text)
