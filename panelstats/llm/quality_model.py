"""Score text quality, learned from trusted positives and unlabelled text.

Positive-unlabelled learning: reviewed good documents are the positives, and
the corpus itself, good and bad, is the unlabelled side.  With the share of good
documents in the corpus (the class prior) estimated, the risk of a classifier can
be written without any labelled bad document; its negative part is kept from
falling below zero, which would be overfitting.  The model is additive: it
weighs, per measure of a text's form, which of several ranges the text is in.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.exchange import replaced, with_columns
from panelstats.llm.measures import measured

#: Most documents that are read to fit the model, on each of the two sides.
SAMPLE = 20_000
RANGES = 16
#: Score from which a document counts as good.
GOOD = 0.7


def features(texts: Sequence[bytes | None]) -> np.ndarray:
    """Ratios that describe a text's form, one row per text; zeros for an empty one."""
    m = {k: v.astype(np.float64) for k, v in measured(texts).items()}
    words, chars, lines = (np.maximum(m[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log1p(m["n_words"]),
            m["word_chars"] / words,
            m["n_symbols"] / words,
            m["n_dup_lines"] / lines,
            m["n_repeat_words"] / words,
            m["n_distinct"] / words,
            m["n_upper"] / chars,
            m["n_exclaimed"] / words,
            m["n_stops"] / words,
            m["n_digits"] / chars,
        ],
        axis=1,
    )


@dataclass
class QualityModel:
    """Edges of each feature's ranges, a weight per range, and an offset."""

    edges: np.ndarray
    weights: np.ndarray
    offset: float = 0.0

    def places(self, rows: np.ndarray) -> np.ndarray:
        """The range of each feature, as an index into the weights."""
        found = [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, rows.T, strict=True)]
        return np.stack(found, axis=1) + np.arange(len(self.edges)) * RANGES

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[self.places(rows)].sum(axis=1) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05) -> QualityModel:
    """Minimise the non-negative unbiased risk by gradient descent (Adam).

    The loss is the score given to the wrong side, which is bounded, so no
    single text outweighs the rest.  The risk is prior * E_p[1 - score] plus
    the larger of 0 and E_u[score] - prior * E_p[score].  Where that second part
    is negative, the step goes up its slope instead.
    """
    both = np.concatenate([positive, unlabelled])
    # of distinct values: most texts share a value such as 0, and the others matter
    edges = np.stack([np.quantile(np.unique(column), np.linspace(0, 1, RANGES + 1)[1:-1]) for column in both.T])
    model = QualityModel(edges, np.zeros(len(edges) * RANGES))
    p, u = model.places(positive), model.places(unlabelled)
    size = len(model.weights)
    theta, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)

    def slope(places: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        own = np.bincount(places.ravel(), np.repeat(by_row, places.shape[1]), size)
        return np.append(own, by_row.sum()) / len(places)

    for step in range(1, steps + 1):
        score_p, score_u = (_sigmoid(theta[x].sum(axis=1) + theta[-1]) for x in (p, u))
        bend_p, bend_u = score_p * (1 - score_p), score_u * (1 - score_u)
        of_positive = prior * slope(p, bend_p)
        of_negative = slope(u, bend_u) - of_positive
        gradient = of_negative - of_positive if score_u.mean() >= prior * score_p.mean() else -of_negative
        gradient[:-1] += 3e-4 * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.weights, model.offset = theta[:-1], float(theta[-1])
    return model


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept from learning: a quarter of all, by id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit a model to documents labelled 1 and to the corpus.

    At most ``sample`` documents are read on each side, chosen by a hash of the
    id.  The prior is the share of 1 among the labels.  Labels of held-out
    documents are not used.  Without any document labelled 1 every text scores 0.5.
    """
    known = labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label"))
    counted = known.agg(F.count("*"), F.count_if(F.col("__label") == 1)).first()
    rows = docs.count()
    width = features([]).shape[1]
    neutral = QualityModel(np.zeros((width, RANGES - 1)), np.zeros(width * RANGES))
    if not counted[1] or not rows:
        return neutral
    order = F.xxhash64(F.lit("sample"), F.col("__id"))
    chosen = known.where("__label = 1").orderBy(order, "__id").limit(sample).select("__id")
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    # at most `sample` ids, so they may go to every task
    positive = texts.join(F.broadcast(chosen), "__id", "left_semi")
    unlabelled = texts.where(F.pmod(order, F.lit(1 << 30)) < int(min(1, sample / rows) * (1 << 30)))
    good = _features_of(positive)
    return fit(good, _features_of(unlabelled), min(0.99, counted[1] / counted[0])) if len(good) else neutral


def _features_of(texts: DataFrame) -> np.ndarray:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(batch["text"].cast(pa.binary()).to_pylist()).tobytes()], pa.binary())], names=["rows"])

    rows = texts.select("text").mapInArrow(packed, "rows binary").toArrow()["rows"].to_pylist()
    return np.frombuffer(b"".join(rows)).reshape(-1, features([]).shape[1])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's score between 0 and 1, higher for likelier good.

    NULL counts as empty, and empty texts are scored too.  An existing column
    of that name is replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(features(batch[text_col].cast(pa.binary()).to_pylist()))
            yield from replaced(pa.Table.from_batches([batch]), {score_col: pa.array(scores)}, ()).to_batches()

    return docs.mapInArrow(scored, with_columns(docs, {score_col: "double"}, ()))
