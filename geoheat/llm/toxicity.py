"""Severity of toxic text by cumulative-link ordinal regression on the words of a text.

The model is ``P(grade > k) = sigmoid(w . x + b_k)``: one weight per word, shared by all
thresholds ``k``, each of which has its own offset.  An L1 penalty keeps only the words that
tell grades apart.  One task fits the model to a sample of bounded size and returns the few
weights that are not zero; scoring all documents needs nothing else.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from geoheat.session import checkpointed

#: Labelled texts the model is fitted on at most, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
#: A text is rejected when its grade is above 0 with at least this probability.
REJECT_ABOVE = 0.4
PENALTY = 0.0005
#: A term is known if so many training texts have it.
MIN_TEXTS = 5
#: A term counts a second time if a text has it so often.
OFTEN = 3
#: Steps of the fit at most, and the change of the penalised loss at which it ends.
STEPS = 2000
TOLERANCE = 1e-7
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> list[str]:
    """Lower-case words of a text and the first six letters of longer ones; null has none.

    The beginnings stand for word families, as in languages that join words.
    """
    words = _WORD.findall((text or "").lower())
    return words + [word[:6] for word in words if len(word) > 6]


@F.pandas_udf(ArrayType(StringType()))
def _terms_of(texts: pd.Series) -> pd.Series:
    return texts.map(terms)


def graded_texts(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """(terms, grade) of up to ``limit`` labelled documents, each different text once.

    Grade 0 is not toxic, 1 toxic, 2 heavily toxic: with three or more different terms
    that are at least ten times as common in toxic texts as in others.  Rows without an
    id or label, and labels without a document, are left out.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy(F.xxhash64("text").alias("id")).agg(
        F.max("toxic").cast("int").alias("toxic"), F.first(_terms_of("text")).alias("terms")
    )
    texts = checkpointed(texts, "labelled-texts")
    toxic, clean = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    telling = (
        texts.select("toxic", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where((F.col("toxic") >= 5) & (F.col("toxic") * (clean or 0) >= 10 * (F.col("clean") + 1) * (toxic or 0)))
    )
    heavy = (
        texts.where("toxic = 1")
        .select("id", F.explode(F.array_distinct("terms")).alias("term"))
        .join(telling.select("term"), "term")
        .groupBy("id")
        .agg((F.count("*") >= 3).cast("int").alias("heavy"))
    )
    return texts.join(heavy, "id", "left").select(
        "terms", (F.col("toxic") + F.coalesce("heavy", F.lit(0))).alias("grade")
    )


def features(text_terms: list[str]) -> list[str]:
    """The different terms of a text, and again those that it has often."""
    return [*(own := Counter(text_terms)), *(f"{term} often" for term, n in own.items() if n >= OFTEN)]


def _descend(row: np.ndarray, column: np.ndarray, above: np.ndarray, w: np.ndarray, b: np.ndarray,
             penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets at the least penalised loss, by accelerated proximal steps from ``w`` and ``b``.

    ``row`` and ``column`` say which feature is in which text.  Each weight has a step of its
    own: the rarer its feature, the longer.
    """
    size = np.bincount(row, minlength=len(above)) + 1.0
    curve = np.bincount(column, size[row], len(w)) * above.shape[1] / (4 * above.size) + 1e-12
    curve_b = size.sum() / (4 * above.size)
    v, c, pace, last = w, b, 1.0, np.inf
    for step in range(STEPS):
        margin = np.bincount(row, v[column], len(above))[:, None] + c
        off = (1 / (1 + np.exp(-margin)) - above) / above.size
        new_w = v - np.bincount(column, off.sum(1)[row], len(w)) / curve
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - penalty / curve, 0)
        new_b = c - off.sum(0) / curve_b
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        back = ((v - new_w) * curve * (new_w - w)).sum() + ((c - new_b) * curve_b * (new_b - b)).sum() > 0
        push = 0 if back else (pace - 1) / faster  # no momentum against the slope
        v, c = new_w + push * (new_w - w), new_b + push * (new_b - b)
        w, b, pace = new_w, new_b, 1.0 if back else faster
        if step % 20 == 0:
            margin = np.bincount(row, w[column], len(above))[:, None] + b
            loss = (np.logaddexp(0, margin) - above * margin).sum() / above.size + penalty * np.abs(w).sum()
            if abs(last - loss) < TOLERANCE:
                break
            last = loss
    return w, b


def fit(places: list[np.ndarray], grades: np.ndarray, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray]:
    """A weight for each feature number, and the offset of each threshold, largest first.

    ``places`` holds the feature numbers of each text; those in fewer than ``MIN_TEXTS`` texts
    get no weight.  Minimises the mean log loss over texts and thresholds plus ``penalty``
    times the sum of the weights' sizes.  Only features that lower the loss by more than the
    penalty enter the fit, and it ends when none is left outside, so it is one over all features.
    """
    row, column = np.repeat(np.arange(len(places)), list(map(len, places))), np.concatenate(places)
    common = np.bincount(column) >= MIN_TEXTS
    row, column = row[common[column]], column[common[column]]
    above = (grades[:, None] > np.arange(grades.max())).astype(float)
    shares = np.clip(above.mean(0), 1e-9, 1 - 1e-9)
    w, b = np.zeros(len(common)), np.log(shares / (1 - shares))
    inside = np.zeros(len(common), bool)
    while True:
        margin = np.bincount(row, w[column], len(places))[:, None] + b
        off = (1 / (1 + np.exp(-margin)) - above).sum(1) / above.size
        slope = np.where(inside, 0, np.abs(np.bincount(column, off[row], len(common))))
        if slope.max() <= penalty * 1.01:
            return w, np.sort(b)[::-1]
        inside |= slope > max(penalty * 1.01, slope.max() / 3)  # the strongest first: they explain many others
        used, number = inside[column], np.cumsum(inside) - 1
        w[inside], b = _descend(row[used], number[column[used]], above, w[inside], b, penalty)


@dataclass
class SeverityModel:
    """Weights of terms, of terms that occur often, and one offset per threshold."""

    weights: dict[str, float]
    often: dict[str, float]
    offsets: list[float]

    def margin(self, text: str | None) -> float:
        """The sum of the weights that a text's terms have."""
        known = Counter(filter(self.weights.__contains__, terms(text)))
        return sum(self.weights[t] + (self.often[t] if n >= OFTEN else 0.0) for t, n in known.items())

    def score(self, documents: DataFrame) -> DataFrame:
        """The documents with ``expected_severity``, ``toxic_probability`` and ``toxic``.

        Columns of these names are replaced.  A text without known words gets the severity
        of an average text; a model without training texts gives 0 to all.
        """
        added = ("expected_severity", "toxic_probability", "toxic")
        kept = documents.drop(*added)
        if not self.offsets:
            return kept.withColumns({added[0]: F.lit(0.0), added[1]: F.lit(0.0), added[2]: F.lit(False)})

        @F.pandas_udf(DoubleType())
        def margin(texts: pd.Series) -> pd.Series:
            return texts.map(self.margin).astype(float)

        rows = kept.select(F.struct("*").alias("document"), margin("text").alias("margin"))
        above = [1 / (1 + F.exp(-(F.col("margin") + b))) for b in self.offsets]
        return rows.select("document", sum(above[1:], above[0]).alias(added[0]), above[0].alias(added[1])).select(
            "document.*", *added[:2], (F.col(added[1]) >= REJECT_ABOVE).alias(added[2]))


def fit_severity(graded: DataFrame) -> SeverityModel:
    """Fit the model to rows of ``terms`` (array of strings) and ``grade`` (0, 1, 2, ...), of a bounded number."""

    def fit_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number: defaultdict[str, int] = defaultdict(count().__next__)
        places, grades = [], []
        for frame in frames:
            places += [np.array([number[f] for f in features(own)], np.int64) for own in frame["terms"]]
            grades += frame["grade"].tolist()
        if grades and max(grades) > 0:
            weights, offsets = fit(places, np.array(grades))
            yield pd.DataFrame([(name, weights[i]) for name, i in number.items() if weights[i]], columns=["name", "value"])
            yield pd.DataFrame({"name": None, "value": offsets})

    found = graded.coalesce(1).mapInPandas(fit_all, "name string, value double").collect()
    values = {r["name"]: r["value"] for r in found if r["name"] is not None}
    known = {name.removesuffix(" often") for name in values}
    return SeverityModel(
        {t: values.get(t, 0.0) for t in known}, {t: values.get(f"{t} often", 0.0) for t in known},
        [r["value"] for r in found if r["name"] is None],
    )
