"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed 1- to 3-grams of the text's letters, weighted by TF-IDF. The weights are
trained with the follow-the-regularised-leader method and elastic-net penalties, which leaves most
of them at zero, and a temperature fitted on rows kept out of the training makes the scores
honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelake.llm.words import in_short_batches, slices

UNDETERMINED = "und"
FEATURE_BITS = 16
SAMPLE_ROWS = 4_000

_N_FEATURES = 1 << FEATURE_BITS
_ORDERS = 3
_GAP = 32


def _letter_folds() -> np.ndarray:
    """For each code point of the basic plane: its lower-case letter, or a space."""
    folds = np.full(1 << 16, _GAP, np.uint32)
    for code in range(1 << 16):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            folds[code] = ord(lower) if len(lower) == 1 else code
    return folds


class Ngrams:
    """Feature ids of the character n-grams of texts."""

    def __init__(self) -> None:
        self.folds = _letter_folds()

    def ids(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids by n-gram length and position, and the first position of each text.

        Two spaces end every text, so that its last n-grams reach into no other text.
        """
        padded = [f" {text or ''}  " for text in texts]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        chars = np.where(codes < 1 << 16, self.folds[codes & 0xFFFF], codes)
        starts = np.cumsum([0, *map(len, padded)])
        ids = np.empty((_ORDERS, len(chars)), np.int32)
        gram = np.zeros(len(chars), np.uint32)
        for n in range(_ORDERS):
            gram[: len(chars) - n] *= np.uint32(0x01000193)
            gram[: len(chars) - n] ^= chars[n:] + np.uint32(n)
            mixed = gram * np.uint32(0x9E3779B1)
            ids[n] = mixed >> np.uint32(32 - FEATURE_BITS)
        return ids, starts


@dataclass
class LanguageModel:
    """Trained weights by feature and language, with the inverse document frequencies in them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str | None], ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
        """Position of the likeliest language of each text, and its calibrated probability."""
        ids, starts = ngrams.ids(texts)
        # Pairs of bounds: the text's own n-grams, then the two closing spaces, which are skipped.
        bounds = np.column_stack([starts[:-1], starts[1:] - 2]).ravel()
        summed = np.zeros((len(texts), len(self.languages)))
        for row in ids:
            for language, weights in enumerate(self.weights.T):
                summed[:, language] += np.add.reduceat(weights[row], bounds)[::2]
        logits = summed / (_ORDERS * np.diff(starts) - 2 * _ORDERS)[:, None] + self.bias
        chances = softmax(logits / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def text_features(text: str, ngrams: Ngrams, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature ids of a text and their TF-IDF values."""
    ids, _ = ngrams.ids([text])
    counts = np.bincount(ids[:, :-2].ravel(), minlength=_N_FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found] / counts.sum() * idf[found]


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_languages: int,
    *,
    rate: float = 1.0,
    smoothing: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-3,
    epochs: int = 4,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a softmax regression, by follow-the-regularised-leader.

    TF-IDF values sum to about one, so gradients are small: `smoothing` is scaled to them.
    """
    shape = (_N_FEATURES, n_languages)
    pull, squares = np.zeros(shape), np.zeros(shape)
    bias = np.zeros(n_languages)
    order = np.random.default_rng(0)

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        strength = (smoothing * 1e-2 + np.sqrt(n)) / rate + l2
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / strength)

    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            found, values = rows[row]
            weights = leader(pull[found], squares[found])
            error = softmax(values @ weights + bias)
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            grown = squares[found] + gradient**2
            pull[found] += gradient - (np.sqrt(grown) - np.sqrt(squares[found])) / rate * weights
            squares[found] = grown
            bias -= 0.01 * error
    return leader(pull, squares), bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Temperature under which the logits give the labels the greatest likelihood."""
    if not len(labels):
        return 1.0
    rows = np.arange(len(labels))

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[rows, labels] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts holding each feature, over all rows of `docs(text)`."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams, n_texts, totals = Ngrams(), 0, np.zeros(_N_FEATURES, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                ids, starts = ngrams.ids(texts[part])
                for start, end in zip(starts[:-1], starts[1:] - 2, strict=True):
                    held = np.zeros(_N_FEATURES, bool)
                    held[ids[:, start:end]] = True
                    totals += held
            n_texts += len(texts)
        found = np.flatnonzero(totals)
        yield pd.DataFrame({"feature": [-1, *found], "n": [n_texts, *totals[found]]})

    counted = docs.select("text").mapInPandas(count, "feature int, n long")
    frequencies = np.zeros(_N_FEATURES)
    n_texts = 0
    for feature, n in counted.groupBy("feature").agg(F.sum("n")).toLocalIterator():
        if feature < 0:
            n_texts = n
        else:
            frequencies[feature] = n
    return n_texts, frequencies


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit a model on `labelled(text, lang)`; None if no row has both a letter and a language.

    Document frequencies count every row. The weights are fitted on a sample of about
    `sample_rows` rows, spread evenly over the languages and chosen by a hash of the text; every
    fifth sampled row is kept back to fit the temperature.
    """
    usable = in_short_batches(labelled).select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    n_texts, frequencies = document_frequencies(usable)
    idf = np.log((1 + n_texts) / (1 + frequencies)) + 1
    share = sample_rows / len(sizes)
    kept = F.lit(False)
    dice = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000.0
    for lang, size in sizes.items():
        kept = kept | ((F.col("lang") == lang) & (dice < share / size))
    # Of many copies of a text, one is enough.
    sample = usable.where(kept).distinct().orderBy(F.xxhash64("text"), "lang").limit(2 * sample_rows).toPandas()
    languages = sorted(sizes)
    ngrams = Ngrams()
    rows = [text_features(text, ngrams, idf) for text in sample["text"]]
    labels = sample["lang"].map(languages.index).to_numpy(int)
    held = np.arange(len(rows)) % 5 == 4
    fitted = [row for row, back in zip(rows, held, strict=True) if not back]
    weights, bias = train(fitted, labels[~held], len(languages))
    kept_back = [values @ weights[found] + bias for (found, values), back in zip(rows, held, strict=True) if back]
    temperature = fit_temperature(np.array(kept_back), labels[held])
    scaled = (weights * idf[:, None]).astype(np.float32)
    return LanguageModel(languages, scaled, bias, temperature)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`docs` with `lang_pred` and its probability `score`, from the whole text alone.

    A text that is null or has no letter is `und` with score 0, as is every text if there is no
    model. Columns of `docs` that have these names are replaced.
    """
    names = [name for name in docs.columns if name not in ("lang_pred", "score")]
    docs = in_short_batches(docs).select(names)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ngrams = Ngrams()
        for column in columns:
            texts, best, chances = column.tolist(), [], []
            for part in slices(texts):
                found, chance = model.predict(texts[part], ngrams)
                best += [model.languages[i] for i in found]
                chances += chance.tolist()
            yield pd.DataFrame({"lang_pred": best, "score": chances})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess: Column = predict("text")
    return (
        docs.withColumn("_guess", guess)
        .withColumns(
            {
                "lang_pred": F.when(has_letter, F.col("_guess.lang_pred")).otherwise(UNDETERMINED),
                "score": F.when(has_letter, F.col("_guess.score")).otherwise(0.0),
            }
        )
        .drop("_guess")
    )
