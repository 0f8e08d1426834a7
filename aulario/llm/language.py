"""Language identification by kernel ridge regression with a string kernel.

The kernel of two texts is the number of character n-grams of length up to ``max_n`` that they share
(a blended spectrum kernel with binary features), normalized so that self-similarity is 1. Training
texts are compared only with a few *landmark* texts (the Nystroem approximation), and a one-vs-rest
ridge regression is fitted for each language. A text's per-language scores are

    presence(text) @ presence(landmarks).T @ coefficients

The product of the last two factors is precomputed, so scoring takes one sparse matrix product per
batch and runs in the task that scans the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.llm.batches import (
    to_code_points,
    decoded,
    map_rows,
    map_slices,
    slice_batches,
    encode_utf8,
)
from aulario.sources.folders import workspace

UNDETERMINED = "und"
_FEATURE_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARACTERS = 2**16
_CHUNK_CELLS = 2**20
_SAMPLE_MARGIN = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Kernel parameters and training set limits.

    At most ``max_texts`` labelled texts are sampled, split evenly across languages, and at most
    ``landmarks`` of them become landmarks. Each language needs one landmark, so ``landmarks`` also
    caps the number of languages. Those with the most distinct texts are kept.
    """

    max_n: int = 4
    max_texts: int = 8192
    landmarks: int = 256
    ridge: float = 0.01


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def ngram_features(text: str, max_n: int) -> np.ndarray:
    """Return the distinct hashed n-gram feature indices of the lowercased, space-padded text."""
    code_points = to_code_points(f" {text.lower()} ")
    features = []
    for start in range(0, len(code_points), _CHUNK_CHARACTERS):
        chunk = code_points[start : start + _CHUNK_CHARACTERS + max_n - 1]
        hashes = np.ones(len(chunk) + 1, np.uint32)
        for n in range(min(max_n, len(chunk))):
            hashes = (hashes[:-1] + chunk[n:]) * _HASH_MULTIPLIER
            features.append(hashes >> np.uint32(32 - _FEATURE_BITS))
        features = [_deduplicate_sorted(np.concatenate(features))]
    return features[0]


def _presence_matmul(
    feature_sets: Sequence[np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Multiply sparse, L2-normalized presence rows by a dense matrix with one row per feature."""
    sizes = np.array([len(features) for features in feature_sets])
    if len(feature_sets) > 1 and sizes.sum() * matrix.shape[1] > _CHUNK_CELLS:
        mid = len(feature_sets) // 2
        halves = feature_sets[:mid], feature_sets[mid:]
        return np.concatenate([_presence_matmul(half, matrix) for half in halves])
    gathered = matrix.take(np.concatenate(feature_sets), axis=0)
    sums = np.add.reduceat(gathered, sizes.cumsum() - sizes, dtype=np.float32)
    return sums / np.sqrt(sizes)[:, None]


class _Landmarks:
    """Landmark texts, stored as a presence matrix over the union of their features."""

    def __init__(self, feature_sets: Sequence[np.ndarray]) -> None:
        self.spectra = feature_sets
        self.norms = np.sqrt([len(features) for features in feature_sets])
        vocabulary = _deduplicate_sorted(np.concatenate(feature_sets))
        self.row_of = np.zeros(
            2**_FEATURE_BITS, np.int32
        )  # Row 0 is reserved for unknown features
        self.row_of[vocabulary] = np.arange(1, len(vocabulary) + 1)
        self.presence = np.zeros((len(vocabulary) + 1, len(feature_sets)), np.uint8)
        for column, features in enumerate(feature_sets):
            self.presence[self.row_of[features], column] = 1

    def kernel(self, feature_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the given texts and the landmarks."""
        overlaps = [
            self.presence[self.row_of[features]].sum(axis=0, dtype=np.int32)
            for features in feature_sets
        ]
        return overlaps / np.outer(
            np.sqrt([len(features) for features in feature_sets]), self.norms
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the per-feature weights, ``presence(landmarks).T @ coefficients``."""
        weights = np.zeros((2**_FEATURE_BITS, coefficients.shape[1]), np.float32)
        for features, landmark_weights in zip(
            self.spectra, coefficients / self.norms[:, None]
        ):
            weights[features] += landmark_weights
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages``, and their ``weights`` with one row per n-gram feature."""

    languages: Sequence[str]
    weights: np.ndarray
    max_n: int

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the top-scoring language for each text, with its score clipped to [0, 1]."""
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and self.languages:
            feature_sets = [ngram_features(texts[i], self.max_n) for i in valid_indices]
            raw_scores = _presence_matmul(feature_sets, self.weights)
            scores = raw_scores.max(axis=1).clip(0, 1).round(4).tolist()
            for i, best, score in zip(valid_indices, raw_scores.argmax(axis=1), scores):
                predictions[i] = self.languages[best], score
        return predictions


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample each language's ``per_language`` lowest-hash distinct texts, ranked as ``nth``.

    The distinct text ``counts`` set a pre-filter rate per language, so only the sample plus a
    safety margin is shuffled.
    """
    rates = {
        lang: (2 * per_language + _SAMPLE_MARGIN) / count
        for lang, count in counts.items()
    }
    rate = F.create_map(*(F.lit(item) for pair in rates.items() for item in pair))[
        F.col("lang")
    ]
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    return (
        labelled.filter((hash_fraction < rate) & _has_letter())
        .distinct()
        .withColumn(
            "nth",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(hash_fraction, "text")
            ),
        )
        .filter(F.col("nth") <= per_language)
    )


def _fit_ridge(
    sample_kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit ridge regression in the Nystroem feature space and return the landmark coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = sample_kernel @ whitening
    normal_matrix = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(normal_matrix, features.T @ targets)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Texts are deduplicated and other columns are ignored. If no rows qualify, the model has no
    languages. Only the landmarks and one kernel row per sampled text are collected to the driver.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    distinct_count = F.approx_count_distinct("text").alias("count")
    counts_df = labelled.filter(_has_letter()).groupBy("lang").agg(distinct_count)
    counts = dict(
        counts_df.orderBy(F.desc("count"), "lang").limit(config.landmarks).collect()
    )
    empty_model = LanguageModel((), np.zeros((0, 0), np.float32), config.max_n)
    if not counts:
        return empty_model

    def extract_features(lang: str, rank: int, text: bytes) -> Iterator[tuple]:
        yield lang, rank, ngram_features(decoded(text), config.max_n).tobytes()

    with workspace(docs.sparkSession, "language") as persist:
        sample = _sample_per_language(
            labelled, counts, max(1, config.max_texts // len(counts))
        )
        n_partitions = docs.sparkSession.sparkContext.defaultParallelism
        texts = sample.select("lang", "nth", encode_utf8("text")).repartition(
            n_partitions
        )
        features_df = persist(
            map_rows(texts, extract_features, "lang string, nth int, features binary")
        )
        landmark_rows = sorted(
            features_df.filter(
                F.col("nth") <= config.landmarks // len(counts)
            ).collect()
        )
        if not landmark_rows:
            return empty_model
        landmarks = _Landmarks(
            [np.frombuffer(row.features, np.uint32) for row in landmark_rows]
        )

        def compute_kernel_rows(
            langs: list, ranks: list, feature_buffers: list
        ) -> Iterator[tuple]:
            kernel = landmarks.kernel(
                [np.frombuffer(buffer, np.uint32) for buffer in feature_buffers]
            )
            return zip(langs, ranks, map(np.ndarray.tobytes, kernel))

        kernel_df = map_slices(
            features_df, compute_kernel_rows, "lang string, nth int, kernel binary"
        )
        rows = sorted(kernel_df.collect())
    languages = sorted({row.lang for row in rows})
    coefficients = _fit_ridge(
        np.stack([np.frombuffer(row.kernel) for row in rows]),
        landmarks.kernel(landmarks.spectra),
        np.array([[row.lang == lang for lang in languages] for row in rows], float),
        config.ridge,
    )
    return LanguageModel(languages, landmarks.fold(coefficients), config.max_n)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict ``lang`` and ``score`` from the full text, breaking ties by language name.

    The score estimates the probability that the prediction is correct. It is near 1 for unambiguous
    texts, and lower for very short or mixed-language texts and for scripts not seen in training.
    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            predictions += model.predict(
                [decoded(raw_text) for raw_text in batch["text"].to_pylist()]
            )
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    # The UDF is deterministic; the flag only stops the optimizer from duplicating it into filters.
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(
        encode_utf8(text)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows that score at least ``min_score``, and set ``lang`` to the predicted language.

    Texts with no letters are always dropped. If the model has no languages, all remaining rows are
    kept and labelled ``und``. All other columns are passed through.
    """
    scored = docs.filter(_has_letter()).select(
        F.struct("*").alias("row"), predict_language("text", model).alias("verdict")
    )
    accepted = scored.filter(
        F.col("verdict.score") >= (min_score if model.languages else 0)
    )
    relabelled = F.col("row").withField("lang", F.col("verdict.lang"))
    return accepted.select(relabelled.alias("row")).select("row.*")
