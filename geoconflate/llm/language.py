"""Nearest-centroid language identification with several TF-IDF centroids per language and distance-based rejection."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from geoconflate.llm.batches import CharacterMap, iter_texts
from geoconflate.llm.frames import with_struct_fields
from geoconflate.operators.joins import top_k_per_group

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 2**16

_HAS_LETTER = r"\p{L}"
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "lang_accepted": pa.string(),
    }
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _normalise_letter(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


class _HashingVectoriser:
    """Hashes the character n-grams of a full text into `NUM_FEATURES` buckets."""

    def __init__(self, idf: np.ndarray | None = None):
        self._letters = CharacterMap(_normalise_letter)
        self._idf = idf

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the features present in the text and their term frequencies."""
        code_points = self._letters.code_points(text)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        ngram_hashes = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            ngram_hashes.append((hashes >> 16).astype(np.uint16))
        sorted_hashes = np.sort(np.concatenate(ngram_hashes), kind="stable")
        boundaries = np.flatnonzero(
            np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1], [True]))
        )
        return (
            sorted_hashes[boundaries[:-1]].astype(np.int32),
            boundaries[1:] - boundaries[:-1],
        )

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and their L2-normalised TF-IDF weights, using square-root term frequency."""
        features, counts = self.counts(text)
        weights = np.sqrt(counts, dtype=np.float32) * self._idf.take(features)
        return features, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. `centroids` has one unit-norm column per entry of `languages` and `radii`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: tuple[float, ...]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Classify each row's full `text`, adding or overwriting lang_pred, score, rejected and lang_accepted.

        `lang_pred` is the language of the nearest centroid, with ties broken by language name, and `score` is
        the cosine similarity to it. A text outside that centroid's radius is `rejected` and its `lang_accepted`
        is `und`, which is typical of unseen languages and very short texts. A null text, a text without letters,
        or an empty model gives `und` with score 0. Rows are processed independently, so duplicate rows are
        preserved and empty input gives empty output.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.idf, self.centroids)
        )
        languages, radii = self.languages, self.radii

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            idf, centroids = broadcast_model.value
            vectoriser = _HashingVectoriser(idf)

            def classify(text: str) -> tuple:
                if not text or not languages:
                    return UNDETERMINED, 0.0, True, UNDETERMINED
                features, weights = vectoriser.vector(text)
                similarities = weights @ centroids.take(features, axis=0)
                nearest = similarities.argmax()
                score = min(float(similarities[nearest]), 1.0)
                rejected = 1 - score > radii[nearest]
                return (
                    languages[nearest],
                    score,
                    rejected,
                    UNDETERMINED if rejected else languages[nearest],
                )

            for texts in batches:
                yield pa.array(map(classify, iter_texts(texts)), _PREDICTION_TYPE)

        text = col("text")
        return with_struct_fields(
            documents, predict_language(when(text.rlike(_HAS_LETTER), text))
        )


@dataclass(frozen=True)
class CentroidTrainer:
    """Computes document frequencies over all examples and clusters at most `max_examples` texts per language.

    A centroid's radius is 1 minus `reach` times the 5th percentile of its members' cosine similarities.
    The model is broadcast, so training on more than `max_languages` labels raises ValueError.
    """

    centroids_per_language: int = 3
    max_examples: int = 1000
    max_languages: int = 256
    iterations: int = 10
    reach: float = 0.5

    def fit(self, examples: DataFrame) -> LanguageModel:
        """Train on `examples` (text, lang). Rows without a label or without any letters are ignored."""
        examples = examples.where(
            col("lang").isNotNull() & col("text").rlike(_HAS_LETTER)
        ).select("text", "lang")
        sizes = examples.groupBy("lang").agg(
            count("*").alias("rows"), approx_count_distinct("text").alias("texts")
        )
        lang_stats = sizes.limit(self.max_languages + 1).collect()
        if len(lang_stats) > self.max_languages:
            raise ValueError(
                f"The examples have more than max_languages={self.max_languages} labels."
            )
        idf = _compute_idf(examples, sum(stats.rows for stats in lang_stats))
        if not lang_stats:
            return LanguageModel(idf, np.zeros((NUM_FEATURES, 0), np.float32), (), ())
        strides = lit(
            [max(1, stats.texts // (2 * self.max_examples)) for stats in lang_stats]
        )
        stride = map_from_arrays(lit([stats.lang for stats in lang_stats]), strides)[
            col("lang")
        ]
        sampled = (
            examples.withColumn("lot", xxhash64("text"))
            .where(pmod("lot", stride) == 0)
            .distinct()
        )
        clusters = self._clusters(
            top_k_per_group(sampled, "lang", "lot", self.max_examples), idf
        ).toArrow()
        clusters = clusters.sort_by([("lang", "ascending"), ("radius", "ascending")])
        centroids = (
            clusters["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_FEATURES)
        )
        languages, radii = (
            tuple(clusters[name].to_pylist()) for name in ("lang", "radius")
        )
        return LanguageModel(idf, centroids.T.copy(), languages, radii)

    def _clusters(self, sample: DataFrame, idf: np.ndarray) -> DataFrame:
        def cluster_language(group: pa.Table) -> pa.Table:
            vectors = list(
                map(
                    _HashingVectoriser(idf).vector,
                    iter_texts(group.sort_by("lot")["text"]),
                )
            )
            centroids, similarities = zip(
                *_spherical_k_means(
                    vectors, self.centroids_per_language, self.iterations
                )
            )
            return pa.table(
                {
                    "lang": group["lang"][: len(centroids)],
                    "centroid": pa.array(centroids, pa.list_(pa.float32())),
                    "radius": [
                        1 - self.reach * float(np.quantile(scores, 0.05))
                        for scores in similarities
                    ],
                }
            )

        return sample.groupBy("lang").applyInArrow(
            cluster_language, "lang string, centroid array<float>, radius double"
        )


def _compute_idf(examples: DataFrame, n_examples: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectoriser = _HashingVectoriser()
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in iter_texts(batch["text"]):
                doc_counts[vectoriser.counts(text)[0]] += 1
        seen_features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": seen_features, "documents": doc_counts[seen_features]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_documents, "feature bigint, documents bigint"
    )
    features, doc_counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_frequencies = np.zeros(NUM_FEATURES)
    doc_frequencies[features.to_numpy()] = doc_counts.to_numpy()
    return (1 + np.log((1 + n_examples) / (1 + doc_frequencies))).astype(np.float32)


def _spherical_k_means(
    vectors: list[tuple], k: int, iterations: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Cluster shuffled sparse unit vectors into up to `k` (unit centroid, member cosine similarities) pairs."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(iterations):
        sums = np.zeros((k, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-9)
        similarities = np.array(
            [centroids[:, features] @ weights for features, weights in vectors]
        )
        assignments = similarities.argmax(axis=1)
    return [
        (centroids[cluster], similarities[assignments == cluster, cluster])
        for cluster in np.unique(assignments)
    ]
