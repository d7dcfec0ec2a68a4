"""Toxicity scoring by weighted lexicon match density, with terms and exceptions learned from labelled documents."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    flatten,
    left,
    length,
    lit,
    log,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from geoconflate.llm.frames import bind_once, bounded_sample, with_struct_fields
from geoconflate.llm.lexicon import Lexicon, normalise_text
from geoconflate.storage.scratch import materialize

# Common English insults, and harmless phrases that contain one. Training can extend and override these.
INSULTS = """
    asshole* bastard* bitch* cretin* dickhead* dimwit* dumbass* fuck* idiot* imbecile* jackass* jerk loser losers
    moron* scum scumbag* stupid worthless
""".split()
HARMLESS_PHRASES = (
    "bastard sword",
    "clean and jerk",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
)
SEED_LEXICON = Lexicon(dict.fromkeys(INSULTS, 5.0), HARMLESS_PHRASES)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the matched lexicon weight per word. `padding_words` smooths the density of short texts."""

    lexicon: Lexicon = SEED_LEXICON
    intercept: float = -4.0
    slope: float = 70.0
    padding_words: int = 50
    threshold: float = 0.3

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row's full `text`, adding or overwriting the n_hits, density, score and predicted columns.

        `predicted` is 1 if the score is at or above the threshold. Null or empty text has density 0 and therefore
        the lowest score. Rows are scored independently, so duplicate rows and empty DataFrames pass through.
        """

        def build_score_struct(match: Column) -> Column:
            density = match["weight"] / (match["n_words"] + self.padding_words)
            score = 1 / (1 + exp(-self.intercept - self.slope * density))
            predicted = (score >= self.threshold).cast("int")
            fields = {
                "n_hits": match["n_hits"],
                "density": density,
                "score": score,
                "predicted": predicted,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return with_struct_fields(
            documents, build_score_struct(self.lexicon.match(col("text")))
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Return the rows that are not predicted toxic, with their original columns unchanged."""
        packed = documents.select("text", struct("*").alias("row"))
        return self.score(packed).where("predicted = 0").select("row.*")


@dataclass(frozen=True)
class LexiconTrainer:
    """Trains a model on at most `max_examples` labelled documents per class, sampled by a hash of their ids.

    A word or stem is added to the lexicon if it appears in multiple toxic documents, is at least `min_ratio` times
    as frequent in toxic as in clean documents, and has a log-likelihood ratio of at least `min_evidence` nats.
    Its weight is the log of the frequency ratio. Harmless words that a stem would match become exceptions.
    """

    seeds: Lexicon = SEED_LEXICON
    max_examples: int = 10_000
    min_ratio: float = 15.0
    min_evidence: float = 7.0
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7, 8, 9)

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model to `documents` (doc_id, text) and `labels` (doc_id, toxic).

        Null ids and labels are ignored, and an id with conflicting labels counts as toxic. If either class is
        missing, the model uses the seed lexicon and the default coefficients.
        """
        examples = self._examples(documents, labels)
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(self.seeds)
        model = ToxicityModel(
            self._lexicon(
                self._term_statistics(examples, class_counts[True], class_counts[False])
            )
        )
        scored = (
            model.score(examples)
            .select("density", "toxic")
            .toPandas()
            .sort_values(["density", "toxic"])
        )
        intercept, slope = _platt_scaling(
            scored["density"].to_numpy(), scored["toxic"].to_numpy()
        )
        is_valid_fit = slope > 0 and 1 / (1 + np.exp(-intercept)) < model.threshold
        return (
            replace(model, intercept=intercept, slope=slope) if is_valid_fit else model
        )

    def _examples(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample training examples as (toxic, normalized text).

        Each class is deduplicated by minimum shingle hash so that near-duplicates cannot dominate the statistics.
        """
        doc_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(expr("max(toxic) > 0 AS toxic"))
        )
        toxic_sample, clean_sample = (
            bounded_sample(
                doc_labels.where(condition), self.max_examples, xxhash64("doc_id")
            )
            for condition in ("toxic", "NOT toxic")
        )
        sampled_docs = documents.select("doc_id", "text").join(
            broadcast(toxic_sample.union(clean_sample)), "doc_id"
        )
        texts = sampled_docs.select("toxic", normalise_text(col("text")).alias("text"))
        min_shingle_hash = bind_once(
            split("text", " "),
            lambda words: array_min(
                transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 5)))
            ),
        )
        return materialize(
            texts.groupBy("toxic", min_shingle_hash)
            .agg(F.min("text").alias("text"))
            .select("toxic", "text")
        )

    def _term_statistics(
        self, examples: DataFrame, n_toxic: int, n_clean: int
    ) -> DataFrame:
        """Compute (term, in_toxic, in_clean, ratio, evidence) for the words and stems found in multiple examples.

        As in scoring, `ratio` counts each of a document's words that match a stem. Several matches in one document
        are stronger evidence than one match, but weaker than the same number in separate documents, so `evidence`
        is the mean of the word-level and document-level log-likelihood ratios.
        """
        terms = flatten(
            transform(
                array_distinct(split("text", " ")), lambda word: self._with_stems(word)
            )
        )
        doc_terms = examples.select(
            "toxic", explode(array_distinct(terms)).alias("term")
        ).where("term != ''")
        class_count_exprs = expr("count_if(toxic) AS in_toxic"), expr(
            "count_if(NOT toxic) AS in_clean"
        )
        doc_counts = materialize(doc_terms.groupBy("term").agg(*class_count_exprs))
        word_counts = doc_counts.where("NOT endswith(term, '*')").withColumn(
            "term", explode(self._with_stems(col("term")))
        )
        toxic_prior = n_toxic / (n_toxic + n_clean)
        in_toxic = col("in_toxic")
        in_clean = col("in_clean")
        ratio = ((F.sum(in_toxic) + toxic_prior) / n_toxic) / (
            (F.sum(in_clean) + 1 - toxic_prior) / n_clean
        )
        word_evidence = _log_likelihood_ratio(
            F.sum(in_toxic), F.sum(in_clean), toxic_prior
        )
        word_stats = word_counts.groupBy("term").agg(
            ratio.alias("ratio"), word_evidence.alias("evidence")
        )
        term_stats = doc_counts.where(in_toxic + in_clean > 1).join(
            word_stats.hint("merge"), "term"
        )
        evidence = (
            col("evidence") + _log_likelihood_ratio(in_toxic, in_clean, toxic_prior)
        ) / 2
        return materialize(term_stats.withColumn("evidence", evidence))

    def _with_stems(self, word: Column) -> Column:
        stems = (
            when(length(word) >= n, concat(left(word, lit(n)), lit("*")))
            for n in self.stem_lengths
        )
        return array_compact(array(word, *stems))

    def _lexicon(self, term_stats: DataFrame) -> Lexicon:
        toxic_terms = term_stats.where(
            f"in_toxic > 1 AND ratio >= {self.min_ratio} AND evidence >= {self.min_evidence}"
        )
        learned_weights = dict(
            sorted(toxic_terms.select("term", log("ratio")).collect())
        )
        lexicon = replace(self.seeds, weights={**self.seeds.weights, **learned_weights})
        harmless_words = term_stats.where(
            "in_clean >= 3 AND ratio < 2 AND NOT endswith(term, '*')"
        )
        false_positives = (
            harmless_words.where(lexicon.match(col("term"))["n_hits"] > 0)
            .select("term")
            .collect()
        )
        return replace(
            lexicon,
            exceptions=(
                *lexicon.exceptions,
                *sorted(term for (term,) in false_positives),
            ),
        )


def _log_likelihood_ratio(
    in_toxic: Column, in_clean: Column, toxic_prior: float
) -> Column:
    """Return the log-likelihood ratio, in nats, of the counts under their observed rates versus the class priors."""
    return sum(
        coalesce(observed * log(observed / ((in_toxic + in_clean) * prior)), lit(0.0))
        for observed, prior in ((in_toxic, toxic_prior), (in_clean, 1 - toxic_prior))
    )


def _platt_scaling(density: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression and return (intercept, slope).

    Label smoothing (Platt, 1999) keeps the coefficients finite even when the classes are separable.
    """
    target = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.column_stack([np.ones(len(density)), density])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        coefficients += (
            np.linalg.solve(hessian, features.T @ (target - probabilities)) / 2
        )
    return float(coefficients[0]), float(coefficients[1])
