"""Character-level Markov models that classify strings as random or identifier-like, fit and applied in Spark SQL."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    elt,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from geoconflate.llm.frames import bind_once, bounded_sample

# Model states: one per character here, one for all other characters, and one for the start and end of a string.
ALPHABET = string.ascii_letters + string.digits + "+/_-="
_EDGE = len(ALPHABET) + 1
_STATES = len(ALPHABET) + 2

# Words commonly used in source code and configuration identifiers.
CODE_WORDS = """
    abstract access account adapter add address application array async attribute auth backup batch binary buffer
    build button cache callback change check class click client column command component config connection context
    controller count create current customer data database default delete display document download element error
    event exception execute factory field file filter format function get group handler header helper http image
    index input instance item java job json key layout length library list load local manager max message method
    module name network null number object option output package page parse path pointer process project property
    provider proxy query queue read remove request resource response result search server service session set size
    source state stream string system table test text thread time type update user util value version view window
    worker write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. identifier) for each character transition, in nats."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> "RandomnessModel":
        """Train one Markov chain per class from `samples` (value, is_random). Rows with a null are ignored.

        With no samples, the two chains are identical and no string scores as random.
        """
        transitions = samples.dropna(subset=["value", "is_random"]).select(
            "is_random", explode(_encode_transitions(col("value")))
        )
        counts = np.full((2, _STATES, _STATES), smoothing)
        for is_random, transition, count in (
            transitions.groupBy(*transitions.columns).count().collect()
        ):
            counts[int(is_random)].flat[transition] += count
        identifier_log_probs, random_log_probs = np.log(
            counts / counts.sum(axis=2, keepdims=True)
        )
        return cls(
            tuple((random_log_probs - identifier_log_probs).round(2).ravel().tolist())
        )

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of `value` being random rather than an identifier."""
        log_ratios = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _encode_transitions(value),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def _encode_transitions(value: Column) -> Column:
    """Encode each state transition of the string as an integer, including the start and end transitions."""
    boundary = array(lit(_EDGE))
    states = concat(
        boundary,
        transform(split(value, ""), lambda ch: F.position(ch, lit(ALPHABET))),
        boundary,
    )
    return bind_once(
        states,
        lambda path: transform(
            F.slice(path, 2, size(path)), lambda state, i: path[i] * _STATES + state
        ),
    )


def build_labelled_samples(
    documents: DataFrame, max_documents: int = 400, n_synthetic: int = 20_000
) -> DataFrame:
    """Build (value, is_random) training samples for an unlabelled corpus.

    The positive class is `n_synthetic` digests in common key encodings. The negative class is the same number
    of identifiers built from `CODE_WORDS`, plus phrases from at most `max_documents` documents, so that the
    model learns the long words of the corpus's languages. Both are formatted in common naming conventions.
    """
    spark = documents.sparkSession
    word_indices = (
        pmod(F.hash("id", lit(position)), lit(len(CODE_WORDS))) for position in range(3)
    )
    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    synthetic_df = spark.range(n_synthetic).select(
        array(*(vocabulary[i] for i in word_indices)).alias("phrase")
    )
    texts = bounded_sample(
        documents.select("text").distinct(),
        max_documents,
        xxhash64("text"),
        documents.count(),
    )
    phrases = regexp_extract_all("text", lit(r"\b[A-Z]?[a-z]+(?: [a-z]+){0,2}\b"), 0)
    phrases_df = texts.select(explode(phrases).alias("words")).select(
        split(lower("words"), " ").alias("phrase")
    )
    negatives_df = synthetic_df.union(phrases_df.distinct()).select(
        _format_identifier(col("phrase")), lit(False)
    )
    return (
        _generate_random_strings(spark, n_synthetic)
        .withColumn("is_random", lit(True))
        .union(negatives_df)
    )


def _format_identifier(phrase: Column) -> Column:
    """Format the words as an identifier, using their hash to select the naming convention."""
    capitalized_tail = concat_ws(
        "", transform(F.slice(phrase, 2, 2), lambda word: initcap(word))
    )
    number = pmod(xxhash64(phrase), lit(10_000))
    date = date_from_unix_date((number + 10_000).cast("int"))
    styles = [
        *(concat_ws(separator, phrase) for separator in ("", "_", "-", "/")),
        upper(concat_ws("", phrase)),
        upper(concat_ws("_", phrase)),
        concat(phrase[0], capitalized_tail),
        concat(initcap(phrase[0]), capitalized_tail),
        concat(phrase[0], (number % 100).cast("string"), capitalized_tail),
        concat_ws("_", phrase, number.cast("string")),
        concat_ws("-", phrase[0], date.cast("string"), F.slice(phrase, 2, 2)),
    ]
    return elt(pmod(F.hash(phrase), lit(len(styles))) + 1, *styles)


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    hex_digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(hex_digest))
    alphanumerics = (
        regexp_replace(base64, f"[^{charset}]", "")
        for charset in ("A-Za-z0-9", "A-Z0-9", "a-z0-9")
    )
    encodings = [
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/=", "-_"),
        *alphanumerics,
    ]
    return spark.range(count).select(
        elt((col("id") % len(encodings) + 1).cast("int"), *encodings).alias("value")
    )
