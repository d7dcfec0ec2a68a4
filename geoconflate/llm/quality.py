"""Rule-based document quality filtering and blocking of hosts with high failure rates, in pure Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from geoconflate.llm.corpus import WORD_PATTERN, or_empty, words
from geoconflate.llm.frames import bind_once, skew_aware_lookup, with_struct_fields
from geoconflate.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
BASE_RULES = ("too_short", "repetitive")


@dataclass(frozen=True)
class QualitySettings:
    """Quality rule thresholds. `prior_documents` is the (min, max) weight of the prior, in documents."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.5
    max_duplicate_line_share: float = 0.7
    min_word_length: float = 2.0
    max_host_failure_rate: float = 0.5
    prior_documents: tuple[float, float] = (2.0, 10_000.0)

    def rules(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the text statistics."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": col("n_dup_lines")
            > self.max_duplicate_line_share * col("n_lines"),
            "short_words": col("word_chars") < self.min_word_length * n_words,
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with pseudo-counts of `alpha` failures and `beta` passes."""

    alpha: float
    beta: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.alpha) / (documents + self.alpha + self.beta)


def assess_document_quality(
    documents: DataFrame,
    host: Column | str = "source",
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Apply the quality rules to `text`, aggregate failures by host, and join the host results back.

    Returns one row per input row, including duplicates. Drops `text` and adds or overwrites the
    `text_statistics` fields, `failed_rules`, `base_failed`, the `assess_host_quality` columns, and
    `kept`, which is true if no rule failed and the host is not blocked. A null text is treated as empty
    and fails `too_short`. Documents with a null host are assessed on their text alone. A value exactly
    at a threshold passes. An empty input gives an empty result.
    """
    with_host_df = documents.withColumn(
        "host", col(host) if isinstance(host, str) else host
    )
    stats_df = with_struct_fields(with_host_df, text_statistics(col("text")))
    failed_rules = array_compact(
        array(*(when(fails, name) for name, fails in settings.rules().items()))
    )
    stats_df = materialize(
        stats_df.drop("text").withColumn("failed_rules", failed_rules)
    )
    joined_df = skew_aware_lookup(
        stats_df, assess_host_quality(stats_df, settings), "host", "host_documents"
    )
    return joined_df.withColumns(
        {
            "base_failed": arrays_overlap("failed_rules", lit(list(BASE_RULES))),
            "kept": (size("failed_rules") == 0) & ~col("host_blocked"),
        }
    )


def assess_host_quality(
    stats_df: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Aggregate (host, failed_rules) into (host, host_documents, host_failures, host_failure_rate, host_blocked).

    The rate is shrunk towards the mean across hosts, so a small host is not blocked for a few bad pages.
    """
    counts = count("*").alias("host_documents"), count_if(
        size("failed_rules") > 0
    ).alias("host_failures")
    hosts = materialize(stats_df.groupBy("host").agg(*counts))
    has_host = col("host").isNotNull()
    prior = fit_prior(hosts.filter(has_host), settings.prior_documents)
    rate = prior.shrink(col("host_failures"), col("host_documents"))
    is_blocked = has_host & (rate > settings.max_host_failure_rate)
    return hosts.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def fit_prior(hosts: DataFrame, weight_limits: tuple[float, float]) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments (Kleinman, 1973).

    Hosts are weighted equally regardless of size. The variance is corrected for sampling noise.
    """
    rate = col("host_failures") / col("host_documents")
    moments = avg(rate), var_pop(rate), avg(1 / col("host_documents"))
    mean, variance, sampling_factor = hosts.agg(
        *(F.round(moment, 12) for moment in moments)
    ).first()
    min_weight, max_weight = weight_limits
    if not mean or mean == 1 or sampling_factor == 1:
        mean, weight = mean or 0.0, min_weight
    else:
        correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
            1 - sampling_factor
        )
        weight = (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        )
    return BetaPrior(mean * weight, (1 - mean) * weight)


def extract_domain(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading `www.`, or null if the URL has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text.

    The fields are `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_lines`, the lines
    containing a word; `n_dup_lines`, those that duplicate an earlier line; and `n_repeat_words`, the words
    covered by a window of `REPEAT_WINDOW` words that occurs more than once.
    """
    text = or_empty(text)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(tokens) > REPEAT_WINDOW,
                bind_once(_hash_windows(tokens), _count_repeated_words),
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind_once(
        words(text),
        lambda tokens: bind_once(
            nonblank_lines, lambda lines: build_stats(tokens, lines)
        ),
    )


def _hash_windows(ngrams: Column, width: int = 1) -> Column:
    """Return a 64-bit hash of every window. Each step combines two `width`-word n-grams, up to doubling the width."""
    if width == REPEAT_WINDOW:
        return F.slice(ngrams, 1, size(ngrams) - REPEAT_WINDOW + 1)
    shift = min(width, REPEAT_WINDOW - width)
    merged = zip_with(
        ngrams,
        F.slice(ngrams, shift + 1, size(ngrams)),
        lambda left, right: xxhash64(left, right),
    )
    return bind_once(merged, lambda hashes: _hash_windows(hashes, width + shift))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent, so the cost is O(n log n). Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(entries, i - 1)["window"], get(entries, i + 1)["window"]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    n_repeated = bind_once(
        bind_once(sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_repeated).otherwise(0)
