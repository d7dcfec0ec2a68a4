"""Training data pipeline: filter toxic documents, deduplicate, redact secrets, resample sources, and tokenize.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes all of `docs`.
All stages except the last preserve the input columns. See the docstring of each stage's operator for how it
handles nulls, very long texts, duplicate rows and empty tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from geoconflate.llm import jobs, minhash
from geoconflate.llm.batches import use_small_batches
from geoconflate.llm.corpus import read_table
from geoconflate.llm.frames import temp_column_name
from geoconflate.operators.joins import repartition_if_small
from geoconflate.storage.scratch import materialize_and_clean_up


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    use_small_batches(spark)
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents with no words or no id are kept."""
    use_small_batches(spark)
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`, if present, for changed texts. No rows are dropped."""
    original_text_col = temp_column_name()
    redacted_df = jobs.train_secret_scanner(docs).redact(
        docs.withColumn(original_text_col, col("text"))
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn(
            "n_chars", expr(f"if(text <=> {original_text_col}, n_chars, length(text))")
        )
    return redacted_df.drop(original_text_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match each source's weight, preserving ids. Documents with no words are dropped."""
    return jobs.build_weighted_mix(docs).resample(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its verified SentencePiece token ids. Null text yields null ids."""
    use_small_batches(spark)
    return jobs.load_piece_codec(spark).encode(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = repartition_if_small(
            materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        )
    return STAGES[-1][1](spark, docs, sf_dir)
