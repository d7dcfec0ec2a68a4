"""Job entry points that run each corpus operator on a full table in a data directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, size

from geoconflate.llm import hard_negatives, main_text, minhash, mixing, quality
from geoconflate.llm.alignment import LinkStatistics, TokenAligner
from geoconflate.llm.chat import ChatLog
from geoconflate.llm.corpus import assign_fold, read_table, words
from geoconflate.llm.embedding_dedup import find_near_duplicate_vectors
from geoconflate.llm.language import CentroidTrainer
from geoconflate.llm.pieces import PieceCodec
from geoconflate.llm.randomness import RandomnessModel, build_labelled_samples
from geoconflate.llm.secret_scan import BASE_PATTERNS, SecretScanner, span_list
from geoconflate.llm.substring_dedup import RepeatedPassages
from geoconflate.llm.toxicity import LexiconTrainer, ToxicityModel
from geoconflate.llm.vocabularies import BytePairVocabulary, SentencePieceVocabulary

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_PAIR_FILE = "byte_bpe_50k.json"


def build_weighted_mix(documents: DataFrame) -> mixing.Mix:
    """Build a data mix sized by word count, assigning `SOURCE_WEIGHTS` to the sources round-robin."""
    word_counts = mixing.compute_word_counts(documents)
    return mixing.Mix(
        word_counts, mixing.assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    )


def load_piece_codec(spark: SparkSession, model_path: str | None = None) -> PieceCodec:
    """Load a SentencePiece codec from `model_path`, defaulting to `PIECE_MODEL_FILE` in the local TOKENIZER_DIR."""
    return (
        PieceCodec.load(spark, model_path)
        if model_path
        else PieceCodec(_read_tokenizer_file(PIECE_MODEL_FILE))
    )


def load_token_aligner(tokenizer_dir: str | None = None) -> TokenAligner:
    """Load an aligner for `BYTE_PAIR_FILE` and `PIECE_MODEL_FILE` from a local directory (default: TOKENIZER_DIR)."""
    bpe_json, sp_model = (
        _read_tokenizer_file(name, tokenizer_dir)
        for name in (BYTE_PAIR_FILE, PIECE_MODEL_FILE)
    )
    return TokenAligner(
        BytePairVocabulary(bpe_json.decode()), SentencePieceVocabulary(sp_model)
    )


def _read_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Say where {name} lies, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name).read_bytes()


def train_secret_scanner(documents: DataFrame) -> SecretScanner:
    """Build a secret scanner whose randomness model is trained on the languages in `documents`."""
    return SecretScanner(RandomnessModel.fit(build_labelled_samples(documents)))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in `data_dir`, holding out 25% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return LexiconTrainer().fit(read_table(spark, data_dir, "documents"), labels)


def _is_toxicity_holdout() -> Column:
    return assign_fold(col("doc_id"), 4).eqNullSafe(2)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words taken from each document."""
    return build_weighted_mix(read_table(spark, data_dir, "documents")).documents()


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share 75% of their five-word shingles, and keep one per cluster."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its host's failure rate."""
    assessed = quality.assess_document_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def encode_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids, verify them against the reference library, and decode them back."""
    return load_piece_codec(spark, model_path).encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def identify_languages(
    spark: SparkSession, data_dir: str, max_languages: int = 256
) -> DataFrame:
    """Predict each document's language from its text, using a centroid classifier trained with a 20% holdout.

    The model is broadcast and takes 0.75 MiB per language, so input with more than `max_languages` labels is rejected.
    """
    held_out = assign_fold(col("doc_id"), 5).eqNullSafe(0)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = CentroidTrainer(max_languages=max_languages).fit(
        documents.filter("NOT held_out")
    )
    return model.identify(documents.select("doc_id", "held_out", "text")).drop("text")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    classifier = main_text.BlockClassifier.fit(
        main_text.extract_labelled_blocks(main_text.load_example_pages(spark))
    )
    return classifier.extract(read_table(spark, data_dir, "pages"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping any that are a prefix of a longer conversation.

    Conversations with more than 1,000 turns are split into multiple rows, numbered by `part`.
    """
    return ChatLog(read_table(spark, data_dir, "conversations")).render()


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.9, and keep one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with per-kind counts and a digest of the base pattern matches."""
    documents = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [pattern.kind for pattern in BASE_PATTERNS]
    counts = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(span_list(filter_by_kind(*base_kinds)), 256).alias("base_sha256")
    scanned = train_secret_scanner(documents).scan(documents)
    return scanned.select(
        "doc_id", *counts, digest, span_list(col("secrets")).alias("spans")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "n_hits",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans seen earlier, and return each document's word counts and a digest of its remaining text."""
    cleaned = RepeatedPassages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).remove()
    return cleaned.withColumn("kept", words(col("text"))).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def build_hard_negative_triplets(embeddings: DataFrame) -> DataFrame:
    """Build triplets with every 50th id as an anchor, its top five positives, and three hard negatives per positive."""
    return hard_negatives.mine_hard_negatives(embeddings, col("vec_id") % 50 == 0)


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets from the labelled embeddings."""
    return build_hard_negative_triplets(read_table(spark, data_dir, "embeddings"))


def align_tokenizers(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens, and score the links corpus-wide."""
    aligned = load_token_aligner(tokenizer_dir).align(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    hashed = aligned.withColumn(
        "groups_sha256", expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")
    count_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return (
        LinkStatistics(hashed)
        .documents()
        .select("doc_id", *count_cols, "groups_sha256")
    )
