"""Corpus table schemas, loading and word tokenization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, lit, regexp_extract_all

from geoconflate.operators.joins import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, selecting only the columns declared in `SCHEMAS`."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return repartition_if_small(
        df.select(*(column.split()[0] for column in SCHEMAS[name].split(",")))
    )


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def assign_fold(identifier: Column, n_folds: int) -> Column:
    """Assign a deterministic fold in [0, `n_folds`) for holdout splits. Returns null for a null id."""
    return crc32(identifier.cast("string")) % n_folds
