"""Street entries and their name search index, built for a single search or persisted for reuse.

The persisted index is partitioned by a hash of the town, so a search reads only the buckets of the queried towns.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from geoconflate import schemas
from geoconflate.operators.gazetteer import ENTRY_KEY, filter_searchable_entries
from geoconflate.operators.word_index import WordIndex
from geoconflate.session import run_in_parallel
from geoconflate.storage import files

# Scoring weight of a match in each name field.
NAME_WEIGHTS = {"name": 4, "name_ru": 2, "name_en": 2, "old_name": 2}

_MIN_BUCKETS = 16
_BYTES_PER_BUCKET = 256 * 1024**2

_INDEX_METADATA_FILE = "search_index.json"
_INDEX_TABLE_SCHEMAS = {
    "published_streets.parquet": schemas.TABLE_SCHEMAS["published_streets"],
    "street_words": "scope string, doc string, field string, word string",
    "street_vocabulary": "scope string, word string",
}


@dataclass(frozen=True)
class StreetIndex:
    """Searchable `entries` with a word index (`names`) over `fields`. `buckets` is set only for a persisted index."""

    entries: DataFrame
    names: WordIndex
    fields: tuple[str, ...]
    buckets: int | None = None

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        fields: Iterable[str] = NAME_WEIGHTS,
        towns: DataFrame | None = None,
    ) -> "StreetIndex":
        """Index `entries` (town, street_key, alt, h) in scratch tables, optionally restricted to `towns`."""
        entries = filter_searchable_entries(entries)
        selected = (
            entries
            if towns is None
            else entries.join(towns.select("town").distinct(), "town", "left_semi")
        )
        documents = selected.selectExpr("town AS scope", "street_key AS doc", "alt.*")
        return cls(entries, WordIndex.of(documents, fields), tuple(fields))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "StreetIndex | None":
        """Load the index from `folder`, or return None if it does not exist."""
        if not files.exists(spark, f"{folder}/{_INDEX_METADATA_FILE}"):
            return None
        metadata = json.loads(
            files.read_text(spark, f"{folder}/{_INDEX_METADATA_FILE}")
        )
        entries, words, vocabulary = (
            spark.read.schema(f"{schema}, {schemas.TOWN_BUCKET_COLUMN} int").parquet(
                f"{folder}/{name}"
            )
            for name, schema in _INDEX_TABLE_SCHEMAS.items()
        )
        word_index = WordIndex(
            words, vocabulary, metadata["longest_word"], metadata["largest_scope"]
        )
        return cls(entries, word_index, tuple(metadata["fields"]), metadata["buckets"])

    def write(self, folder: str, buckets: int | None = None) -> "StreetIndex":
        """Write the index, including the `published_streets` table, to `folder` and return the persisted index.

        The default bucket count scales with the input size. The bucket of a very large town is split across tasks.
        """
        spark = self.entries.sparkSession
        word_index = self.names
        buckets = buckets or max(
            _MIN_BUCKETS, files.get_input_bytes(self.entries) // _BYTES_PER_BUCKET
        )

        def write_table(name: str, df: DataFrame, town_column: str) -> None:
            bucketed = df.withColumn(
                schemas.TOWN_BUCKET_COLUMN, _town_bucket(town_column, buckets)
            )
            sorted_df = bucketed.hint(
                "rebalance", schemas.TOWN_BUCKET_COLUMN
            ).sortWithinPartitions(schemas.TOWN_BUCKET_COLUMN, town_column)
            sorted_df.write.partitionBy(schemas.TOWN_BUCKET_COLUMN).parquet(
                f"{folder}/{name}"
            )

        tables = zip(
            _INDEX_TABLE_SCHEMAS,
            (self.entries, word_index.words, word_index.vocabulary),
            ("town", "scope", "scope"),
        )
        run_in_parallel(spark, *(partial(write_table, *table) for table in tables))
        stats = {
            "buckets": buckets,
            "longest_word": word_index.longest_word,
            "largest_scope": word_index.largest_scope,
        }
        files.write_text(
            spark,
            f"{folder}/{_INDEX_METADATA_FILE}",
            json.dumps({"fields": self.fields, **stats}),
        )
        return self.read(spark, folder)

    def within(self, towns: DataFrame) -> "StreetIndex":
        """Restrict the index to what is needed to search `towns`. Partition pruning skips all other buckets."""
        tables = self.entries, self.names.words, self.names.vocabulary
        if self.buckets:
            bucket_ids = [
                bucket
                for (bucket,) in towns.select(_town_bucket("town", self.buckets))
                .distinct()
                .collect()
            ]
            tables = (
                table.filter(col(schemas.TOWN_BUCKET_COLUMN).isin(bucket_ids)).drop(
                    schemas.TOWN_BUCKET_COLUMN
                )
                for table in tables
            )
        entries, words, vocabulary = tables
        vocabulary = vocabulary.join(
            towns.selectExpr("town AS scope").distinct(), "scope", "left_semi"
        )
        return StreetIndex(
            entries,
            replace(self.names, words=words, vocabulary=vocabulary),
            self.fields,
        )

    def tokens(self) -> DataFrame:
        """Return one row per entry and distinct token, with the `fields` that contain it and their total weight."""
        presence_exprs = {field: f"bool_or(field = '{field}')" for field in self.fields}
        fields_sql = ", ".join(
            f"if({is_present}, '{field}', NULL)"
            for field, is_present in presence_exprs.items()
        )
        weight_sql = " + ".join(
            f"if({is_present}, {NAME_WEIGHTS[field]}, 0)"
            for field, is_present in presence_exprs.items()
        )
        postings = self.names.words.selectExpr(
            "scope AS town", "doc AS street_key", "word AS token", "field"
        )
        return postings.groupBy(*ENTRY_KEY, "token").agg(
            expr(f"array_compact(array({fields_sql})) AS fields"),
            expr(f"{weight_sql} AS weight"),
        )


def get_or_build_index(
    queries: DataFrame, streets: DataFrame | StreetIndex, fields: Iterable[str]
) -> StreetIndex:
    """Return an index for the towns in `queries`, pruning an existing index or building one from a DataFrame."""
    if not isinstance(streets, StreetIndex):
        return StreetIndex.of(streets, fields, queries)
    if set(fields) != set(streets.fields):
        raise ValueError(
            f"The index has the fields {streets.fields}, so a search must weigh just those."
        )
    return streets.within(queries)


def _town_bucket(town_column: str, buckets: int) -> Column:
    return pmod(xxhash64(town_column), lit(buckets)).cast("int")
