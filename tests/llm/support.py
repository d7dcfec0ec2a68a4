"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from geoconflate.llm.corpus import SCHEMAS, WORD_PATTERN
from tests import brute_force
from tests.support import make_arrow_table, make_df

PYTHON_OPERATORS = re.compile("Python|Pandas|Arrow")
ALL_PAIRS_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin")


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, SCHEMAS["documents"], records)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output and temporary columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd. name")})


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu ran ste vo"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def get_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    return {
        node: min(component)
        for component in brute_force.components(set(nodes), list(edges))
        for node in component
    }


def exact_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    """Cluster near-duplicates by exact Jaccard similarity, comparing every pair of documents that share a shingle."""
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    docs_by_shingle = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, docs_by_shingle.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in get_component_ids(shingle_sets, edges).items()
    ]
