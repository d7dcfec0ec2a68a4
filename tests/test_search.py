import random
from functools import cache

import pyarrow as pa
import pytest

from geoconflate.operators import gazetteer, titles, word_index, word_trie
from geoconflate.operators.word_index import WordIndex
from geoconflate.plans import search
from geoconflate.sources.tables import Tables
from tests import brute_force, support
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    make_df,
    read_records,
    rows,
    write_tables,
)
from tests.town import TABLES as TOWN_TABLES


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic streets, queries and edge cases. The small alphabet makes near matches and ties common."""
    rng = random.Random(8)

    def random_words(max_words: int) -> str:
        return " ".join(
            "".join(rng.choices("аБвг1", k=rng.randint(1, 11)))
            for _ in range(rng.randint(1, max_words))
        )

    def random_houses() -> dict:
        numbers = [
            "0",
            "01",
            "1",
            "2",
            "10",
            "12",
            "12А",
            "1-2",
            "1/2",
            "112",
            "1212",
            "4294967295",
            "",
            "1\n",
        ]
        return {
            number: rng.choice([[rng.random(), 2.0], [1.0], None])
            for number in rng.sample(numbers, rng.randint(0, 9))
        }

    def random_alt_names() -> dict:
        return {
            "name": f"{random_words(2)} вулиця",
            **{
                name: rng.choice([None, "", random_words(2)])
                for name in ("name_ru", "name_en", "old_name")
            },
        }

    entries = [
        ("AAB"[i % 3], f"{random_words(2)} {i}", random_alt_names(), random_houses())
        for i in range(60)
    ]
    entries += [
        ("A", "no names", None, {"1": [1.0, 1.0]}),
        ("A", "", {"name_en": "вулиця"}, None),
        ("A", "a.b (c)", random_alt_names(), {}),
    ]
    texts = [
        f"{random_words(2)}{rng.choice(['', ' вулиця', ', 12', '-1 2', ' ВУЛ 12а'])}"
        for _ in range(80)
    ]
    texts += [
        None,
        "",
        " ,-\t",
        "вулиця вулиця",
        "1 1",
        "1",
        ".*",
        "ab c",
        "A.B (",
        random_words(60),
        entries[0][1],
        entries[0][1],
    ]
    queries = [(i, "A", text) for i, text in enumerate(texts)]
    queries += [(-1, None, "аб"), (-2, "unknown", "аб"), (-3, "B", "аб 1")]
    return write_tables(
        tmp_path_factory.mktemp("search"),
        published_streets=entries,
        search_queries=queries,
    )


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(spark, folder)


def vocabulary(spark, texts):
    """Return a DataFrame of query tokens and a WordIndex, both built from `texts`."""
    tokens_df = make_df(
        spark, "scope int, doc int, token string", [(1, 1, text) for text in texts]
    )
    return tokens_df.drop("doc"), WordIndex.of(tokens_df, ["token"])


@pytest.mark.parametrize(
    ("large_scope", "rows_per_trie"), [(10**6, None), (0, 10**6), (0, 70)]
)
def test_similar_words_matches_brute_force(
    spark, monkeypatch, large_scope, rows_per_trie
):
    monkeypatch.setattr(word_index, "LARGE_SCOPE", large_scope)
    monkeypatch.setattr(word_trie, "ROWS_PER_TRIE", rows_per_trie)
    rng = random.Random(9)
    texts = {"".join(rng.choices("a\0б😀", k=rng.randint(1, 14))) for _ in range(160)}
    for _ in range(120):
        letters = "cdefghijklmnopqrstuvw"[: rng.randint(4, 21)]
        texts.add(
            "".join(
                rng.choices([letter, "", "x", f"{letter}y"], [7, 1, 1, 1])[0]
                for letter in letters
            )
            or "z"
        )
    tokens_df, index = vocabulary(spark, texts)
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_rows_equal(
            index.similar_words(tokens_df),
            similar_pairs(frozenset(texts)),
            "token",
            "word",
            "similarity",
        )


@cache
def similar_pairs(texts):
    return [
        (token, word, score)
        for token in texts
        for word in texts
        if (score := brute_force.similarity(token, word))
    ]


def test_trie_search_prunes_most_false_candidates(spark, monkeypatch):
    rng = random.Random(10)
    texts = {
        "".join(rng.choices("aeiouklmnprstvz", k=rng.randint(5, 12)))
        for _ in range(3000)
    }
    tokens_df, index = vocabulary(spark, texts)
    substring_candidate_count = (
        index.candidates(tokens_df).filter("token != word").count()
    )
    monkeypatch.setattr(word_index, "LARGE_SCOPE", 0)
    assert (
        index.candidates(tokens_df).filter("token != word").count() * 8
        < substring_candidate_count
    )


@pytest.fixture
def town_with_searches(tmp_path):
    texts = [
        "freedom вулиця 10",
        "вулиця",
        "oak",
        "MILL 1",
        "8 march",
        "border border, 7-7",
        "",
        None,
    ]
    queries = [(query_id, None, text) for query_id, text in enumerate(texts)] + [
        (-1, "Town", "freedom")
    ]
    return write_tables(tmp_path, **TOWN_TABLES, search_queries=queries)


@pytest.mark.parametrize("source", ["small_data_dir", "town_with_searches"])
def test_country_wide_queries_use_rebuilt_gazetteer(spark, request, source):
    data_dir = request.getfixturevalue(source)
    houses_by_street = {}
    for house in run_reference_query(data_dir, "build_gazetteer").to_pylist():
        houses_by_street.setdefault(house["street_key"], []).append(house)
    expected = [
        (query["query_id"], rank, *place)
        for query in read_records(data_dir, "search_queries")
        if query["town"] is None
        for rank, place in enumerate(
            brute_force.geocode_country_wide(query["text"], houses_by_street), 1
        )
    ]
    assert expected
    assert_rows_equal(search.geocode_on_rebuilt_gazetteer(spark, data_dir), expected)


def test_ranks_results_without_click_data(spark, folder):
    ranked_df = search.learn_search_ranking(spark, folder)
    base_ranks = rows(
        run_reference_query(folder, "search_streets"), "query_id", "street_key", "rank"
    )
    assert_rows_equal(
        ranked_df.filter("probability BETWEEN 0 AND 1"),
        base_ranks,
        "query_id",
        "street_key",
        "base_rank",
    )


@pytest.mark.parametrize("anywhere", [False, True])
@pytest.mark.parametrize("case_sensitive", [False, True])
def test_title_filter_options(tables, folder, anywhere, case_sensitive):
    normalize_case = str if case_sensitive else str.lower
    matches = str.__contains__ if anywhere else str.startswith
    places_df = gazetteer.build_places(tables["published_streets"])
    town_titles = rows(places_df, "town", "title")
    expected = [
        (query["query_id"], title)
        for query in read_records(folder, "search_queries")
        if (
            query_text := "".join(
                c for c in query["text"] or "" if c not in titles.REGEX_METACHARACTERS
            )
        )
        for town, title in town_titles
        if town == query["town"]
        and matches(normalize_case(title), normalize_case(query_text))
    ]
    assert_rows_equal(
        titles.filter_titles(
            tables["search_queries"], places_df, anywhere, case_sensitive
        ),
        expected,
        "query_id",
        "title",
    )


def test_repair_merges_entries_and_prefers_uncorrupted_values(spark):
    # The encoding corruption is synthetic.
    corrupted = "P��rk"
    entries = [
        (
            "T",
            "Oak (Pаrk)",
            {"name": "Oak", "name_en": "intact", "district": "Pаrk"},
            {"1": None, "2": [2.0, 2.0]},
        ),
        (
            "T",
            f"Oak ({corrupted})",
            {"name": "Oak", "district": corrupted},
            {"1": [9.0, 9.0], "3": [3.0, 3.0]},
        ),
        ("T", "nameless", {"district": corrupted * 2}, {}),
        ("T", "bare", None, None),
    ]
    houses = [("1", None), ("2", [2.0, 2.0]), ("3", [3.0, 3.0])]
    expected = [
        ("T", "Oak (Pаrk)", ("Oak", None, "intact", None, "Pаrk"), houses, 2, 1),
        ("T", "nameless", (None, None, None, None, f"Pаrk{corrupted}"), [], 1, 1),
        ("T", "bare", None, None, 1, 0),
    ]
    assert_rows_equal(
        gazetteer.repair_street_keys(make_df(spark, "published_streets", entries)),
        expected,
    )
