import random

from geoconflate.operators.titles import containment_join
from tests.support import assert_rows_equal, make_df, rows_in, shuffles_run


def test_containment_join_does_not_shuffle_titles_per_ngram(spark):
    rng = random.Random(5)
    titles = [rng.randbytes(25).hex() for _ in range(2000)]
    search_terms = {title[7:15] for title in titles[::40]} | {"absent"}
    needles_df = make_df(
        spark, "town string, needle string", [("T", term) for term in search_terms]
    )
    haystacks_df = make_df(
        spark, "town string, haystack string", [("T", title) for title in titles]
    )
    expected = [
        (term, title) for term in search_terms for title in titles if term in title
    ]
    with shuffles_run(spark) as shuffles:
        assert_rows_equal(
            containment_join(needles_df, haystacks_df, anywhere=True),
            expected,
            "needle",
            "haystack",
        )
    assert rows_in(shuffles) < 10 * len(titles)
