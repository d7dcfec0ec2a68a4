import random

from geoconflate.learning import street_matcher
from tests.brute_force import levenshtein
from tests.support import assert_rows_equal, make_df, plans_run


def test_edit_distance_baseline_matches_brute_force_and_uses_semi_join(spark):
    rng = random.Random(3)

    def random_word() -> str:
        return "".join(rng.choices("abcdefі😀", k=rng.randint(1, 6)))

    streets = sorted({f"{random_word()} {random_word()} st" for _ in range(250)})
    name_templates = ["{1} {0} {2}", "im. {0} {1} {2}", "{0} {2}", "{0} {1} {2}", "{1}"]
    labels = [
        (template.format(*street.split()), street)
        for template in name_templates
        for street in rng.sample(streets, 16)
    ]
    nearest_street_by_name = {
        name: min(streets, key=lambda street: (levenshtein(name, street), street))
        for name, _ in labels
    }
    expected = [
        (name,)
        for name, street in nearest_street_by_name.items()
        if (name, street) not in labels
    ]
    input_dfs = make_df(spark, "old_name string, street string", labels), make_df(
        spark, "street string", zip(streets)
    )
    with plans_run(spark) as plans:
        assert_rows_equal(
            street_matcher._find_edit_distance_errors(*input_dfs), expected, "old_name"
        )
    assert 0 < len(expected) < len(nearest_street_by_name)
    assert "LeftSemi" in plans[0]
