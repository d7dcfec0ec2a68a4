"""Tests for the scan volume and stage row counts of a full rebuild."""

from geoconflate.plans import database
from tests import town
from tests.support import (
    assert_matches_arrow_table,
    run_reference_query,
    reads_run,
    write_tables,
)
from tests.town import make_address


def test_rebuild_limits_address_table_scans(spark, tmp_path):
    row_count = 20_000
    filler_rows = [
        make_address(f"b{n}", "Long", str(n), 2, 2) for n in range(row_count)
    ]
    edge_case_rows = [make_address(None, "Pine", "8", 3, 2)] * 2 + [
        make_address("h04", "Mill", "9", 3, 1),
        make_address("h10", "", "1", 6, 3),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        **{
            **town.TABLES,
            "addresses": town.TABLES["addresses"] + filler_rows + edge_case_rows,
        },
    )
    with reads_run(spark) as rows_read:
        counts_df = database.rebuild_address_database(
            spark, input_dir, str(tmp_path / "out")
        )
        assert_matches_arrow_table(
            counts_df, run_reference_query(input_dir, "rebuild_address_database")
        )
    assert sum(rows_read) < 15 * row_count


def test_empty_stages_report_zero_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", boundaries=town.TABLES["boundaries"])
    counts_df = database.rebuild_address_database(
        spark, input_dir, str(tmp_path / "out")
    )
    assert counts_df.dtypes == [("stage", "string"), ("row_count", "bigint")]
    assert dict(counts_df.collect()) == dict.fromkeys(database.STAGES, 0)
