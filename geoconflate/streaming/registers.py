"""Streaming job that matches incoming street rename registers against a static set of streets."""

from pyspark.sql import DataFrame

from geoconflate import schemas
from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.incremental.tables import AppendTable, CompactedTable
from geoconflate.operators.matching import (
    match_cascade,
    renamed_streets,
    build_street_signatures,
)
from geoconflate.operators.renames import compose_names, prepare_renames
from geoconflate.operators.rules import Rules
from geoconflate.session import run_in_parallel
from geoconflate.sources.registers import PROBLEM_SCHEMA, parse_registers
from geoconflate.storage.output import Output
from geoconflate.storage.scratch import materialize
from geoconflate.streaming.runner import StreamJob


class RenamedStreetsJob(StreamJob):
    """Maintains the new names of each street key from all documents received. Parse errors go to `problems`.

    The matches for an old name depend only on the renames with that old name. Each batch therefore rematches
    only the old names it contains, and rewrites only the streets they matched before or match now.
    """

    def __init__(
        self,
        output: Output,
        keys: DataFrame,
        rules: Rules,
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ):
        super().__init__(output)
        spark = output.spark
        self._keys = materialize(keys)
        self._rules = rules
        self._conventions = conventions
        self._signatures = build_street_signatures(self._keys)
        self.problems = AppendTable(spark, output.path("problems"), PROBLEM_SCHEMA)
        self._renames = CompactedTable(
            spark, output.path("renames"), schemas.RENAMES_SCHEMA
        )
        self._matches = self.keyed_table(
            "matches", schemas.MATCHES_SCHEMA, ["old_name"]
        )
        self._streets = self.keyed_table(
            "renamed_streets",
            "street string, district string, new_name string, method string",
            ["street"],
        )

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        parsed = parse_registers(batch_df, self._conventions)
        new_renames_df = prepare_renames(
            compose_names(parsed.entries, self._conventions),
            self._rules,
            self._conventions,
        )
        run_in_parallel(
            self.output.spark,
            lambda: self.problems.append(parsed.problems, batch),
            lambda: self._renames.append(new_renames_df.distinct(), batch),
        )

        new_renames_df = self._renames.read_batches([batch])
        old_names_df = materialize(new_renames_df.select("old_name").distinct())
        renames_df = new_renames_df.unionByName(
            self._renames.read(before=batch).join(old_names_df, "old_name", "left_semi")
        )
        self._matches.upsert(
            match_cascade(
                renames_df, self._keys, self._rules, self._signatures
            ).distinct(),
            batch=batch,
        )

        previous_matches_df = self._matches.read(before=batch)
        current_matches_df = self._matches.read(before=batch + 1)
        affected_matches_df = previous_matches_df.unionByName(current_matches_df).join(
            old_names_df, "old_name", "left_semi"
        )
        affected_streets_df = materialize(
            affected_matches_df.select("oa_name").dropna().distinct()
        )
        streets_df = renamed_streets(
            current_matches_df.join(affected_streets_df, "oa_name", "left_semi")
        )
        self._streets.upsert(
            streets_df, deleted=affected_streets_df.toDF("street"), batch=batch
        )

    def result(self) -> DataFrame:
        return self._streets.read()
