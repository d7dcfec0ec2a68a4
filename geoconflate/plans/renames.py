"""Jobs that parse the rename registers, match renames to streets and produce reports for manual curation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from geoconflate import schemas
from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.learning import street_matcher
from geoconflate.operators import match_reports, matching, renames, rules
from geoconflate.plans.conflation import Conflation
from geoconflate.session import run_in_parallel
from geoconflate.sources.csv_files import read_csv, write_csv
from geoconflate.sources.registers import parse_registers
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import new_version


def register_to_renames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Flatten the JSON registers into the `renames_csv` directory, writing skipped records to `register_problems`."""
    with new_version(spark, out_dir) as output:
        parsed = parse_registers(
            Tables(spark, data_dir)["rename_registers"], conventions
        )
        run_in_parallel(
            spark,
            lambda: write_csv(
                renames.compose_names(parsed.entries, conventions),
                output.path("renames_csv"),
            ),
            lambda: output.save("register_problems", parsed.problems),
        )
        return read_csv(spark, output.path("renames_csv"), schemas.RENAMES_SCHEMA)


def register_problems(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Count invalid register documents, areas and items by publisher and problem type."""
    documents = Tables(spark, data_dir)["rename_registers"]
    problems = parse_registers(documents, conventions).problems.join(
        documents, "doc_id"
    )
    return (
        problems.groupBy("publisher", "problem")
        .count()
        .withColumnRenamed("count", "problem_count")
    )


def prepare_renames(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Normalize the registers' renames for matching against the addresses, and add the missing renames."""
    build = Conflation.over(spark, data_dir, conventions)
    return renames.prepare_renames(build.register, build.rules, conventions)


def resolve_rename_chains(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Resolve rename chains to each street's latest name, flagging cycles and conflicts."""
    return renames.resolve_chains(prepare_renames(spark, data_dir, conventions))


def match_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Match renames to streets by exact name, edit distance of 1 or 2, or alias, and write the `matches` table."""
    with new_version(spark, out_dir) as output:
        return Conflation.over(spark, data_dir, conventions, output, "matches").matches


def unapplied_renames(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """List renames that had no effect in their own district."""
    build = Conflation.over(spark, data_dir, conventions)
    return match_reports.unapplied_renames(build.matches, build.renames)


def rename_coverage(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Count the renames resolved by each matching pass, per district."""
    build = Conflation.over(spark, data_dir, conventions)
    return match_reports.rename_coverage(build.matches, build.renames)


def match_conflicts(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find streets matched to multiple new names, whose addresses would be duplicated under each name."""
    build = Conflation.over(spark, data_dir, conventions)
    return match_reports.match_conflicts(build.matches, build.keys)


def merged_streets(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find distinct streets that map to the same name, and the resulting house number collisions."""
    return match_reports.merged_streets(
        Conflation.over(spark, data_dir, conventions).updated
    )


def edit_distance_candidates(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """List all (old name, street) pairs with an edit distance of 1 or 2, to review for false positives."""
    build = Conflation.over(spark, data_dir, conventions)
    return match_reports.find_edit_distance_candidates(
        build.renames, build.inputs["addresses"], build.rules.exclusions
    )


def approx_name_candidates(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Find (old name, street) pairs with high trigram similarity, to catch reordered words that edit distance misses."""
    prepared_renames = prepare_renames(spark, data_dir, conventions)
    return match_reports.find_trigram_candidates(
        prepared_renames, Tables(spark, data_dir)["addresses"]
    )


def suggest_aliases(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Propose alias rules for unmatched names that differ from a local street by word order or extra words."""
    build = Conflation.over(spark, data_dir, conventions)
    return match_reports.suggest_aliases(build.matches, build.renames, build.clean)


def audit_curated_rules(
    spark: SparkSession, data_dir: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Audit the curated rules for duplicates, blank values and subjects that no longer appear in the data."""
    build = Conflation.over(spark, data_dir, conventions)
    return rules.audit_rules(
        build.rules, build.inputs["addresses"], build.register, build.renames
    )


def learn_street_matcher(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Train a model on the curated aliases to match name variants to streets, and return held-out predictions.

    Writes `model`, trained on all aliases, and `report`, which compares held-out accuracy to an edit distance baseline.
    """
    tables = Tables(spark, data_dir)
    aliases = rules.Rules(tables["curated_rules"]).aliases
    with new_version(spark, out_dir) as output:
        return street_matcher.train(
            aliases, tables["addresses"], conventions.type_words.values()
        ).save(output)


def predict_aliases(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = 0.25,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Predict a street for each unmatched register name, using a model trained on the curated aliases.

    Candidates are limited to districts where the register lists the name. `street` is null below `min_confidence`.
    """
    build = Conflation.over(spark, data_dir, conventions)
    type_words = conventions.type_words.values()
    fit_model = partial(
        street_matcher.fit, build.rules.aliases, build.inputs["addresses"], type_words
    )
    model, matches = run_in_parallel(spark, fit_model, lambda: build.matches)
    unmatched = build.renames.join(
        matches.filter(f"method = '{matching.UNMATCHED}'"), "old_name", "left_semi"
    )
    predictions = street_matcher.predict(
        model, unmatched, build.clean, "district", type_words
    )
    return predictions.withColumn(
        "street", when(col("confidence") >= min_confidence, col("street"))
    )
