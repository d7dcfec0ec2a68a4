"""Load and audit manually curated correction rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geoconflate.storage.scratch import materialize


@dataclass(frozen=True)
class Rules:
    """A table of curated rules with one view per rule kind."""

    table: DataFrame

    def _of_kind(self, kind: str, *columns: str) -> DataFrame:
        return self.table.filter(f"kind = '{kind}'").selectExpr(*columns)

    @property
    def blocks(self) -> DataFrame:
        """Blocklist of known bad addresses: distinct (street, number, district)."""
        return self._of_kind("block", "street", "number", "district").distinct()

    @property
    def overrides(self) -> DataFrame:
        """Overrides that assign a street to another district: distinct (street, district, district_ref)."""
        rules = self._of_kind("override", "street", "district", "district_ref")
        return rules.filter("district_ref IS NOT NULL").distinct()

    @property
    def aliases(self) -> DataFrame:
        """Mappings from a street's register spelling to its address spelling: distinct (old_name, street)."""
        return self._of_kind("alias", "old_name", "street").dropna().distinct()

    @property
    def exclusions(self) -> DataFrame:
        """Register names that must not match at a given edit distance: distinct (old_name, distance)."""
        return self._of_kind("exclude", "old_name", "distance").distinct()

    @property
    def fixes(self) -> DataFrame:
        """One correction per misspelled new name: (name, fixed_name). Conflicts resolve to the minimum fixed_name."""
        rules = self._of_kind("fix", "new_name AS name", "fixed_name")
        return rules.groupBy("name").agg(expr("min(fixed_name) AS fixed_name"))

    @property
    def additions(self) -> DataFrame:
        """Renames missing from the registers: (district, old_name, name), including duplicates."""
        return self._of_kind("add", "district", "old_name", "new_name AS name").dropna(
            subset=["old_name", "name"]
        )


def audit_rules(
    rules: Rules, addresses: DataFrame, register: DataFrame, renames: DataFrame
) -> DataFrame:
    """Return each distinct rule with its row count (`copies`) and a `status`: invalid, no_target, stale or ok.

    A rule is stale if the value it references no longer appears in the addresses, in the flat `register`
    (for a fix) or in the prepared `renames` (for an alias or an exclusion).
    """
    columns = rules.table.columns
    distinct_rules = materialize(
        rules.table.groupBy(*columns).agg(expr("count(*) AS copies"))
    )
    houses = materialize(
        addresses.join(distinct_rules, "street", "left_semi")
        .select("street", "number")
        .distinct()
    )
    lookups_by_flag = {
        "has_house": houses,
        "has_street": houses.select("street"),
        "has_old_name": renames.select("old_name"),
        "has_new_name": register.selectExpr("name AS new_name"),
    }
    for flag, lookup in lookups_by_flag.items():
        distinct_rules = distinct_rules.join(
            lookup.distinct().selectExpr("*", f"true AS {flag}"), lookup.columns, "left"
        )
    is_valid_sql = """
        CASE kind WHEN 'block' THEN street != '' AND number != ''
                  WHEN 'override' THEN street != '' AND district != '' AND district_ref != ''
                  WHEN 'alias' THEN old_name != ''
                  WHEN 'exclude' THEN old_name != '' AND distance IN (1, 2)
                  WHEN 'fix' THEN new_name != '' AND fixed_name != ''
                  WHEN 'add' THEN old_name != '' AND new_name != '' END
    """
    is_current_sql = """
        CASE kind WHEN 'block' THEN has_house
                  WHEN 'override' THEN has_street
                  WHEN 'alias' THEN has_street AND has_old_name
                  WHEN 'exclude' THEN has_old_name
                  WHEN 'fix' THEN has_new_name
                  ELSE true END
    """
    status_sql = f"""
        CASE WHEN ({is_valid_sql}) IS NOT TRUE THEN 'invalid'
             WHEN kind = 'alias' AND coalesce(street, '') = '' THEN 'no_target'
             WHEN ({is_current_sql}) IS NOT TRUE THEN 'stale'
             ELSE 'ok' END AS status
    """
    return distinct_rules.selectExpr(*columns, "copies", status_sql)
