"""The conflation dataflow, from raw inputs to the gazetteer, as a graph of named stages."""

from collections import ChainMap, defaultdict
from collections.abc import Callable, Mapping
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from geoconflate.conventions import DEFAULT_CONVENTIONS, Conventions
from geoconflate.operators import (
    districts,
    gazetteer,
    homonyms,
    matching,
    quality,
    renames,
    street_names,
)
from geoconflate.operators.joins import is_broadcastable
from geoconflate.operators.key_filter import needs_bloom_filter
from geoconflate.operators.polygons import PolygonIndex
from geoconflate.operators.rules import Rules
from geoconflate.session import run_in_parallel
from geoconflate.sources.registers import parse_registers
from geoconflate.sources.tables import Tables
from geoconflate.storage.output import Output
from geoconflate.storage.scratch import materialize

INPUT_TABLES = (
    "addresses",
    "boundaries",
    "rename_registers",
    "curated_rules",
    "map_ways",
    "map_relations",
)

StageStore = Callable[[str, Callable[[], DataFrame]], DataFrame]


def keep_shared_stages(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """The default stage store: stages that several others read become scratch tables, the rest stay lazy."""
    shared = ("renames", "located", "rejected", "homonyms", "matches")
    return materialize(compute()) if name in shared else compute()


def _once(compute: Callable) -> property:
    """A property that is computed at most once, also when branches of the dataflow ask for it side by side."""

    @wraps(compute)
    def value(self: "Conflation"):
        with self._locks[compute.__name__]:
            if compute.__name__ not in self._values:
                self._values[compute.__name__] = compute(self)
        return self._values[compute.__name__]

    return property(value)


def _stage(compute: Callable[["Conflation"], DataFrame]) -> property:
    """A property whose value the stage store may keep, or may have kept from an earlier run."""
    return _once(
        wraps(compute)(
            lambda self: self._store(compute.__name__, lambda: compute(self))
        )
    )


class Conflation:
    """The stages over `inputs`, which holds the `INPUT_TABLES` by name. Reading one runs just what it needs.

    Per address:  located -> rejected -> clean -> updated -> houses -> gazetteer
    Per street:   homonyms -> labels -> keys -> matches -> renamed_labels -> streets, dictionary

    Whatever can be decided per street is, and reaches the addresses in one join at `updated`.
    """

    def __init__(
        self,
        inputs: Mapping[str, DataFrame],
        store: StageStore = keep_shared_stages,
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ):
        self.inputs = inputs
        self.conventions = conventions
        self._store = store
        self._values, self._locks = {}, defaultdict(Lock)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        output: Output | None = None,
        *saved: str,
    ) -> "Conflation":
        """The conflation of the tables in a data folder. The `saved` stages become tables in `output`."""

        def store(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
            return (
                output.save(name, compute())
                if name in saved
                else keep_shared_stages(name, compute)
            )

        return cls(Tables(spark, data_dir), store, conventions)

    def derive(
        self, addresses: DataFrame | None = None, **stages: DataFrame
    ) -> "Conflation":
        """A conflation of other addresses, or one that goes on from the given stages.

        It shares this one's stages that do not depend on addresses.
        """
        inputs = (
            self.inputs
            if addresses is None
            else ChainMap({"addresses": addresses}, self.inputs)
        )
        derived = Conflation(inputs, conventions=self.conventions)
        derived._values.update(
            districts=self.districts,
            renames=self.renames,
            map_names=self.map_names,
            **stages,
        )
        return derived

    @_once
    def rules(self) -> Rules:
        """The curated rules."""
        return Rules(self.inputs["curated_rules"])

    @_once
    def districts(self) -> PolygonIndex:
        """The district polygons, ready for joins."""
        return districts.build_district_index(
            self.inputs["boundaries"], self.conventions.district_level
        )

    @_once
    def register(self) -> DataFrame:
        """The registers' entries with their names spelt out."""
        parsed = parse_registers(self.inputs["rename_registers"], self.conventions)
        return renames.compose_names(parsed.entries, self.conventions)

    @_stage
    def renames(self) -> DataFrame:
        """The renamings, cleaned and completed by the rules."""
        return renames.prepare_renames(self.register, self.rules, self.conventions)

    @_stage
    def map_names(self) -> DataFrame:
        """The street names on the map."""
        return street_names.extract_map_street_names(
            self.inputs["map_ways"], self.inputs["map_relations"]
        )

    @_stage
    def located(self) -> DataFrame:
        """The complete addresses, once for each district that covers them."""
        return districts.assign_districts(self.inputs["addresses"], self.districts)

    @_stage
    def rejected(self) -> DataFrame:
        """The duplicated and blocked addresses."""
        return quality.find_rejected_addresses(
            self.located, self.inputs["addresses"], self.rules.blocks
        )

    @_once
    def clean(self) -> DataFrame:
        """The located addresses that were not rejected. Stored if finding them again would shuffle them all."""
        clean = quality.drop_rejected(self.located, self.rejected)
        return (
            clean
            if is_broadcastable(self.rejected) or needs_bloom_filter(self.rejected)
            else materialize(clean)
        )

    @_stage
    def homonyms(self) -> DataFrame:
        """The names that several streets share."""
        return homonyms.find_homonym_streets(self.clean)

    @_once
    def labels(self) -> DataFrame:
        """The qualifying district of each street in each district that it lies in."""
        return materialize(
            homonyms.build_street_labels(
                self.clean, self.homonyms, self.rules.overrides
            )
        )

    @_stage
    def qualified(self) -> DataFrame:
        """The clean addresses, with a district only where their street's name is shared."""
        return homonyms.add_qualifying_district(self.clean, self.labels)

    @_once
    def keys(self) -> DataFrame:
        """The distinct streets that renamings are matched against."""
        return homonyms.get_street_keys(self.labels)

    @_stage
    def matches(self) -> DataFrame:
        """Which street each renaming means."""
        prepared, keys = run_in_parallel(
            self.rules.table.sparkSession, lambda: self.renames, lambda: self.keys
        )
        return matching.match_cascade(prepared, keys, self.rules)

    @_once
    def renamed_labels(self) -> DataFrame:
        """The labels under their current street names."""
        return materialize(
            matching.rename_labels(matches=self.matches, labels=self.labels)
        )

    @_stage
    def updated(self) -> DataFrame:
        """The qualified addresses under their current street names."""
        return matching.apply_renames(
            renamed_labels=self.renamed_labels, clean=self.clean
        )

    @_stage
    def streets(self) -> DataFrame:
        """The current streets with all their other names."""
        return street_names.enrich_streets(
            self.renamed_labels, self.map_names, self.renames
        )

    @_once
    def dictionary(self) -> DataFrame:
        """One record of other names per street."""
        return street_names.select_best_names(
            self.renamed_labels, self.map_names, self.renames
        )

    @_once
    def houses(self) -> DataFrame:
        """The gazetteer in its flat form."""
        return gazetteer.build_gazetteer_houses(
            self.updated, self.dictionary, self.conventions, self.renamed_labels
        )

    @_stage
    def gazetteer(self) -> DataFrame:
        """The gazetteer's nested entries."""
        return gazetteer.nest_houses(self.houses)
