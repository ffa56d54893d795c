"""The tables one warehouse build works from: staging and dimensions.

A :class:`Build` is created either over input tables (every job recomputes
what it needs, lazily) or over a stored warehouse (the loads). Each table
is built at most once per :class:`Build` and shared by every job that uses
it; small lookup tables derived from dimensions are checked for size before
they are broadcast.
"""

from __future__ import annotations

import uuid
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huella import constants as K
from huella.operators.lookups import SectorResolver, code_set
from huella.session import checkpoint_dir
from huella.operators.nearest import province_candidates
from huella.plans import dimensions as D
from huella.schemas import INPUT_SCHEMAS
from huella.sources import staging as S
from huella.sources.inputs import Inputs
from huella.sources.sinks import writer


class Build:
    """Staging and dimensions for one build over ``inputs``.

    Dimensions and lookup tables are small; each is computed once and
    checkpointed to the cluster's checkpoint folder, so the fact plans that
    use them start from a short scan instead of re-deriving (and
    re-analysing) their whole lineage. On a cluster without a checkpoint folder
    that is an error.
    """

    def __init__(self, inputs: Inputs, materialize: bool = True):
        self.inputs = inputs
        self.spark: SparkSession = inputs.spark
        self._materialize = materialize
        if materialize:
            checkpoint_dir(self.spark)

    def small(self, df: DataFrame) -> DataFrame:
        """Compute a small table once and cut its lineage."""
        return df.checkpoint(eager=True) if self._materialize else df

    def stored(self, df: DataFrame, by_source: bool = True) -> DataFrame:
        """Compute a fact-sized table once, as Parquet (by source) in the checkpoint folder.

        Reports read the columns and sources they need of the stored table instead
        of recomputing the load; the folder is shared, so the table survives a lost
        executor.
        """
        if not self._materialize:
            return df
        path = f"{checkpoint_dir(self.spark).rstrip('/')}/settled-{uuid.uuid4().hex}"
        if by_source:
            (writer(df.hint("rebalance", "fuente_datos_codigo")).partitionBy("fuente_datos_codigo")
             .parquet(path))
        else:
            writer(df).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    # settled facts ---------------------------------------------------------------
    @cached_property
    def settled_emissions(self) -> DataFrame:
        """Fact rows and reject groups of the emissions load (see ``facts.settle``)."""
        from huella.plans import facts
        return self.stored(facts.settle(facts.observations(self)))

    @cached_property
    def emissions(self) -> DataFrame:
        """The emissions fact, natural keys."""
        from huella.plans import facts
        return facts.loaded(self.settled_emissions)

    @cached_property
    def readings(self) -> DataFrame:
        """Climate Trace readings by delivery (see ``sums.climate_trace_readings``)."""
        from huella.plans import sums
        return self.stored(sums.climate_trace_readings(self))

    @cached_property
    def summed_emissions(self) -> DataFrame:
        """The emissions fact with the readings of a grain added up, natural keys."""
        from huella.plans import sums
        return self.stored(sums.summed(sums.in_force(self.readings))
                           .unionByName(sums.summed(sums.edgar_readings(self)))
                           .unionByName(sums.annual_totals(self)))

    @cached_property
    def settled_activity(self) -> DataFrame:
        from huella.plans import facts
        return self.stored(facts.settle_activity(facts.activity_observations(self)))

    @cached_property
    def activity(self) -> DataFrame:
        """The activity fact, natural keys."""
        from huella.plans import facts
        from huella.schemas import ACTIVITY_COLUMNS
        return facts.loaded(self.settled_activity, ACTIVITY_COLUMNS)

    # staging (positions kept) ------------------------------------------------
    @cached_property
    def stg_ct(self) -> DataFrame:
        return S.stage_climate_trace(self.inputs.ct)

    #: Climate Trace rows with their period, place and sector, where they are stored.
    located_ct: DataFrame | None = None

    @cached_property
    def ct_members(self) -> DataFrame:
        """The periods and units of all Climate Trace rows, in one pass for both dimensions.
        The calendar and the unit codes in use bound their number."""
        return self.small(D.climate_trace_members(self.stg_ct))

    @cached_property
    def stg_edgar(self) -> DataFrame:
        return S.stage_edgar(self.inputs.edgar)

    @cached_property
    def stg_cw(self) -> DataFrame:
        return S.stage_climate_watch(self.inputs.cw)

    @cached_property
    def stg_fao(self) -> DataFrame:
        return S.stage_faostat(self.inputs.fao)

    @cached_property
    def stg_gadm(self) -> DataFrame:
        return S.stage_districts(self.inputs.gadm)

    @property
    def sector_map(self) -> DataFrame:
        return self.inputs.sector_map

    @property
    def unit_map(self) -> DataFrame:
        return self.inputs.unit_map

    # dimensions ----------------------------------------------------------------
    @cached_property
    def dim_time(self) -> DataFrame:
        return self.small(D.dim_time(self.ct_members, self.stg_edgar, self.stg_cw, self.stg_fao))

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self.small(D.dim_geography(self.stg_gadm))

    @cached_property
    def dim_sector(self) -> DataFrame:
        return self.small(D.dim_sector(self.sector_map))

    @cached_property
    def dim_unit(self) -> DataFrame:
        return self.small(D.dim_unit(self.unit_map, self.ct_members, self.stg_edgar, self.stg_cw,
                                     self.stg_fao))

    @cached_property
    def dim_emission_type(self) -> DataFrame:
        return self.small(D.dim_emission_type(self.stg_fao))

    @cached_property
    def dim_gas(self) -> DataFrame:
        return D.dim_gas(self.spark)

    @cached_property
    def dim_source(self) -> DataFrame:
        return D.dim_source(self.spark)

    # lookups ---------------------------------------------------------------------
    @cached_property
    def districts(self) -> DataFrame:
        """District members (code and 6-decimal point) of the place dimension."""
        return self.dim_geography.filter(
            (self.dim_geography["nivel_geografico"] == K.DISTRICT_LEVEL)).select(
            "codigo_ubigeo", "lat", "lon")

    @cached_property
    def province_candidates(self) -> DataFrame:
        return self.small(province_candidates(self.districts))

    @cached_property
    def sectors(self) -> SectorResolver:
        """Sector crosswalk resolution for every source classification."""
        return SectorResolver(self.sector_map, self.dim_sector, self.small)

    @cached_property
    def unit_codes(self) -> DataFrame:
        return code_set(self.dim_unit, "unidad_codigo")

    @cached_property
    def emission_type_codes(self) -> DataFrame:
        return code_set(self.dim_emission_type, "tipo_emision_codigo")


# What each session has built: builds by input folder and delivery limit, and
# warehouses holding one audited full and incremental load by input folder. Each
# entry keeps the state of the input files it was made from.
_BUILDS: WeakKeyDictionary[SparkSession, dict] = WeakKeyDictionary()


def input_state(spark: SparkSession, input_dir: str) -> frozenset:
    """Path, size and modification time of every file of the input tables."""
    tables = ",".join(INPUT_SCHEMAS)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{input_dir.rstrip('/')}/{{{tables}}}.parquet")
             .select("path", "length", F.unix_micros("modificationTime")))
    return frozenset(map(tuple, files.collect()))


def reused(spark: SparkSession, input_dir: str, what: object, make):
    """What ``make()`` returned for these inputs in this session; it is called again
    when an input file has changed since."""
    state = input_state(spark, input_dir)
    kept = _BUILDS.setdefault(spark, {})
    if (input_dir, what) not in kept or kept[input_dir, what][0] != state:
        kept[input_dir, what] = state, make()
    return kept[input_dir, what][1]


def build_from_inputs(spark: SparkSession, input_dir: str,
                      ct_max_load: int | None = None) -> Build:
    """The build over the input tables in ``input_dir`` for this session.

    Jobs run one after another share its dimensions, lookups and settled facts for
    as long as the input files stay the same.
    """
    return reused(spark, input_dir, ("build", ct_max_load),
                  lambda: Build(Inputs(spark, input_dir, ct_max_load)))


def forget_builds() -> None:
    """Drop the builds and audited load runs kept for reuse."""
    _BUILDS.clear()
