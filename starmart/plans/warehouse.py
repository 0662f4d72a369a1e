"""The revenue and trade warehouse: three stars sharing calendar and municipality.

`Warehouse` bundles the nine tables as DataFrames.  It is either defined
lazily over the raw tables (`Warehouse.from_raw`), so a query builds only
what it reads, or loaded from a stored build (`Warehouse.load`).

`build_warehouse` stores a build: dimensions first, then facts partitioned by
year, with the revenue lines that did not resolve beside them.  Each build has
a folder of its own with a manifest that records every stored table.  The folder is marked complete only after the last table, so
a stopped build is never mistaken for a finished one, readers keep seeing
the previous complete build, and a rerun resumes where the stopped one left
off.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.sources.parquet import balanced_partitions, write_new_table, write_outcomes
from starmart.sources.tables import RAW_TABLE_NAMES, RawTables
from starmart.workspace import create_once, exists, fresh_folder

DIMENSIONS = ("dim_calendar", "dim_municipality", "dim_country", "dim_product", "dim_revenue_type",
              "dim_funding_source")
FACTS = ("fact_revenue", "fact_import", "fact_export")
TABLES = DIMENSIONS + FACTS
#: Revenue lines that the fact load set aside, stored beside the facts.
REJECTS = "revenue_rejects"
#: Distinct texts of the revenue lines, from which two dimensions are made.
TEXTS = "revenue_texts"

MANIFEST = "_manifest"
COMPLETE, FAILED, INPUTS, RELEASED = "_complete", "_failed", "_inputs", "_released"
CLAIMS = "_claims"
MANIFEST_SCHEMA = "build string, table_name string, row_count bigint, stored_at string, path string, replaces boolean"


def _stored_lookup(dim: DataFrame) -> DataFrame:
    """A joined dimension written and read back: the planner takes a join for far larger than it is."""
    path = fresh_folder(dim.sparkSession, "lookup")
    write_new_table(dim, path)
    return dim.sparkSession.read.schema(dim.schema).parquet(path)


class DimensionKeyError(ValueError):
    """A dimension holds a natural key more than once; lookups would multiply facts."""


class Warehouse:
    """The nine warehouse tables, lazily built from raw tables or loaded from storage."""

    def __init__(self, spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]],
                 feed_state: str | None = None, raw: RawTables | None = None):
        self.spark = spark
        self._loaders = loaders
        self._tables: dict[str, DataFrame] = {}
        self._feed_state = feed_state
        self.raw = raw

    # -- construction -------------------------------------------------
    @classmethod
    def from_raw(cls, raw: RawTables, feed_state: str | None = None) -> Warehouse:
        wh = cls(raw.spark, {}, feed_state=feed_state, raw=raw)
        wh._loaders = {
            "dim_calendar": lambda: dims.dim_calendar(raw.spark),
            "dim_municipality": lambda: _stored_lookup(dims.dim_municipality(raw.states, raw.municipalities)),
            "dim_country": lambda: dims.dim_country(raw.countries),
            "dim_product": lambda: dims.dim_product(raw.products_sh),
            "dim_revenue_type": lambda: dims.dim_revenue_type(raw.revenue_lines),
            "dim_funding_source": lambda: dims.dim_funding_source(raw.revenue_lines),
            "fact_revenue": lambda: facts.revenue_fact_rows(wh.resolved_revenue),
            "fact_import": lambda: facts.trade_fact_rows(wh.resolved_trade("import")),
            "fact_export": lambda: facts.trade_fact_rows(wh.resolved_trade("export")),
        }
        return wh

    @classmethod
    def load(cls, spark: SparkSession, folder: str, feed_state: str | None = None) -> Warehouse:
        """Open a stored build (see `build_warehouse`); tables are read where its manifest records them.

        Without `feed_state`, it is the one that the build was made for.
        """
        schemas = {"fact_revenue": facts.FACT_REVENUE_SCHEMA, "fact_import": facts.FACT_TRADE_SCHEMA,
                   "fact_export": facts.FACT_TRADE_SCHEMA,  # a fact without rows has no file to tell it
                   REJECTS: facts.REVENUE_REJECT_SCHEMA}

        def read(name: str, paths: list[str]) -> DataFrame:
            reader = spark.read.schema(schemas[name]) if name in schemas else spark.read
            rows = reduce(DataFrame.unionByName, map(reader.parquet, paths))
            return rows.drop("year") if name == REJECTS else rows

        loaders = {name: (lambda n=name, p=paths: read(n, p)) for name, paths in stored_table_paths(spark, folder).items()}
        if feed_state is None:
            made_for = _read_manifest(spark, folder).where(F.col("table_name") == INPUTS).first()
            feed_state = made_for["path"].split(":")[0] if made_for else None
        return cls(spark, loaders, feed_state=feed_state)

    # -- tables ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._loaders[name]()
        return self._tables[name]

    dim_calendar = property(lambda self: self.table("dim_calendar"))
    dim_municipality = property(lambda self: self.table("dim_municipality"))
    dim_country = property(lambda self: self.table("dim_country"))
    dim_product = property(lambda self: self.table("dim_product"))
    dim_revenue_type = property(lambda self: self.table("dim_revenue_type"))
    dim_funding_source = property(lambda self: self.table("dim_funding_source"))
    fact_revenue = property(lambda self: self.table("fact_revenue"))
    fact_import = property(lambda self: self.table("fact_import"))
    fact_export = property(lambda self: self.table("fact_export"))

    @property
    def stored(self) -> bool:
        """True for a warehouse loaded from a stored build."""
        return self.raw is None

    def fact_trade(self, flow: str) -> DataFrame:
        return self.fact_import if flow == "import" else self.fact_export

    # -- parameters ------------------------------------------------
    @property
    def feed_state(self) -> str:
        """State of the revenue feed: given, or the state whose names the feed's lines match most."""
        if self._feed_state is None:
            if self.raw is None:
                raise ValueError("feed_state must be given for a stored warehouse")
            self._feed_state = self.feed_profile["feed_state"]
        return self._feed_state

    @cached_property
    def feed_profile(self) -> dict:
        """Feed state and its busiest municipality, from one aggregate over the revenue lines."""
        raw = self._need_raw()
        return feed_profile(raw.revenue_lines, raw.municipalities, self._feed_state)

    # -- resolved raw lines (lazy builds only) ----------------------------
    def _need_raw(self) -> RawTables:
        if self.raw is None:
            raise ValueError("resolved raw lines are only available for a warehouse built from raw tables")
        return self.raw

    @cached_property
    def revenue_municipality_lookup(self) -> DataFrame:
        return dims.revenue_municipality_lookup(self.dim_municipality, self.feed_state)

    @cached_property
    def stored_municipality_lookup(self) -> DataFrame:
        """`revenue_municipality_lookup` stored, for streams: each of their batches would work it out again."""
        return _stored_lookup(self.revenue_municipality_lookup)

    @cached_property
    def resolved_revenue(self) -> DataFrame:
        raw = self._need_raw()
        return facts.resolve_revenue_lines(raw.revenue_lines, self.revenue_municipality_lookup)

    @cached_property
    def revenue_rejects(self) -> DataFrame:
        return facts.revenue_reject_rows(self.resolved_revenue)

    def resolved_trade(self, flow: str) -> DataFrame:
        raw = self._need_raw()
        key = f"resolved_{flow}"
        if key not in self._tables:
            self._tables[key] = facts.resolve_trade_lines(raw.trade(flow), self.dim_product, self.dim_country,
                                                          self.dim_municipality)
        return self._tables[key]


def feed_profile(revenue_lines: DataFrame, municipalities: DataFrame, feed_state: str | None = None) -> dict:
    """The feed state and its busiest municipality, in one job.

    Lines are counted per municipality name first (a map-side combined
    aggregate), so only distinct names meet the municipality list; per state
    this gives the lines its names match and the municipality with the most
    lines (lowest code on ties).  The feed state is the given one, or the
    state with the most matched lines.  Returns `feed_state`,
    `municipality_name` and `state_code`.
    """
    per_name = revenue_lines.groupBy("ds_municipio").agg(F.count(F.lit(1)).alias("lines"))
    names = municipalities.select(F.col("no_mun_min").alias("ds_municipio"), "sg_uf", "no_mun", "co_mun_geo")
    per_state = (per_name.join(names, "ds_municipio").groupBy("sg_uf").agg(
        F.sum("lines").alias("lines"),
        F.min_by(F.struct("no_mun", "co_mun_geo"), F.struct((-F.col("lines")).alias("l"), "co_mun_geo")).alias("top")))
    if feed_state is not None:
        per_state = per_state.where(F.col("sg_uf") == F.lit(feed_state))
    best = per_state.orderBy(F.desc("lines"), "sg_uf").first()
    if best is None:
        raise ValueError("no revenue line names a municipality of the feed state; give the parameters explicitly")
    return {"feed_state": best["sg_uf"], "municipality_name": best["top"]["no_mun"], "state_code": best["sg_uf"]}


def infer_feed_state(revenue_lines: DataFrame, municipalities: DataFrame) -> str:
    """The state whose municipality display names match the most revenue lines."""
    return feed_profile(revenue_lines, municipalities)["feed_state"]


def busiest_feed_municipality(wh: Warehouse, state: str | None = None) -> tuple[str, str]:
    """(municipality_name, state_code) of the municipality with the most revenue lines, of `state` if that is given.

    A stored warehouse only has the lines that were loaded.
    """
    if wh.stored:
        top = (wh.fact_revenue.groupBy("municipality_key").count().join(wh.dim_municipality, "municipality_key")
               .where(F.lit(True) if state is None else F.col("state_code") == F.lit(state))
               .orderBy(F.desc("count"), "municipality_code").first())
        if top is None:
            raise ValueError("the stored warehouse has no such revenue; give the municipality and its state")
        return top["municipality_name"], top["state_code"]
    profile = feed_profile(wh.raw.revenue_lines, wh.raw.municipalities, state) if state else wh.feed_profile
    return profile["municipality_name"], profile["state_code"]


# -- storing builds ---------------------------------------------------------

def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of one build's manifest, or with a wildcard in `folder` of several; none if there is no manifest."""
    path = f"{folder.rstrip('/')}/{MANIFEST}"
    if exists(spark, path):
        return spark.read.schema(MANIFEST_SCHEMA).json(path)
    return spark.range(0).select(F.from_json(F.lit(None).cast("string"), MANIFEST_SCHEMA).alias("x")).select("x.*")


def record_parts(spark: SparkSession, folder: str, parts: list[tuple[str, int, str | None, bool]]) -> None:
    """Add (table, rows, path, replaces) entries to the manifest as one file: either all of them count or none."""
    names = [x.split()[0] for x in MANIFEST_SCHEMA.split(", ")]
    rows = [(folder, name, int(count), _now(), path, replaces) for name, count, path, replaces in parts]
    entries = F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(names, row))) for row in rows))
    spark.range(1).coalesce(1).select(F.inline(entries)).write.mode("append").json(f"{folder}/{MANIFEST}")


def _record(spark: SparkSession, folder: str, table_name: str, row_count: int, path: str | None = None) -> None:
    record_parts(spark, folder, [(table_name, row_count, path, False)])


def recorded(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the manifest of a stored build has an entry of this name."""
    return not _read_manifest(spark, folder).where(F.col("table_name") == name).isEmpty()


def is_stored_build(spark: SparkSession, folder: str) -> bool:
    """Whether `folder` is a complete build rather than a folder of raw tables."""
    return recorded(spark, folder, COMPLETE)


def _stored_parts(spark: SparkSession, folder: str) -> dict[str, list[Row]]:
    """The parts that make up each stored table, oldest first; one that replaces leaves out those before it."""
    parts: dict[str, list[Row]] = {}
    for entry in _read_manifest(spark, folder).orderBy("stored_at").collect():
        if entry["table_name"] in (*TABLES, REJECTS, TEXTS):
            before = [] if entry["replaces"] else parts.get(entry["table_name"], [])
            parts[entry["table_name"]] = [*before, entry]
    return parts


def stored_table_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Where the parts of each table of a stored build were written, as its manifest records it."""
    return {name: [part["path"] for part in parts] for name, parts in _stored_parts(spark, folder).items()}


def write_part(folder: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[int, str]:
    """Write rows of a stored table to a new folder of the build; return their number and the folder.

    They count only once the manifest records them.  Rows are counted as they
    are written, not by reading the table again.
    """
    if partition_by:
        # Sorted by municipality within each file: row-group statistics then
        # let a municipality filter skip most of a year (a local sort, no shuffle).
        df = df.sortWithinPartitions(*partition_by, "municipality_key")
    path = f"{folder}/{name}/attempt-{uuid.uuid4().hex[:12]}"
    written = Observation(f"stored_{name}")
    write_new_table(df.observe(written, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return written.get["rows"], path


def write_revenue_parts(folder: str, resolved: DataFrame, balance_years: bool = False) -> list[tuple[str, int, str, bool]]:
    """Write resolved revenue lines in one pass, those that load and those that don't; their manifest entries."""
    rows = facts.revenue_outcomes(resolved)
    rows = balanced_partitions(rows, "year") if balance_years else rows
    found = write_outcomes(rows, f"{folder}/revenue_lines/attempt-{uuid.uuid4().hex[:12]}", "loaded", ["year"], ["municipality_key"])
    return [(name, *found[loaded], False) for name, loaded in ((REJECTS, False), ("fact_revenue", True))]


def list_builds(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of every build under `root` (empty when there is none)."""
    return _read_manifest(spark, f"{root.rstrip('/')}/*")


def latest_complete_build(spark: SparkSession, root: str) -> str | None:
    """Folder of the most recently completed build under `root`."""
    done = list_builds(spark, root).where(F.col("table_name") == COMPLETE).orderBy(F.desc("stored_at")).first()
    return done["build"] if done else None


def input_identity(raw: RawTables, feed_state: str) -> str:
    """The feed state and a digest of the names, sizes and times of all files of the raw tables.

    The files are only listed: what isn't selected of binary files is not read.
    """
    files = raw.spark.read.format("binaryFile").option("recursiveFileLookup", True).load([raw.path(x) for x in RAW_TABLE_NAMES])
    told = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.count("*")).first()
    return f"{feed_state}:{told[0]}:{told[1]}"


def claim_build(spark: SparkSession, folder: str) -> bool:
    """Take a build folder for writing; False if another build has it.  `release_build` lets go of it."""
    turn = _read_manifest(spark, folder).where(F.col("table_name") == RELEASED).count()
    return create_once(spark, f"{folder}/{CLAIMS}/{turn}")


def release_build(spark: SparkSession, folder: str) -> None:
    """Let the next build of the same inputs continue in `folder`.

    A build that stops with an error does this itself.  Call it for one whose
    driver was lost, once it is certain that it no longer runs.
    """
    _record(spark, folder, RELEASED, 0)


def _unfinished_build(spark: SparkSession, root: str, inputs: str) -> str | None:
    """The latest build of the same inputs that isn't complete; not one whose keys were found to repeat."""
    builds = list_builds(spark, root)
    ended = builds.where(F.col("table_name").isin(COMPLETE, FAILED)).select("build")
    same = builds.where((F.col("table_name") == INPUTS) & (F.col("path") == inputs)).select("build")
    pending = (builds.join(ended, "build", "left_anti").join(same, "build", "left_semi").groupBy("build")
               .agg(F.max("stored_at").alias("last")).orderBy(F.desc("last")).first())
    return pending["build"] if pending else None


def check_lookup_keys(wh: Warehouse) -> DataFrame:
    """Natural and surrogate keys that repeat in a dimension, one row per offending key."""
    from starmart.plans.checks import dimension_key_uniqueness, surrogate_key_uniqueness

    return dimension_key_uniqueness(wh, lookup_keys_only=True).unionByName(surrogate_key_uniqueness(wh))


def build_warehouse(raw: RawTables, root: str, feed_state: str | None = None, resume: bool = True,
                    on_table_stored: Callable[[str], None] | None = None, balance_years: bool = False) -> str:
    """Build and store all nine tables in a build folder under `root`; return that folder.

    With `resume`, a stopped build under `root` of the same feed state and
    unchanged input files is continued: tables it already stored are kept and the rest are written against them, so fact
    keys always refer to dimensions of the same folder.  A build that still
    runs keeps its folder; this one then gets another.  Every write goes to
    a new attempt folder and the manifest records the one that completed,
    so a table cut short by a stop is simply never referenced; nothing is
    overwritten or deleted.  Dimensions are
    checked for repeated lookup keys before any fact is written; a repeated
    key fails the build with the offending keys named.  `on_table_stored`
    is called after each of the nine tables is stored.  `balance_years` writes each year
    of the facts as evenly sized files at the cost of one shuffle per fact
    (see `balanced_partitions`); by default facts are written without a
    shuffle, each task writing the years its input holds.
    """
    spark = raw.spark
    lazy = Warehouse.from_raw(raw, feed_state=feed_state)
    feed = lazy.feed_state
    inputs = input_identity(raw, feed)
    folder = _unfinished_build(spark, root, inputs) if resume else None
    if folder is None or not claim_build(spark, folder):
        folder = f"{root.rstrip('/')}/build-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        claim_build(spark, folder)
    try:
        _store_tables(raw, lazy, folder, inputs, on_table_stored, balance_years)
    except BaseException:
        release_build(spark, folder)
        raise
    return folder


def _store_tables(raw: RawTables, lazy: Warehouse, folder: str, inputs: str, on_table_stored: Callable[[str], None] | None,
                  balance_years: bool) -> None:
    """Store those of the nine tables that `folder` lacks, and mark it complete."""
    spark, feed = raw.spark, lazy.feed_state
    stored = {r["table_name"]: r["row_count"] for r in _read_manifest(spark, folder).collect()}
    if INPUTS not in stored:
        _record(spark, folder, INPUTS, 0, inputs)

    def store(name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if name in stored:
            return
        if partition_by and balance_years:
            df = balanced_partitions(df, partition_by[0])
        stored[name], path = write_part(folder, name, df, partition_by)
        _record(spark, folder, name, stored[name], path)
        if on_table_stored is not None and name in TABLES:
            on_table_stored(name)

    store(TEXTS, dims.revenue_texts(raw.revenue_lines))
    texts = Warehouse.load(spark, folder, feed_state=feed).table(TEXTS)
    sources = {"dim_calendar": lambda: lazy.dim_calendar.coalesce(1), "dim_revenue_type": lambda: dims.dim_revenue_type(texts),
               "dim_funding_source": lambda: dims.dim_funding_source(texts)}
    for name in DIMENSIONS:
        store(name, sources[name]() if name in sources else lazy.table(name))

    built = Warehouse.load(spark, folder, feed_state=feed)
    bad = check_lookup_keys(built)
    if repeated := bad.count():
        path = f"{folder}/repeated_keys"
        write_new_table(bad, path)
        _record(spark, folder, FAILED, repeated, path)
        first = "; ".join(f"{r['dimension']}({r['key_name']})={r['natural_key']!r} x{r['members']}" for r in bad.take(10))
        raise DimensionKeyError(f"build stopped before the facts, {repeated} repeated lookup keys in {path}, such as {first}")

    if "fact_revenue" not in stored:
        mun_lookup = dims.revenue_municipality_lookup(built.dim_municipality, feed)
        resolved = facts.resolve_revenue_lines(raw.revenue_lines, mun_lookup)
        record_parts(spark, folder, write_revenue_parts(folder, resolved, balance_years))
        if on_table_stored is not None:
            on_table_stored("fact_revenue")
    for name, flow in (("fact_import", "import"), ("fact_export", "export")):
        store(name, facts.build_trade_fact(raw.trade(flow), built.dim_product, built.dim_country,
                                           built.dim_municipality), ["year"])
    _record(spark, folder, COMPLETE, len(TABLES))


def stored_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, row_count) of each of the nine tables of a stored build."""
    parts = _stored_parts(spark, folder)
    counts = [(name, sum(part["row_count"] for part in parts[name])) for name in TABLES if name in parts]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
