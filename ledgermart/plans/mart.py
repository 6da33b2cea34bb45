"""Building and publishing the star schema as one all-or-nothing version.

Dimensions are written first and read back, so all four facts see the same
ids. The eleven tables go to a fresh version folder; the constraint report
must be clean before the version's manifest is committed, and readers
switch to it with that one atomic commit. A failure at any step leaves the
previous version served.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermart.plans import dimensions as D
from ledgermart.plans import facts as M
from ledgermart.plans.contracts import ENTITIES, LEDGER_LANDINGS
from ledgermart.plans.staging import DEFAULT_START, Warehouse, staged_landing
from ledgermart.sources.landing import read_landing
from ledgermart.sources.tables import Manifest, fs_list, fs_read_text, fs_write_text_atomic, lineage_cut

DIMENSIONS = ["dim_date", "dim_pnl_structure", "dim_gl_account", "dim_vendor", "dim_customer", "dim_project",
              "dim_cost_center"]
FACTS = ["fact_gl_entries", "fact_vendor_ledger_entries", "fact_customer_ledger_entries", "fact_plan_costs"]
MART_TABLES = DIMENSIONS + FACTS
#: The kind of members that transactions add to a dimension.
MEMBER_KINDS = {"dim_date": "date", "dim_gl_account": "account", "dim_vendor": "vendor", "dim_customer": "customer",
                "dim_project": "project", "dim_cost_center": "cost_center"}
LANDING_OF = {contract.table: landing for landing, contract in ENTITIES.items()}
LEDGER_TABLES = [ENTITIES[landing].table for landing in LEDGER_LANDINGS]


class MartStore:
    """Published mart versions under ``<root>/mart``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/mart"

    def manifest(self) -> Manifest | None:
        names = [n for n in fs_list(self.spark, f"{self.root}/_manifests") if n.endswith(".json")]
        if not names:
            return None
        return Manifest.from_json(fs_read_text(self.spark, f"{self.root}/_manifests/{names[-1]}"))

    def publish(self, parts: dict[str, dict], meta: dict, after: Manifest | None = None) -> Manifest:
        """Commit a new version; with ``after``, only if that version is still the published one."""
        prev = self.manifest()
        if after is not None and prev.version != after.version:
            raise RuntimeError(f"mart version {prev.version} was published since version {after.version} was read")
        m = Manifest((prev.version if prev else 0) + 1, parts, meta)
        if not fs_write_text_atomic(self.spark, f"{self.root}/_manifests/{m.version:08d}.json", m.to_json()):
            raise RuntimeError("another mart build published concurrently")
        return m

    def read(self, table: str, manifest: Manifest | None = None) -> DataFrame:
        m = manifest or self.manifest()
        if m is None or table not in m.parts:
            raise LookupError(f"mart table {table} is not published")
        return self.spark.read.parquet(m.parts[table]["path"])

    def tables(self, manifest: Manifest | None = None) -> dict[str, DataFrame]:
        m = manifest or self.manifest()
        return {t: self.read(t, m) for t in MART_TABLES}

    def rows(self, manifest: Manifest | None = None) -> dict[str, int]:
        m = manifest or self.manifest()
        return {t: int(p["rows"]) for t, p in m.parts.items()}


class MartBuild:
    """One build of the mart into a fresh version folder (not yet published)."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, start_date: _dt.date | None = DEFAULT_START):
        self.spark = spark
        self.wh = warehouse
        self.start_date = start_date
        self.folder = f"{warehouse.root}/mart/v-{uuid.uuid4().hex}"
        self.frames: dict[str, DataFrame] = {}
        self.parts: dict[str, dict] = {}

    def stg(self, table: str) -> DataFrame:
        return self.wh.read_staging(table)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        back = self.spark.read.parquet(path)
        self.parts[name] = {"path": path, "rows": int(obs.get["rows"])}
        self.frames[name] = back
        return back

    def dims(self) -> M.Dims:
        if getattr(self, "_dims", None) is None:
            self._dims = M.Dims(self.frames, {k: v["rows"] for k, v in self.parts.items()})
        return self._dims

    def staged_rows(self, *tables: str) -> int:
        """Sum of staged row counts, from the manifests: a bound for derived members."""
        return sum(self.wh.staging(t).manifest().rows for t in tables)

    def register(self, *kinds: str) -> None:
        """Find the members that transactions mention, of all kinds or of some."""
        self.members = lineage_cut(D.register_members(
            self.stg("stg_gl_ledger_entries"), self.stg("stg_vendor_ledger_entries"),
            self.stg("stg_customer_ledger_entries"), self.stg("stg_plan_values"), kinds or None))
        self.found = {r["kind"]: r["count"] for r in self.members.groupBy("kind").count().collect()}

    def write_dimension(self, name: str) -> DataFrame:
        """Build one dimension from its masters and the registered members; accounts need the P&L structure first."""
        layout, members = "stg_financial_statement_layout", getattr(self, "members", None)

        def most(kind: str, *tables: str) -> int:
            """A bound of a dimension's rows: registered members and rows of its masters."""
            return self.found.get(kind, 0) + self.staged_rows(*tables)

        build = {
            "dim_date": lambda: D.dim_date(self.spark, members, self.start_date),
            "dim_pnl_structure": lambda: D.dim_pnl_structure(
                self.stg(layout), self.stg("stg_plan_values"), self.staged_rows(layout, "stg_plan_values")),
            "dim_gl_account": lambda: D.dim_gl_account(
                self.stg(layout), members, self.frames["dim_pnl_structure"], most("account", layout)),
            "dim_vendor": lambda: D.dim_vendor(self.stg("stg_vendors"), members, most("vendor", "stg_vendors")),
            "dim_customer": lambda: D.dim_customer(self.stg("stg_customers"), members, most("customer", "stg_customers")),
            "dim_project": lambda: D.dim_project(self.stg("stg_projects"), members, most("project", "stg_projects")),
            "dim_cost_center": lambda: D.dim_cost_center(
                self.stg("stg_cost_centers"), members, most("cost_center", "stg_cost_centers")),
        }
        return self._write(name, build[name]())

    def build_dimensions(self) -> None:
        from ledgermart.plans.concurrency import run_together

        self.register()
        run_together({name: lambda name=name: self.write_dimension(name) for name in DIMENSIONS if name != "dim_gl_account"})
        self.write_dimension("dim_gl_account")

    def build_facts(self) -> None:
        from ledgermart.plans.concurrency import run_together

        dims = self.dims()
        dims.calendar_bounds()
        gl, vl, cl = (self.stg("stg_gl_ledger_entries"), self.stg("stg_vendor_ledger_entries"),
                      self.stg("stg_customer_ledger_entries"))
        run_together({
            "fact_gl_entries": lambda: self._write("fact_gl_entries", M.fact_gl_entries(gl, vl, cl, dims)),
            "fact_vendor_ledger_entries": lambda: self._write("fact_vendor_ledger_entries",
                                                              M.fact_vendor_ledger(vl, dims)),
            "fact_customer_ledger_entries": lambda: self._write("fact_customer_ledger_entries",
                                                                M.fact_customer_ledger(cl, dims)),
            "fact_plan_costs": lambda: self._write("fact_plan_costs",
                                                   M.fact_plan_costs(self.stg("stg_plan_values"), dims)),
        })


class DimensionBuild(MartBuild):
    """Writes single dimensions straight from the landings: only the columns that they need are conformed."""

    def stg(self, table: str) -> DataFrame:
        # No dimension has a load time, so any will do.
        return staged_landing(self.spark, self.landing_dir, LANDING_OF[table], self.start_date, _dt.datetime(1970, 1, 1))

    def staged_rows(self, *tables: str) -> int:
        return sum(read_landing(self.spark, self.landing_dir, LANDING_OF[t]).count() for t in tables)

    def build(self, landing_dir: str, name: str) -> DataFrame:
        """The written dimension, without staging tables, facts or other dimensions that it doesn't refer to."""
        self.landing_dir = landing_dir
        if name in MEMBER_KINDS:
            self.register(MEMBER_KINDS[name])
        if name == "dim_gl_account":
            self.write_dimension("dim_pnl_structure")
        return self.write_dimension(name)


def build_mart(spark: SparkSession, warehouse: Warehouse, start_date: _dt.date | None = DEFAULT_START,
               check: bool = True) -> Manifest:
    """Rebuild all eleven mart tables from staging and publish them together.

    Raises, publishing nothing, when any step fails or the constraint report
    shows violations; the previously published version stays live.
    """
    from ledgermart.plans.quality import check_constraints

    build = MartBuild(spark, warehouse, start_date)
    build.build_dimensions()
    build.build_facts()
    if check:
        bad = check_constraints(build.frames, {k: v["rows"] for k, v in build.parts.items()}).where(F.col("violations") > 0).collect()
        if bad:
            listed = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in bad)
            raise RuntimeError(f"mart not published, constraint violations: {listed}")
    return MartStore(spark, warehouse.root).publish(build.parts, {
        "built_at": _dt.datetime.now().isoformat(), "start_date": start_date and start_date.isoformat(),
        "as_of": {table: warehouse.staging(table).manifest().meta.get("as_of") for table in LEDGER_TABLES}})
