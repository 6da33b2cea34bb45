"""Table storage: versioned Parquet tables with atomic publication.

Parquet has no transactions, so a table is a set of immutable data
directories plus numbered JSON manifests. A manifest lists the directories
that make up one version (one per posting month for ledgers, one for the
whole table otherwise) and their row counts. Writers add new directories
and then commit the next manifest by an atomic rename; readers always open
the newest committed manifest, so they see a whole version or the previous
one, never a half-applied change. Untouched months are shared between
versions, so replacing a look-back window rewrites only the months in it.

Nothing is ever deleted: old versions stay readable until an operator
expires them with a retention job outside this library. Such a job must keep
every folder that the newest manifest names, also in its undo records.

Manifests are small driver-side files written through the Hadoop
FileSystem API, so the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_PART = "__null__"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fs_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fs_list(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def fs_read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def fs_write_text_atomic(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to ``path`` through a temporary file and a rename.

    Returns False, leaving the existing file alone, when ``path`` exists.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = _jvm(spark)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        return False
    return bool(fs.rename(tmp, p))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    The cluster names it; in local mode without a setting (tests, laptops) a
    fresh local folder is taken and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        if not configured:
            configured = str(current.get())
    elif configured:
        sc.setCheckpointDir(configured)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="ledgermart-")
    sc.setCheckpointDir(local)
    return local


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh, empty warehouse folder under the work root."""
    return f"{work_root(spark)}/ledgermart/{name}-{uuid.uuid4().hex[:12]}"


def lineage_cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Keeps partitioning and in-partition order, so later steps can rely on
    them; survives lost executors, unlike a local checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class Manifest:
    version: int
    parts: dict[str, dict] = field(default_factory=dict)
    meta: dict = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(int(p["rows"]) for p in self.parts.values())

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "parts": self.parts, "meta": self.meta}, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Manifest":
        d = json.loads(text)
        return Manifest(int(d["version"]), d.get("parts", {}), d.get("meta", {}))


class VersionedTable:
    """A Parquet table published through numbered manifests.

    ``partition_by`` names a derived partition expression (for ledgers the
    posting month); ``None`` keeps the table in one part.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, partition_date: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        self.partition_date = partition_date

    # -- manifests -----------------------------------------------------
    @property
    def _mdir(self) -> str:
        return f"{self.path}/_manifests"

    def manifest(self) -> Manifest | None:
        names = [n for n in fs_list(self.spark, self._mdir) if n.endswith(".json")]
        if not names:
            return None
        return Manifest.from_json(fs_read_text(self.spark, f"{self._mdir}/{names[-1]}"))

    def commit(self, manifest: Manifest) -> Manifest:
        ok = fs_write_text_atomic(self.spark, f"{self._mdir}/{manifest.version:08d}.json", manifest.to_json())
        if not ok:
            raise RuntimeError(f"concurrent commit on {self.path} version {manifest.version}")
        return manifest

    # -- reading -------------------------------------------------------
    def read(self, manifest: Manifest | None = None) -> DataFrame:
        m = manifest or self.manifest()
        paths = [] if m is None else [p["path"] for _, p in sorted(m.parts.items()) if int(p["rows"]) > 0]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_parts(self, keys: list[str], manifest: Manifest | None = None) -> DataFrame:
        m = manifest or self.manifest()
        paths = [] if m is None else [m.parts[k]["path"] for k in sorted(keys) if k in m.parts and int(m.parts[k]["rows"]) > 0]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # -- writing -------------------------------------------------------
    def _part_expr(self):
        d = F.col(self.partition_date)
        return F.coalesce(F.date_format(d, "yyyy-MM"), F.lit(NULL_PART))

    def write_parts(self, df: DataFrame) -> dict[str, dict]:
        """Write ``df`` to a new data directory; return its parts with row counts."""
        out = f"{self.path}/data/{uuid.uuid4().hex}"
        cols = [f.name for f in self.schema.fields]
        body = df.select(*cols)
        if self.partition_date is None:
            obs = Observation()
            body.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(out)
            return {"all": {"path": out, "rows": int(obs.get["rows"])}}
        # Cluster rows by month with adaptive rebalancing: a hot month is split
        # into several right-sized files, small months are coalesced, and no
        # sampling pass is needed.
        tagged = body.withColumn("part_key", self._part_expr()).hint("rebalance", "part_key")
        tagged.write.mode("errorifexists").partitionBy("part_key").parquet(out)
        with_key = T.StructType(self.schema.fields + [T.StructField("part_key", T.StringType())])
        counts = self.spark.read.schema(with_key).parquet(out).groupBy("part_key").count().collect()
        return {
            str(r["part_key"]): {"path": f"{out}/part_key={r['part_key']}", "rows": int(r["count"])}
            for r in counts
        }

    def append(self, df: DataFrame, meta: dict | None = None) -> Manifest | None:
        """Append ``df`` (matched by column name) as the next version; an empty batch changes nothing.

        Parts of the new rows are added beside the existing ones; for a
        month-partitioned table, rows of an existing month go to an extra
        folder of that month.
        """
        prev = self.manifest()
        written = self.write_parts(df.select(*[f.name for f in self.schema.fields]))
        if not any(int(p["rows"]) for p in written.values()):
            return None
        parts = dict(prev.parts) if prev else {}
        for key, part in written.items():
            name = key
            n = 1
            while name in parts:
                n += 1
                name = f"{key}#{n}"
            parts[name] = part
        return self.commit(Manifest((prev.version if prev else 0) + 1, parts, meta or {}))

    def overwrite(self, df: DataFrame, meta: dict | None = None) -> Manifest:
        """Replace the whole table by ``df`` as the next version."""
        prev = self.manifest()
        parts = self.write_parts(df)
        return self.commit(Manifest((prev.version if prev else 0) + 1, parts, meta or {}))
