"""Seeding then loading every batch file in upload order, lookups and store carried forward.

Each file's seed run comes right before its load run. Seeding only ever adds lookup
rows, so a lookup row is described by the run that registered it (``since``; 0 for
rows stored before). Services and resources are registered by the first run
proposing them. Roles are the hard part: a run's role insert fails whole when it
proposes a name already stored with other attributes, and the case and grant feeds
propose the same names with different attributes. Whether a run is blocked depends
only on the earliest unblocked runs proposing its names with other attributes, so a
time-ordered fixpoint over (run, role name) pairs settles it: each round decides at
least the earliest undecided run, and no pair of runs is ever formed.

The load runs then use :class:`UploadOrderLoad` with that timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.operators.seed import detail, unstored
from bulkload.plans.classify import union_all
from bulkload.plans.feeds import FEEDS
from bulkload.plans.seeding import FEED_ORDER, candidates, seed_rows
from bulkload.plans.upload_order import UploadOrderLoad
from bulkload.session import bounded_broadcast, cut_lineage, new_run_dir
from bulkload.sources.sinks import write_table
from bulkload.sources.tables import GivenTables, Tables, tables

_ATTRS = ["role_type", "security_classification", "access_type"]


class SeedThenLoad:
    """All files of all feeds in upload order, each seeded and then loaded."""

    def __init__(self, t: Tables | GivenTables, more_runs: DataFrame | None = None):
        self.t, self.more_runs = t, more_runs
        self.load = UploadOrderLoad(
            [(FEEDS[f], t.feed(f)) for f in FEED_ORDER], t.grants, t.resources, t.roles, more_runs=more_runs
        )
        runs = bounded_broadcast(self.load.files.select("src_file", "run_no"), 1_000_000)
        parts = {"services": [], "resources": [], "roles": []}
        for feed in FEED_ORDER:
            rows, files = seed_rows(t, feed)
            live = files.where(~F.col("refused")).select("src_file")
            for k, v in candidates(feed, rows, live).items():
                parts[k].append(v)
        base = {"services": t.services, "resources": t.resources, "roles": t.roles}
        self.new = {
            k: cut_lineage(unstored(union_all(v), base[k], k, by=["src_file"]).join(runs, "src_file"))
            for k, v in parts.items()
        }
        self.base = base
        self._blocked = None

    def blocked_runs(self) -> DataFrame:
        """Runs whose role insert fails, as (run_no)."""
        if self._blocked is not None:
            return self._blocked
        pairs = self.new["roles"].select("run_no", "role_name", F.struct(*_ATTRS).alias("attrs")).distinct()
        pairs = cut_lineage(pairs)
        stored = self.base["roles"].select(
            F.col("role_name").alias("_n"), F.struct(*_ATTRS).alias("_a")
        ).where("_n IS NOT NULL")
        by_base = pairs.join(bounded_broadcast(stored), pairs["role_name"] == F.col("_n")).where(
            F.col("attrs") != F.col("_a")
        ).select("run_no").distinct()
        runs = pairs.select("run_no").distinct()
        status = cut_lineage(
            runs.join(by_base.withColumn("status", F.lit("blocked")), "run_no", "left")
        )
        while status.where(F.col("status").isNull()).limit(1).count() > 0:
            p = pairs.join(status, "run_no")
            first_ok = p.where(F.col("status") == "ok").groupBy("role_name", "attrs").agg(F.min("run_no").alias("m"))
            first_open = p.where(F.col("status").isNull()).groupBy("role_name", "attrs").agg(F.min("run_no").alias("u"))
            marks = first_ok.join(first_open, ["role_name", "attrs"], "full").select(
                F.col("role_name").alias("_n"), F.col("attrs").alias("_a"), "m", "u"
            )
            open_pairs = p.where(F.col("status").isNull())
            j = open_pairs.join(marks, (F.col("role_name") == F.col("_n")) & (F.col("attrs") != F.col("_a")), "left")
            per_run = j.groupBy("run_no").agg(
                F.max(F.coalesce(F.col("m") < F.col("run_no"), F.lit(False)).cast("int")).alias("hit"),
                F.max(F.coalesce(F.least("m", "u") < F.col("run_no"), F.lit(False)).cast("int")).alias("maybe"),
            )
            decided = per_run.select(
                "run_no",
                F.when(F.col("hit") == 1, F.lit("blocked")).when(F.col("maybe") == 0, F.lit("ok")).alias("new_status"),
            )
            nxt = status.join(decided, "run_no", "left").select(
                "run_no", F.coalesce("status", "new_status").alias("status")
            )
            nxt = cut_lineage(nxt)
            if nxt.where(F.col("status").isNull()).count() == status.where(F.col("status").isNull()).count():
                raise RuntimeError("role seeding conflicts did not settle")
            status = nxt
        self._blocked = cut_lineage(status.where(F.col("status") == "blocked").select("run_no"))
        return self._blocked

    def inserted(self) -> dict:
        """Rows each lookup gains, with the src_file and run_no of the run inserting them."""
        out = {}
        cols = {"services": S.SERVICE_COLUMNS, "resources": S.RESOURCE_COLUMNS, "roles": S.ROLE_COLUMNS}
        for k, new in self.new.items():
            if k == "roles":
                new = new.join(bounded_broadcast(self.blocked_runs(), 1_000_000), "run_no", "left_anti")
            first = new.groupBy(*cols[k]).agg(F.min(F.struct("run_no", "src_file")).alias("_f"))
            out[k] = first.select(F.col("_f.src_file").alias("src_file"), F.col("_f.run_no").alias("run_no"), *cols[k])
        return out

    def conflicts(self) -> DataFrame:
        """Role names that blocked a run's role insert: stored by then with other attributes."""
        gained = self.inserted()["roles"].select(*S.ROLE_COLUMNS, F.col("run_no").alias("since"))
        stored = self.base["roles"].withColumn("since", F.lit(0)).unionByName(gained).select(
            F.col("role_name").alias("_n"), F.struct(*_ATTRS).alias("_a"), "since"
        )
        proposed = self.new["roles"].withColumn("attrs", F.struct(*_ATTRS))
        other = (F.col("role_name") == F.col("_n")) & (F.col("attrs") != F.col("_a")) & (F.col("since") < F.col("run_no"))
        return proposed.join(stored, other).join(self.load.files.select("feed", "src_file"), "src_file").select(
            "feed", "src_file", "role_name", F.col("_a.role_type").alias("stored_type"), F.col("role_type").alias("proposed_type")
        )

    def timeline(self) -> dict:
        ins = self.inserted()
        res = self.base["resources"].withColumn("since", F.lit(0)).unionByName(
            ins["resources"].drop("src_file").withColumnRenamed("run_no", "since")
        )
        roles = self.base["roles"].withColumn("since", F.lit(0)).unionByName(
            ins["roles"].drop("src_file").withColumnRenamed("run_no", "since")
        )
        return {"resources": cut_lineage(res), "roles": cut_lineage(roles)}

    def loads(self) -> UploadOrderLoad:
        tl = self.timeline()
        return UploadOrderLoad(
            [(FEEDS[f], self.t.feed(f)) for f in FEED_ORDER],
            self.t.grants,
            tl["resources"].drop("since"),
            tl["roles"].drop("since"),
            timeline=tl,
            more_runs=self.more_runs,
        )

    def write(self, out: str, store_location: str | None = None) -> dict:
        """Lookup rows inserted per file, then the load's outputs; new grants go to the store, if one is given."""
        parts = [
            df.select("src_file", F.lit(k).alias("lookup"), F.col({"services": "service_name", "resources": "resource_name", "roles": "role_name"}[k]).alias("name"), detail(k).alias("detail"))
            for k, df in self.inserted().items()
        ]
        write_table(union_all(parts), f"{out}/lookup_rows")
        loc = self.loads().write(f"{out}/load", store_location)
        loc["lookup_rows"] = f"{out}/lookup_rows"
        return loc


def seed_conflict_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per run of ``seed_and_load_all_files``, the role names whose stored attributes blocked its role insert."""
    return SeedThenLoad(tables(spark, root)).conflicts()


def seed_and_load_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Every batch file in upload order: seed the lookups from it, then load it."""
    job = SeedThenLoad(tables(spark, root))
    out = new_run_dir(spark, "seed-and-load-all")
    loc = job.write(out, f"{out}/store")
    return spark.read.parquet(loc["appended"]).select(*S.GRANT_COLUMNS, "src_file")
