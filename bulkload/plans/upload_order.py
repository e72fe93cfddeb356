"""Loading many batch files in upload order, each run seeing what earlier runs appended.

A run's outcome for a row depends on the store as earlier runs left it, which looks
like a loop over files. It is not needed: within one feed a row's presence key is
blocked from the first run that holds a *valid* row with that key (that run appends
it, every later run finds it present), and validity depends only on the row and the
lookups. So the "first valid run per key" replaces the loop. It is found where the rows
have met the stored keys, as they then lie together by key.

Feeds loaded together can block each other: a ready-made grant appended early can
make a later case row present, and the other way round. Only the first occurrence of
each key in each feed can append anything, and a blocker always runs earlier, so a
short fixpoint over the few keys that meet across feeds settles which of them append.
Each round is one join over those conflicts; rounds equal the longest chain of
cross-feed blocking, not the number of files.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulkload import schemas as S
from bulkload.functions import text as TX
from bulkload.functions.predicates import all_present, any_null
from bulkload.operators.constraints import orphan_flags
from bulkload.operators.existing import encode_null_safe, projected_keys
from bulkload.operators.ordering import number_in_order, running_sum
from bulkload.plans.classify import (
    OUTCOMES,
    apply_outcomes,
    distinct_rows,
    expand_copies,
    flag_validity,
    landed_files,
    store_presence,
    union_all,
    unpack_ids,
)
from bulkload.operators.dedupe import mark_duplicates
from bulkload.plans.feeds import FeedSpec
from bulkload.session import StageTables, bounded_broadcast, cut_lineage
from bulkload.sources.store_counts import StoreCounts


class StoreTotals(NamedTuple):
    """Rows of a grant store, its duplicated unique keys, resource orphans and role orphans."""

    base_count: int
    base_dup: int
    base_res: int
    base_role: int


@dataclass
class FeedInput:
    spec: FeedSpec
    raw: DataFrame


def _mark_first_runs(spec: FeedSpec, g: DataFrame) -> DataFrame:
    """Add ``own_run``, the first run holding a valid row with the row's key, and ``appends`` for one row of that run.

    A key with a NULL that never matches has no ``own_run``, as no later run finds it present.
    """
    g, keys = encode_null_safe(g, spec.present_row_columns, spec.present_null_safe)
    valid = ~F.col("in_store") & ~F.col("invalid") & (F.col("remaining") > 0)
    # Rows of one file that share a key differ in the other columns, so exactly one comes first.
    place = F.struct("run_no", "src_file", *[c for c in spec.group_columns if c not in spec.present_row_columns])
    g = g.withColumn("_first", F.min(F.when(valid, place)).over(Window.partitionBy(*keys)))
    strict = [c for c in spec.present_row_columns if c not in spec.present_null_safe]
    return g.withColumns(
        {
            "appends": valid & place.eqNullSafe(F.col("_first")),
            "own_run": F.when(all_present(strict), F.col("_first.run_no")),
        }
    ).drop("_first")


def _usable() -> F.Column:
    """Whether a row is stored already or valid; other rows never append."""
    return F.col("in_store") | ~F.col("invalid")


def _key_cond(left: DataFrame, right: DataFrame, spec: FeedSpec, lp="", rp=""):
    cond = []
    for c in spec.present_row_columns:
        a, b = left[lp + c], right[rp + c]
        cond.append(a.eqNullSafe(b) if c in spec.present_null_safe else a == b)
    return cond


class UploadOrderLoad:
    """Runs of one or more feeds in upload order (received_at, then src_file).

    ``store`` is the grant store before the first run. Lookups stay fixed unless
    ``timeline`` gives them as they grow: ``{"resources": ..., "roles": ...}`` with a
    ``since`` column, the run number from which each row is registered (0 for rows
    stored before the first run). A row is then valid in a run when its names are
    registered by that run, and a case row maps to the resources registered by then.

    ``more_runs`` lists files that bring no rows, as ``landed_files`` would: refused by
    their parser, or without records. ``stages`` keeps the tables between the steps; with
    those of a load that was stopped, the load goes on from its last finished step.
    ``counts`` are those kept beside ``store``; without them, reports count the whole store.
    """

    def __init__(
        self,
        feeds,
        store: DataFrame,
        resources: DataFrame,
        roles: DataFrame,
        timeline: dict | None = None,
        more_runs: DataFrame | None = None,
        stages: StageTables | None = None,
        counts: StoreCounts | None = None,
    ):
        self.feeds = [f if isinstance(f, FeedInput) else FeedInput(*f) for f in feeds]
        self.store = store
        self.resources = resources
        self.roles = roles
        self.timeline = timeline
        self.counts = counts
        #: Rows, duplicated keys and orphans of ``store`` (``StoreTotals``), if they are known; else it is counted.
        self.store_totals = None
        self.stages = stages or StageTables(store.sparkSession)
        self._prepared = {fi.spec.name: fi.spec.prepare(fi.raw) for fi in self.feeds}
        landed = [landed_files(fi.spec, self._prepared[fi.spec.name]) for fi in self.feeds]
        files = union_all(landed + ([] if more_runs is None else [more_runs])).withColumn("day", TX.utc_date(F.col("received_at")))
        self.files = self.stages.cut("files", number_in_order(files, ["received_at", "src_file"], "day"))
        # The file list is sized once; every join to it reuses the decision.
        self._runs = bounded_broadcast(self.files.select("src_file", "run_no", "refused"), 1_000_000)
        self._groups = {}
        self._classified = {}
        self._fired = None
        self._blocked_keys = {}
        self._met_grants = None
        self._became_duplicated = None

    # -- classification -------------------------------------------------------

    def groups(self, name: str) -> DataFrame:
        """Distinct rows of one feed's loadable files with run number and flags."""
        if name not in self._groups:
            fi = next(f for f in self.feeds if f.spec.name == name)
            spec = fi.spec
            live = self._runs.where(~F.col("refused")).select("src_file", "run_no")
            g = mark_duplicates(distinct_rows(spec, self._prepared[name], packed=True), spec.dedupe_strict)
            g = g.join(live, "src_file")
            g = store_presence(spec, g, self.store, packed=True)
            if self.timeline:
                g = self._flag_validity_in_time(spec, g)
            else:
                g = flag_validity(spec, g, self.resources, self.roles)
            # The numbers hold once they are written; conflicts between feeds are settled by them.
            marked = unpack_ids(_mark_first_runs(spec, g), spec.id_columns).withColumn("row_no", F.monotonically_increasing_id())
            self._groups[name] = self.stages.cut(f"groups-{name}", marked)
        return self._groups[name]

    def _flag_validity_in_time(self, spec: FeedSpec, g: DataFrame) -> DataFrame:
        """Validity against the lookups as registered by each row's run."""
        res, roles = self.timeline["resources"], self.timeline["roles"]
        g = g.withColumn("missing", any_null(spec.required))
        if spec.resource_name_column:
            names = res.groupBy(F.col("resource_name").alias("_n")).agg(F.min("since").alias("_rs"))
            g = g.join(bounded_broadcast(names), g[spec.resource_name_column] == F.col("_n"), "left").drop("_n")
            known = F.col("_rs") <= F.col("run_no")
            g = g.withColumn("unknown_resource", F.col(spec.resource_name_column).isNotNull() & ~F.coalesce(known, F.lit(False)))
        else:
            trip = res.groupBy(*[F.col(c).alias(f"_t_{c}") for c in S.RESOURCE_KEY]).agg(F.min("since").alias("_rs"))
            cond = [g[c] == F.col(f"_t_{k}") for c, k in zip(spec.resource_triple, S.RESOURCE_KEY)]
            g = g.join(bounded_broadcast(trip), cond, "left").drop(*[f"_t_{k}" for k in S.RESOURCE_KEY])
            known = F.col("_rs") <= F.col("run_no")
            g = g.withColumn("unknown_resource", all_present(spec.resource_triple) & ~F.coalesce(known, F.lit(False)))
        if spec.role_column:
            rn = roles.groupBy(F.col("role_name").alias("_r")).agg(F.min("since").alias("_os"))
            g = g.join(bounded_broadcast(rn), g[spec.role_column] == F.col("_r"), "left").drop("_r")
            known = F.col("_os") <= F.col("run_no")
            g = g.withColumn("unknown_role", F.col(spec.role_column).isNotNull() & ~F.coalesce(known, F.lit(False)))
        else:
            g = g.withColumn("unknown_role", F.lit(False))
        g = g.drop(*[c for c in ("_rs", "_os") if c in g.columns])
        return g.withColumn("invalid", F.col("missing") | F.col("unknown_resource") | F.col("unknown_role"))

    def _events(self, spec: FeedSpec) -> DataFrame:
        """First run holding a valid row per presence key not already stored."""
        first = self.groups(spec.name).where("appends")
        eid = F.concat(F.lit(f"{spec.name}|"), F.col("row_no").cast("string")).alias("eid")
        return first.select(*spec.present_row_columns, F.col("run_no").alias("t"), "src_file", eid)

    def _produced(self, spec: FeedSpec, events: DataFrame) -> DataFrame:
        resources = self.timeline["resources"] if self.timeline else self.resources
        extra = [c for c in ("t", "eid") if c in events.columns]
        grants = spec.to_grants(events, resources, extra=tuple(extra))
        return grants.select(F.lit(spec.name).alias("feed"), *extra, "src_file", *S.GRANT_COLUMNS)

    def fired(self) -> DataFrame:
        """Grants appended by the runs: feed, t (run number), src_file and nine columns."""
        if self._fired is not None:
            return self._fired
        events = {fi.spec.name: self._events(fi.spec) for fi in self.feeds}
        if len(self.feeds) == 1:
            spec = self.feeds[0].spec
            self._fired = self._produced(spec, events[spec.name].drop("eid"))
            return self._fired
        produced = {fi.spec.name: self._produced(fi.spec, events[fi.spec.name]) for fi in self.feeds}
        met_events, met_grants = self._meeting(events, produced)
        blocked = self._settle(met_events, met_grants)
        # Few keys meet across feeds. Written out, they are known to be few, and the rows stay where they are.
        for fi in self.feeds:
            n = fi.spec.name
            keys = met_events[n].join(blocked, "eid", "left_semi").select(*fi.spec.present_row_columns)
            self._blocked_keys[n] = self.stages.cut(f"blocked-{n}", keys)
        self._met_grants = union_all(list(met_grants.values())).join(blocked, "eid", "left_anti").drop("eid")
        self._fired = union_all(list(produced.values())).join(blocked, "eid", "left_anti").drop("eid")
        return self._fired

    def _meeting(self, events: dict, produced: dict) -> tuple[dict, dict]:
        """The events and grants that can meet events, grants or invalid rows of another feed.

        All feeds match the store on some columns, such as the resource and the accessor. Only
        hashes of these are compared here; what meets is compared in full afterwards.
        """
        columns = {fi.spec.name: {s: r for r, s in fi.spec.present_on if r not in fi.spec.present_null_safe} for fi in self.feeds}
        texts = lambda n, s: s in columns[n] and dict(events[n].dtypes)[columns[n][s]] == dict(produced[n].dtypes)[s] == "string"
        shared = [c for c in S.GRANT_COLUMNS if all(texts(n, c) for n in events)]
        if not shared:
            return events, produced
        events = {n: e.withColumn("_met", F.xxhash64(*[columns[n][c] for c in shared])) for n, e in events.items()}
        produced = {n: p.withColumn("_met", F.xxhash64(*shared)) for n, p in produced.items()}
        invalid = {n: self.groups(n).where(~_usable()).select(F.xxhash64(*[columns[n][c] for c in shared]).alias("_met")) for n in events}
        sides = [df.select("_met", F.lit(i).alias("_feed")) for kind in (events, produced, invalid) for i, df in enumerate(kind.values())]
        spread = union_all(sides).groupBy("_met").agg(F.min("_feed").alias("_a"), F.max("_feed").alias("_b"))
        met = self.stages.cut("met", spread.where("_a < _b").select("_met"))
        return tuple(
            {n: self.stages.cut(f"met-{label}-{n}", df.join(met, "_met", "left_semi").drop("_met")) for n, df in kind.items()}
            for label, kind in (("events", events), ("grants", produced))
        )

    def _settle(self, events, produced) -> DataFrame:
        """Event ids blocked by an earlier appended grant of another feed."""
        edges = []
        for fx in self.feeds:
            for fy in self.feeds:
                if fx.spec.name == fy.spec.name:
                    continue
                y = fy.spec
                src = projected_keys(
                    produced[fx.spec.name].withColumnRenamed("eid", "_src_eid").withColumnRenamed("t", "_src_t"),
                    list(y.present_on) + [("_src_eid", "_src_eid"), ("_src_t", "_src_t")],
                    y.present_null_safe,
                    y.present_scope,
                )
                dst = events[y.name]
                cond = _key_cond(src, dst, y) + [src["_src_t"] < dst["t"]]
                edges.append(src.join(dst, cond).select(F.col("_src_eid").alias("src"), F.col("eid").alias("dst")))
        edges = self.stages.cut("edges", union_all(edges).distinct())
        spark = edges.sparkSession
        # The limit tells the optimizer that there are no rows, so that nothing is shuffled to meet them.
        empty = spark.createDataFrame([], "eid string").limit(0)
        if edges.limit(1).count() == 0:
            return empty
        dsts = edges.select(F.col("dst").alias("eid")).distinct()
        srcs_only = edges.select(F.col("src").alias("eid")).distinct().join(dsts, "eid", "left_anti")
        turn = 0
        status = self.stages.cut(
            "status-0",
            srcs_only.withColumn("status", F.lit("fire")).unionByName(
                dsts.withColumn("status", F.lit(None).cast("string"))
            ),
        )
        while status.where(F.col("status").isNull()).limit(1).count() > 0:
            src_status = status.select(F.col("eid").alias("src"), F.col("status").alias("src_status"))
            agg = edges.join(src_status, "src").groupBy(F.col("dst").alias("eid")).agg(
                F.max((F.col("src_status") == "fire").cast("int")).alias("any_fire"),
                F.min(F.coalesce((F.col("src_status") == "blocked").cast("int"), F.lit(0))).alias("all_blocked"),
            )
            new = status.join(agg, "eid", "left").select(
                "eid",
                F.when(F.col("status").isNotNull(), F.col("status"))
                .when(F.col("any_fire") == 1, F.lit("blocked"))
                .when(F.col("all_blocked") == 1, F.lit("fire"))
                .alias("status"),
            )
            turn += 1
            new = self.stages.cut(f"status-{turn}", new)
            if new.where(F.col("status").isNull()).count() == status.where(F.col("status").isNull()).count():
                raise RuntimeError("cross-feed blocking did not converge")
            status = new
        return status.where(F.col("status") == "blocked").select("eid")

    def classified(self, name: str) -> DataFrame:
        """Outcome counts per distinct row and run for one feed (materialised once)."""
        if name not in self._classified:
            self._classified[name] = self.stages.cut(f"classified-{name}", self._classify(name))
        return self._classified[name]

    def _classify(self, name: str) -> DataFrame:
        spec = next(f.spec for f in self.feeds if f.spec.name == name)
        g = self.groups(name)
        self.fired()
        present = F.col("in_store") | F.coalesce(F.col("own_run") < F.col("run_no"), F.lit(False))
        if len(self.feeds) == 1:
            return apply_outcomes(g, present).drop("appends", "row_no")
        # Valid rows are present from their key's first run on if another feed's grant blocked that run.
        blocked = self._blocked_keys[name].withColumn("blocked", F.lit(True))
        valid = g.where(_usable()).alias("g").join(blocked.alias("b"), _key_cond(g, blocked, spec), "left")
        valid = apply_outcomes(valid.select("g.*", F.col("b.blocked")), present | F.coalesce("blocked", F.lit(False)))
        # Invalid rows never append, but any earlier grant makes them present: their own feed's or one that they meet.
        grants = projected_keys(
            self._met_grants.withColumnRenamed("t", "_bt"), list(spec.present_on) + [("_bt", "_bt")], spec.present_null_safe, spec.present_scope, distinct=False
        )
        first = self.stages.cut(f"first-grants-{name}", grants.groupBy(*spec.present_row_columns).agg(F.min("_bt").alias("_at")))
        invalid = g.where(~_usable()).alias("g").join(first.alias("b"), _key_cond(g, first, spec), "left").select("g.*", F.col("b._at"))
        invalid = apply_outcomes(invalid, present | F.coalesce(F.col("_at") < F.col("run_no"), F.lit(False)))
        return valid.drop("blocked", "appends", "row_no").unionByName(invalid.drop("_at", "appends", "row_no"))

    # -- reports --------------------------------------------------------------

    def appended(self) -> DataFrame:
        """Grant rows appended, with the feed, run number and src_file of their run."""
        return self.fired().select(*S.GRANT_COLUMNS, "src_file", "feed", F.col("t").alias("run_no"))

    def report(self) -> DataFrame:
        """One row per run: counts, store size before and after, violations after the run."""
        totals = union_all(
            [
                self.classified(fi.spec.name)
                .groupBy("src_file")
                .agg(*[F.sum(o).cast("bigint").alias(o) for o in OUTCOMES])
                for fi in self.feeds
            ]
        )
        inserted = self.fired().groupBy("src_file").agg(F.count(F.lit(1)).alias("inserted"))
        zero = F.lit(0).cast("bigint")
        runs = self.files.join(totals, "src_file", "left").join(inserted, "src_file", "left")
        runs = runs.select(
            "feed", "src_file", "run_no", "day", "refused", F.col("rows").alias("rows_read"),
            *[F.coalesce(F.col(o), zero).alias("file_duplicates" if o == "file_duplicate" else o) for o in OUTCOMES],
            F.coalesce(F.col("inserted"), zero).alias("inserted"),
        )
        runs = runs.join(self._violation_deltas(), "run_no", "left").fillna(
            0, ["_dup", "_res", "_role"]
        )
        runs = running_sum(runs, ["run_no"], "day", ["inserted", "_dup", "_res", "_role"])
        base = self._base_counts()
        out = runs.crossJoin(F.broadcast(base))
        return out.select(
            "feed", "src_file", "run_no", "refused", "rows_read", "file_duplicates", "already_present",
            "rejected", "accepted", "inserted",
            (F.col("base_count") + F.col("inserted_before")).alias("pre_count"),
            (F.col("base_count") + F.col("inserted_before") + F.col("inserted")).alias("post_count"),
            (F.col("base_dup") + F.col("_dup_before") + F.col("_dup")).alias("duplicated_keys"),
            (F.col("base_res") + F.col("_res_before") + F.col("_res")).alias("resource_orphans"),
            (F.col("base_role") + F.col("_role_before") + F.col("_role")).alias("role_orphans"),
        )

    def _duplicated(self) -> DataFrame:
        """Unique keys that come to be held twice: how many per run, run 0 being the starting store.

        That is where the second row of a key comes in, so two rows of each key are enough.
        Few keys come twice: hashes tell which can, and only their rows are compared.
        """
        if self._became_duplicated is None:
            keys = self.store.select(*S.UNIQUE_KEY, F.lit(0).alias("t")).unionByName(self.fired().select(*S.UNIQUE_KEY, "t"))
            keys = keys.where(all_present(S.UNIQUE_KEY)).withColumn("_hash", F.xxhash64(*S.UNIQUE_KEY))
            twice = keys.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
            keys = keys.join(self.stages.cut("repeated", twice), "_hash", "left_semi")
            place = F.row_number().over(Window.partitionBy("_hash", *S.UNIQUE_KEY).orderBy("t"))
            second = keys.withColumn("_rn", place).where(F.col("_rn") == 2)
            counts = second.groupBy(F.col("t").alias("run_no")).agg(F.count(F.lit(1)).alias("_dup"))
            self._became_duplicated = self.stages.cut("duplicated", counts)
        return self._became_duplicated

    def _base_counts(self) -> DataFrame:
        if self.store_totals:
            known = self.store_totals._asdict().items()
            return self.store.sparkSession.range(1).select(*[F.lit(v).cast("bigint").alias(name) for name, v in known])
        if self.counts:
            return self.stages.cut("store-totals", self.counts.totals())
        held = orphan_flags(self.store, self.resources, self.roles).agg(
            F.count(F.lit(1)).alias("base_count"),
            F.count_if("resource_orphan").alias("base_res"),
            F.count_if("role_orphan").alias("base_role"),
        )
        twice = self._duplicated().where("run_no = 0").agg(F.coalesce(F.sum("_dup"), F.lit(0)).cast("bigint").alias("base_dup"))
        return held.crossJoin(twice)

    def _newly_duplicated(self) -> DataFrame:
        """Per run: unique keys that become duplicated, by the counts kept beside the store if there are any."""
        if not self.counts:
            return self._duplicated().where("run_no > 0")
        app = self.fired()
        base_keys = self.stages.cut("stored-keys", self.counts.of_keys(app))
        k = app.where(all_present(S.UNIQUE_KEY)).select(*S.UNIQUE_KEY, "t").join(base_keys, list(S.UNIQUE_KEY), "left")
        k = k.withColumn("b", F.coalesce("b", F.lit(0))).where(F.col("b") < 2)
        w = Window.partitionBy(*S.UNIQUE_KEY).orderBy("t")
        k = k.withColumn("_rn", F.row_number().over(w))
        return k.where(F.col("_rn") == 2 - F.col("b")).groupBy(F.col("t").alias("run_no")).agg(F.count(F.lit(1)).alias("_dup"))

    def _violation_deltas(self) -> DataFrame:
        """Per run: keys that become duplicated and orphan rows added by that run."""
        orph = orphan_flags(self.fired().select(*S.GRANT_COLUMNS, "t"), self.resources, self.roles)
        orph = orph.groupBy(F.col("t").alias("run_no")).agg(
            F.sum(F.col("resource_orphan").cast("bigint")).alias("_res"),
            F.sum(F.col("role_orphan").cast("bigint")).alias("_role"),
        )
        return self._newly_duplicated().join(orph, "run_no", "full")

    def rejects(self, name: str) -> DataFrame:
        """Every rejected copy with its run, in the feed's reject columns."""
        spec = next(f.spec for f in self.feeds if f.spec.name == name)
        c = self.classified(name).where(F.col("rejected") > 0)
        return expand_copies(c.select("src_file", "run_no", *spec.reject_columns, "rejected"), "rejected").drop("rejected")

    def last_run_rejects(self, name: str) -> DataFrame:
        """What the rejects table holds after the last run of the feed (each run replaces it)."""
        spec = next(f.spec for f in self.feeds if f.spec.name == name)
        last = self.files.where(F.col("feed") == name).agg(F.max("run_no").alias("run_no"))
        return self.rejects(name).join(F.broadcast(last), "run_no").select(*spec.reject_columns)

    def store_after(self) -> DataFrame:
        """The store as the last run leaves it (the starting store plus appended grants)."""
        return self.store.unionByName(self.appended().select(*S.GRANT_COLUMNS))

    def write(self, out: str, store_location: str | None = None) -> dict:
        """Write the load's outputs under ``out``; append the new grants to ``store_location``.

        In order: per-run rejects (``rejects_by_run/<feed>``, partitioned by file),
        the rejects table after the last run (``rejects/<feed>``), samples of up to
        100 rejects per run, the appended grants (``appended``), the per-run report, and
        last the store. The store is only appended to, never rewritten, and only with
        grants that it does not hold yet, so a repeated write adds nothing twice.
        """
        from bulkload.plans.batch import top_rows_per_file
        from bulkload.sources.sinks import append_missing_grants, missing_grants, write_table

        spark = self.store.sparkSession
        loc = {"appended": f"{out}/appended", "report": f"{out}/report"}
        for fi in self.feeds:
            n = fi.spec.name
            # Rows of one file come together, in several tasks if there are many of them.
            rejects = self.rejects(n).hint("rebalance", F.col("src_file"))
            write_table(rejects, f"{out}/rejects_by_run/{n}", partition_by=["src_file"])
            # Without rejected rows there is no file to take the schema from.
            by_run = spark.read.schema(rejects.schema).parquet(f"{out}/rejects_by_run/{n}")
            last = self.files.where(F.col("feed") == n).agg(F.max("run_no").alias("run_no"))
            loc[f"rejects/{n}"] = f"{out}/rejects/{n}"
            write_table(by_run.join(F.broadcast(last), "run_no").select(*fi.spec.reject_columns), loc[f"rejects/{n}"])
            sample = top_rows_per_file(by_run.drop("run_no"), list(fi.spec.reject_columns))
            write_table(sample, f"{out}/reject_sample/{n}")
        appended = self.appended()
        write_table(appended, loc["appended"])
        write_table(self.report(), loc["report"])
        if store_location:
            # After the report, which counts the store as it was.
            saved = spark.read.schema(appended.schema).parquet(loc["appended"])
            if self.counts:
                # Only a load that was stopped while it appended finds more rows than at its start.
                grown = self.store.count() != self._base_counts().first()["base_count"]
                self.counts.append(cut_lineage(missing_grants(saved, self.store)) if grown else saved)
            else:
                append_missing_grants(saved, store_location)
            loc["store"] = store_location
        return loc
