"""Repairs of a store on small made-up tables, with the rows they must give."""

from builders import ts, write_tables

from bulkload.plans import repairs, seed_and_load
from bulkload.plans.classify import COPIES_TOGETHER, expand_copies

SERVICES, RESOURCES = [("claims", "Claims")], [("claims", "CASE", "Money")]
ROLES = [("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")]


def grant(resource, mask, role="[OWNER]"):
    return (resource, "USER", "u1", "", mask, "claims", "Money", "CASE", role)


def folder(spark, scratch, **feeds):
    return write_tables(spark, f"{scratch}/tables", SERVICES, RESOURCES, ROLES, [], feeds)


def test_withdrawal_removes_own_grants_and_adds_those_it_held_back(spark, scratch):
    root = folder(
        spark, scratch,
        grant=[("g1.csv", ts(1), [grant("1", "6"), grant("2", "6"), grant("3", "6")]), ("g2.csv", ts(3), [grant("3", "6")])],
        case=[("c1.csv", ts(2), [("1", "Money", "u1", "[OWNER]")])],
    )
    found = {(r.resource_id, r.permissions, r.change) for r in repairs.withdraw_batch_file(spark, root).collect()}
    assert found == {("1", 6, "removed"), ("1", 0, "added"), ("2", 6, "removed")}


def test_corrected_rejects_load_as_one_run(spark, scratch):
    rows = [("1", "money ", "u1", "[owner]"), ("2", "Nothing", "u1", "[OWNER]"), ("3", "Money", None, "[owner]")]
    root = folder(spark, scratch, case=[("c1.csv", ts(1), rows), ("c2.csv", ts(2), rows[:1])])
    assert [tuple(r) for r in repairs.reload_corrected_rejects(spark, root).collect()] == [grant("1", 0)]


def test_roles_stored_by_earlier_runs_block_later_ones(spark, scratch):
    root = folder(
        spark, scratch,
        case=[("c2.csv", ts(2), [("1", "Money", "u1", "fresh")])],
        grant=[("g1.csv", ts(1), [grant("1", "6"), grant("1", "6", "unseen")]), ("g3.csv", ts(3), [grant("2", "6", " fresh ")])],
    )
    found = {tuple(r) for r in seed_and_load.seed_conflict_runs(spark, root).collect()}
    assert found == {("grant", "g1.csv", "[OWNER]", "RESOURCE", "IDAM"), ("grant", "g3.csv", "fresh", "RESOURCE", "IDAM")}


def test_copies_come_back_whole_across_blocks(spark):
    counts = {"a": 0, "b": 1, "c": COPIES_TOGETHER, "d": 2 * COPIES_TOGETHER + 1}
    rows = expand_copies(spark.createDataFrame(list(counts.items()), "name string, n long"), "n")
    assert {r.name: r["count"] for r in rows.groupBy("name").count().collect()} == {k: n for k, n in counts.items() if n}
