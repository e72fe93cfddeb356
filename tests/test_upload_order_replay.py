"""Upload-order loads against a naive file-by-file replay on small random batches.

Values come from tiny domains so that rows repeat inside files, across files and
across feeds (a case row's grant re-sent by the grant feed, an annotation grant
re-sent as a ready-made grant), with NULLs, empty strings, padding and bad labels.
All values are made up for the test.
"""

import random

import pytest

from builders import ts, write_tables
from bulkload import schemas as S
from bulkload.plans.loads import plan_load
from bulkload.sources.tables import tables
from replay import replay

RESOURCES = [
    ("claims", "CASE", "CLM"),
    ("archive", "CASE", "CLM"),
    ("appeals", "CASE", "APL"),
    ("Annotations", "ANNOTATION", "note"),
    ("Annotations", "ANNOTATION", "mark"),
]
ROLES = [("owner", "RESOURCE", "PUBLIC", "ROLE_BASED"), ("editor", "IDAM", "PUBLIC", "EXPLICIT")]
SERVICES = [("claims", "claims sample description")]


def _pick(rng, values):
    return rng.choice(values)


def make_case(rng):
    return (
        _pick(rng, ["1", "2", "3"]),
        _pick(rng, ["CLM", "APL", "CLM ", None]),
        _pick(rng, ["u1", "u2", "", None]),
        _pick(rng, ["owner", "editor", "guest", "aux", None]),
    )


def make_annotation(rng):
    return (
        _pick(rng, ["1", "2", "d"]),
        "USER" if rng.random() > 0.02 else _pick(rng, [None, "user"]),
        _pick(rng, ["u1", "u2", None]),
        _pick(rng, ["", "a", None]),
        _pick(rng, ["READ", "READ,UPDATE", "UPDATE,READ", "read", None, "UNREAD"]),
        _pick(rng, ["note", "mark", "CLM", "nope", None]),
    )


def make_grant(rng):
    case_like = rng.random() < 0.5
    if case_like:
        rid, attr, perm, name, svc, typ = _pick(rng, ["1", "2"]), "", "0", "CLM", _pick(rng, ["claims", "archive"]), "CASE"
        rel = _pick(rng, ["owner", "editor", "aux", None])
    else:
        rid, attr, perm = _pick(rng, ["1", "2", "d"]), _pick(rng, ["", "a"]), _pick(rng, ["2", " 2", "6", "0"])
        name, svc, typ, rel = _pick(rng, ["note", "mark"]), "Annotations", "ANNOTATION", _pick(rng, [None, "editor", " "])
    acc = "USER" if rng.random() > 0.02 else "USR"
    if rng.random() < 0.02:
        perm = _pick(rng, ["x", "7.0", ""])
    return (rid, acc, _pick(rng, ["u1", "u2", "u1 "]), attr, perm, svc, name, typ, rel)


def make_files(seed):
    rng = random.Random(seed)
    files = []
    makers = {"case": make_case, "annotation": make_annotation, "grant": make_grant}
    for i in range(9):
        feed = ["case", "annotation", "grant"][i % 3]
        rows = [makers[feed](rng) for _ in range(rng.randint(3, 25))]
        # Some rows are sent twice within a file.
        rows += rng.sample(rows, k=min(3, len(rows)))
        day = rng.randint(0, 3)
        files.append((feed, f"{feed}-migration-0{day + 1}0124-{i:05d}.csv", ts(day, rng.randint(0, 23)), rows))
    store = [
        ("1", "USER", "u1", "", 0, "claims", "CLM", "CASE", "owner"),
        ("d", "USER", "u2", "a", 2, "Annotations", "note", "ANNOTATION", None),
        ("2", "USER", "u2", "", 0, "archive", "CLM", "CASE", "owner"),
        ("2", "USER", "u2", "", 0, "archive", "CLM", "CASE", "owner"),
    ]
    return files, store


def _write(spark, root, files, store):
    feeds = {}
    for feed, src, when, rows in files:
        feeds.setdefault(feed, []).append((src, when, rows))
    return write_tables(spark, root, SERVICES, RESOURCES, ROLES, store, feeds)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("feeds", [("case",), ("annotation",), ("grant",), ("case", "annotation", "grant")])
def test_matches_file_by_file_replay(spark, tmp_path, seed, feeds):
    files, store = make_files(seed)
    root = _write(spark, str(tmp_path), files, store)
    chosen = [f for f in files if f[0] in feeds]
    want_appended, want_reports = replay(chosen, store, RESOURCES, ROLES)

    load = plan_load(tables(spark, root), feeds)
    got_appended = [(tuple(r[c] for c in S.GRANT_COLUMNS), r.src_file) for r in load.appended().collect()]

    def key(x):
        return tuple("" if v is None else str(v) for v in x[0]) + (x[1],)

    assert sorted(got_appended, key=key) == sorted(want_appended, key=key)

    for r in load.report().collect():
        n, counts = want_reports[r.src_file]
        assert r.rows_read == n
        assert r.refused == (counts is None)
        if counts is not None:
            got = (r.file_duplicates, r.already_present, r.rejected, r.accepted, r.inserted)
            assert got == counts, r.src_file


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_seed_then_load_matches_replay(spark, tmp_path, seed):
    from bulkload.plans.seed_and_load import SeedThenLoad

    files, store = make_files(seed)
    root = _write(spark, str(tmp_path), files, store)
    want_appended, want_reports = replay(files, store, RESOURCES, ROLES, seeding=True)
    load = SeedThenLoad(tables(spark, root)).loads()
    got = [(tuple(r[c] for c in S.GRANT_COLUMNS), r.src_file) for r in load.appended().collect()]

    def key(x):
        return tuple("" if v is None else str(v) for v in x[0]) + (x[1],)

    assert sorted(got, key=key) == sorted(want_appended, key=key)
    for r in load.report().collect():
        n, counts = want_reports[r.src_file]
        if counts is not None:
            assert (r.file_duplicates, r.already_present, r.rejected, r.accepted, r.inserted) == counts, r.src_file
