"""Raw uploaded files load among the landed ones. All names and rows are made up for the test."""

from builders import ts, write_tables

from bulkload.plans import raw_files
from bulkload.plans.store_review import unusual_permission_grants

RESOURCE = ("claims", "CASE", "Money")
ROLE = ("[OWNER]", "RESOURCE", "PUBLIC", "ROLE_BASED")


def test_raw_files_take_their_place_in_upload_order(spark, scratch, monkeypatch):
    landed = [("case-b.csv", ts(2), [("1", "Money", "u1", "[OWNER]"), ("2", "Money", "u1", "[OWNER]")])]
    root = write_tables(spark, f"{scratch}/tables", [("claims", "Claims")], [RESOURCE], [ROLE], [], {"case": landed})
    files = {
        "case-early.csv": ["h", "1,Money,u1,[OWNER]"],
        "case-late.csv": ["h", "2,Money,u1,[OWNER]", "3,Money,u1,[OWNER]"],
        "case-never.csv": ["h", "3,Money,u1,[OWNER]", "4,Money,u1,[OWNER]"],
        "case-open.csv": ["h", '5,Money,u1,"[OWNER]'],
        "grant-empty.csv": ["h"],
    }
    lines = [(name, i + 1, line) for name, own in files.items() for i, line in enumerate(own)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{root}/feed_lines.parquet")
    times = [("case-early.csv", ts(1)), ("case-late.csv", ts(3)), ("case-open.csv", ts(1))]
    spark.createDataFrame(times, "file_name string, received_at timestamp").write.parquet(f"{root}/feed_uploads.parquet")
    monkeypatch.setattr(raw_files, "new_run_dir", lambda *_: f"{scratch}/out")
    got = {(r.src_file, r.resource_id) for r in raw_files.load_raw_uploads(spark, root).collect()}
    assert got == {("case-early.csv", "1"), ("case-late.csv", "3"), ("case-never.csv", "4")}
    report = {r.src_file: (r.refused, r.rows_read, r.inserted) for r in spark.read.parquet(f"{scratch}/out/report").collect()}
    assert report.pop("case-b.csv") == (False, 2, 1)
    assert report == {"case-early.csv": (False, 1, 1), "case-late.csv": (False, 2, 1), "case-never.csv": (False, 2, 1), "case-open.csv": (True, 1, 0), "grant-empty.csv": (False, 0, 0)}


def test_rare_masks_are_flagged_only_where_the_group_is_large_enough(spark, scratch):
    grant = lambda i, role, mask: (str(i), "USER", "u", "", mask, "claims", "Money", "CASE", role)
    store = [grant(i, "large", 2 if i else 15) for i in range(1000)] + [grant(i, "small", 2 if i else 15) for i in range(120)]
    root = write_tables(spark, f"{scratch}/tables", [("claims", "Claims")], [RESOURCE], [ROLE], store, {})
    assert [(r.relationship, r.permissions) for r in unusual_permission_grants(spark, root).collect()] == [("large", 15)]
