"""Feed layouts supplied as text. The layouts, names and rows of the second test are made up for it."""

import datetime as dt

import pytest
from builders import ts, write_tables

from bulkload import schemas as S
from bulkload.plans import layouts, loads

READS = """
[reads]
table = "reads"
columns = { doc = "string", reader = "string", seen = "date", times = "int", kind = "string" }
strip = ["kind"]
derived = { day = "date_format(seen, 'yyyy-MM-dd')" }
copies = ["doc", "reader", "seen", "kind"]
copies_or_null = ["times"]
stored = { resource_id = "doc", accessor_id = "reader", attribute = "day", resource_name = "kind" }
required = ["doc", "reader", "kind"]
resource = "kind"
[reads.grant]
resource_id = "doc"
accessor_type = "'USER'"
accessor_id = "upper(reader)"
attribute = "day"
permissions = "2"
service_name = "registered.service_name"
resource_name = "kind"
resource_type = "registered.resource_type"
relationship = "NULL"
"""


@pytest.mark.parametrize("feed", ["case", "annotation", "grant"])
def test_standard_layouts_load_like_the_feeds(spark, data_dir, feed):
    root, columns = f"{data_dir}/sf0.001", [*S.GRANT_COLUMNS, "src_file"]
    text = layouts.STANDARD.read_text(encoding="utf-8")
    own = next(part for part in text.split("\n[") if part.startswith(f"{feed}]"))
    rest = [part for part in text.split("\n[") if part.startswith(f"{feed}.")]
    got = layouts.run_supplied_migrations(spark, root, "[" + "\n[".join([own, *rest]))
    want = loads.run_load(spark, root, (feed,))
    assert got.count() > 0
    assert got.select(*columns).exceptAll(want.select(*columns)).count() == 0 == want.select(*columns).exceptAll(got.select(*columns)).count()


def test_a_new_layout_loads_and_faulty_ones_say_why(spark, scratch):
    resources = [("claims", "CASE", "Money"), ("loans", "CASE", "Money")]
    root = write_tables(spark, f"{scratch}/tables", [("claims", "Claims")], resources, [], [], {})
    rows = [("a", ("1", "u1", "2024-05-01", "3", " Money ")), ("a", ("1", "u1", "2024-05-01", "3", "Money")), ("a", ("2", None, "2024-05-01", None, "Money"))]
    rows += [("b", ("3", "u1", "May", "3", "Money")), ("c", ("1", "u1", "2024-05-01", "9", "Money")), ("c", ("1", "u1", "2024-05-02", "9", "Money"))]
    landed = [(*row, f"{name}.csv", ts(ord(name))) for name, row in rows]
    spark.createDataFrame(landed, "doc string, reader string, seen string, times string, kind string, src_file string, received_at timestamp").write.parquet(f"{root}/reads.parquet")
    text = READS
    faulty = {
        "column": (READS.replace('"upper(reader)"', '"nobody"'), "grant accessor_id: UNRESOLVED_COLUMN"),
        "whole": (READS.replace('relationship = "NULL"\n', ""), "grant: relationship is left out"),
        "kind": (READS.replace('permissions = "2"', "permissions = \"'2'\""), "grant: permissions is int, not string"),
        "table": (READS.replace('table = "reads"', 'table = "writes"'), "no table writes"),
        "match": (READS.replace('attribute = "day", ', 'attribute = "times", '), "stored: attribute is string, times is int"),
    }
    for name, (other, _) in faulty.items():
        text += other.replace("[reads", f"[{name}")
    got = layouts.run_supplied_migrations(spark, root, text, f"{scratch}/out").collect()
    grant = lambda day, service, file: ("reads", "1", "USER", "U1", day, 2, service, "Money", "CASE", None, file)
    want = [grant(day, service, file) for day, file in (("2024-05-01", "a.csv"), ("2024-05-02", "c.csv")) for service in ("claims", "loans")]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    verdicts = dict(spark.read.parquet(f"{scratch}/out/layouts").collect())
    assert verdicts.pop("reads") is None and verdicts.keys() == faulty.keys()
    for name, (_, reason) in faulty.items():
        assert verdicts[name].startswith(reason)
    files = {r.src_file: r.reason for r in spark.read.parquet(f"{scratch}/out/reads/files").collect()}
    assert files == {"a.csv": None, "b.csv": "seen", "c.csv": None}
    rejected = spark.read.parquet(f"{scratch}/out/reads/rejects_by_run/reads").collect()
    assert [(r.doc, r.seen, r.src_file) for r in rejected] == [("2", dt.date(2024, 5, 1), "a.csv")]
