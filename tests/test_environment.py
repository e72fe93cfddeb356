"""Named CSV files fill an environment of their own. All names and rows are made up for the tests."""

import csv
import io
import os
import random
from glob import glob

import pytest
from builders import ts

from bulkload import schemas as S
from bulkload.plans.environment import fill_environment, read_environment
from bulkload.sources.csv import parsed_records, read_batch

FILES = {
    "case-1.csv": "id,type,user,role\n1,Money,u1,[OWNER]\n1,Money,u1,[OWNER]\n2,Money,,[OWNER]\n",
    "grant-2.csv": "h\n1,USER,u1,,2,Money,Money,CASE,reader\n1,USER,u2,\"a\nb\",2, claims ,Money,CASE,\n",
    "case-3.csv": "h\r\n1,Money,u1,[OWNER]\r\n3,\"Odd \"\"one\"\"\",u1,reader\r\n",
    "annotation-4.csv": "h\nd1,ROBOT,u1,n1,READ,comment\n",
    "annotation-5.csv": "h\nd1,USER,u1,n1,\"READ,UPDATE\",comment\nd1,USER,u1,n1,\"UPDATE,READ\",comment\n",
    "case-6.csv": "h\n9,Money,u1\n",
    "grant-7.csv": "h\n",
}


def write_files(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def bag(rows):
    return sorted(tuple("NULL" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("size", ["37b", "301b", "128m"])
def test_a_file_cut_anywhere_gives_the_same_records(spark, tmp_path, size):
    draw = random.Random(7)
    words = ["plain", "", "two\nlines", "a,b", 'say "so"', "\n\n", "é", " x "]
    rows = [[draw.choice(words) for _ in range(4)] for _ in range(200)]
    text = io.StringIO()
    csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([["h"] * 4, *rows])
    write_files(f"{tmp_path}/in", {"case-cut here+there.csv": text.getvalue(), "case-other.csv": "h\n1,2,3,4\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        lines = read_batch(spark, f"{tmp_path}/in", ["case-cut here+there.csv", "case-other.csv"])
        records = parsed_records(lines).orderBy("record_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.fields for r in records if r.file_name == "case-cut here+there.csv"] == rows
    assert [r.fields for r in records if r.file_name == "case-other.csv"] == [["1", "2", "3", "4"]]


def test_files_load_into_a_store_of_their_own(spark, tmp_path):
    folder, place = write_files(f"{tmp_path}/in", FILES), f"{tmp_path}/all"
    times = spark.createDataFrame([(name, ts(int(name[-5]))) for name in FILES], "file_name string, received_at timestamp")
    store = fill_environment(spark, folder, list(FILES), place, times)
    case = lambda i, kind, role, file: (i, "USER", "u1", "", 0, kind, kind, "CASE", role, file)
    want = [
        case("1", "Money", "[OWNER]", "case-1.csv"),
        ("1", "USER", "u2", "a\nb", 2, "claims", "Money", "CASE", None, "grant-2.csv"),
        case("3", 'Odd "one"', "reader", "case-3.csv"),
        ("d1", "USER", "u1", "n1", 6, "Annotations", "comment", "ANNOTATION", None, "annotation-5.csv"),
    ]
    assert bag(store.collect()) == bag(want)

    reports = {p.split("src_file=")[1].split("/")[0]: open(p, encoding="utf-8").read() for p in glob(f"{place}/reports/*/*/part-*")}
    assert reports.keys() == FILES.keys()
    assert "refused: bad field count\nrows read: 1\n" in reports["case-6.csv"]
    assert "refused: bad accessor type\n" in reports["annotation-4.csv"] and "resources registered: 1\n" in reports["annotation-4.csv"]
    assert reports["case-1.csv"].splitlines()[2:9] == [
        "rows read: 3", "repeated in the file: 1", "already in the store: 0", "rejected: 1", "accepted: 1", "grants added: 1", "grants before: 0"
    ]
    assert reports["case-1.csv"].count("rejected row: ") == 1 and '"case_data_id":"2"' in reports["case-1.csv"]

    # Calls for some of the files each leave the same as one call for all.
    for part in (list(FILES)[:2], list(FILES)[2:]):
        again = fill_environment(spark, folder, part, f"{tmp_path}/each", times)
    assert bag(again.collect()) == bag(want)
    for table in ("services", "resources", "roles"):
        both = [bag(read_environment(spark, f"{tmp_path}/{at}", table).collect()) for at in ("all", "each")]
        assert both[0] == both[1]

    # What a stopped call leaves behind is never read.
    store.select(*S.GRANT_COLUMNS, "src_file").write.parquet(f"{place}/store/call=stopped")
    assert read_environment(spark, place, "store").count() == len(want)
