"""CSV parsing: raw uploaded lines and Spark's reader, against a small hand-written parser.

Every line below is made up for the test, including the deliberately broken files.
"""

import csv
import os
import random

from pyspark.sql import functions as F

from bulkload.sources.csv import assemble_records, file_verdicts, parsed_records, read_csv_batch, split_fields


def naive_fields(record):
    """Character-by-character CSV split: quoted fields unquoted, empty unquoted fields None."""
    fields, cur, quoted, i, was_quoted = [], [], False, 0, False
    while i < len(record):
        ch = record[i]
        if quoted:
            if ch == '"' and i + 1 < len(record) and record[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            quoted, was_quoted = True, True
        elif ch == ",":
            fields.append("".join(cur) if cur or was_quoted else None)
            cur, was_quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur) if cur or was_quoted else None)
    return fields


RECORDS = [
    'a,b,c',
    'a,,c',
    'a,"",c',
    '"x,y","say ""hi""",z',
    ' padded , NULL,\\N',
    ',,',
    '"multi\nline",b',
    'x"y,u,r',
    '"ct"zzz,"a""b"c"d,e',
    '"",',
    'x' * 5000 + ',"' + 'y' * 5000 + '"',
]


def test_split_fields_matches_naive_parser(spark):
    df = spark.createDataFrame([(r,) for r in RECORDS], "record string")
    got = [r[0] for r in df.select(split_fields(F.col("record"))).collect()]
    assert got == [naive_fields(r) for r in RECORDS]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_records_span_lines_and_cr_belongs_to_line_break(spark):
    lines = _lines(
        spark,
        {
            "case-migration-010124-00001.csv": ["A,B,C,D", '1,"two', 'lines",3,4', "5,6,7,8"],
            "case-migration-010124-00002.csv": ["a,b,c,d\r", "1,2,3,4\r", '"x",,"",y\r'],
        },
    )
    got = {(r.file_name[-9:], r.record_no): r.fields for r in parsed_records(lines).collect()}
    assert got[("00001.csv", 1)] == ["1", "two\nlines", "3", "4"]
    assert got[("00001.csv", 2)] == ["5", "6", "7", "8"]
    assert got[("00002.csv", 1)] == ["1", "2", "3", "4"]
    assert got[("00002.csv", 2)] == ["x", None, "", "y"]


def test_file_verdicts(spark):
    lines = _lines(
        spark,
        {
            "case-migration-010124-00001.csv": ["h", "1,2,3,4", "1,2,3"],
            "annotation-migration-010124-00002.csv": ["h", "d,user,u,a,READ,note"],
            "grant-migration-010124-00003.csv": ["h", "r,USER,a,b,7.0,s,n,t,"],
            "grant-migration-010124-00004.csv": ["h", "r,USER,a,b, 7 ,s,n,t,", "r,,a,b,,s,n,t,x"],
            "grant-migration-010124-00005.csv": ["HEADER,ONLY"],
        },
    )
    got = {r.file_name[-9:]: (r.layout, r.records, r.refused, r.reason) for r in file_verdicts(lines).collect()}
    assert got["00001.csv"] == ("case", 2, True, "field_count")
    assert got["00002.csv"] == ("annotation", 1, True, "accessor_type")
    assert got["00003.csv"] == ("grant", 1, True, "permissions")
    assert got["00004.csv"] == ("grant", 2, False, None)
    assert got["00005.csv"] == ("grant", 0, False, None)


def test_spark_reader_tells_null_from_empty(spark, scratch):
    path = os.path.join(scratch, "batch.csv")
    with open(path, "w") as f:
        f.write('a,b,c,d\n1,,"",x\n" 2 ",NULL,\\N,"q""uote"\n')
    rows = read_csv_batch(spark, path, ["w", "x", "y", "z"]).collect()
    assert [tuple(r) for r in rows] == [("1", None, "", "x"), (" 2 ", "NULL", "\\N", 'q"uote')]


def test_records_match_a_plain_parser_on_random_text(spark):
    """Random lines of commas, quotes and letters, made up for the test."""
    draw, files, expected = random.Random(5), {}, {}
    for i in range(300):
        lines = ["".join(draw.choices(',"ab', weights=(3, 4, 3, 1), k=draw.randint(1, 7))) for _ in range(6)]
        name = f"case-{i}.csv"
        files[name] = ["header", *lines]
        parsed = list(csv.reader(line + "\n" for line in ["header", *lines, "last,line"]))
        if parsed[-1] == ["last", "line"]:
            expected[name] = parsed[1:-1]
    assert 100 < len(expected) < 300
    got = {}
    for r in parsed_records(_lines(spark, files)).orderBy("file_name", "record_no").collect():
        got.setdefault(r.file_name, []).append([f or "" for f in r.fields])
    for name in files:
        assert got[name] == expected[name] if name in expected else got[name][-1] == []


def test_an_open_quote_refuses_its_file_in_one_short_record(spark):
    lines = _lines(spark, {"case-1.csv": ["h", "1,2,3,4", '1,"2,3,4', *["5,6,7,8"] * 50], "case-2.csv": ['"h', "1,2,3,4"]})
    open_ = assemble_records(lines).where("NOT closed").orderBy("file_name").collect()
    assert [r.record for r in open_] == ['1,"2,3,4', '"h']
    got = {r.file_name: (r.records, r.refused, r.reason) for r in file_verdicts(lines).collect()}
    assert got == {"case-1.csv": (2, True, "field_count"), "case-2.csv": (0, True, "field_count")}
