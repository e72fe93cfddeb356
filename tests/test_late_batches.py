"""Files overtaken by others with a later batch date, against a comparison of every two files."""

import random
from datetime import date, datetime, timedelta

from bulkload.plans.profiling import overtaken_files

COLUMNS = "feed string, src_file string, batch_date date, received_at timestamp"


def test_overtaken_files_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    # Few dates and hours, so that both tie often; some files lack one of them.
    files = [
        (
            rng.choice(["case", "grant"]),
            f"file-{i}",
            rng.choice([None, *(date(2023, 12, 20) + timedelta(days=rng.choice([1, 2, 40, 400]) * k) for k in range(6))]),
            rng.choice([None, *(datetime(2024, 1, 1) + timedelta(hours=9 * k) for k in range(12))]),
        )
        for i in range(150)
    ]
    want = {}
    for feed, name, day, at in files:
        if day and at:
            n = sum(f == feed and bool(d and a) and d > day and a < at for f, _, d, a in files)
            want |= {name: n} if n else {}
    got = overtaken_files(spark.createDataFrame(files, COLUMNS)).collect()
    assert {r.src_file: r.overtaken_by for r in got} == want and len(got) == len(want)


def test_no_files(spark):
    assert overtaken_files(spark.createDataFrame([], COLUMNS)).collect() == []
