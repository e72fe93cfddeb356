"""Laws of the grant-feed load on generated batches (values made up by Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import ts
from bulkload import schemas as S
from bulkload.plans.feeds import GRANT
from bulkload.plans.upload_order import UploadOrderLoad

RESOURCES = [("svc", "CASE", "n1"), ("svc", "CASE", "n2")]
ROLES = [("r1", "IDAM", "PUBLIC", "EXPLICIT")]

text = st.sampled_from(["a", "b", " a", "", None])
row = st.tuples(
    text,
    st.sampled_from(["USER", "USER", "USER", None]),
    text,
    text,
    st.sampled_from(["1", " 2 ", "3", None]),
    st.sampled_from(["svc", " svc", None]),
    st.sampled_from(["n1", "n2", "n3"]),
    st.sampled_from(["CASE", None]),
    st.sampled_from(["r1", "r2", None, " "]),
)
files = st.lists(st.lists(row, min_size=1, max_size=12), min_size=1, max_size=4)


def _load(spark, batches, store, partitions=None):
    rows = [(*r, f"grant-migration-0{i + 1}0124-{i:05d}.csv", ts(i)) for i, b in enumerate(batches) for r in b]
    feed = spark.createDataFrame(rows, S.landed_schema(S.GRANT_COLUMNS))
    if partitions:
        feed = feed.repartition(partitions)
    resources = spark.createDataFrame(RESOURCES, S.RESOURCE_SCHEMA)
    roles = spark.createDataFrame(ROLES, S.ROLE_SCHEMA)
    return UploadOrderLoad([(GRANT, feed)], store, resources, roles)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(files)
def test_load_laws(spark, batches):
    empty = spark.createDataFrame([], S.GRANT_SCHEMA)
    first = _load(spark, batches, empty)
    report = first.report().collect()
    for r in report:
        assert r.file_duplicates + r.already_present + r.rejected + r.accepted == r.rows_read
        assert r.post_count == r.pre_count + r.inserted
        assert r.inserted == r.accepted
    appended = first.appended().select(*S.GRANT_COLUMNS)
    again = _load(spark, batches, appended).report().collect()
    assert sum(r.inserted for r in again) == 0

    def bag(load):
        return sorted(
            tuple("" if v is None else str(v) for v in r) for r in load.appended().select(*S.GRANT_COLUMNS, "src_file").collect()
        )

    assert bag(first) == bag(_load(spark, batches, empty, partitions=3))
