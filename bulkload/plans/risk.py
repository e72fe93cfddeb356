"""A reject-risk model: learn from past files which rows a load will reject.

For every feed, rows are described by their shape (NULL, empty, padded, control or
non-ASCII space characters, per column) and by the raw values of the columns that
are checked against lookups. A logistic regression (Spark ML, hashed features,
weighted by copies) is trained on the files uploaded first and applied to the files
uploaded last, which it has not seen; its held-out AUC says how far to trust it.
The output is one row per held-out file: rows, expected and actual rejects, and the
feed's held-out AUC, so an operator can see which incoming files will need fixing.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkload.functions import text as TX
from bulkload.operators.ordering import number_in_order
from bulkload.plans.batch import feed_batches
from bulkload.plans.classify import union_all
from bulkload.session import bounded_broadcast, cut_lineage
from bulkload.sources.tables import tables

# Columns whose raw values say something general about rejection (they are checked
# against lookups); identifiers only contribute their shape.
VALUE_COLUMNS = {
    "case": ("case_type_id", "case_role"),
    "annotation": ("accessor_type", "permissions", "resource_name"),
    "grant": ("accessor_type", "service_name", "resource_name", "resource_type", "relationship", "permissions"),
}
TRAIN_SHARE = 0.75


def _features(df: DataFrame, columns, value_columns) -> tuple[DataFrame, list]:
    shape = {}
    for c in columns:
        col = F.col(c).cast("string")
        shape[f"{c}__null"] = col.isNull()
        shape[f"{c}__empty"] = F.coalesce(col == "", F.lit(False))
        shape[f"{c}__padded"] = F.coalesce(TX.is_padded(col), F.lit(False))
        shape[f"{c}__control"] = F.coalesce(TX.has_control(col), F.lit(False))
        shape[f"{c}__uspace"] = F.coalesce(TX.has_unicode_space(col), F.lit(False))
    values = {f"{c}__value": F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in value_columns}
    out = df.withColumns({k: v.cast("double") for k, v in shape.items()}).withColumns(values)
    return out, [*shape, *values]


def feed_risk(t, feed: str) -> DataFrame:
    b = feed_batches(t, feed)
    spec = b.spec
    groups = b.classified()
    files = b.files.where(~F.col("refused")).withColumn("day", TX.utc_date(F.col("received_at")))
    files = number_in_order(files, ["received_at", "src_file"], "day")
    n_files = files.count()
    cut = max(1, int(n_files * TRAIN_SHARE))
    groups = groups.join(bounded_broadcast(files.select("src_file", "run_no"), 1_000_000), "src_file")
    data, feats = _features(groups, spec.group_columns, VALUE_COLUMNS[feed])
    # Rows that look alike are one weighted example: their number hardly grows with the files.
    data = data.groupBy("src_file", "run_no", *feats).agg(F.sum("rejected").alias("rejected"), F.sum("copies").alias("copies"))
    hashed = FeatureHasher(inputCols=feats, outputCol="features", numFeatures=1 << 18).transform(data)
    labelled = union_all(
        [
            hashed.select("src_file", "run_no", "features", F.lit(1.0).alias("label"), F.col("rejected").cast("double").alias("w")),
            hashed.select("src_file", "run_no", "features", F.lit(0.0).alias("label"), (F.col("copies") - F.col("rejected")).cast("double").alias("w")),
        ]
    ).where(F.col("w") > 0)
    labelled = cut_lineage(labelled)
    train = labelled.where(F.col("run_no") <= cut)
    test = labelled.where(F.col("run_no") > cut)
    model = LogisticRegression(weightCol="w", regParam=0.01, maxIter=30).fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(weightCol="w", metricName="areaUnderROC").evaluate(scored)
    per_file = scored.groupBy("src_file").agg(
        F.sum("w").alias("rows"),
        F.sum(F.col("p") * F.col("w")).alias("expected_rejects"),
        F.sum(F.col("label") * F.col("w")).alias("rejected"),
    )
    return per_file.select(
        F.lit(feed).alias("feed"),
        "src_file",
        F.col("rows").cast("bigint"),
        "expected_rejects",
        F.col("rejected").cast("bigint"),
        F.lit(float(auc)).alias("held_out_auc"),
    )


def reject_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual rejects of the latest files under a model trained on earlier ones."""
    t = tables(spark, root)
    return union_all([feed_risk(t, f) for f in ("case", "annotation", "grant")])
