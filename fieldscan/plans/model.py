"""Model jobs: training and saving the classifier bundle, scoring, evaluation, naive Bayes."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.operators import model as M
from fieldscan.operators import reports as R
from fieldscan.plans import diagnose as D
from fieldscan.plans.common import accepted_reports, routed_reports
from fieldscan.schemas import ATTR_COLUMNS
from fieldscan.session import checkpoint_dir, materialize, store_dir
from fieldscan.sources.bundle import ModelBundle, load_bundle
from fieldscan.sources.tables import Tables
from fieldscan.plans.views import with_views


def bundle_path(spark: SparkSession, data_dir: str) -> str:
    return store_dir(spark, data_dir, "model") + "/bundle"


def encoder_rows(bundle: ModelBundle) -> DataFrame:
    """Encoders as (column, value text, code): attribute values with one decimal, labels as given."""
    attrs = bundle.encoders.select("column", F.col("value").cast("string").alias("value"), "code")
    labels = bundle.target.select(F.lit("disease").alias("column"), F.col("disease").alias("value"), "code")
    return attrs.unionByName(labels)


def train_and_save(spark: SparkSession, data_dir: str) -> ModelBundle:
    """Fit the classifier bundle on reviewed reports outside the hold-out and save it."""
    checkpoint_dir(spark)
    bundle = M.fit_bundle(Tables(spark, data_dir).labelled_reports)
    bundle.save(bundle_path(spark, data_dir))
    return bundle


def model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the bundle; return its feature and target encoder rows."""
    train_and_save(spark, data_dir)
    saved = load_bundle(spark, bundle_path(spark, data_dir))
    return encoder_rows(saved)


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved bundle (training one first when none is stored); describe its three parts.

    Returns one row per part: classifier type and class count, encoder rows, target labels.
    """
    path = bundle_path(spark, data_dir)
    bundle = load_bundle(spark, path)
    if bundle is None:
        train_and_save(spark, data_dir)
        bundle = load_bundle(spark, path)
    kind = type(bundle.classifier).__name__
    classes = int(bundle.classifier.numClasses)
    parts = spark.createDataFrame([("classifier", kind, classes)], "part string, detail string, entries bigint")
    enc = bundle.encoders.agg(F.lit("encoders").alias("part"), F.lit("attribute codes").alias("detail"), F.count(F.lit(1)).alias("entries"))
    tgt = bundle.target.agg(F.lit("target").alias("part"), F.lit("disease labels").alias("detail"), F.count(F.lit(1)).alias("entries"))
    return parts.unionByName(enc).unionByName(tgt)


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-slot probabilities and top class of every accepted supported report.

    Uses the saved bundle of the training job, training and saving one first when none is
    stored for this input.
    """
    bundle = load_bundle(spark, bundle_path(spark, data_dir))
    if bundle is None:
        train_and_save(spark, data_dir)
        bundle = load_bundle(spark, bundle_path(spark, data_dir))
    reports = routed_reports(spark, data_dir, ["report_id", *ATTR_COLUMNS]).filter(F.col("is_supported"))
    return M.score(reports, bundle).select("report_id", "probs", "probability", "class_id")


def held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed reports in the hold-out, one per report_id, NULL labels kept."""
    return M.reviewed(Tables(spark, data_dir).labelled_reports).filter(M.is_held_out())


def model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-disease support, correct predictions and recall on the hold-out, plus overall accuracy."""
    bundle = train_and_save(spark, data_dir)
    rows = held_out(spark, data_dir).filter(F.col("disease").isNotNull())
    scored = M.score(rows, bundle).withColumn("_ok", (F.col("predicted_disease") == F.col("disease")).cast("int"))
    per = scored.groupBy("disease").agg(F.count(F.lit(1)).alias("support"), F.sum("_ok").alias("correct"))
    total = scored.agg(F.lit(None).cast("string").alias("disease"), F.count(F.lit(1)).alias("support"), F.sum("_ok").alias("correct"))
    out = per.unionByName(total)
    return out.select(
        "disease",
        "support",
        F.coalesce(F.col("correct"), F.lit(0)).cast("bigint").alias("correct"),
        (F.col("correct") / F.col("support")).alias("recall"),
    )


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on raw attributes; predictions for the hold-out.

    Labels are coded in code-point order, so a tie goes to the smallest label.
    """
    checkpoint_dir(spark)
    rows = M.reviewed(Tables(spark, data_dir).labelled_reports)
    train = materialize(rows.filter(~M.is_held_out() & F.col("disease").isNotNull()), "nb_train")
    target = materialize(M.target_encoder(train), "nb_target")
    model = M.naive_bayes(1.0).fit(M.assemble(M.label_codes(train, target)))
    test = M.assemble(rows.filter(M.is_held_out()))
    model.setProbabilityCol("_pv").setRawPredictionCol("_raw").setPredictionCol("_pred")
    out = model.transform(test).withColumn("_pa", vector_to_array("_pv"))
    names = target.select(F.col("code").alias("_code"), F.col("disease").alias("predicted_disease"))
    out = out.join(names, F.col("_pred").cast("int") == F.col("_code"), "left")
    return out.select(
        "report_id",
        "predicted_disease",
        F.expr("array_max(_pa)").alias("probability"),
        F.expr("CASE WHEN disease IS NULL THEN NULL ELSE predicted_disease = disease END").alias("correct"),
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute codes of each accepted report, from encoders learnt on all reviewed reports."""
    tables = Tables(spark, data_dir)
    filled = tables.labelled_reports.select(*[F.expr(f"coalesce({c}, 0D)").alias(c) for c in ATTR_COLUMNS])
    encoders = M.feature_encoders(filled)
    reports = R.with_filled_attributes(accepted_reports(spark, data_dir, ["report_id", *ATTR_COLUMNS]))
    coded = M.encode(reports, encoders)
    return coded.select("report_id", *[F.col(c).cast("int").alias(c) for c in ATTR_COLUMNS])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed reports per disease label (NULL its own group) and their share."""
    rows = Tables(spark, data_dir).labelled_reports.select("report_id", "disease").dropDuplicates(["report_id"])
    counts = rows.groupBy("disease").agg(F.count(F.lit(1)).alias("reports"))
    total = counts.select(F.sum("reports")).scalar()
    return counts.select("disease", "reports", (F.col("reports") / total).alias("share"))


def model_scorer(bundle: ModelBundle):
    """A diagnosis scorer backed by the classifier bundle."""

    def scorer(reports: DataFrame) -> DataFrame:
        return M.score(reports, bundle).drop("probs")

    return scorer


def diagnose_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier, save the bundle, then diagnose and store every report with it."""
    train_and_save(spark, data_dir)
    bundle = load_bundle(spark, bundle_path(spark, data_dir))
    return D.run_diagnosis(spark, data_dir, "diagnose_with_model", lambda t: model_scorer(bundle))


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
_FILLED = ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in ATTR_COLUMNS)
LABEL_ENCODE_SQL = with_views(
    "enc AS (SELECT \"column\", value, CAST(dense_rank() OVER (PARTITION BY \"column\" ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT \"column\", value FROM (UNPIVOT (SELECT {_FILLED} FROM labelled_reports) ON "
    + ", ".join(ATTR_COLUMNS)
    + " INTO NAME \"column\" VALUE value) u) d)\nSELECT r.report_id, "
    + ", ".join(
        f"coalesce((SELECT e.code FROM enc e WHERE e.\"column\" = '{c}' AND e.value = coalesce(r.{c}, 0.0)), 0) AS {c}"
        for c in ATTR_COLUMNS
    )
    + " FROM rep r WHERE r.error IS NULL",
    "rep",
).replace("\nenc AS (", ",\nenc AS (", 1)
LABEL_DISTRIBUTION_SQL = (
    "SELECT disease, count(*) AS reports, count(*) / sum(count(*)) OVER () AS share "
    "FROM (SELECT DISTINCT report_id, disease FROM labelled_reports) d GROUP BY disease"
)
_NB_X = ", ".join(f"coalesce({c}, 0.0)" for c in ATTR_COLUMNS)
NAIVE_BAYES_FIT_SQL = f"""WITH lab AS (SELECT DISTINCT report_id, {_FILLED}, disease FROM labelled_reports),
x AS (UNPIVOT lab ON {", ".join(ATTR_COLUMNS)} INTO NAME j VALUE v),
train AS (SELECT * FROM x WHERE report_id % 5 <> 0 AND disease IS NOT NULL),
n AS (SELECT count(DISTINCT report_id) AS n_all, count(DISTINCT disease) AS k FROM train),
prior AS (SELECT disease, ln((count(DISTINCT report_id) + 1.0) / (SELECT n_all + k FROM n)) AS lp FROM train GROUP BY disease),
s AS (SELECT disease, j, sum(v) AS s_cj FROM train GROUP BY ALL),
theta AS (SELECT disease, j, ln((s_cj + 1.0) / (sum(s_cj) OVER (PARTITION BY disease) + 11.0)) AS lt FROM s),
test AS (SELECT * FROM x WHERE report_id % 5 = 0),
score AS (SELECT t.report_id, p.disease, p.lp + sum(t.v * th.lt) AS sc
  FROM test t JOIN theta th ON th.j = t.j JOIN prior p ON p.disease = th.disease GROUP BY t.report_id, p.disease, p.lp),
ranked AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY sc DESC, disease) AS rn,
  sum(exp(sc)) OVER (PARTITION BY report_id) AS z FROM score),
best AS (SELECT report_id, disease AS pd, sc AS m, z FROM ranked WHERE rn = 1)
SELECT b.report_id, b.pd AS predicted_disease, exp(b.m) / b.z AS probability,
  CASE WHEN l.disease IS NULL THEN NULL ELSE b.pd = l.disease END AS correct
FROM best b JOIN (SELECT report_id, disease FROM lab WHERE report_id % 5 = 0) l ON l.report_id = b.report_id"""

MODEL_FIT_SQL = f"""WITH train AS (
  SELECT DISTINCT report_id, {_FILLED}, disease FROM labelled_reports WHERE report_id % 5 <> 0 AND disease IS NOT NULL
),
attrs AS (SELECT DISTINCT "column", value FROM (UNPIVOT train ON {", ".join(ATTR_COLUMNS)} INTO NAME "column" VALUE value) u)
SELECT "column", CAST(value AS VARCHAR) AS value,
  CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM attrs
UNION ALL
SELECT 'disease', disease, CAST(dense_rank() OVER (ORDER BY disease) - 1 AS INTEGER) FROM (SELECT DISTINCT disease FROM train) d"""
