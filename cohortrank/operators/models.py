"""Models trained on the cohort with Spark MLlib: absence and missing-part marks,
and a keying-error score for targeted re-checks.

Training and scoring are distributed (``pyspark.ml`` estimators over
``VectorAssembler`` features); no rows are collected.  The hold-out rule is a
parameter: by default candidates with ``index_no % 5 == 0`` are scored and
the others train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.columns import pick_slot, subject_total
from cohortrank.functions.frames import scratch_path

HOLDOUT_MOD = 5


def is_holdout(mod: int = HOLDOUT_MOD) -> Column:
    return (F.col("index_no") % mod) == 0


def _other_slot_features(slot: Column) -> list[Column]:
    """Totals of the two other slots (0 when missing) with missing flags."""
    out = []
    for k, other in enumerate((1, 2)):
        # k-th other slot: the slots 1..3 other than ``slot`` in order.
        n = F.when(slot == 1, F.lit(2 + k)).when(slot == 2, F.lit(1 + 2 * k)).otherwise(F.lit(1 + k))
        total = pick_slot(n, "subject{n}_part1"), pick_slot(n, "subject{n}_part2")
        t = subject_total(*total)
        out += [F.coalesce(t, F.lit(0.0)).alias(f"_other{other}"),
                t.isNull().cast("double").alias(f"_other{other}_missing")]
    return out


def _categorical(cols: list[str]):
    stages, vecs = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_vec", handleInvalid="keep"))
        vecs.append(f"{c}_vec")
    return stages, vecs


def _cat(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"_{c}")


def absence_features(cohort_wide: DataFrame, holdout: Column) -> DataFrame:
    """Label, categorical and other-slot features of cohort rows that keep all part columns."""
    return cohort_wide.select(
        "index_no", "subject", holdout.alias("_hold"),
        F.col("total").isNull().cast("double").alias("label"),
        _cat("subject"), _cat("subject_group_id"), _cat("medium"), _cat("district_id_ranking"),
        *_other_slot_features(F.col("slot")))


def predict_absence(cohort_wide: DataFrame, holdout: Column | None = None) -> DataFrame:
    """p_absent for each held-out cohort row, from a logistic regression trained on the rest."""
    holdout = is_holdout() if holdout is None else holdout
    feats = absence_features(cohort_wide, holdout)
    cat_stages, vecs = _categorical(["_subject", "_subject_group_id", "_medium", "_district_id_ranking"])
    numeric = ["_other1", "_other1_missing", "_other2", "_other2_missing"]
    pipe = Pipeline(stages=cat_stages + [
        VectorAssembler(inputCols=vecs + numeric, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)])
    model = pipe.fit(feats.where(~F.col("_hold")))
    scored = model.transform(feats.where(F.col("_hold")))
    return scored.select("index_no", "subject",
                         vector_to_array(F.col("probability"))[1].alias("p_absent"))


def impute_examples(cohort_wide: DataFrame, holdout: Column) -> DataFrame:
    """One example per (row, hidden part): the present part and the other features."""
    rows = cohort_wide.select(
        "index_no", "subject", "part1", "part2", holdout.alias("_hold"),
        _cat("subject"), _cat("subject_group_id"), _cat("medium"), _cat("centre_id"),
        *_other_slot_features(F.col("slot")))
    hide = F.array(
        F.struct(F.lit("part1").alias("part"), F.col("part2").alias("present"), F.col("part1").alias("hidden")),
        F.struct(F.lit("part2").alias("part"), F.col("part1").alias("present"), F.col("part2").alias("hidden")))
    return rows.select("*", F.inline(hide)).withColumn("_part", F.col("part"))


def _in_range(c: Column) -> Column:
    return c.between(0, 100)


#: Marks at which the imputer's line in a numeric feature may bend.
KNOTS = (20.0, 40.0, 60.0, 80.0)
#: A centre's mean mark counts as if it had so many more candidates with the overall mean.
CENTRE_PRIOR = 20


class Imputer:
    """A regression of the hidden part, with the mean mark of each centre as one of its features.

    Centres grow with the cohort, so each is one number in a joined table, not a column of its own.
    The rest is fitted in one pass, from sums whose size depends on the number of features alone.
    """

    def __init__(self, centres: DataFrame, overall: float):
        self.centres, self.overall = centres, overall
        self.model = None

    def features(self, examples: DataFrame) -> DataFrame:
        rows = examples.join(self.centres, "_centre_id", "left")
        bent = [F.greatest(F.col(c) - k, F.lit(0.0)) for c in ("present", "_other1", "_other2") for k in KNOTS]
        alone = [F.col("present") * F.col(f"_other{n}_missing") for n in (1, 2)]
        second = F.when(F.col("_part") == "part2", F.col("present")).otherwise(0.0)
        return rows.select("*", F.coalesce("_centre_mean", F.lit(self.overall)).alias("_centre"), array_to_vector(F.array(*bent, *alone, second)).alias("_bent")) \
            .drop("_centre_mean")

    def fit(self, examples: DataFrame) -> "Imputer":
        names = ["_subject", "_subject_group_id", "_medium", "_part"]
        indexed, vectors = [f"{c}_ix" for c in names], [f"{c}_vec" for c in names]
        numeric = ["present", "_other1", "_other1_missing", "_other2", "_other2_missing", "_centre", "_bent"]
        self.model = Pipeline(stages=[
            StringIndexer(inputCols=names, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=vectors, handleInvalid="keep"),
            VectorAssembler(inputCols=vectors + numeric, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="hidden", solver="normal", regParam=1e-6)]).fit(self.features(examples))
        return self

    def transform(self, examples: DataFrame) -> DataFrame:
        return self.model.transform(self.features(examples))


def fit_imputer(examples: DataFrame) -> Imputer:
    """Train on examples whose hidden part is known; the centres' means are written to the session's checkpoint folder."""
    path = scratch_path(examples.sparkSession, "centre-means")
    examples.groupBy("_centre_id").agg(F.sum("hidden").alias("total"), F.count("hidden").alias("n")).write.parquet(path)
    sums = examples.sparkSession.read.parquet(path)
    overall = sums.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    mean = (F.col("total") + CENTRE_PRIOR * overall) / (F.col("n") + CENTRE_PRIOR)
    return Imputer(sums.select("_centre_id", mean.alias("_centre_mean")), overall).fit(examples)


def impute_missing_part(cohort_wide: DataFrame, holdout: Column | None = None) -> DataFrame:
    """Predicted mark of the missing part for rows with exactly one NULL part whose
    other part lies in 0-100; trained on complete in-range rows outside the hold-out."""
    holdout = is_holdout() if holdout is None else holdout
    ex = impute_examples(cohort_wide, holdout)
    complete = _in_range(F.col("part1")) & _in_range(F.col("part2"))
    model = fit_imputer(ex.where(complete & ~F.col("_hold")))
    targets = ex.where(F.col("hidden").isNull() & F.col("present").isNotNull() & _in_range(F.col("present"))
                       & (F.col("part1").isNull() != F.col("part2").isNull()))
    return model.transform(targets).select(
        "index_no", "subject", "part",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0)).alias("predicted"))


def flag_suspect_marks(cohorts: DataFrame, entries: DataFrame) -> DataFrame:
    """Score each part mark for a likely keying error.

    Signals, each standardised within the subject: the gap between the two
    parts against the subject's typical gap; a mark outside 0-100; the
    centre's mean gap; and, for papers that the feed set, the share of
    corrections of the operator who keyed them last.  ``cohorts`` should hold
    the marks after the feed, so that each mark is its operator's.  ``score`` is their sum; ``reasons`` lists the signals that
    fired.  Every mark gets a score; nothing is dropped.
    """
    gap = F.col("part2") - F.col("part1")
    both = cohorts.where(F.col("part1").isNotNull() & F.col("part2").isNotNull()).select(
        "index_no", "subject", "centre_id", "part1", "part2", gap.alias("gap"))
    subj = both.groupBy("subject").agg(F.avg("gap").alias("_g_mean"), F.stddev_pop("gap").alias("_g_sd"))
    centre = both.groupBy("subject", "centre_id").agg(F.avg("gap").alias("_c_gap"), F.count(F.lit(1)).alias("_c_n"))
    ops = entries.dropDuplicates(["entry_id"]).groupBy("operator").agg(
        F.avg((F.lower(F.col("reason")) == "correction").cast("double")).alias("_op_corr"))
    ops_sd = ops.agg(F.avg("_op_corr").alias("_o_mean"), F.stddev_pop("_op_corr").alias("_o_sd"))
    last_op = entries.where(F.col("entered_at").isNotNull()).groupBy(
        "index_no", "slot", F.concat(F.lit("part"), F.col("part")).alias("part")).agg(
        F.max(F.struct("entered_at", "entry_id", "operator")).alias("_e")).select(
        "index_no", "slot", "part", F.col("_e.operator").alias("operator"))
    rows = cohorts.select("index_no", "subject", "slot", "centre_id", "part1", "part2")
    # Per-subject statistics have one row per configured subject, so they are broadcast.
    rows = rows.join(F.broadcast(subj), "subject", "left").join(centre, ["subject", "centre_id"], "left")
    marks = F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("mark")) for p in ("part1", "part2")])
    rows = rows.select("*", F.inline(marks)).where(F.col("mark").isNotNull())
    rows = rows.join(last_op, ["index_no", "slot", "part"], "left").join(ops, "operator", "left")
    # Two numbers (mean and deviation of operator correction shares) come to the driver.
    o = ops_sd.first()
    o_mean, o_sd = (o["_o_mean"] or 0.0), (o["_o_sd"] or 0.0)

    def z(x: Column, mean: Column, sd: Column) -> Column:
        return F.when(sd > 0, F.abs(x - mean) / sd).otherwise(F.lit(0.0))

    gap_z = F.coalesce(z(gap, F.col("_g_mean"), F.col("_g_sd")), F.lit(0.0))
    # A centre's mean strays less than single students do: by the deviation over the root of their number.
    centre_z = F.coalesce(z(F.col("_c_gap"), F.col("_g_mean"), F.col("_g_sd") / F.sqrt("_c_n")), F.lit(0.0))
    op_z = F.coalesce(z(F.col("_op_corr"), F.lit(o_mean), F.lit(o_sd)), F.lit(0.0))
    outside = ~_in_range(F.col("mark"))
    reasons = F.array_compact(F.array(
        F.when(gap_z > 3, F.lit("part_gap")), F.when(outside, F.lit("out_of_range")),
        F.when(centre_z > 3, F.lit("centre_pattern")), F.when(op_z > 2, F.lit("operator_pattern"))))
    score = gap_z + centre_z + op_z + outside.cast("double") * 3.0
    return rows.select("index_no", "subject", "centre_id", "operator", "part", "mark", score.alias("score"), reasons.alias("reasons"))
