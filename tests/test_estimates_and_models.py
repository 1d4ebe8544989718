"""Approximations stay within their stated bounds; samples and models meet their laws."""

import math

from pyspark.sql import functions as F

from cohortrank.plans import jobs


def test_percentile_cutoffs_within_tolerance(spark, sf001):
    run = jobs._run(spark, sf001)
    cut = jobs.approx_percentile_cutoffs(spark, sf001).collect()
    totals = {}
    for r in run.cohorts.where("total is not null").select("subject", "total").collect():
        totals.setdefault(r.subject, []).append(r.total)
    for r in cut:
        xs = sorted(totals.get(r.subject, []))
        assert r.n == len(xs)
        target = math.ceil(r.q * r.n)
        positions = [i + 1 for i, x in enumerate(xs) if x == r.total_at]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * r.n


def test_approx_rank_bound_and_order(spark, sf001):
    exact = {r.index_no: (r.stream, r.zscore, r.island_rank) for r in jobs.island_rank(spark, sf001).collect()}
    approx = {r.index_no: r.approx_rank for r in jobs.approx_island_rank(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    ranked = {}
    for k, (s, z, r) in exact.items():
        if r is not None:
            ranked[s] = ranked.get(s, 0) + 1
    by_z = {}
    for k, (s, z, r) in exact.items():
        a = approx[k]
        assert (a is None) == (r is None)
        if r is not None:
            assert abs(a - r) <= 0.005 * ranked[s] + 1
            by_z.setdefault((s, z), set()).add(a)
    assert all(len(v) == 1 for v in by_z.values())


def test_audit_sample_laws(spark, sf001):
    run = jobs._run(spark, sf001)
    m = {r.centre_id: r.m for r in run.candidates.where("centre_id is not null and marks_status = 'usable'")
         .groupBy("centre_id").agg(F.count("*").alias("m")).collect()}
    s1 = jobs.audit_sample(spark, sf001).collect()
    per = {}
    for r in s1:
        per[r.centre_id] = per.get(r.centre_id, 0) + 1
    assert per == {c: math.ceil(n / 100) for c, n in m.items()}
    assert sorted(s1) == sorted(jobs.audit_sample(spark, sf001).collect())


def test_duplicates_equal_union_find(spark, sf001):
    students = spark.read.parquet(f"{sf001}/students.parquet").collect()
    parent = {s.index_no: s.index_no for s in students}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for s in students:
        keys = []
        if s.email is not None:
            keys.append(("e", s.email.strip().lower()))
        if s.telephone is not None and s.name is not None:
            keys.append(("p", s.telephone, s.name.strip().lower()))
        for k in keys:
            if k in first:
                union(first[k], s.index_no)
            else:
                first[k] = s.index_no
    groups = {}
    for s in students:
        groups.setdefault(find(s.index_no), []).append(s.index_no)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = {r.index_no: (r.cluster_id, r.size) for r in jobs.duplicate_candidates(spark, sf001).collect()}
    assert got == want


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_absence_model_quality(spark, sf001):
    run = jobs._run(spark, sf001)
    labels = {(r.index_no, r.subject): r.total is None for r in run.cohorts.select("index_no", "subject", "total").collect()}
    train = [(k, y) for k, y in labels.items() if k[0] % 5 != 0]
    rate = {}
    for (i, s), y in train:
        a, b = rate.get(s, (0, 0))
        rate[s] = (a + y, b + 1)
    pred = {(r.index_no, r.subject): r.p_absent for r in jobs.predict_absence(spark, sf001).collect()}
    held = [k for k in labels if k[0] % 5 == 0]
    assert set(pred) == set(held)

    def ll(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(math.log(p) if y else math.log(1 - p))

    model = sum(ll(pred[k], labels[k]) for k in held) / len(held)
    base = sum(ll(rate[k[1]][0] / rate[k[1]][1], labels[k]) for k in held) / len(held)
    assert all(0 <= p <= 1 for p in pred.values())
    assert model <= base
    assert _auc([(pred[k], labels[k]) for k in held]) >= 0.6


def test_imputation_beats_mean(spark, sf001):
    from cohortrank.operators import models
    run = jobs._run(spark, sf001)
    wide = jobs._cohorts_with_parts(run)
    complete = F.col("part1").between(0, 100) & F.col("part2").between(0, 100)
    ex = models.impute_examples(wide, models.is_holdout())
    model = models.fit_imputer(ex.where(complete & ~F.col("_hold")))
    test = ex.where(complete & F.col("_hold"))
    means = {(r.subject, r.part): r.m for r in ex.where(complete & ~F.col("_hold"))
             .groupBy("subject", "part").agg(F.avg("hidden").alias("m")).collect()}
    scored = model.transform(test).select("subject", "part", "hidden", "prediction").collect()
    mae = sum(abs(min(max(r.prediction, 0), 100) - r.hidden) for r in scored) / len(scored)
    base = sum(abs(means[(r.subject, r.part)] - r.hidden) for r in scored) / len(scored)
    assert mae <= 0.8 * base
    out = jobs.impute_missing_part(spark, sf001).collect()
    assert out and all(0 <= r.predicted <= 100 for r in out)


def test_imputer_learns_centres_without_a_feature_for_each(spark):
    from cohortrank.operators import models

    def made_up(centres):
        centre = F.col("id") % centres
        present = (F.col("id") * 37 % 61).cast("double")
        names = [F.lit("x").alias(c) for c in ("_subject", "_subject_group_id", "_medium", "_part")]
        other = [F.lit(0.0).alias(c) for c in ("_other1", "_other1_missing", "_other2", "_other2_missing")]
        return spark.range(200 * centres).select(*names, *other, centre.cast("string").alias("_centre_id"), present.alias("present"),
                                                 (present / 2 + centre % 2 * 20).alias("hidden"))

    few, many = (models.fit_imputer(made_up(n)) for n in (4, 60))
    assert few.model.stages[-1].numFeatures == many.model.stages[-1].numFeatures
    error = many.transform(made_up(60)).agg(F.avg(F.abs(F.col("prediction") - F.col("hidden")))).first()[0]
    assert error < 1
