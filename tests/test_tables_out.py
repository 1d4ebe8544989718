"""Versioned tables: committed versions only, previous versions kept, reruns identical."""

import math
import os

import pytest

from pyspark.sql import functions as F

from cohortrank.plans import jobs


def test_feed_latency_quantiles_within_tolerance(spark, sf0001):
    e = spark.read.parquet(f"{sf0001}/mark_entries.parquet").where("entered_at is not null").dropDuplicates(
        ["entry_id"]).select(F.to_date("received_at").alias("day"),
                             (F.expr("timestampdiff(MICROSECOND, entered_at, received_at)") / 1e6).alias("d"))
    delays = {}
    for r in e.collect():
        delays.setdefault(r.day, []).append(r.d)
    for r in jobs.feed_latency_quantiles(spark, sf0001).collect():
        xs = sorted(delays[r.day])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            target = math.ceil(q * r.n)
            pos = [i + 1 for i, x in enumerate(xs) if x == v]
            assert pos and min(abs(p - target) for p in pos) <= 0.01 * r.n + 1e-9


def test_centre_candidates_within_five_percent(spark, sf001):
    e = spark.read.parquet(f"{sf001}/mark_entries.parquet")
    exact = {r.centre_id: (r.n, r.c) for r in e.groupBy("centre_id").agg(
        F.count_distinct("entry_id").alias("n"), F.count_distinct("index_no").alias("c")).collect()}
    for r in jobs.approx_centre_candidates(spark, sf001).collect():
        n, c = exact[r.centre_id]
        assert r.entries == n and abs(r.candidates_est - c) <= 0.05 * c
