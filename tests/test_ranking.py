"""The parallel rank, position, tile and running-aggregate helpers equal plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortrank.functions.ranking import competition_rank, ntile_of_position, ordered_positions
from cohortrank.functions.frames import join_null_safe


def _scores(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        part = rnd.choice(["a", "b", None])
        # Few distinct values so ties are common; a hot value holds a third of the rows.
        z = None if rnd.random() < 0.05 else (0.25 if rnd.random() < 0.33 else round(rnd.gauss(0, 1.5), 2))
        rows.append((i * 7 + 3, part, z))
    return spark.createDataFrame(rows, "k long, p string, z double")


def test_competition_rank_equals_window(spark):
    df = _scores(spark)
    ranks = competition_rank(df, ["p"], "z", "r", scale=8.0)
    got = {(r.p, r.z): r.r for r in ranks.collect()}
    w = Window.partitionBy("p").orderBy(F.desc("z"))
    want = {(r.p, r.z): r.r for r in df.where("z is not null").select("p", "z", F.rank().over(w).alias("r")).collect()}
    assert got == want


def test_positions_and_tiles_equal_window(spark):
    df = _scores(spark)
    pos = ordered_positions(df, ["p"], "z", "k", "pos", scale=8.0, block=64)
    n = df.where("z is not null").groupBy("p").agg(F.count("*").alias("n"))
    got = {r.k: (r.pos, r.tile) for r in join_null_safe(pos, n, ["p"]).select(
        "k", "pos", ntile_of_position(F.col("pos"), F.col("n"), 100).alias("tile")).collect()}
    w = Window.partitionBy("p").orderBy(F.desc("z"), "k")
    want = {r.k: (r.pos, r.tile) for r in df.where("z is not null").select(
        "k", F.row_number().over(w).alias("pos"), F.ntile(100).over(w).alias("tile")).collect()}
    assert got == want
