"""Hard negatives: for an anchor and a row of its label, the rows of other labels that score almost as high.

Scores are inner products of whole numbers, so they are exact.  The search goes through an inverted
multi-index.  Each half of the vectors has a codebook, and the codes of both halves form cells.  No
row of a cell can score above the sum of two half-scores: anchor times centroid, plus the anchor's
length times the radius around the centroid.  A heap visits the cells of both codebooks in the
order of these sums, and an anchor stops when no cell left can change any of its score windows.

Anchors meet all rows in blocks: every block of anchors with every block of rows, each pair one
task, and only the best few rows of each window leave it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the codebooks are fitted to, and centroids of each half.
SAMPLED, CODES = 5_000, 16
#: Most rows and anchors of one task; smaller tables are cut finer, so that every core has work.
BLOCK_ROWS, BLOCK_ANCHORS, LEAST_ROWS = 1 << 17, 1 << 16, 1 << 12
#: Rows that an anchor scores before it first asks whether it may stop.
FIRST_LOOK = 1_000

FOUND = "anchor_id long, window_id long, score long, id long"


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def fit_codebook(halves: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Centroids of half vectors by k-means."""
    centroids = np.unique(halves, axis=0)
    centroids = centroids[np.random.default_rng(5).permutation(len(centroids))[:CODES]]
    for _ in range(rounds):
        code = nearest(halves, centroids)
        centroids = np.array([halves[code == i].mean(0) if (code == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def nearest(halves: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(1) - 2 * halves @ centroids.T, axis=1)


def best_sums(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of a left and a right value by descending sum: (sum, left index, right index)."""
    a, b = np.argsort(-left), np.argsort(-right)
    up, vp = left[a].tolist(), right[b].tolist()
    heap = [(-up[0] - vp[0], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, int(a[i]), int(b[j])
        if j + 1 < len(vp):
            heapq.heappush(heap, (-up[i] - vp[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(up):
            heapq.heappush(heap, (-up[i + 1] - vp[0], i + 1, 0))


class MultiIndex:
    """Rows laid out by the cell of their two half codes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.half, self.books = books[0].shape[1], books
        halves = vectors[:, :self.half], vectors[:, self.half:]
        codes = [nearest(h, c) for h, c in zip(halves, books)]
        self.radii = []
        for h, c, code in zip(halves, books, codes):
            radius = np.zeros(len(c))
            np.maximum.at(radius, code, np.linalg.norm(h - c[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.begins = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def bounds(self, anchor: np.ndarray) -> list[np.ndarray]:
        """The highest score that each code of each half can add, with room for rounding."""
        out = []
        for c, r, a in zip(self.books, self.radii, (anchor[:self.half], anchor[self.half:])):
            length = np.linalg.norm(a)
            out.append(c @ a + length * r + 1e-9 * (1 + length * (r + np.linalg.norm(c, axis=1))))
        return out

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from a lowest to a highest score, the k best wanted rows in it: scores and ids."""
        scores = np.full(len(self.ids), -np.inf)
        seen, look = 0, FIRST_LOOK
        for bound, i, j in best_sums(*self.bounds(anchor)):
            if seen >= look:
                known = np.where(wanted, scores, -np.inf)
                if all(bound < low or self.certain(known, low, high, k, bound) for low, high in windows):
                    break
                look = 2 * seen
            cell = i * len(self.books[1]) + j
            begin, end = self.begins[cell], self.begins[cell + 1]
            if begin < end:
                scores[begin:end] = self.vectors[begin:end] @ anchor
                seen += end - begin
        known = np.where(wanted, scores, -np.inf)
        return [self.best(known, low, high, k) for low, high in windows]

    @staticmethod
    def certain(scores: np.ndarray, low: float, high: float, k: int, bound: float) -> bool:
        """Whether the window has k rows that no row of at most ``bound`` can displace."""
        return low > high or np.count_nonzero((scores > max(low - 1, bound)) & (scores <= high)) >= k

    def best(self, scores: np.ndarray, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero((scores >= low) & (scores <= high) & (scores > -np.inf))
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
        at = at[np.lexsort((self.ids[at], -scores[at]))[:k]]
        return scores[at], self.ids[at]


def best_in_windows(rows: DataFrame, anchors: DataFrame, books: tuple[np.ndarray, np.ndarray], same_label: bool, k: int,
                    blocks: tuple[int, int]) -> DataFrame:
    """The k best rows of each window of each anchor, by score, then the smaller id.

    ``rows`` has (id, label, vector); ``anchors`` also has ``windows``, an array of (window_id, low,
    high).  Only rows of the anchor's own label count, or only those of other labels; an anchor never
    counts for itself.
    """
    width = books[0].shape[1] + books[1].shape[1]

    def pair(table: pa.Table) -> pa.Table:
        flag = table["windows"].is_valid()
        own, other = table.filter(flag), table.filter(pc.invert(flag))
        out: list[list[np.ndarray]] = [[], [], [], []]
        if own.num_rows and other.num_rows:
            index = MultiIndex(other["id"].to_numpy(), other["label"].to_numpy(), matrix(other["vector"], width), books)
            for name, label, vector, windows in zip(own["id"].to_pylist(), own["label"].to_pylist(), matrix(own["vector"], width), own["windows"].to_pylist()):
                wanted = (index.labels == label) == same_label
                wanted &= index.ids != name
                found = index.search(vector, wanted, [(w["low"], w["high"]) for w in windows], k)
                for w, (scores, ids) in zip(windows, found):
                    for column, values in zip(out, (np.full(len(ids), name), np.full(len(ids), w["window_id"]), scores, ids)):
                        column.append(values)
        return pa.table({n: np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64)
                         for n, c in zip(("anchor_id", "window_id", "score", "id"), out)})

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    row_blocks, anchor_blocks = blocks
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    empty = F.lit(None).cast(anchors.schema["windows"].dataType)
    dealt = rows.select(block(row_blocks).alias("row_block"), numbers(anchor_blocks).alias("anchor_block"), "id", "label", "vector", empty.alias("windows"))
    dealt = dealt.unionByName(anchors.select(numbers(row_blocks).alias("row_block"), block(anchor_blocks).alias("anchor_block"), "id", "label", "vector", "windows"))
    found = dealt.groupBy("row_block", "anchor_block").applyInArrow(pair, FOUND)
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Usable rows as (id, label, vector), one for each id, each component times ``scale`` rounded down."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = usable.groupBy(F.col(id).cast("long").alias("id")).agg(F.min(F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"))).alias("row"))
    return one.select("id", "row.label", "row.vector")


def mine(rows: DataFrame, is_anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
         positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives at most as good as the positive.

    ``is_anchor`` is a condition on the column ``id``.  A row's score is its inner product with the
    anchor, both times ``scale`` and rounded down.  Positives are the highest-scoring other rows of
    the anchor's label; negatives are rows of other labels whose score is from ``least_percent`` of
    the positive's up to the positive's.  Ties go to the smaller id.

    Rows without an id, label or vector, or with a component that is null or not finite, take no
    part.  A shorter vector counts as if it ended in zeros.  Of several rows with one id, the one
    with the smallest label, then vector, counts.  An empty table gives no rows.  Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    spark = rows.sparkSession
    usable = whole_vectors(rows, id, vector, label, scale).checkpoint()
    anchors = usable.where(is_anchor)
    n, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = usable.select(F.xxhash64("id").alias("h"), "vector").orderBy("h").limit(SAMPLED).select("vector").toArrow()
    sample = matrix(sample["vector"], width) if n else np.zeros((1, width))
    books = fit_codebook(sample[:, :width // 2]), fit_codebook(sample[:, width // 2:])
    cores = spark.sparkContext.defaultParallelism
    blocks = max(1, -(-n // BLOCK_ROWS), min(2 * cores, n // LEAST_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def window(name, low, high) -> Column:
        return F.struct(name.cast("long").alias("window_id"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    best = best_in_windows(usable, anchors.withColumn("windows", everything), books, True, positives, blocks).checkpoint()
    score = F.col("score")
    # The least whole score of the window; above the highest one if that is negative.
    least = F.expr(f"(score * {least_percent} + 99) div 100")
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(F.col("id"), least, score)).alias("windows"))
    found = best_in_windows(usable, anchors.join(windows, "id"), books, False, negatives, blocks)
    scores = best.select("anchor_id", F.col("id").alias("window_id"), score.alias("positive_score"))
    return found.join(scores, ["anchor_id", "window_id"]).select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", score.alias("negative_score"))
