"""Mine hard negatives for contrastive training of embeddings.

An anchor's positives are its nearest rows with the same label. A hard negative has
another label and scores close to a positive, but not so close that it may be a
positive with a wrong label. Each positive so opens a window of scores, and the
windows of an anchor overlap. Their upper limits split all scores into disjoint
slots: every task keeps the best few negatives of each slot, and a window's answer
is read from its own slot and those below it.

Anchors meet all rows in blocks: some thousand anchors go to every task, which scores
its own rows against them with matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoverline.session import materialize, ship_package

#: Components are compared as whole numbers of this fraction.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score as a percentage of the positive's.
LOWEST, HIGHEST = 50, 95
#: About this many anchors are broadcast at a time, some 10 MB at 64 components.
ANCHORS = 20_000
#: Rows and anchors scored at a time: 16 MB of scores.
ROWS, COLUMNS = 2048, 1024
#: Below this every whole number is exact in a double.
EXACT = 2**53
LARGEST = 2**63 - 1


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select("vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)


def whole_vectors(column: pa.Array) -> np.ndarray:
    """The vectors in steps of 1 / ``SCALE``, one a row; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    vectors = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return np.floor(vectors * SCALE)


def scores_of(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors (down) with all rows (across)."""
    width = min(rows.shape[1], anchors.shape[1])
    rows, anchors = rows[:, :width], anchors[:, :width]
    bound = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * width * ROWS
    if bound < EXACT:
        return anchors @ rows.T
    whole = [np.array([[int(x) for x in row] for row in side], dtype=object) for side in (anchors, rows)]
    return np.clip(whole[0] @ whole[1].T, -LARGEST, LARGEST)


class Best:
    """The ``size`` best rows of each anchor so far: highest score, then smallest id."""

    def __init__(self, anchors: int, size: int):
        self.size = size
        self.scores = np.full((anchors, size), -LARGEST - 1, np.int64)
        self.ids = np.full((anchors, size), LARGEST, np.int64)

    def add(self, part: slice, scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray) -> None:
        """Meet one block of rows, which stand in the order of their ids."""
        # Scores get the row's place as a last digit, so that equal ones differ.
        ranked = np.where(wanted, scores * ROWS - np.arange(len(ids)), -np.inf)
        size = min(self.size, len(ids))
        top = np.argpartition(ranked, len(ids) - size, axis=1)[:, len(ids) - size:]
        found = np.take_along_axis(wanted, top, 1)
        new = np.where(found, np.take_along_axis(scores, top, 1), -LARGEST - 1).astype(np.int64)
        new = np.hstack([self.scores[part], new])
        named = np.hstack([self.ids[part], np.where(found, ids[top], LARGEST)])
        order = np.lexsort((named, -1 - new), axis=1)[:, :self.size]
        self.scores[part], self.ids[part] = (np.take_along_axis(side, order, 1) for side in (new, named))

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor's place, row id and score of everything kept."""
        places, ranks = np.nonzero(self.scores >= -LARGEST)
        return places, self.ids[places, ranks], self.scores[places, ranks]


def best_rows(rows: DataFrame, anchors: pa.Table, slots: int, size: int, choose: Callable) -> DataFrame:
    """Each task's ``size`` best rows per anchor and slot.

    ``choose`` gets the scores of a block, its labels and ids and the part of the
    anchors, and says for each slot which rows may enter it.
    """
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(
        (anchors.column("vec_id").to_numpy(), whole_vectors(anchors.column("embedding"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors = shared.value
        best = [Best(len(names), size) for _ in range(slots)]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                block = batch.slice(start, ROWS)
                order = np.argsort(block.column("vec_id").to_numpy(), kind="stable")
                ids, labels = (block.column(c).to_numpy()[order] for c in ("vec_id", "label"))
                own = whole_vectors(block.column("embedding"))[order]
                for first in range(0, len(names), COLUMNS):
                    part = slice(first, first + COLUMNS)
                    scores = scores_of(own, vectors[part])
                    for slot, wanted in enumerate(choose(scores, labels, ids, part)):
                        best[slot].add(part, scores, ids, wanted)
        for slot, kept in enumerate(best):
            places, ids, scores = kept.rows()
            for i in range(0, len(ids), 10_000):
                piece = slice(i, i + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[places[piece]]), pa.array(np.full(len(ids[piece]), slot, np.int32)),
                     pa.array(ids[piece]), pa.array(scores[piece])], names=["anchor_id", "slot", "id", "score"])

    return rows.mapInArrow(run, "anchor_id bigint, slot int, id bigint, score bigint")


def first_rows(found: DataFrame, size: int) -> DataFrame:
    """The ``size`` best of all tasks' rows per anchor and slot, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _mine(rows: DataFrame, anchors: pa.Table) -> DataFrame:
    """Hard negatives of one broadcast block of anchors."""
    names, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()

    def same_label(scores: np.ndarray, others: np.ndarray, ids: np.ndarray, part: slice) -> list[np.ndarray]:
        return [(labels[part][:, None] == others) & (names[part][:, None] != ids)]

    positives = materialize(first_rows(best_rows(rows, anchors, 1, POSITIVES, same_label), POSITIVES)
                            .select("anchor_id", F.col("id").alias("positive_id"), "rank",
                                    F.col("score").alias("positive_score")), "positives")
    # Upper limits fall with the rank; an anchor with fewer positives has empty slots at its end.
    limits = np.full((len(names), POSITIVES + 1), -LARGEST - 1, np.int64)
    found = positives.select("anchor_id", "rank", "positive_score").toArrow()
    places = np.searchsorted(names, found.column("anchor_id").to_numpy())
    tops = found.column("positive_score").to_numpy()
    # Split by hundreds, the percentage cannot overflow.
    limits[places, found.column("rank").to_numpy() - 1] = tops // 100 * HIGHEST + tops % 100 * HIGHEST // 100

    def by_slot(scores: np.ndarray, others: np.ndarray, ids: np.ndarray, part: slice) -> Iterator[np.ndarray]:
        other = labels[part][:, None] != others
        upper = limits[part]
        for slot in range(POSITIVES):
            yield other & (scores <= upper[:, slot, None]) & (scores > upper[:, slot + 1, None])

    slots = first_rows(best_rows(rows, anchors, POSITIVES, NEGATIVES, by_slot), NEGATIVES)
    kept = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("id").alias("negative_id")))).alias("kept"))

    def inside(negative: Column) -> Column:
        share = -negative["below"].cast("decimal(38,0)") * 100
        top = F.col("positive_score").cast("decimal(38,0)")
        return (share >= top * LOWEST) & (share <= top * HIGHEST)

    window = F.slice(F.filter("kept", inside), 1, NEGATIVES)
    return positives.join(kept, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id", "positive_score",
        (-F.col("negative.below")).alias("negative_score"))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, anchors_at_once: int = ANCHORS) -> DataFrame:
    """Up to three hard negatives for each anchor and each of its five best positives.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses
    the anchors. Scores are inner products of the components in whole steps of 1/256,
    higher first and smaller ids before larger at equal scores. Negatives score 50 to
    95 % of their positive.

    Rows without an id, a label or a vector, and those with a missing or infinite
    component, take no part. Repeated rows count each; anchors with the same id count
    once, as the smallest of their rows. A shorter vector ends in zeros, and scores
    beyond 64 bits count as the largest. A positive without negatives gives no row.
    """
    rows = usable(embeddings)
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")) \
        .select("vec_id", "row.*")
    blocks = max(1, -(-anchors.count() // anchors_at_once))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [_mine(rows, anchors.where(block == i).toArrow().sort_by("vec_id")) for i in range(blocks)]
    if blocks > 1:
        found = [materialize(part, "hard-negatives") for part in found]
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
