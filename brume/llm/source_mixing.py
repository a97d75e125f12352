"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Documents are counted into cells of source, language and topic. Iterative
proportional fitting scales the cells' tokens to one set of target shares
after another until all hold. A cell's documents are then taken with a probability
in proportion to its scale, decided by a hash of ``doc_id``.

The sample's size is a budget of its own. A cell that would need more than all
of its documents gives all of them, or as many copies as allowed, and the
others fill the budget. So a small cell that should grow a lot can't shrink the
sample; it falls short of its share, which :func:`shares_reached` shows.

Topics come from k-means over hashed counts of longer words, fitted on all
documents. Tokens are counted as words, which mix alike in every language with
spaces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import brume
from brume.llm.staging import Staging
from brume.llm.text_arrays import folding, word_hashes
from brume.session import ship_package

DIMENSIONS = ("source", "lang", "topic")
#: Bytes from which a word counts for the topic.
LONG_WORD = 6
FEATURES = 128

_FOLD = folding()


def _word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, number of words, and the spread of long words over hash ranges, of length 1."""
    ship_package(docs.sparkSession, brume)

    def count(batches):
        for batch in batches:
            sizes, spreads = [], []
            for text in batch.column("text"):
                starts, ends, words = word_hashes(text.as_py().encode().translate(_FOLD))
                n = np.bincount((words[ends - starts >= LONG_WORD] >> np.uint64(57)).astype(np.int64), minlength=FEATURES)
                sizes.append(len(words))
                spreads.append(n / max(1.0, float(np.sqrt((n * n).sum()))))
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), batch.column("lang"), pa.array(sizes, pa.int64()),
                                   pa.array(spreads, pa.list_(pa.float64())).cast(pa.list_(pa.float32()))], ["doc_id", "source", "lang", "tokens", "spread"])

    rows = docs.select("doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang", "text")])
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, lang string, tokens long, spread array<float>")


def with_topics(docs: DataFrame, staging: Staging, topics: int = 8) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``topic`` and ``tokens`` of each row of ``docs``."""
    counted = staging.keep(_word_counts(docs))
    if counted.isEmpty():
        return counted.select("doc_id", "source", "lang", F.lit(0).alias("topic"), "tokens")
    points = counted.withColumn("features", array_to_vector("spread"))
    # The solver by rows also works with fewer distinct texts than topics.
    model = KMeans(k=topics, seed=1, maxIter=30, initMode="random", solver="row", predictionCol="topic").fit(points)
    return staging.keep(model.transform(points).select("doc_id", "source", "lang", "topic", "tokens"))


def smoothed_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares of a dimension: its shares of the tokens to a power below 1, which lifts the small ones."""
    each = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("lifted"))
    return each.select(dimension, (F.col("lifted") / each.agg(F.sum("lifted")).first()[0]).alias(f"{dimension}_share"))


def fit_cells(cells: DataFrame, staging: Staging, power: float = 0.85, rounds: int = 12) -> DataFrame:
    """``cells`` (the dimensions and ``tokens``) with ``fitted``, their share of the mixture."""
    fitted = cells.withColumn("fitted", F.col("tokens").cast("double"))
    for dimension in DIMENSIONS:
        fitted = fitted.join(smoothed_shares(cells, dimension, power), dimension)
    fitted = staging.keep(fitted)
    for i in range(rounds):
        for dimension in DIMENSIONS:
            now = F.sum("fitted").over(Window.partitionBy(dimension))
            fitted = fitted.withColumn("fitted", F.col("fitted") * F.col(f"{dimension}_share") / now)
        if i % 4 == 3:
            fitted = staging.keep(fitted)
    return fitted.select(*DIMENSIONS, "tokens", "fitted")


def fill_budget(fitted: DataFrame, budget: float, copies: int = 1) -> DataFrame:
    """The dimensions of each cell and ``times``, how often a document of it is taken on average.

    ``budget`` is the sample's share of all tokens. A cell is taken ``copies``
    times at most; what it can't give, the other cells do in proportion.
    """
    wanted = budget * fitted.agg(F.sum("tokens")).first()[0]
    scale, full = F.col("fitted") / F.col("tokens"), F.lit(float(copies))
    factor, n_full = 0.0, -1
    while True:
        is_full = scale * factor >= full
        given, open_share, now = fitted.agg(F.sum(F.when(is_full, F.col("tokens") * full).otherwise(0.0)),
                                            F.sum(F.when(is_full, 0.0).otherwise(F.col("fitted"))), F.count_if(is_full)).first()
        if now == n_full or not open_share:
            return fitted.select(*DIMENSIONS, F.least(scale * factor, full).alias("times"))
        factor, n_full = max(factor, (wanted - given) / open_share), now


def mix_sources(docs: DataFrame, power: float = 0.85, budget: float = 0.8, copies: int = 1) -> DataFrame:
    """``doc_id``, its cell, ``tokens``, ``probability``, ``copies`` in the sample and whether it has any (``kept``), per row of ``docs``.

    The sample takes ``budget`` of all tokens. ``probability`` is the expected
    number of copies. A document without words is kept and takes no tokens.
    Null sources and languages are one group each. Rows with one ``doc_id`` and
    cell are kept or left together.
    """
    staging = Staging(docs.sparkSession, "mixing")
    rows = with_topics(docs, staging)
    cells = staging.keep(rows.where("tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    if cells.isEmpty():
        return rows.select("*", F.lit(1.0).alias("probability"), F.lit(1).alias("copies"), F.lit(True).alias("kept"))
    times = staging.keep(fill_budget(staging.keep(fit_cells(cells, staging, power)), budget, copies))
    chance = F.when(F.col("tokens") > 0, F.col("times")).otherwise(1.0)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mixing")), 11) / F.lit(float(2 ** 53))
    taken = (F.floor(chance) + (draw < chance - F.floor(chance)).cast("int")).cast("int")
    return rows.join(times, list(DIMENSIONS), "left").select(
        "doc_id", *DIMENSIONS, "tokens", chance.alias("probability"), taken.alias("copies"), (taken > 0).alias("kept"))


def shares_reached(mixed: DataFrame, power: float = 0.85) -> DataFrame:
    """Per value of each dimension: its share of the tokens before, the target, and what the sample has."""
    out = None
    for dimension in DIMENSIONS:
        each = mixed.groupBy(F.col(dimension).cast("string").alias("value")).agg(
            F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("copies")).alias("taken")).where("tokens > 0")
        total = each.agg(F.sum("tokens"), F.sum(F.pow(F.col("tokens").cast("double"), F.lit(power))), F.sum("taken")).first()
        before, lifted, taken = (F.lit(float(x or 1)) for x in total)
        part = each.select(F.lit(dimension).alias("dimension"), "value", (F.col("tokens") / before).alias("before"),
                           (F.pow(F.col("tokens").cast("double"), F.lit(power)) / lifted).alias("target"), (F.col("taken") / taken).alias("reached"))
        out = part if out is None else out.unionByName(part)
    return out
