"""Draw the documents whose words are most like those of a target, with some chance.

Words are hashed into buckets. A bucket's gain is the log ratio of its share in
the target texts and in the corpus, and a document's weight is the mean gain of
its words. Adding Gumbel noise to the weights and taking the highest scores
draws documents without replacement, in proportion to their likelihood ratio.

The lowest score that is drawn is found by quickselect over all tasks: random
keys serve as pivots, one pass counts exactly how many keys lie below, at and
above each, and the search goes on between the two closest pivots. Only the
drawn documents are then sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

import brume
from brume.llm.staging import Staging
from brume.llm.text_arrays import STEP_BYTES, folding, small_parts
from brume.session import ship_package

#: ASCII characters other than letters and digits.
_FOLD = folding(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Words whose bucket a task remembers; beyond that it starts afresh.
REMEMBERED = 400_000


@dataclass(frozen=True)
class Resampling:
    """Features are runs of 1 to ``longest`` words; ``percent`` of the documents with ``min_words`` are drawn."""

    buckets: int = 10_000
    longest: int = 1
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


class _Buckets(dict):
    """The bucket of each feature."""

    def __init__(self, how: Resampling):
        super().__init__()
        self.how = how

    def __missing__(self, feature: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[feature] = at = zlib.crc32(feature) % self.how.buckets
        return at

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all features."""
        found, n_words, tail = [np.zeros(0, np.uint32)], 0, []
        for words in _words(text.encode().translate(_FOLD)):
            n_words += len(words)
            both = tail + words
            for n in range(1, self.how.longest + 1):
                ends = range(max(n, len(tail) + 1), len(both) + 1)
                runs = words if n == 1 else (b" ".join(both[end - n: end]) for end in ends)
                found.append(np.fromiter(map(self.__getitem__, runs), np.uint32))
            tail = both[len(both) - self.how.longest + 1:] if self.how.longest > 1 else []
        return n_words, np.concatenate(found)


def _words(folded: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in steps, so that a very long one takes bounded memory."""
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + STEP_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start: end].split()
        start = end


def features(texts: DataFrame, how: Resampling) -> DataFrame:
    """``doc_id``, words, and the features' buckets (as 32-bit numbers) of each text; then each task's ``counts`` per bucket."""
    names = ["doc_id", "n_words", "features", "counts"]
    kind = texts.schema["doc_id"].dataType

    def find(batches):
        buckets, counts, id_type = _Buckets(how), np.zeros(how.buckets, np.int64), pa.null()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for part in small_parts(batch, "text"):
                each = [buckets.of(text.as_py()) for text in part.column("text")]
                counts += np.bincount(np.concatenate([x for _, x in each]), minlength=how.buckets)
                yield pa.record_batch([part.column("doc_id"), pa.array([n for n, _ in each], pa.int64()), pa.array([x.tobytes() for _, x in each], pa.binary()),
                                       pa.nulls(len(each), pa.list_(pa.int64()))], names)
        if counts.any():
            yield pa.record_batch([pa.nulls(1, id_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts], pa.list_(pa.int64()))], names)

    return texts.mapInArrow(find, f"doc_id {kind.simpleString()}, n_words long, features binary, counts array<long>")


def _totals(found: DataFrame, how: Resampling) -> np.ndarray:
    """Features per bucket, over all texts; as many numbers as there are buckets."""
    rows = found.where("counts is not null").select(F.posexplode("counts").alias("bucket", "n")).groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(how.buckets)
    totals[rows["bucket"]] = rows["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's shares in thousandths, rounded down. Every bucket counts one more, so none is empty."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def _weighted(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a document's features."""
    table = found.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches):
        for batch in batches:
            each = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("features")]
            weights = [int(table.value[x].sum()) // max(1, len(x)) for x in each]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array([len(x) for x in each], pa.int64()), pa.array(weights, pa.int64())],
                                  ["doc_id", "n_words", "n_features", "weight"])

    rows = found.where("features is not null").select("doc_id", "n_words", "features")
    return rows.mapInArrow(weigh, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a hash of the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(float(2 ** 32)))))


def kth_key(keys: DataFrame, k: int, pivots: int = 32) -> Row | None:
    """The ``k``-th smallest ``key`` (a struct), counted from 1. Keys are distinct.

    Each round picks random keys between the closest ones known and counts, in
    one pass, the keys below and at each of them. The driver sees ``pivots``
    keys a round, and about log(rows) / log(``pivots``) rounds are needed.
    """
    kind = keys.schema["key"].dataType
    value = lambda key: F.struct(*[F.lit(x).cast(f.dataType).alias(f.name) for f, x in zip(kind, key)])
    live, before, seed = keys.select("key"), 0, 0
    while True:
        seed += 1
        picked = [row["key"] for row in live.orderBy(F.rand(seed)).limit(pivots).collect()]
        if not picked:
            return None
        counts = live.agg(*[F.count_if(F.col("key") < value(p)) for p in picked], *[F.count_if(F.col("key") == value(p)) for p in picked]).first()
        placed = sorted(zip(counts[: len(picked)], counts[len(picked):], picked), key=lambda x: x[0])
        for below, same, key in placed:
            if before + below < k <= before + below + same:
                return key
        under = [x for x in placed if before + x[0] + x[1] < k]
        over = [x for x in placed if before + x[0] >= k]
        if under:
            live = live.where(F.col("key") > value(under[-1][2]))
            before += under[-1][0] + under[-1][1]
        if over:
            live = live.where(F.col("key") < value(over[0][2]))


def ranked(rows: DataFrame, order: str, staging: Staging) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3 ... by ``order``, sorted over all tasks and shifted by the sizes of the earlier ones."""
    placed = staging.keep(rows.orderBy(order).withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33)
    # One row per task of the sort.
    sizes = placed.groupBy(task.alias("task")).count()
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    rank = F.col("earlier") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("task", task).join(sizes, "task").withColumn("rank", rank).drop("task", "earlier", "place")


def resample(docs: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn) of each row of ``docs`` (``doc_id``, ``text``).

    ``target`` has ``text``. A null text has no words, and a document without
    features the weight 0. Equal scores go to the smaller ``doc_id``, null
    first. Repeated rows count each, in the order of the table. Other columns
    are ignored.
    """
    ship_package(docs.sparkSession, brume)
    staging = Staging(docs.sparkSession, "resampling")
    text = F.coalesce("text", F.lit("")).alias("text")
    found = staging.keep(features(docs.select("doc_id", text), how))
    wanted = features(target.select(F.lit(None).cast("long").alias("doc_id"), text), how)
    weighted = _weighted(found, gains(_totals(found, how), _totals(wanted, how)))
    score = F.col("weight") + noise(F.col("doc_id"), how.seed)
    scored = weighted.withColumn("score", score).withColumn("row", F.monotonically_increasing_id())
    scored = staging.keep(scored.withColumn("key", F.when(F.col("n_words") >= how.min_words, F.struct((-F.col("score")).alias("least"), "doc_id", "row"))))

    able = scored.where("key is not null")
    n_drawn = how.percent * able.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    last = kth_key(able, n_drawn) if n_drawn else None
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    bound = F.struct(*[F.lit(x).cast(f.dataType).alias(f.name) for f, x in zip(scored.schema["key"].dataType, last)])
    drawn = F.coalesce(F.col("key") <= bound, F.lit(False))
    rest = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked(scored.where(drawn), "key", staging).select(*columns, "rank").unionByName(rest)
