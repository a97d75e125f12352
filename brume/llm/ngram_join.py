"""Link documents whose sets of word n-grams are similar, and find their groups.

Documents with equal sets form one class, of which one member is compared. The
n-grams of a set are put in one order for all documents, rare ones first, by
document counts in hashed buckets. Two sets that are similar enough share an
n-gram within a short prefix of that order, so only the prefixes are joined.
A pair must then pass the length filter, the positional filter (n-grams left
after the shared ones) and the suffix filter (n-grams per hash range), and is
verified once on its whole texts.

What counts is which documents are connected. Members that share a prefix
n-gram are first compared with one of them, in which the fewest n-grams are
rarer: of near copies, that is the one with the fewest edits of its own. Then
only pairs that are still unconnected are joined. A group of many near copies thus costs about one
comparison a member, and no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import brume
from brume.llm.components import connected
from brume.llm.staging import Staging
from brume.llm.text_arrays import folding, ngram_hashes, word_hashes
from brume.session import ship_package

#: Buckets of document counts that order the n-grams. They are sent to all tasks: 1 MB.
BUCKET_BITS = 18
#: Hash ranges of the suffix filter.
RANGES = 64

_FOLD = folding()


@dataclass(frozen=True)
class Similarity:
    """Sets are linked when 100 * intersection >= ``percent`` * union, over runs of ``words`` words."""

    words: int = 5
    percent: int = 80

    def ngrams(self, text: str) -> np.ndarray:
        """The sorted set of a text's n-grams, as 64-bit hashes. A-Z count as lower case."""
        return np.unique(ngram_hashes(word_hashes(text.encode().translate(_FOLD))[2], self.words))

    def prefix(self, n: int) -> int:
        return n + 1 - -(-self.percent * n // 100)

    def overlap(self, n: Column, m: Column) -> Column:
        """The least intersection with which sets of ``n`` and ``m`` are linked."""
        return F.ceil(self.percent * (n + m) / (100 + self.percent) - 1e-9)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def _sets(texts: DataFrame, like: Similarity) -> DataFrame:
    """Size and digest of each text's set; then, per task, in how many texts each bucket of n-grams occurs."""
    names = ["doc_id", "text_key", "n", "set_id", "counts"]

    def digest(batches):
        counts = np.zeros(1 << BUCKET_BITS, np.int32)
        kind = pa.int64()
        for batch in batches:
            kind = batch.column("doc_id").type
            sizes, ids = [], []
            for text in batch.column("text"):
                grams = like.ngrams(text.as_py())
                counts[(grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)] += 1
                sizes.append(len(grams))
                ids.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                                   pa.nulls(len(ids), pa.list_(pa.int32()))], names)
        if counts.any():
            yield pa.record_batch([pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                   pa.array([counts], pa.list_(pa.int32()))], names)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(digest, f"doc_id {kind}, text_key long, n long, set_id binary, counts array<int>")


def _bucket_counts(sets: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; a table of fixed size."""
    rows = sets.where("counts is not null").select(F.posexplode("counts").alias("bucket", "n"))
    rows = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def _prefixes(texts: DataFrame, like: Similarity, counts: np.ndarray) -> DataFrame:
    """The rarest n-grams of each text, in the common order, and its number of n-grams per hash range."""
    common = texts.sparkSession.sparkContext.broadcast(counts)

    def cut(batches):
        for batch in batches:
            prefixes, ranges = [], []
            for text in batch.column("text"):
                grams = like.ngrams(text.as_py())
                ranges.append(np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype(np.int32))
                often = common.value[(grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                # Equal counts are ordered by a part of the hash that doesn't follow the buckets.
                order = np.lexsort((grams * np.uint64(0x9E3779B97F4A7C15), often))
                prefixes.append(grams[order[: like.prefix(len(grams))]].view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(prefixes, pa.list_(pa.int64())),
                                   pa.array(ranges, pa.list_(pa.int32()))], ["doc_id", "text_key", "prefix", "ranges"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, text_key long, prefix array<long>, ranges array<int>")


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, like: Similarity, staging: Staging) -> DataFrame:
    """The pairs of classes (``a``, ``b``) that are linked, by their whole texts."""
    side = lambda name: classes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("ranges").alias(f"ranges_{name}"))
    most = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda n, m: F.least(n, m)), F.lit(0), lambda total, n: total + n)
    pairs = staging.keep(pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 * F.least("n_a", "n_b") >= like.percent * F.greatest("n_a", "n_b"))
        & (most >= like.overlap(F.col("n_a"), F.col("n_b")))).select("a", "b"))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes.select("node", "doc_id", "text_key"), "node")
    found = staging.keep(texts.join(needed, ["doc_id", "text_key"]).select("node", "text").dropDuplicates(["node"]))

    def check(batches):
        last, grams = None, None
        for batch in batches:
            kept = []
            for a, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                if a != last:
                    last, grams = a, like.ngrams(text_a)
                kept.append(like.linked(grams, like.ngrams(text_b)))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(found.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        found.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return staging.keep(both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"))


def _shared_ngrams(classes: DataFrame, like: Similarity) -> DataFrame:
    """The prefix n-grams by which sets can be linked: a row for each set, with the set in which the fewest are rarer.

    A row is early if the n-grams from there on suffice for a link with a set
    of the same size. Of two linked sets, the smaller one has an early row for
    the first n-gram that they share. An n-gram without early rows links
    nothing, such as those of a template to which each text adds much of its own.
    """
    grams = classes.select("node", "n", F.posexplode("prefix").alias("place", "gram"))
    grams = grams.withColumn("early", F.col("n") - F.col("place") >= like.overlap(F.col("n"), F.col("n")))
    several = grams.groupBy("gram").agg(F.min_by("node", "place").alias("first"), F.min("node").alias("least"), F.max("node").alias("most"),
                                        F.bool_or("early").alias("linking"))
    return grams.join(several.where("linking and least != most").select("gram", "first"), "gram")


def _unconnected_pairs(shared: DataFrame, component: DataFrame, like: Similarity) -> DataFrame:
    """Pairs that share a prefix n-gram, lie in different components and can still be similar enough.

    Most members of an n-gram are usually connected to its first one. The
    others are joined with all members; those are never joined with each other.
    Before the first n-gram that two sets share they have nothing in common, so
    on that row enough n-grams must be left in both. That takes an early row of
    the smaller set, so late rows are joined with early ones only.
    """
    of = lambda node, name: component.select(F.col("node").alias(node), F.col("component").alias(name))
    rows = shared.join(of("node", "own"), "node", "left").join(of("first", "main"), "first", "left").select(
        "gram", "node", "n", "place", "early", "first", F.coalesce("own", "node").alias("own"), F.coalesce("main", "first").alias("main"))
    a = rows.where("own != main").select("gram", *[F.col(c).alias(f"{c}_a") for c in ("node", "n", "place", "early", "own")])
    b = rows.where("node != first")
    left = F.least(F.col("n_a") - F.col("place_a"), F.col("n") - F.col("place"))
    met = a.where("early_a").join(b, "gram").unionByName(a.where("not early_a").join(b.where("early"), "gram"))
    return met.where(
        (F.col("own_a") != F.col("own")) & ((F.col("own") == F.col("main")) | (F.col("node_a") < F.col("node")))
        & (100 * F.least("n_a", "n") >= like.percent * F.greatest("n_a", "n"))
        & (left >= like.overlap(F.col("n_a"), F.col("n")))
    ).select(F.greatest("node_a", "node").alias("b"), F.least("node_a", "node").alias("a")).distinct()


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _grouped(docs: DataFrame, like: Similarity, staging: Staging) -> DataFrame:
    """``doc_id``, ``text_key``, ``n``, ``component`` and ``component_id`` of each row; no component without words."""
    ship_package(docs.sparkSession, brume)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_key().alias("text_key"))

    sets = staging.keep(_sets(texts, like))
    members = sets.where("counts is null").select("doc_id", "text_key", "n", "set_id")
    first = sets.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.max("n").alias("n"))
    first = staging.keep(first.select("set_id", "first.*", "n", F.monotonically_increasing_id().alias("node")))
    # A repeated row gives its class twice.
    prefixes = _prefixes(texts, like, _bucket_counts(sets))
    classes = staging.keep(first.join(prefixes, first["doc_id"].eqNullSafe(prefixes["doc_id"]) & (first["text_key"] == prefixes["text_key"])).select(
        "node", first["doc_id"], first["text_key"], "n", "prefix", "ranges"))

    shared = staging.keep(_shared_ngrams(classes, like))
    stars = staging.keep(shared.where("node != first").select(F.least("first", "node").alias("a"), F.greatest("first", "node").alias("b")).distinct())
    profiles = classes.dropDuplicates(["node"])
    links = _verified(stars, profiles, texts, like, staging)
    near = connected(links, staging)
    untried = _unconnected_pairs(shared, near, like).join(stars, ["a", "b"], "left_anti")
    rest = _verified(untried, profiles, texts, like, staging)
    near = connected(near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest), staging)

    grouped = first.join(near, "node", "left").select("set_id", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_id", "component", "component_id")
    return members.join(named, "set_id", "left").select("doc_id", "text_key", "n", "component", "component_id")


def link_documents(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text with
    fewer words than an n-gram has is one n-gram. A null text, or one without
    words, has none and is linked with nothing. Repeated rows are linked like
    any equal texts. Other columns are ignored.
    """
    return _grouped(docs, like, Staging(docs.sparkSession, "ngram-join")).select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one row of each group of linked documents: that with the smallest ``doc_id``, nulls last.

    Of repeated rows, one stays. Rows without words are linked with nothing and
    all stay. Columns are kept as they are.
    """
    staging = Staging(docs.sparkSession, "ngram-join")
    grouped = staging.keep(_grouped(docs, like, staging))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"), F.col("n")))
    kept = grouped.where("component is not null").groupBy("component").agg(first.alias("first")).select("first.kept_id", "first.kept_key")
    copies = grouped.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))).groupBy("kept_id", "kept_key").count()
    wordless = grouped.where("component is null").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    kept = staging.keep(copies.unionByName(wordless.withColumn("count", F.lit(1).cast("long"))))

    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_key().alias("text_key"))
    of = lambda some: rows.join(some, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left_semi")
    repeated = kept.where("count > 1")
    if repeated.isEmpty():
        return of(kept).select("row.*")
    return of(kept.where("count = 1")).unionByName(of(repeated).dropDuplicates(["doc_id", "text_key"])).select("row.*")
