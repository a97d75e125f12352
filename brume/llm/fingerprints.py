"""Fingerprints of texts from closed syncmers, in the order of the text.

A window of ``K`` bytes is an anchor when the smallest hash among the ``S``-byte
strings in it lies at its first or last place. That depends on the window
alone, so an edit changes only the anchors that it touches, and equal passages
have equal anchors wherever they stand. A fingerprint lists the anchors' hashes
in text order; two fingerprints are as alike as their longest common
subsequence: the most anchors that both have in the same order.

To compare each document with the one that follows it in descending
``doc_id``, texts are shuffled once into id ranges and read in order. A range's
last document needs the first one of the next range, so that one is sent twice.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import brume
from brume.llm.text_arrays import mixed
from brume.session import ship_package

K = 48
S = 8
#: Text that a task is to read for the comparisons.
RANGE_BYTES = 64_000_000
_LOWEST = -(2 ** 63)


def anchors(text: str) -> np.ndarray:
    """32-bit hashes of a text's anchors. A text without any, such as one shorter than ``K`` bytes, has one for its whole."""
    data = text.encode()
    if not data:
        return np.zeros(0, np.uint32)
    found = np.zeros(0, np.uint32)
    if len(data) >= K:
        parts = np.frombuffer(data, np.uint8).astype(np.uint64)
        for n in (1, 2, 4):
            parts = parts[:-n] | parts[n:] << np.uint64(8 * n)
        parts = mixed(parts)
        width, least, n = K - S + 1, parts, 1
        while 2 * n <= width:
            least, n = np.minimum(least[:-n], least[n:]), 2 * n
        rest = width - n
        least = np.minimum(least[: len(least) - rest], least[rest:])
        at = np.flatnonzero((parts[: len(least)] == least) | (parts[width - 1:] == least))
        whole = np.zeros(len(at), np.uint64)
        for i in range(0, K, S):
            whole = mixed(whole + parts[at + i])
        found = (whole >> np.uint64(32)).astype(np.uint32)
        found = found[np.diff(found, prepend=~found[:1]) != 0]
    return found if len(found) else np.frombuffer(hashlib.blake2b(data, digest_size=4).digest(), ">u4").astype(np.uint32)


def _same_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def n_common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence.

    What both start or end with is part of it. For the rest, one bit per place
    in ``b`` says where a longer subsequence ends, and each element of ``a``
    updates all places at once.
    """
    start = _same_start(a, b)
    a, b = a[start:], b[start:]
    end = _same_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    places: dict[int, list[int]] = {}
    for i, h in enumerate(b.tolist()):
        places.setdefault(h, []).append(i)
    # Only frequent elements keep their bits, so long fingerprints take little memory.
    bits, often = {}, len(b) ** 0.5
    full = row = (1 << len(b)) - 1
    for h in a.tolist():
        if at := places.get(h):
            found = bits.get(h) or sum(1 << i for i in at)
            if len(at) > often:
                bits[h] = found
            hit = row & found
            row = (row + hit | row - hit) & full
    return start + end + len(b) - row.bit_count()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors, 0 to 1, that two fingerprints have in common and in the same order. Two empty ones are equal."""
    if np.array_equal(a, b):
        return 1.0
    return 2 * n_common(a, b) / (len(a) + len(b))


def written(found: np.ndarray) -> str:
    """Eight hexadecimal digits per anchor."""
    return found.astype(">u4").tobytes().hex()


def _compared(batches):
    """Rows for documents that arrive in order, each followed by its next one; ``copy`` marks a range's last "next"."""
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last = None
    for batch in batches:
        rows, kind = [], batch.column("doc_id").type
        for doc_id, text, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy"))):
            if copy and last is None:
                continue
            own = anchors(text)
            if last:
                before, old, seen = last
                half = len(old) // 2
                edited = old[: len(old) - half] + text[:half]
                now = anchors(edited)
                rows.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), written(seen), written(now), likeness(seen, now), likeness(seen, own)))
            last = None if copy else (doc_id, text, own)
        if rows:
            values = list(zip(*rows))
            yield pa.record_batch([pa.array(values[0], kind), *map(pa.array, values[1:])], columns)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each row's fingerprint, that of its text with the second half replaced, and how near both and the next text's are.

    The edit replaces the last floor(n/2) characters with the first ones of the
    next document in descending ``doc_id`` (of the first after the last). Null
    texts count as empty, null ids come last, repeated ids are ordered by text.
    """
    spark = docs.sparkSession
    ship_package(spark, brume)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    cuts = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)])).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy()))

    # One row per range: its first document, which also ends the range above it.
    tops = docs.select(key.alias("key")).groupBy(range_of("key").alias("range")).agg(F.max("key").alias("key")).orderBy("range").collect()
    above = {row["key"]: tops[(i + 1) % len(tops)]["range"] for i, row in enumerate(tops)}

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        return pd.Series([[at, above[i]] if i in above else [at] for at, i in zip(np.searchsorted(bounds, ids.to_numpy()).tolist(), ids.tolist())])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.posexplode(ranges_of(key)).alias("copy", "range"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.withColumn("copy", F.col("copy") == 1).repartition("range").sortWithinPartitions("range", "copy", F.desc("doc_id"), "text")
    return ordered.mapInArrow(_compared, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
