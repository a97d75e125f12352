"""Group near copies by 64-bit fingerprints that differ in few bits.

The distinct fingerprints form a binary trie, which is joined with itself: pairs
of nodes are followed down together, their differing bits are added up, and a
pair is dropped once it has more than it may have at that depth.

To drop most pairs early, the bits are cut into one block more than bits may
differ, and each block in turn comes first. However the differences are spread,
one of these orders has none in its first block, at most one in its first two,
and so on. So a search starts within the nodes of one block, and these are what
tasks share out. Nodes whose leaves are all linked already are not compared
again, so a dense group costs about one link for each fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import brume
from brume.llm.components import connected
from brume.llm.staging import Staging
from brume.llm.text_arrays import folding
from brume.session import ship_package

BITS = 64
SEED = 42
#: Shingles hashed at once, node pairs followed at once, and fingerprints from which a task starts a search.
STEP = 100_000

_FOLD = folding()
_SPACES = re.compile(rb"  +")


def fingerprint(text: str, words: int = 4) -> int:
    """Each bit is the majority among the hashes of all runs of ``words`` words. A-Z count as lower case."""
    data = _SPACES.sub(b" ", text.encode().translate(_FOLD)).strip(b" ")
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20)
    words = min(words, len(gaps) + 1)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))[words - 1:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), STEP):
        hashes = [xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[i: i + STEP].tolist(), ends[i: i + STEP].tolist())]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed number) of each row."""

    def compute(batches):
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _blocks(most: int) -> list[int]:
    """Where the blocks of bits start, and the end of the last."""
    return [BITS * i // (most + 1) for i in range(most + 2)]


def allowed(turn: int, most: int) -> np.ndarray:
    """How many of the first 0, 1 ... 64 bits may differ, when block ``turn`` comes first."""
    widths = np.roll(np.diff(_blocks(most)), -turn)
    return np.append(0, np.repeat(np.arange(most + 1), widths))


class Groups:
    """The groups that links between the places of a sorted array have formed so far."""

    def __init__(self, n: int):
        self.least = np.arange(n)
        self._find_runs()

    def _find_runs(self) -> None:
        ends = np.append(np.flatnonzero(np.diff(self.least)) + 1, len(self.least))
        self.run_end = np.repeat(ends, np.diff(ends, prepend=0))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        changed = False
        while (differ := self.least[a] != self.least[b]).any():
            x, y, changed = self.least[a[differ]], self.least[b[differ]], True
            np.minimum.at(self.least, np.maximum(x, y), np.minimum(x, y))
            while (nearer := self.least[self.least]).tobytes() != self.least.tobytes():
                self.least = nearer
        if changed:
            self._find_runs()

    def one(self, pairs: np.ndarray) -> np.ndarray:
        """Whether all leaves of both nodes of a pair are in one group."""
        a, a_end, b, b_end = pairs[:4]
        return (self.run_end[a] >= a_end) & (self.run_end[b] >= b_end) & (self.least[a] == self.least[b])


def _children(keys: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    """The pairs of child nodes of each pair of nodes (start and end of both, differing bits)."""
    below = np.uint64(BITS - 1 - depth)
    middle = lambda start, end: np.clip(np.searchsorted(keys, (keys[start] >> below | np.uint64(1)) << below), start, end)
    a, a_end, b, b_end, errors = pairs
    a_mid, b_mid = middle(a, a_end), middle(b, b_end)
    twice = a != b
    return np.concatenate([
        [a, a_mid, b, b_mid, errors], [a_mid, a_end, b_mid, b_end, errors], [a, a_mid, b_mid, b_end, errors + 1],
        np.array([a_mid, a_end, b, b_mid, errors + 1])[:, twice]], axis=1)


def link_keys(keys: np.ndarray, turn: int, most: int) -> np.ndarray:
    """For each of the sorted ``keys``, the place of the first one that is linked to it within the nodes of the first block."""
    groups, width = Groups(len(keys)), int(np.roll(np.diff(_blocks(most)), -turn)[0])
    starts = np.flatnonzero(np.diff(keys >> np.uint64(BITS - width), prepend=~keys[:1] >> np.uint64(BITS - width)))
    ends = np.append(starts[1:], len(keys))
    # Near links first: they join dense groups, which then need no further search.
    for errors in range(1, most + 1):
        limit = np.minimum(allowed(turn, most), errors)
        open_pairs = [(width, np.array([starts, ends, starts, ends, np.zeros_like(starts)]))]
        while open_pairs:
            depth, pairs = open_pairs.pop()
            if pairs.shape[1] > STEP:
                half = pairs.shape[1] // 2
                open_pairs += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            pairs = pairs[:, ~groups.one(pairs)]
            pairs = _children(keys, pairs, depth)
            a, a_end, b, b_end, differing = pairs
            single = (a_end - a == 1) & (b_end - b == 1)
            going = (a < a_end) & (b < b_end) & (differing <= limit[depth + 1]) & ~(single & (a == b))
            x, y = pairs[:, going & single][[0, 2]]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= errors
            groups.link(x[near], y[near])
            if (pairs := pairs[:, going & ~single]).shape[1]:
                open_pairs.append((depth + 1, pairs))
    return groups.least


def _searches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Turn and sorted keys of whole nodes, from rows that are sorted by turn and node."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.array([batch.column(c).to_numpy() for c in ("turn", "node", "key")]))
        rows = np.concatenate(held, axis=1)
        change = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0)) + 1
        held = [rows]
        if rows.shape[1] >= STEP and len(change):
            yield from _by_turn(rows[:, : change[-1]])
            held = [rows[:, change[-1]:]]
    if held:
        yield from _by_turn(np.concatenate(held, axis=1))


def _by_turn(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for turn in np.unique(rows[0]):
        yield int(turn), np.sort(rows[2, rows[0] == turn].view(np.uint64))


def close_links(distinct: DataFrame, most: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values with at most ``most`` differing bits."""
    blocks = _blocks(most)

    def turned(turn: int):
        start, width = blocks[turn], blocks[turn + 1] - blocks[turn]
        key = F.shiftleft("fingerprint", start).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - start)) if start else F.col("fingerprint")
        return F.struct(F.lit(turn).cast("long").alias("turn"), F.shiftrightunsigned(key, BITS - width).alias("node"), key.alias("key"))

    def search(batches):
        for turn, keys in _searches(batches):
            first = link_keys(keys, turn, most)
            linked = np.flatnonzero(first != np.arange(len(keys)))
            start = np.uint64(blocks[turn])
            plain = keys >> start | keys << np.uint64(BITS) - start if turn else keys
            yield pa.record_batch([pa.array(plain[x].view(np.int64)) for x in (linked, first[linked])], ["a", "b"])

    rows = distinct.select(F.inline(F.array(*map(turned, range(most + 1)))))
    return rows.repartition("turn", "node").sortWithinPartitions("turn", "node").mapInArrow(search, "a long, b long")


def group_documents(docs: DataFrame, words: int = 4, most: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts with
    fewer words than a run has are one run. Null texts and those without words
    have the fingerprint 0, which links like any other. Repeated rows are
    linked like equal texts. Other columns are ignored.
    """
    ship_package(docs.sparkSession, brume)
    staging = Staging(docs.sparkSession, "simhash-join")
    found = staging.keep(fingerprints(docs, words))
    distinct = staging.keep(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    near = connected(close_links(distinct.select("fingerprint"), most), staging)
    grouped = distinct.join(near, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = staging.keep(grouped.join(smallest, "component").select("fingerprint", "component_id"))
    return found.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
