"""Filter audits, resampling and grouping by fingerprints against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import xxhash

from brume.llm import filter_audit, importance_resampling, simhash_join
from brume.llm.staging import Staging

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(300))
ROWS = [
    (1, LONG, "en"), (2, LONG, "fr"), (3, LONG.upper(), "en"), (4, None, None), (5, "", ""), (6, " \t\n ", "en"), (7, "the same words " * 80, "fr"),
    (7, "the same words " * 80, "fr"), (None, LONG, "en"), (None, None, "en"), (8, "one # two", "en"), (9, LONG + " | more", "fr"), (10, LONG + " Éclair ÀÉ  x", "de"),
    (11, "x" * 300_000, "en"), (12, LONG + " word1", "en"), (13, "A B C", "fr"), (14, "a b c", "fr"), (15, "seven   straße 12a3-b4\x1f5 " * 9, "de"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (2, 0, 1), (3, 1, 1), (7, 1, 0), (8, None, 1), (None, 1, 1), (99, 1, 1), (12, 1, None)]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results must not get in the way.
    rows = [(*r, "taken", 1, 2, False) for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, row int, key int, good boolean").repartition(3)


def test_filter_audit_equals_running_every_order(spark, docs):
    fails = []
    for i, text, _ in ROWS:
        t = text or ""
        words = WORD.findall(t)
        fails.append({"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                      "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in ROWS)})
    good, toxic = ({i for i, *flags in LABELS if i is not None and flags[k] == 1} for k in (0, 1))
    expected = {}
    for part in {lang or "" for *_, lang in ROWS}:
        inside = [(i, f) for (i, _, lang), f in zip(ROWS, fails) if (lang or "") == part]
        totals = Counter()
        for order in permutations("ABCDE"):
            left = inside
            for step, f in enumerate(order, 1):
                gone = [x for x in left if x[1][f]]
                left = [x for x in left if not x[1][f]]
                totals[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(x[1][f] for x in inside) - len(gone), sum(x[1][f] and sum(x[1].values()) == 1 for x in inside),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(totals[order[step - 1]])
    marks = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_documents(docs, marks)
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == expected
    assert dict(got.dtypes)["shapley"] == "bigint" and got.count() == 600 * 4
    assert filter_audit.audit_documents(docs.where("false"), marks).count() == 0


def _drawn(target, how):
    """The rows that resampling should give, from the definitions."""
    def grams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i: i + n]).encode()) % how.buckets for n in range(1, how.longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *grams(t)) for i, t, _ in ROWS]
    s, t = Counter(b for *_, x in found for b in x), Counter(b for text in target for b in grams(text)[1])
    n_s, n_t = s.total() + how.buckets, t.total() + how.buckets
    rows = []
    for i, n_words, x in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in x) // max(1, len(x))
        h = int(hashlib.sha256(f"{how.seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), n_words))
    able = sorted((r for r in rows if r[4] >= how.min_words), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): k for k, r in enumerate(able[: how.percent * len(able) // 100], 1)}
    return Counter((*r[:4], ranks.get(id(r))) for r in rows)


@pytest.mark.parametrize("how", [importance_resampling.Resampling(percent=60), importance_resampling.Resampling(longest=3, buckets=500, percent=100, min_words=0),
                                 importance_resampling.Resampling(percent=1)])
def test_resampling_equals_sorting_all_scores(spark, docs, how, monkeypatch):
    target = [LONG[:500], None, "Éclair, straße and word1", ""]
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = importance_resampling.resample(docs, wanted, how)
    assert Counter(map(tuple, got.collect())) == _drawn(target, how)
    assert importance_resampling.resample(docs.where("false"), wanted, how).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(importance_resampling, "STEP_BYTES", 7)
    how = importance_resampling.Resampling(longest=3)
    text = " ".join(f"w{i}" for i in range(40))
    words = text.encode().split()
    n, found = importance_resampling._Buckets(how).of(text)
    assert n == 40 and Counter(found.tolist()) == Counter(zlib.crc32(b" ".join(words[i: i + k])) % how.buckets for k in (1, 2, 3) for i in range(41 - k))


def test_quickselect_finds_every_place(spark):
    values = spark.range(500).selectExpr("struct(id * 37 % 101 as x, id as y) as key").repartition(5)
    ordered = sorted((i * 37 % 101, i) for i in range(500))
    for k in (1, 2, 250, 499, 500):
        assert tuple(importance_resampling.kth_key(values, k, pivots=4)) == ordered[k - 1]
    assert importance_resampling.kth_key(values, 501, pivots=4) is None


def _groups(values, most):
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= most and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    return group


def test_fingerprint_groups_equal_brute_force(docs):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    values = [plain(t) for _, t, _ in ROWS]
    group = _groups(values, 4)
    least = {g: min(i for (i, *_), x in zip(ROWS, group) if x == g and i is not None) for g in group}
    got = simhash_join.group_documents(docs)
    assert Counter(map(tuple, got.collect())) == Counter((i, f"{v:016x}", least[g]) for (i, *_), v, g in zip(ROWS, values, group))
    assert simhash_join.group_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("most, step", [(4, 100_000), (4, 50), (1, 100_000), (6, 300)])
def test_trie_search_loses_no_group(spark, monkeypatch, most, step):
    """Dense clusters, chains and lone values; small steps cut the search into many parts."""
    monkeypatch.setattr(simhash_join, "STEP", step)
    rng = np.random.default_rng(most)
    values = {0, 2 ** 64 - 1}
    for centre in rng.integers(0, 2 ** 63, 25).tolist():
        for _ in range(int(rng.integers(1, 40))):
            values.add(centre)
            for bit in rng.integers(0, 64, int(rng.integers(1, most + 2))).tolist():
                centre ^= 1 << bit
    values = sorted(values)
    links = []
    for turn in range(most + 1):
        start = simhash_join._blocks(most)[turn]
        back = {(v << start | v >> (64 - start)) & (2 ** 64 - 1): v for v in values}
        keys = np.array(sorted(back), np.uint64)
        links += [(back[int(keys[i])], back[int(keys[j])]) for i, j in enumerate(simhash_join.link_keys(keys, turn, most).tolist()) if i != j]
    assert all(a != b for a, b in links)
    group = {v: v for v in values}
    for a, b in links:
        old, new = group[a], group[b]
        group = {v: new if g == old else g for v, g in group.items()}
    same = lambda labels: {frozenset(v for v, x in zip(values, labels) if x == g) for g in labels}
    assert same([group[v] for v in values]) == same(_groups(values, most))
