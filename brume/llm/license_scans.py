"""Find licence statements and notices in texts, by the Dice coefficient over word bigrams.

Each line, each paragraph of several lines, and each run of paragraphs that
resemble licences is compared with the templates after lower-casing and dropping
punctuation. Templates are short statements, whole licences and their paragraphs.
A Dice coefficient of at least t bounds the ratio of the two sizes, so only
templates of a fitting size are compared, and only passages with enough bigrams
that occur in any template.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import brume
from brume.llm.license_texts import LICENSES, TEMPLATES
from brume.llm.text_arrays import SEPARATORS, folding, ngram_hashes, word_hashes
from brume.session import ship_package

_FOLD = folding(SEPARATORS + string.punctuation.encode())


def all_templates() -> list[tuple[str, str, str]]:
    """Statements, then the paragraphs of each licence, then the licences as a whole."""
    paragraphs = [(name, kind, part) for name, kind, text in LICENSES for part in text.strip().split("\n\n")]
    return [*TEMPLATES, *paragraphs, *LICENSES]


@dataclass(frozen=True)
class Found:
    license: str
    kind: str
    likeness: float
    start: int
    end: int


def _bigrams(text: str) -> np.ndarray:
    return np.unique(ngram_hashes(word_hashes(text.encode().translate(_FOLD))[2], 2))


class Matcher:
    """Compares the passages of a text with all templates."""

    def __init__(self, templates=None, least: float = 0.8):
        templates = templates or all_templates()
        self.least = least
        self.templates = [(name, kind, set(_bigrams(text).tolist())) for name, kind, text in templates]
        known = np.unique(np.concatenate([_bigrams(text) for _, _, text in templates]))
        self.known = known
        self.likely = np.zeros(1 << 16, bool)
        self.likely[(known >> np.uint64(48)).astype(np.int64)] = True

    def best(self, bigrams: set[int]) -> tuple[float, str, str] | None:
        """The most alike template of a fitting size, if it reaches the least likeness."""
        n, ratio = len(bigrams), (2 - self.least) / self.least
        fits = [(2 * len(bigrams & own) / (n + len(own)), name, kind) for name, kind, own in self.templates if n <= ratio * len(own) and len(own) <= ratio * n]
        return max((f for f in fits if f[0] >= self.least), default=None, key=lambda f: f[0])

    def passages(self, text: str) -> list[Found]:
        """Matching lines, paragraphs and runs of paragraphs, with their first and last character (exclusive).

        What lies within a longer match is left out.
        """
        data = text.encode()
        starts, ends, words = word_hashes(data.translate(_FOLD))
        if len(words) < 2:
            return []
        grams = ngram_hashes(words, 2)
        hits = self.likely[(grams >> np.uint64(48)).astype(np.int64)]
        hits[hits] = np.isin(grams[hits], self.known)
        if not hits.any():
            return []
        breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        line = np.searchsorted(breaks, starts)
        firsts = np.flatnonzero(np.diff(line, prepend=-1))
        blank = np.flatnonzero(np.diff(line[firsts], prepend=line[0]) > 1)
        bounds = [*zip(firsts, np.append(firsts[1:], len(words)))]
        paragraphs = np.unique(np.concatenate([[0], firsts[blank], [len(words)]]))
        count, out = np.append(0, np.cumsum(hits)), []
        whole = [*zip(paragraphs.tolist(), paragraphs[1:].tolist())]
        alike = [b - a > 1 and 2 * (count[b - 1] - count[a]) > b - a for a, b in whole]
        edges = np.flatnonzero(np.diff([False, *alike, False])).tolist()
        runs = [(whole[i][0], whole[j - 1][1]) for i, j in zip(edges[::2], edges[1::2])]
        places, covered = None, 0
        for a, b in sorted({*bounds, *whole, *runs}, key=lambda p: (p[0], -p[1])):
            if b <= covered or b - a < 2 or count[b - 1] - count[a] < self.least / (2 - self.least) * len(own := set(grams[a: b - 1].tolist())):
                continue
            if match := self.best(own):
                if places is None:
                    # Characters before each byte.
                    places = np.append(0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))
                out.append(Found(match[1], match[2], match[0], int(places[starts[a]]), int(places[ends[b - 1]])))
                covered = b
        return out


def scan_licenses(docs: DataFrame, templates=None, least: float = 0.8) -> DataFrame:
    """One row per licence passage in ``docs`` (``doc_id``, ``text``): licence, kind, likeness, and place in characters.

    A text without one gives no row, nor does a null or empty text. Repeated
    rows are each reported. Of equally alike templates, the first wins. Without
    ``templates``, those of :func:`all_templates` are compared.
    """
    ship_package(docs.sparkSession, brume)

    def scan(batches):
        matcher = Matcher(templates, least)
        for batch in batches:
            rows = [(i, f) for i, text in enumerate(batch.column("text")) for f in matcher.passages(text.as_py())]
            yield pa.record_batch([batch.column("doc_id").take(pa.array([i for i, _ in rows], pa.int64())),
                                   *(pa.array([getattr(f, name) for _, f in rows], kind) for name, kind in (
                                       ("license", pa.string()), ("kind", pa.string()), ("likeness", pa.float64()), ("start", pa.int64()), ("end", pa.int64())))],
                                  ["doc_id", "license", "kind", "likeness", "start", "end"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, license string, kind string, likeness double, start long, end long")
