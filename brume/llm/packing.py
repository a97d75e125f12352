"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized per distinct word, cut only where they exceed a
sequence, and dealt by a hash into groups of bounded size. In each group,
minimum bin slack fills one sequence after another: starting from the longest
piece left, a bitset of reachable sums over the lengths that are left finds the
fullest combination, which is then removed. Equal combinations are removed
together, so the work depends on distinct lengths more than on pieces.
"""

from __future__ import annotations

import math
import os
import string
import unicodedata
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import brume
from brume.llm.text_arrays import SEPARATORS, cut_texts, flat, small_parts
from brume.session import ship_package

#: Token id that ends each document.
END = 1
#: Documents per packing group. Only the last sequences of a group stay partly empty.
GROUP_DOCS = 20_000
#: Words whose ids a worker keeps; beyond that it starts afresh.
REMEMBERED = 300_000

_WHITE = SEPARATORS.decode()


def fullest(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take: the longest left, and what fills its sequence best.

    ``lengths`` gives the number of pieces left by length, longest first. Bit s
    of ``sums`` is set when some choice of pieces adds up to s.
    """
    first = next(iter(lengths))
    room, sums, steps = capacity - first, 1, []
    mask = (1 << (room + 1)) - 1
    for length, n in lengths.items():
        if length > room:
            continue
        for _ in range(min(n - (length == first), room // length)):
            steps.append((length, sums))
            grown = (sums | sums << length) & mask
            if grown == sums:
                steps.pop()
                break
            sums = grown
        if sums >> room & 1:
            break
    left, taken = sums.bit_length() - 1, {first: 1}
    for length, before in reversed(steps):
        if not before >> left & 1:
            taken[length] = taken.get(length, 0) + 1
            left -= length
    return taken


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given the pieces' lengths (1 to ``capacity``)."""
    order = np.argsort(-lengths, kind="stable")
    values, starts, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    left = {int(-v): int(n) for v, n in zip(values, counts)}
    place = {int(-v): int(s) for v, s in zip(values, starts)}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    while left:
        taken = fullest(left, capacity)
        times = min(left[length] // n for length, n in taken.items())
        at = 0
        for length, n in taken.items():
            rows = order[place[length]: place[length] + n * times].reshape(n, times)
            sequence[rows] = used + np.arange(times)
            offset[rows] = at + length * np.arange(n)[:, None]
            at += length * n
            place[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        used += times
    return sequence, offset


class _WordTokenizer:
    """Ids of single words, as little-endian 32-bit integers, kept by each worker for the next texts."""

    made: dict[int, _WordTokenizer] = {}

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        # Words of Latin letters need no splitting, so the model can take them as they are, in a third of the time.
        self.letters = dict(zip(sorted(range(256), key=lambda b: (not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174), b)),
                                sorted(pre_tokenizers.ByteLevel.alphabet())))
        self.direct = all(self._of_letters(w.lower()) == self._of_text([w])[0] for w in ("The", "wordsAND", "Éclair", "straße"))

    @classmethod
    def get(cls, tokenizer_json: str) -> _WordTokenizer:
        key = hash(tokenizer_json)
        if key not in cls.made:
            cls.made[key] = cls(tokenizer_json)
        return cls.made[key]

    def _of_letters(self, word: str) -> bytes:
        """Ids of a word in lower case that is all Latin letters."""
        if not word.isascii():
            word = "".join([self.letters[b] for b in word.encode()])
        return np.array([t.id for t in self.whole.model.tokenize(word)], "<u4").tobytes()

    def _of_text(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        others = []
        for word in words:
            if word not in self.known:
                # In lower case, a letter can become two characters, one of which is no letter.
                low = word.lower()
                if self.direct and low.isalpha() and max(low) < "\u0250" and unicodedata.is_normalized("NFC", word):
                    self.known[word] = self._of_letters(low)
                else:
                    others.append(word)
        for i in range(0, len(others), 5_000):
            self.known.update(zip(others[i: i + 5_000], self._of_text(others[i: i + 5_000])))
        return [self.known[word] for word in words]


_LETTER, _GAP, _SIGN = (np.isin(np.arange(256), list(chars)) for chars in (
    string.ascii_letters.encode(), SEPARATORS, string.punctuation.replace("|", "").encode()))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut before each run of white space and before a sign that follows a letter.

    Returns the pieces and how many each text has. A ``|`` after a letter isn't
    cut off, since it may end a special token's string.
    """
    data, offsets = flat(texts)
    gap = _GAP[data]
    first = gap | _SIGN[data]
    first[1:] &= np.where(gap[1:], ~gap[:-1], _LETTER[data[:-1]])
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return cut_texts(texts, np.flatnonzero(first), data, offsets)


def _joined(ids: list[bytes], codes: np.ndarray, word_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in ``codes``, one after another, and where each text ends in them."""
    table = np.frombuffer(b"".join(ids), "<u4")
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts, each = np.cumsum(sizes) - sizes, sizes[codes]
    ends = np.append(0, np.cumsum(each))
    places = np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1])
    return table[places], ends[word_ends]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """One row per piece of each document: its place in the document, length and CRC-32 of its ids.

    The tokenizer must drop white space and never join words across it, so
    each distinct word is tokenized once and a document's ids are those of its
    words, then ``END``.
    """
    spark = docs.sparkSession
    ship_package(spark, brume)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([END], "<u4").tobytes()

    def cut(batches):
        for batch in batches:
            for part in small_parts(batch, "text"):
                words, per_text = words_of(part.column("text"))
                coded = words.dictionary_encode()
                ids = _WordTokenizer.get(tokenizer.value).ids([w.lstrip(_WHITE) for w in coded.dictionary.to_numpy(zero_copy_only=False)])
                flat_ids, ends = _joined(ids, coded.indices.to_numpy(), np.cumsum(per_text))
                rows, at = [], 0
                for row, stop in enumerate(ends.tolist()):
                    n = stop - at + 1
                    for k, start in enumerate(range(0, n, capacity)):
                        length = min(capacity, n - start)
                        crc = zlib.crc32(flat_ids[at + start: min(at + start + length, stop)])
                        rows.append((row, k, start, length, zlib.crc32(end, crc) if start + length == n else crc))
                    at = stop
                row, k, start, length, crc = map(np.array, zip(*rows))
                yield pa.record_batch([part.column("doc_id").take(pa.array(row)), pa.array(k, pa.int32()), pa.array(start, pa.int64()),
                                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, group_docs: int = GROUP_DOCS) -> DataFrame:
    """All documents' pieces with the sequence and offset that each is packed at.

    Every row of ``docs`` is packed, repeated ones too. A null or empty text is
    one piece that holds only the end token. Only documents longer than
    ``capacity`` are cut. An empty table gives no rows.
    """
    pieces = tokenize_pieces(docs, tokenizer_path, capacity)
    groups = max(1, math.ceil(docs.count() / group_docs))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=sequence * groups + int(key[0]), offset=offset)

    return dealt.groupBy("sequence_id").applyInPandas(pack, ", ".join(f"{n} {t}" for n, t in dealt.dtypes) + ", offset long")
