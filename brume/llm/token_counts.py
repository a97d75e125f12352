"""Token counts of whole texts, without tokenizing any text as a whole.

The pieces of a byte-pair model that never cross a space can be counted per
pre-token (a run of spaces and the characters up to the next one). Each part of
a partition is cut into pre-tokens, pieces are counted once per distinct
pre-token, the counts are joined back to the occurrences by dictionary code,
and summed per document. No ids of a document are built and nothing is shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import brume
from brume.llm.text_arrays import cut_texts, flat, small_parts
from brume.session import ship_package

#: Pre-tokens whose piece count a worker keeps; beyond that it starts afresh.
REMEMBERED = 400_000

_SPACE, _MARK = 0x20, "▁"
_known: dict[tuple[int, int], tuple] = {}


def _counter(model: bytes):
    """The tokenizer of this worker and the counts it remembers."""
    import sentencepiece

    key = (len(model), hash(model))
    if key not in _known:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        if any(re.search(f"[^{_MARK}]{_MARK}", tokenizer.id_to_piece(i)) for i in range(tokenizer.get_piece_size())):
            raise ValueError("this model has pieces that cross a space, so pre-tokens can't be counted alone")
        _known[key] = tokenizer, {}
    return _known[key]


def pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens of all texts, each with its leading space, and how many each text has.

    The tokenizer puts one space before a text, so the first pre-token gets it
    here. It writes a space as U+2581; where the text itself has that
    character, a following space belongs to the same run and isn't cut.
    """
    data, offsets = flat(pc.binary_join_element_wise(" ", texts, ""))
    space = data == _SPACE
    first = space.copy()
    first[1:] &= ~space[:-1]
    cuts = np.flatnonzero(first)
    mark = np.frombuffer(_MARK.encode(), np.uint8)
    after = np.ones(len(cuts), bool)
    for back, byte in zip((3, 2, 1), mark):
        after &= (cuts >= back) & (data[np.maximum(cuts - back, 0)] == byte)
    first[cuts[after]] = False
    first[offsets[:-1]] = True
    return cut_texts(texts, np.flatnonzero(first), data, offsets)


def _lengths(distinct: list[str], model: bytes) -> np.ndarray:
    tokenizer, known = _counter(model)
    if len(known) > REMEMBERED:
        known.clear()
    new = [x for x in distinct if x not in known]
    for i in range(0, len(new), 20_000):
        part = new[i: i + 20_000]
        # The tokenizer adds the leading space again. Of a lone space nothing is left, but it is one piece.
        known.update(zip(part, (len(ids) or 1 for ids in tokenizer.encode([x[1:] for x in part], num_threads=1))))
    return np.fromiter((known[x] for x in distinct), np.int64, len(distinct))


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): UTF-8 bytes, tokens, and whether they exceed ``max_tokens``.

    Counts equal those of the sentencepiece model without begin or end tokens.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted
    each; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark, brume)
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def count(batches):
        for batch in batches:
            for part in small_parts(batch, "text"):
                texts = part.column("text")
                pieces, per_text = pretokens(texts)
                coded = pieces.dictionary_encode()
                each = _lengths(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), model.value)[coded.indices.to_numpy()]
                totals = np.add.reduceat(each, np.cumsum(per_text) - per_text)
                size = pc.binary_length(texts).cast(pa.int64())
                n = pa.array(np.where(size.to_numpy() > 0, totals, 0))
                yield pa.record_batch([part.column("doc_id"), size, n, pc.greater(n, max_tokens)],
                                      ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
