"""Audit filters together: what each one removes, in every order in which they could run.

Each filter has one stored table with the rows that fail it. What is left after
a set of filters are the rows without a match in any of their tables (left-anti
joins). What a filter then removes are the rows of its own table (a left-semi
join) without a match in those of the earlier filters. Both depend only on
which filters ran before, not on their order, so each set is counted once and
all orders read the same counts.

Rows are dealt out by their number once, before they are repeated for each set,
and every join reuses that dealing.
"""

from __future__ import annotations

import hashlib
import json
import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import brume
from brume.llm.staging import Staging
from brume.llm.text_arrays import small_parts
from brume.session import ship_package

LABELS = ("good", "toxic")

_SYMBOLS = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def _tests(text: str) -> tuple:
    """Whether a text is short, repetitive, loud, or holds symbols; and a digest of it."""
    data = text.encode()
    # Without an argument, bytes are split at ASCII white space only.
    words = data.split()
    n, capitals = len(words), len(data) - len(data.translate(None, _CAPITALS))
    return (n < 100, 100 * len(set(words)) < 80 * n, 100 * capitals > 10 * len(text), bool(_SYMBOLS.search(data)),
            hashlib.blake2b(data, digest_size=16).digest())


def test_texts(docs: DataFrame, staging: Staging) -> DataFrame:
    """``doc_id``, ``part`` (the language), the outcomes A to D and ``digest`` of each row, numbered by ``row``."""
    ship_package(docs.sparkSession, brume)
    names = ["A", "B", "C", "D", "digest"]

    def measure(batches):
        for batch in batches:
            for piece in small_parts(batch, "text"):
                outcomes = zip(*(_tests(text.as_py()) for text in piece.column("text")))
                yield pa.record_batch([piece.column("doc_id"), piece.column("part"), *map(pa.array, outcomes)], ["doc_id", "part", *names])

    rows = docs.select("doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (("lang", "part"), ("text", "text"))])
    kind = rows.schema["doc_id"].dataType.simpleString()
    tested = rows.mapInArrow(measure, f"doc_id {kind}, part string, A boolean, B boolean, C boolean, D boolean, digest binary")
    return staging.keep(tested.withColumn("row", F.monotonically_increasing_id()))


def failing_rows(tested: DataFrame, staging: Staging) -> dict[str, DataFrame]:
    """One stored table of row numbers per filter. E holds the rows whose text also has a smaller ``doc_id``."""
    failing = {name: staging.keep(tested.where(name).select("row")) for name in "ABCD"}
    first = tested.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    first = staging.keep(first.select("digest", "first"))
    return {**failing, "E": staging.keep(tested.join(first, "digest").where("doc_id > first").select("row"))}


def _left(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """The rows that pass all filters of their set ``before`` (one bit per filter)."""
    for bit, table in enumerate(failing.values()):
        failed = table.select(F.col("row").alias("failed"))
        rows = rows.join(failed, (F.col("row") == F.col("failed")) & (F.col("before").bitwiseAND(F.lit(1 << bit)) != 0), "left_anti")
    return rows


def count_sets(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Rows per ``part`` that are left after each set of filters, and that each further filter then removes.

    ``rows`` have ``row``, ``part`` and the flags of ``LABELS``. ``filter`` is
    the further filter's number, -1 for what is left. Zeros have no row.
    """
    dealt = rows.repartition("row")

    def counted(number: int, among: DataFrame) -> DataFrame:
        sets = [s for s in range(1 << len(failing)) if number < 0 or not s >> number & 1]
        left = _left(among.withColumn("before", F.explode(F.array(*map(F.lit, sets)))), failing)
        return left.groupBy("part", "before").agg(F.count("*").alias("n"), *[F.count_if(c).alias(c) for c in LABELS]).withColumn("filter", F.lit(number))

    found = counted(-1, dealt)
    for number, table in enumerate(failing.values()):
        found = found.unionByName(counted(number, dealt.join(table, "row", "left_semi")))
    return found


def _steps(names: list[str]) -> Column:
    """All steps of all orders: the filter's number, and the sets before and after it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, number in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step, "filter": number, "before": before})
            before |= 1 << number
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: int, before: int>>")


def audit(rows: DataFrame, failing: dict[str, DataFrame], staging: Staging) -> DataFrame:
    """One row per ``part``, order of the filters and step, with what the step keeps, removes and loses.

    The number of sets doubles with each filter and that of orders grows
    faster, so this is for up to about seven filters.
    """
    found = staging.keep(count_sets(rows, failing))
    # At most filters x sets entries for each part.
    by_part = found.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws("/", "filter", "before"), F.struct("n", *LABELS)))).alias("found"))
    at = by_part.select("part", "found", F.inline(_steps([*failing])))

    def count(number, before, of: str = "n") -> Column:
        return F.coalesce(F.col("found")[F.concat_ws("/", number, before)][of], F.lit(0).cast("long"))

    own = F.expr("shiftleft(1, filter)")
    others = F.lit((1 << len(failing)) - 1) - own
    removed = count(F.col("filter"), F.col("before"))
    return at.select(
        "part", "filter_order", "step", count(F.lit(-1), F.col("before") + own).alias("kept"), removed.alias("removed"),
        (count(F.col("filter"), F.lit(0)) - removed).alias("redundant"), count(F.col("filter"), others).alias("unique_fails"),
        *[count(F.col("filter"), F.col("before"), c).alias(f"{c}_lost") for c in LABELS],
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five text filters over ``docs`` (``doc_id``, ``text``, ``lang``), by language.

    A: under 100 words. B: under 80 % distinct words. C: over 10 % capitals.
    D: holds a symbol. E: repeats the text of a smaller ``doc_id``. ``labels``
    (``doc_id``, ``quality``, ``toxic``) mark good and toxic documents.

    Null texts are empty, null languages the empty language. A row without
    ``doc_id`` has no label, and neither is nor has a repeat. Repeated rows
    count each, and repeated labels once. Without documents there are no rows.
    Other columns are ignored.
    """
    staging = Staging(docs.sparkSession, "filter-audit")
    tested = test_texts(docs, staging)
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flagged = tested.select("row", "part", "doc_id").join(marks, F.col("doc_id") == F.col("labelled"), "left")
    rows = staging.keep(flagged.select("row", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in LABELS]))
    return audit(rows, failing_rows(tested, staging), staging)
