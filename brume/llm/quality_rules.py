"""Quality rules as a ledger: each rule is evaluated once, policies are applied to its bits.

``quality_ledger`` measures every text and stores one bit per failed rule.
A policy is a set of rules with a version; applying one, comparing two, or
finding what each rule removes needs only integer operations on the ledger.
Everything runs as built-in functions inside the scan of the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of one repeated passage.
WINDOW = 5
_SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A rule and the condition, on the measurements, under which a text fails it."""

    name: str
    fails: str


#: Bit i of a ledger belongs to rule i, so rules are only ever appended.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)

BASE = ("too_few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A version and the rules under which a text is rejected when it fails any of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [r.name for r in RULES]
        return sum(1 << names.index(r) for r in self.rules)


BASE_POLICY = Policy("base", BASE)
CURRENT_POLICY = Policy("2", tuple(r.name for r in RULES))


def _repeat_words(grams: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more.

    Sorted by hash, equal windows are neighbours. Each of their start
    positions then covers the words up to the next such start, five at most.
    """
    ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, i: F.coalesce(F.get(pairs, i - 1)["g"] == p["g"], F.lit(False))
                         | F.coalesce(F.get(pairs, i + 1)["g"] == p["g"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda p: p["i"]))

    # A one-element array binds each intermediate array to a name, so it is computed once.
    bound = lambda value, use: F.transform(F.array(value), use)[0]
    cover = lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
                                   F.lit(0), lambda total, n: total + n)
    return bound(ranked, lambda pairs: bound(starts(pairs), cover))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of every whole text; no words in a null or empty one.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters of ``[#*$%&|<>]``; ``n_lines`` and ``n_dup_lines``, the lines with
    a word and those equal to an earlier one; ``n_repeat_words``, the words in
    five-word windows that occur twice or more. Measurements replace columns of
    the same names.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, _SPACES), "")
    rest = docs.withColumns({"_words": words, "_lines": lines, "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")})
    rest = rest.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    grams = F.transform(F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))),
                        lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + j) for j in range(1, WINDOW)]))
    rest = rest.withColumn("_grams", grams)
    repeats = F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), _repeat_words(F.col("_grams"))).otherwise(0)
    return rest.withColumn("n_repeat_words", repeats.cast("long")).drop("_words", "_lines", "_hashes", "_grams")


def failed(policy: Policy, bits: str = "failed_rules") -> Column:
    """Whether a text fails any rule of a policy."""
    return F.col(bits).bitwiseAND(F.lit(policy.mask)) != 0


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with all measurements and ``failed_rules``, one bit per failed rule."""
    bits = F.lit(0)
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0))
    return measured(docs).withColumn("failed_rules", bits)


def keep_good(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, with their own columns.

    Spark moves a filter below the columns that it tests, which would repeat
    every measurement per rule. It doesn't move one that tests a row id too.
    """
    ledger = quality_ledger(docs.select(F.struct("*").alias("_row"), "text"))
    return ledger.select("_row", "failed_rules", F.monotonically_increasing_id().alias("_at")).where(~failed(policy) & (F.col("_at") >= 0)).select("_row.*")


def ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy rejects, and what only it rejects: the texts that dropping it would bring back.

    The ledger is first counted by bit pattern, of which there are at most two
    to the number of rules.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    names = [r.name for r in RULES]
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in policy.rules]))
    each = patterns.select("bits", "count", rules.alias("r"))
    return each.groupBy(F.lit(policy.version).alias("policy"), "r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_alone"))
