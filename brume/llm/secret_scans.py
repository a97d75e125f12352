"""Find secrets in texts: known forms, and strings that look random.

A string of 20 or more code characters is tested for randomness in the
alphabet of its inferred encoding: chi-squared uniformity, runs above and below
the middle, and serial correlation. The p-values of the three tests are combined
by Fisher's method into one for "this is random". Its equal character pairs are
compared with those of written language, which gives one for "this is ordinary
text".

Both go through Benjamini-Hochberg control within each length band over the
whole corpus, as short strings give weaker evidence: a string is reported unless
it is found not to be random, and only if it is found not to be text. So few
random strings are lost, and little text is reported. Everything is built-in
functions; only counts per band and p-value reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import Staging

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

#: Chance that two letters of written text are equal.
TEXT_PAIRS = 0.065
#: Most p-values per length band are told apart to a tenth of a power of ten.
FINEST = 300

_SPAN = "array<struct<start: long, kind: int, end: long, value: string>>"


def _spans(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """All matches with their places in code points. ``value`` is the text of ``group``.

    The texts between matches and the matches themselves alternate, so places are running sums of lengths.
    """
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), value.alias("value"))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = (start + F.length(part["whole"])).cast("long")
        span = F.struct(start.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(F.coalesce(end, start).cast("long").alias("at"), F.when(end.isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, nothing, add)["spans"]).otherwise(F.array().cast(_SPAN))


def _tail(z: Column) -> Column:
    """The chance of a standard normal value below ``z``, for z up to 0; a close upper bound."""
    x = F.greatest(-z, F.lit(0.0))
    return F.exp(-x * x / 2) * 0.7978845608 / (x + F.sqrt(x * x + 2.5464790895))


def _tested(span: Column) -> Column:
    """The length band of a span, and how unlike random strings and unlike text it is (-10 log10 of the p-values)."""
    value = span["value"]
    alphabet = (F.when(value.rlike("^[0-9a-f]+$"), F.lit("0123456789abcdef")).when(value.rlike("^[0-9A-F]+$"), F.lit("0123456789ABCDEF"))
                .when(value.rlike("^[A-Z2-7]+$"), F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
                .when(value.rlike("^[a-z0-9]+$"), F.lit("0123456789abcdefghijklmnopqrstuvwxyz"))
                .otherwise(F.lit("+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz")))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    let = lambda bound, use: F.transform(F.array(bound), use)[0]

    def battery(s: Column) -> Column:
        n, k, codes = s["n"], s["k"], s["codes"]
        squares = total(F.transform(F.sequence(F.lit(1), k.cast("int")), lambda c: F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), 2)))
        free = k - 1
        uniform = (F.pow((k / n * squares - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        high = total(F.transform(codes, lambda x: F.when(x > k / 2, 1.0).otherwise(0.0)))
        runs = 1 + total(F.transform(codes, lambda x, i: F.when((i > 0) & ((x > k / 2) != (F.get(codes, i - 1) > k / 2)), 1.0).otherwise(0.0)))
        mixed = 2 * high * (n - high)
        turns = F.try_divide(runs - 1 - mixed / n, F.sqrt(mixed * (mixed - n) / (n * n * (n - 1))))
        mean = total(F.transform(codes, lambda x: x.cast("double"))) / n
        serial = F.try_divide(total(F.transform(codes, lambda x, i: F.coalesce((x - mean) * (F.get(codes, i + 1) - mean), F.lit(0.0)))),
                              total(F.transform(codes, lambda x: (x - mean) * (x - mean)))) * F.sqrt(n)
        # A series that never changes, or is all on one side of the middle, has no runs or correlation to test.
        tests = (_tail(-uniform), 2 * _tail(-F.abs(turns)), 2 * _tail(-F.abs(serial)))
        half = sum((-F.log(F.least(F.coalesce(p, F.lit(1.0)), F.lit(1.0))) for p in tests), F.lit(0.0))
        random = F.exp(-half) * (1 + half + half * half / 2)
        level = lambda p: F.least(F.lit(FINEST), F.coalesce(F.floor(-10 * F.log10(p)), F.lit(FINEST))).cast("int")
        unlike = 2 * (F.sqrt((squares - n) / 2 + 0.375) - F.sqrt(TEXT_PAIRS * n * (n - 1) / 2 + 0.375))
        return F.struct(F.floor(F.log2(n)).cast("int").alias("band"), level(random).alias("unlike_random"), level(_tail(unlike)).alias("unlike_text"))

    codes = F.transform(F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.call_function("instr", alphabet, c))
    return let(F.struct(codes.alias("codes"), F.length(value).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k")), battery)


def _thresholds(found: DataFrame, kind: str, rate: float) -> dict[int, int]:
    """Per length band, how unlike ``kind`` a string must be so that at most ``rate`` of those beyond are of that kind after all."""
    each = found.select(F.explode("candidates").alias("c")).groupBy("c.band", F.col(f"c.unlike_{kind}").alias("unlike")).count().collect()
    out = {}
    for band in {r["band"] for r in each}:
        rows = sorted(((r["unlike"], r["count"]) for r in each if r["band"] == band), reverse=True)
        total, so_far = sum(n for _, n in rows), 0
        for unlike, n in rows:
            so_far += n
            if 10 ** (-unlike / 10) <= rate * so_far / total:
                out[band] = unlike
    return out


def find_secrets(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), rate: float = 0.01) -> DataFrame:
    """The columns ``carry`` of ``docs``, and ``spans``: start, kind (a place in ``KINDS``) and end of each secret, by start.

    Places count code points; ends are exclusive. ``rate`` bounds the expected
    share of ordinary text among the random strings reported, and that of random
    strings among those left out. Random strings
    that touch a known form aren't reported again. A null or empty text has no
    secrets.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(F.filter(_spans(text, ASSIGN, "assign", 2), lambda s: F.length(s["value"]) >= 6),
                     _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    rows = docs.select(*[F.col(c).alias(f"_{c}") for c in carry], known.alias("known"), F.filter(_spans(text, CANDIDATE, "random"), mixed).alias("other"))
    apart = F.filter("other", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    rows = rows.withColumn("other", apart).withColumn("candidates", F.transform("other", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), _tested(s).alias("test"))))
    slim = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    found = Staging(docs.sparkSession, "secrets").keep(rows.select(
        *[f"_{c}" for c in carry], F.transform("known", slim).alias("known"),
        F.transform("candidates", lambda s: F.struct(
            slim(s).alias("span"), *[s["test"][c].alias(c) for c in ("band", "unlike_random", "unlike_text")])).alias("candidates")))
    limits = {kind: _thresholds(found, kind, rate) for kind in ("random", "text")}

    def found_unlike(s: Column, kind: str) -> Column:
        limit = F.lit(FINEST + 1)
        for band, unlike in limits[kind].items():
            limit = F.when(s["band"] == band, F.lit(unlike)).otherwise(limit)
        return s[f"unlike_{kind}"] >= limit

    reported = lambda s: ~found_unlike(s, "random") & found_unlike(s, "text")

    more = F.transform(F.filter("candidates", reported), lambda s: s["span"])
    return found.select(*[F.col(f"_{c}").alias(c) for c in carry], F.sort_array(F.concat("known", more)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; texts without secrets, and null ones, stay as they are.

    Spans that overlap are replaced as one.
    """
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), ("row", "text"))
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def add(state: Column, s: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(s["start"] - state["at"], F.lit(0)).cast("int"))
        inside = (s["start"] < state["at"]) & (state["at"] > 0)
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(inside, state["text"]).otherwise(F.concat(state["text"], before, F.lit(mask))).alias("text"))

    masked = F.aggregate("spans", start, add, lambda state: F.concat(state["text"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    kept = F.when(F.size("spans") > 0, masked).otherwise(text).alias("text")
    return found.select(*[kept if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length of ``text`` in characters; null stays null for a null text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
