"""Find secrets in texts: known forms, and strings that are random for their encoding.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal runs. Other long strings with digits go through a battery of tests
that compares them with identifiers and words: chi-squared uniformity over the
alphabet of the inferred encoding, runs of one character class, and serial
correlation. The combined p-values of a document pass a false-discovery control
in which longer strings, about which the tests know more, weigh more.

All of it is column expressions, so a scan needs neither Python nor a shuffle.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
# Two groups each: what leads to the secret, and the secret with its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"()(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"()([0-9a-f]{24,})", 24),
    "random": (r"()((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,})", 20),
}
FALSE_DISCOVERIES = 0.01

# Marks around matches. Should a text hold them, they count as another control
# character there, which no pattern matches either.
_BEGIN, _MIDDLE, _OTHER = "\x01", "\x02", "\x03"
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _matches(text: Column, kind: str) -> Column:
    """Spans of a pattern in code points, ordered by start; ``text`` must hold no marks."""
    pattern, least = PATTERNS[kind]
    marked = F.regexp_replace(text, F.lit(pattern), F.lit(f"{_BEGIN}$1{_MIDDLE}$2{_MIDDLE}"))
    parts = F.split(marked, _BEGIN)

    def step(seen: Column, part: Column) -> Column:
        fields = F.split(part, _MIDDLE)  # lead, secret, text up to the next match
        end = seen["at"] + F.length(fields[0]) + F.length(fields[1])
        span = F.array(F.struct(seen["at"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                end.alias("end"), fields[1].alias("value")))
        return F.struct((end + F.length(fields[2])).alias("at"),
                        F.when(F.length(fields[1]) >= least, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.length(parts[0]).alias("at"), F.array().cast(_SPAN).alias("spans"))
    found = F.aggregate(F.slice(parts, 2, F.size(parts)), start, step, lambda seen: seen["spans"])
    return F.when(F.size(parts) > 1, found).otherwise(F.array().cast(_SPAN))


def _outside(span: Column, known: Column) -> Column:
    """The span as an array, or its parts between the known spans that overlap it."""
    overlaps = lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"])

    def step(seen: Column, k: Column) -> Column:
        length = k["start"] - seen["at"]
        part = F.array(F.struct(seen["at"].alias("start"), span["rank"].alias("rank"), k["start"].alias("end"),
                                F.substring(span["value"], seen["at"] - span["start"] + 1, length).alias("value")))
        return F.struct(F.greatest(seen["at"], k["end"]).alias("at"),
                        F.when(length > 0, F.concat(seen["parts"], part)).otherwise(seen["parts"]).alias("parts"))

    start = F.struct(span["start"].alias("at"), F.array().cast(_SPAN).alias("parts"))
    last = F.array(span.withField("start", span["end"]))  # closes the part after the last known span
    cut = F.aggregate(F.array_sort(F.concat(F.filter(known, overlaps), last)), start, step, lambda seen: seen["parts"])
    return F.when(F.exists(known, overlaps), cut).otherwise(F.array(span))


def _square(value: Column) -> Column:
    return value * value


def _p_value(value: Column) -> Column:
    """How likely an ordinary word or identifier looks as random as this string does."""
    length = F.length(value).cast("double")
    # The alphabet of the encoding, and how often two characters of ordinary strings over it agree.
    letters = (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(value.rlike("^[A-Z2-7]+=*$"), 32)
               .when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36).when(value.rlike("^[0-9A-Za-z]+$"), 62).otherwise(64))
    agree = F.greatest(F.lit(0.066), 2.0 / letters)
    characters = F.split(value, "")
    squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c:
                          total + _square(length - F.length(F.replace(value, c, F.lit("")))))
    # Chi-squared over the alphabet, scaled by what ordinary strings have.
    chi, expected = squares * letters / length - length, letters * (1 + agree * (length - 1)) - length
    spread = letters / length * F.sqrt(2 * agree * length * (length - 1)) * 1.3
    uniform = (expected - chi) / spread
    # Ordinary strings change between capitals, small letters, digits and signs about every fifth character.
    signs = "+/_=-"
    classes = F.translate(value, string.ascii_uppercase + string.ascii_lowercase + string.digits + signs,
                          "A" * 26 + "a" * 26 + "0" * 10 + "-" * len(signs))
    changes = F.length(F.regexp_replace(classes, r"(.)\1*", "x")) - 1
    runs = (changes - 0.2 * (length - 1)) / F.sqrt(0.16 * (length - 1))
    # Their neighbours' codes are correlated, as classes come in runs.
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = total(codes) / length
    products = total(F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * b))
    variance = total(F.transform(codes, _square)) / length - _square(mean)
    serial = F.when(variance > 0, (0.4 - (products / (length - 1) - _square(mean)) / variance) * F.sqrt(length)).otherwise(-9.0)
    z = (uniform + runs + serial) / F.lit(3.0 ** 0.5)
    return F.when(z > 0, 0.5 * F.exp(-0.717 * z - 0.416 * z * z)).otherwise(1.0)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text as an array of (start, end, kind).

    Positions are code points, the end exclusive; spans are ordered by start,
    then by kind as in ``KINDS``. Kinds of known form may overlap; random
    strings are reported only outside them. A null or empty text has none.
    An existing column ``into`` is replaced.
    """
    work = [f"_{into}_{name}" for name in ("text", "known", "strings", "tested")]
    plain, known, strings, tested = map(F.col, work)
    cleaned = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _BEGIN + _MIDDLE, _OTHER * 2)
    frame = docs.withColumn(work[0], cleaned)
    frame = frame.withColumns({work[1]: F.concat(*(_matches(plain, kind) for kind in KINDS[:3])), work[2]: _matches(plain, "random")})
    # What is left of a string beside known spans has to be as long and mixed as a whole string.
    apart = F.filter(F.flatten(F.transform(strings, lambda s: _outside(s, known))), lambda s:
                     (F.length(s["value"]) >= PATTERNS["random"][1]) & s["value"].rlike("[A-Za-z]") & s["value"].rlike("[0-9]"))
    # Weighted false-discovery control: a p-value counts divided by the string's share of the length.
    weighed = F.transform(apart, lambda s: F.struct(
        (_p_value(s["value"]) / F.length(s["value"])).alias("p"), s.alias("span")))
    frame = frame.withColumn(work[3], F.array_sort(weighed))
    mean_length = F.aggregate(tested, F.lit(0.0), lambda a, t: a + F.length(t["span"]["value"])) / F.size(tested)
    bound = FALSE_DISCOVERIES / mean_length / F.size(tested)
    passed = F.aggregate(F.transform(tested, lambda t, i: F.when(t["p"] <= (i + 1) * bound, i + 1).otherwise(0)),
                         F.lit(0), lambda a, b: F.greatest(a, b))
    random = F.transform(F.slice(tested, F.lit(1), passed), lambda t: t["span"])
    name = lambda rank: reduce(lambda rest, i: F.when(rank == i, KINDS[i]).otherwise(rest), range(len(KINDS)), F.lit(None))
    spans = F.transform(F.array_sort(F.concat(known, random)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), name(s["rank"]).alias("kind")))
    return frame.withColumn(into, spans).drop(*work)


def redact(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by its kind in brackets; overlapping ones become one."""
    def step(seen: Column, span: Column) -> Column:
        kept = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= seen["at"], F.concat(seen["parts"], F.array(kept, F.concat(F.lit("["), span["kind"], F.lit("]")))))
                        .otherwise(seen["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    finish = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, finish)).otherwise(text)
