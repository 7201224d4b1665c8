"""Credentials in texts: single patterns, and parts that only mean something together.

Three kinds are certain enough alone: values assigned to a password-like name,
cloud access keys, and long hexadecimal strings. Weaker candidates (account
names, long random-looking keys, endpoints) are reported only where a
complementary part lies near by: they are joined on scopes, overlapping
intervals of the text, and a candidate counts if one of its scopes also holds
the other part.

All of it is column expressions on one row at a time, so documents are neither
shuffled nor joined, and the finding can redact the text in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 400        # code points between the starts of scopes; each is twice as long
#: Letters count in either case by Unicode's rules: U+017F is a small S, and U+212A, the Kelvin sign, a capital K.
ASSIGN = r"""(?iu:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = (r"""(?i:(?:user|account)(?:_?(?:name|id))?|login|client_?id|tenant_?id|access_?key_?id)"""
              r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""")
ENDPOINT = r"""[a-z][a-z0-9+]{1,15}://[^\x00-\x20"'<>]{4,}"""
#: A random-looking run of any length from 20 characters: digits, capitals and small letters mixed, padding included.
KEY = (r"(?<![A-Za-z0-9+/_])(?=[A-Za-z+/_]*+[0-9])(?=[a-z0-9+/_]*+[A-Z])(?=[A-Z0-9+/_]*+[a-z])"
       r"[A-Za-z0-9+/_]{20,}+={0,2}")
WEAK = f"{ENDPOINT}|{IDENTIFIER}|{KEY}"
KINDS = ("assign", "access", "hex", "endpoint", "identifier", "key")   # in the order of equal starts
SECRETS, COMPLEMENTS = ("assign", "hex", "key"), ("access", "identifier", "endpoint")
_SPANS = "array<struct<start:int,rank:int,end:int>>"
_PIECE = 4_096     # code points of the pieces that a text is cut into while it is redacted


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used, in lambdas too."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each integer joined with all before it.

    The reach of each value doubles with every pass, so a long array takes a
    pass for each binary digit of its length instead of a copy for each value.
    """
    reaches = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(reaches, values, lambda done, reach: F.transform(
        done, lambda v, i: F.when(i >= reach, join(v, F.get(done, i - reach))).otherwise(v)))


def _spans(text: Column, pattern: str, rank: Callable[[Column], Column]) -> Column:
    """Spans in code points of the leftmost non-overlapping matches, in order.

    The text between the matches has the lengths that add up to their starts.
    """
    def placed(found: Column) -> Column:
        sized = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda hit, gap: F.length(hit) + F.length(gap))
        ends = _let(sized, lambda sizes: _running(sizes, lambda a, b: a + b))
        return F.when(F.size(found) > 0, F.zip_with(found, ends, lambda hit, end: F.struct(
            (end - F.length(hit)).alias("start"), rank(hit).alias("rank"), end.alias("end")))).otherwise(F.array().cast(_SPANS))

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def _ranked(kind: str) -> Callable[[Column], Column]:
    return lambda hit: F.lit(KINDS.index(kind))


def _assign_rank(hit: Column) -> Column:
    """-1 where the assigned value is too short to be a secret."""
    return F.when(F.length(F.regexp_extract(hit, f"^{ASSIGN}$", 2)) >= 6, KINDS.index("assign")).otherwise(-1)


def _weak_rank(hit: Column) -> Column:
    return (F.when(hit.contains("://"), KINDS.index("endpoint"))
            .when(hit.rlike("^[A-Za-z0-9+/_]+=*$"), KINDS.index("key")).otherwise(KINDS.index("identifier")))


def _scopes(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Numbers of the two scopes that hold the start of each span of these kinds."""
    own = F.filter(spans, lambda s: s["rank"].isin([KINDS.index(k) for k in kinds]))
    first = lambda s: F.floor(s["start"] / SCOPE).cast("int")
    return F.array_distinct(F.flatten(F.transform(own, lambda s: F.array(first(s), first(s) + 1))))


def _linked(base: Column, weak: Column) -> Column:
    """The weak candidates of which a scope also holds a complementary part."""
    def near(shared: Column) -> Column:
        flags = F.flatten(F.transform(shared, lambda scope, i: F.concat(
            F.array_repeat(F.lit(False), scope - F.coalesce(F.get(shared, i - 1), F.lit(-1)) - 1), F.array(F.lit(True)))))
        at = lambda s: F.floor(s["start"] / SCOPE).cast("int")
        return F.when(F.size(shared) > 0, _let(flags, lambda flag: F.filter(
            weak, lambda s: F.coalesce(F.get(flag, at(s)), F.lit(False)) | F.coalesce(F.get(flag, at(s) + 1), F.lit(False)))))

    shared = _let(F.concat(base, weak), lambda every: F.array_sort(F.array_intersect(_scopes(every, SECRETS), _scopes(every, COMPLEMENTS))))
    return F.coalesce(F.when(F.size(weak) > 0, _let(shared, near)), F.array().cast(_SPANS))


def with_credentials(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` and ``linked_spans`` added, replacing columns of these names.

    Each is an array of (start, rank, end) by start: code points, end exclusive,
    ``rank`` the place in ``KINDS``. Base spans stand alone; linked ones are
    weak candidates next to a complementary part. Overlaps between kinds stay.
    Null and empty texts have none. The time for a text grows little faster
    than its length, however many matches it holds.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(
        F.filter(_spans(text, ASSIGN, _assign_rank), lambda s: s["rank"] >= 0),
        F.when(text.contains("AKIA"), _spans(text, ACCESS, _ranked("access"))).otherwise(F.array().cast(_SPANS)),
        _spans(text, HEX, _ranked("hex"))))
    return docs.withColumn("base_spans", base).withColumn(
        "linked_spans", _let(_spans(text, WEAK, _weak_rank), lambda weak: _linked(F.col("base_spans"), weak)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def _without(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each of the sorted ``spans``; overlapping ones get one mark."""
    def cut(pieces: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / _PIECE).cast("int"), F.floor((end - 1) / _PIECE).cast("int")
        return F.when(end > start, F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""),
                                               start % _PIECE + 1, end - start)).otherwise(F.lit(""))

    def joined(pieces: Column) -> Column:
        reached = F.concat(F.array(F.lit(0)), _let(F.transform(spans, lambda s: s["end"]), lambda ends: _running(ends, F.greatest)))
        # One more end than spans: the last, without a span, leads the rest of the text.
        return F.array_join(F.zip_with(spans, reached, lambda s, at: F.when(s.isNull(), cut(pieces, at, F.length(text))).when(
            s["start"] >= at, F.concat(cut(pieces, at, s["start"]), F.lit(mark))).otherwise(F.lit(""))), "")

    return _let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)), joined)


def redacted(docs: DataFrame, mark: str = "[redacted]") -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by ``mark``; ``n_chars``, if there, follows the new text.

    Overlapping spans are replaced once. Texts without credentials stay as they are, null ones too.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = with_credentials(rows).select("row", "text", F.array_sort(F.concat("base_spans", "linked_spans")).alias("spans"))
    clean = found.select("row", F.size("spans").alias("n"), F.when(
        F.size("spans") > 0, _without(F.col("text"), F.col("spans"), mark)).otherwise(F.col("text")).alias("text"))
    changed = {"text": F.col("text"),
               "n_chars": F.when(F.col("n") > 0, F.length("text").cast("long")).otherwise(F.col("row")["n_chars"]) if "n_chars" in docs.columns else None}
    return clean.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])
