"""Secrets in texts, with the parts of multipart credentials linked by position.

Everything here is DataFrame functions, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from mobilog.llm.common import written


@dataclass(frozen=True)
class Kind:
    """A pattern for one part of a credential.

    ``needs`` are texts of which a document holds at least one if it has a match.
    The value is the pattern's first group, or the whole match without a group.
    Parts with one of the ``partners`` roles complete it to a credential; a weak
    kind counts only near one.
    """

    name: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    group: bool = False
    least: int = 0
    partners: tuple[str, ...] = ()
    weak: bool = False


KINDS = (
    Kind("assign", "secret", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("=", ":"), group=True, least=8, partners=("identifier", "endpoint")),
    Kind("access", "identifier", r"AKIA[A-Z0-9]+", ("AKIA",), least=16, partners=("secret",)),
    Kind("hex", "secret", r"[0-9a-f]+", least=32, partners=("identifier", "endpoint")),
    Kind("key", "secret", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", partners=("identifier", "endpoint"), weak=True),
    Kind("user", "identifier", r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""",
         ("=", ":"), group=True, least=3, partners=("secret",), weak=True),
    Kind("endpoint", "endpoint", r"[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s\"'<>]+", ("://",), partners=("secret",), weak=True),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"


def _matches(kind: Kind) -> Column:
    """All leftmost matches of the kind that do not overlap, long enough or not."""
    # A run of 32 digits or more is found as such; shorter runs would only be dropped again.
    pattern = F.lit(kind.pattern if kind.name != "hex" else r"[0-9a-f]{32,}")
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    possible = F.lit(not kind.needs)
    for part in kind.needs:
        possible = possible | F.col("text").contains(part)
    return F.when(possible, found)


def _part(kind: Kind, order: int) -> Column:
    """The kind's matches as an array of structs, with the length of the text before each since the last."""
    def one(match: Column, i: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, 1) if kind.group else match
        kept = F.char_length(value) >= kind.least
        if kind.name == "key":  # words and plain numbers are no keys
            kept = match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]")
        return F.struct(F.lit(order).alias("kind"), i.alias("i"), F.get(f"gaps_{kind.name}", i).alias("gap"),
                        F.char_length(match).alias("size"), F.char_length(value).alias("value_size"), kept.alias("kept"))
    return F.coalesce(F.transform(f"found_{kind.name}", one),
                      F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,value_size:int,kept:boolean>>"))


def linked(parts: DataFrame, scope: int) -> DataFrame:
    """The parts once more for each part nearby that completes them, which ``near`` names with its distance.

    An interval join: parts meet in pieces of the text as wide as ``scope``.  Parts
    of one kind do not overlap, so each has few others within its reach.
    """
    def piece(place: Column) -> Column:
        return F.floor(place / scope)

    wants = F.get(F.array(*(F.array(*map(F.lit, k.partners)) for k in KINDS)), F.col("kind"))
    asking = parts.where("kept").select("*", F.explode(F.sequence(piece(F.col("start") - scope), piece(F.col("end") + scope))).alias("piece"))
    others = parts.where("kept").select(*(F.col(c).alias(f"o_{c}") for c in ("doc_id", "text_hash", "start", "end", "role")),
                                        F.explode(F.sequence(piece(F.col("start")), piece(F.col("end")))).alias("o_piece"))
    gap = F.greatest(F.col("o_start") - F.col("end"), F.col("start") - F.col("o_end"), F.lit(0))
    same_text = F.col("doc_id").eqNullSafe(F.col("o_doc_id")) & (F.col("text_hash") == F.col("o_text_hash")) & (F.col("piece") == F.col("o_piece"))
    found = asking.join(others, same_text & (gap <= scope) & F.array_contains(wants, F.col("o_role")))
    return found.select(*parts.columns, F.struct(gap.cast("long").alias("gap"), F.col("o_start").alias("start")).alias("near"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """(doc_id, text_hash, spans) of every document; spans are structs (start, kind, end, value_start, partner).

    Positions are code points and ends are exclusive.  Assigned secrets, access
    identifiers and long hex strings always count.  Bare keys, user names and
    endpoints are weak on their own: each counts only if a part that completes it
    to a credential lies within ``scope`` code points, and a bare key only where
    it is not part of a span found otherwise.  ``partner`` is the start of the nearest
    part that completes the span, null if none is within reach.  Spans come by
    start, then in the order of KINDS; ``kind`` is the position there.

    A null text is empty and has no spans.  Rows that repeat both id and text
    give one row; a null id is an id like others; no rows give an empty result.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = found.select("*", F.xxhash64("text").alias("text_hash"), *(_matches(k).alias(f"found_{k.name}") for k in KINDS))
    found = found.select("*", *(
        F.when(F.size(f"found_{k.name}") > 0, F.transform(F.split("text", k.pattern if k.name != "hex" else r"[0-9a-f]{32,}", -1), F.char_length))
        .alias(f"gaps_{k.name}") for k in KINDS))
    parts = found.select("doc_id", "text_hash", F.explode_outer(F.concat(*(_part(k, i) for i, k in enumerate(KINDS)))).alias("part"))
    parts = (parts.select("doc_id", "text_hash", "part.*").repartition("doc_id", "text_hash")
             .dropDuplicates(["doc_id", "text_hash", "kind", "i"]))

    so_far = W.partitionBy("doc_id", "text_hash", "kind").orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    parts = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    parts = parts.withColumn("start", F.col("end") - F.col("size"))
    # What is too short stays as an empty row, so that every document keeps one.
    parts = parts.withColumn("role", F.when(F.col("kept"), F.get(F.array(*(F.lit(k.role) for k in KINDS)), F.col("kind"))))
    strong = F.col("kept") & (F.col("kind") < len(BASE_KINDS))
    document = W.partitionBy("doc_id", "text_hash").orderBy("start", "kind").rowsBetween(W.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(strong, F.col("end"))).over(document) > F.col("start"), F.lit(False))
    parts = written(parts.select("doc_id", "text_hash", "kind", "start", "end", "value_size", "role", F.coalesce("kept", F.lit(False)).alias("kept"),
                                 covered.alias("covered")), "credential-parts")

    nothing = F.lit(None).cast("struct<gap:long,start:long>").alias("near")
    every = parts.select("*", nothing).unionByName(linked(parts, scope)).repartition("doc_id", "text_hash")
    nearest = every.groupBy(*parts.columns).agg(F.min("near")["start"].alias("partner"))
    weak = [i for i, k in enumerate(KINDS) if k.weak]
    bare = [i for i, k in enumerate(KINDS) if k.name == "key"]
    counts = F.col("kept") & (~F.col("kind").isin(weak) | F.col("partner").isNotNull()) & ~(F.col("kind").isin(bare) & F.col("covered"))
    span = F.struct("start", "kind", "end", (F.col("end") - F.col("value_size")).alias("value_start"), "partner")
    return nearest.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.when(counts, span))).alias("spans"))


def count_spans(kind: int) -> Column:
    """How many spans are of the kind at place ``kind`` in KINDS."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind))


def span_names(kinds: int = len(KINDS)) -> Column:
    """The spans of the first ``kinds`` kinds as text, ``kind:start:end`` joined by commas."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    chosen = F.filter("spans", lambda s: s["kind"] < kinds)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """The documents with the values of all secrets and identifiers found replaced by a mark; other texts stay.

    Endpoints stay readable.  Cases are as in find_secrets; every row is kept.
    """
    endpoint = [k.name for k in KINDS].index("endpoint")
    found = find_secrets(docs, id_col, text_col, scope).select(
        F.col("doc_id").alias("found_in"), "text_hash", F.filter("spans", lambda s: s["kind"] != endpoint).alias("spans"))
    found = found.where(F.size("spans") > 0)
    # Values that overlap become one: a value counts from the furthest end before it.
    spans = found["spans"]
    values = F.array_sort(F.transform(spans, lambda s: F.struct(s["value_start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    text = docs[text_col]

    def step(done: Column, value: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (value["start"] - done["at"]).cast("int"))
        return F.when(value["start"] < done["at"], F.struct(F.greatest(done["at"], value["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(
            F.struct(value["end"].alias("at"), F.array_append(done["parts"], before).alias("parts")))

    joined = docs.join(found, docs[id_col].eqNullSafe(found["found_in"]) & (F.xxhash64(text) == found["text_hash"]), "left")
    masked = F.aggregate(values, start, step, lambda done: F.concat(
        F.array_join(F.array_append(done["parts"], F.lit("")), MASK), F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))
    return joined.select(*(F.when(spans.isNotNull(), masked).otherwise(text).alias(c) if c == text_col else docs[c] for c in docs.columns))
