"""Finding credentials in texts, and telling live ones from widely copied examples.

Patterns find the candidates.  Whether a candidate is live follows from who owns it: its
digest is counted over the whole corpus, by distinct repositories and owners.  A value that
many owners have is an example from a manual or a template; one that stays with one or two
owners and looks random is a live credential.  Live ones are then found again where they
stand alone, without the key or form that gave them away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.staging import stage
from reelhouse.llm.tokenizing import slices
from reelhouse.operators.hot_keys import join_counted
from reelhouse.sources.tables import read_table

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "known")
#: A value that more owners have is an example.
MOST_OWNERS = 2
#: Live credentials have at least so many different characters, digits among them.
LEAST_VARIETY = 8

_VALUE = r"[A-Za-z0-9+/_.=-]"
#: A key name, a colon or equals sign, and the value.  Too short values still take their place.
_ASSIGN = re.compile(rf"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({_VALUE}+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_ALONE = re.compile(rf"(?<!{_VALUE}){_VALUE}{{12,}}")
_LEAST_VALUE = 12
_AROUND = "+/_.=-"

SPANS = "array<struct<kind: int, start: bigint, end: bigint, digest: binary, random: boolean>>"


def looks_random(value: str) -> bool:
    """Whether a value has the variety of a generated credential."""
    return len(set(value)) >= LEAST_VARIETY and any(c.isdigit() for c in value)


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Kind, start, end and value of every candidate, by start, then kind.

    The last kind are values that stand alone: they count only if they are known."""
    found = [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
    found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in _ALONE.finditer(text):
        value = m[0].strip(_AROUND)
        start = m.start() + m[0].index(value)
        end = start + len(value)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if len(value) >= _LEAST_VALUE and looks_random(value) and not (at < len(taken) and taken[at][0] < end):
            found.append((3, start, end, value))
    return sorted(found, key=lambda span: (span[1], span[0]))


def candidate_spans(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``(row, doc_id, owner, repository, spans)`` for every row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["kind", "start", "end", "digest", "random"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]
        of_span = pa.struct(list(zip(names, types)))
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                spans = [[{"kind": kind, "start": first, "end": end, "random": looks_random(value),
                           "digest": blake2b(value.strip(_AROUND).encode(), digest_size=16).digest()}
                          for kind, first, end, value in find_spans(text)] for text in part.column("text").to_pylist()]
                columns = [part.column(name) for name in part.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(of_span))],
                                                 ["row", "doc_id", "owner", "repository", "spans"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, f"row bigint, doc_id bigint, owner string, repository string, spans {SPANS}")


def ownership(spans: DataFrame) -> DataFrame:
    """``(digest, uses, owners, repositories, live)`` of every value that a pattern found at least once."""
    live = F.max("random") & (F.countDistinct("owner") <= MOST_OWNERS)
    return (spans.groupBy("digest", "owner", "repository")
            .agg(F.count("*").alias("uses"), F.min("kind").alias("kind"), F.max("random").alias("random"))
            .groupBy("digest").agg(F.sum("uses").alias("uses"), F.countDistinct("owner").alias("owners"),
                                   F.countDistinct("owner", "repository").alias("repositories"), live.alias("live"),
                                   F.min("kind").alias("kind"))
            .where(F.col("kind") < KINDS.index("known")).drop("kind"))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: the credentials in its text, by start, then kind.

    Each span has kind, start, end (code points, end exclusive), owners and repositories
    that have its value, and whether it is live.  Spans of the kind ``known`` are live
    credentials of other places standing alone.  ``owner`` and ``repository`` name columns;
    nulls there count as one owner or repository named "".  A null or empty text has no
    spans.  Rows may share a doc_id.  Other columns are ignored."""
    found = stage(candidate_spans(docs, F.col(owner), F.col(repository)), "candidate-spans")
    spans = stage(found.select("row", "owner", "repository", F.explode("spans").alias("span"))
                  .select("row", "owner", "repository", "span.*"), "spans")
    owned = stage(ownership(spans), "ownership")
    judged = join_counted(spans, owned, "digest", "uses").where(F.col("live") | (F.col("kind") < KINDS.index("known")))
    names = F.array(*map(F.lit, KINDS))
    listed = (judged.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("spans")))
    named = F.transform("spans", lambda s: F.struct(
        F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        s["owners"].alias("owners"), s["repositories"].alias("repositories"), s["live"].alias("live")))
    return found.select("row", "doc_id").join(listed, "row", "left").select("doc_id", F.coalesce(named, F.array()).alias("spans"))


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts by kind, the spans as text, and a digest of those that the patterns found."""
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    def joined(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    patterns = F.filter(spans, lambda s: s["kind"] != KINDS[3])
    return scanned.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                          F.sha2(joined(patterns), 256).alias("base_sha256"), joined(spans).alias("spans"),
                          F.size(F.filter(spans, lambda s: s["live"])).cast("bigint").alias("n_live"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document, with sources as owners."""
    return secret_digest(scan_secrets(read_table(spark, tables_dir, "documents")))
