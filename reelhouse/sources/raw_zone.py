"""Reading landed raw files: one indented document per ``.json`` file, one document
per line in ``.jsonl`` files.

Files arrive as rows ``(path, modified_at, body)``: a listing of the landing folder,
whether it comes from ``spark.read.format("binaryFile")`` or a table of landed bodies.
Each document is checked in two ways, both JVM-side:

* ``try_parse_json`` into a VARIANT tells unreadable text apart, text with more than one
  JSON value included, and exposes the JSON kind of every declared field, those of array
  elements too (a string where an array belongs, text where a number belongs);
* the VARIANT converted to the declared document schema gives the typed row; a whole
  number may be written as ``95.0`` or ``1e9``.

Every considered unit ends up either accepted or quarantined with one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The declared document schema: the fields the loads read, with their JSON kinds.
DOCUMENT_SCHEMA = _struct(
    ("id", L), ("title", S), ("tagline", S), ("overview", S), ("runtime", L), ("budget", L), ("revenue", L),
    ("release_date", S), ("vote_average", D), ("vote_count", L), ("homepage", S), ("imdb_id", S),
    ("original_language", S), ("popularity", D), ("poster_path", S), ("backdrop_path", S),
    ("genres", ArrayType(_struct(("id", L), ("name", S)))),
    ("spoken_languages", ArrayType(_struct(("iso_639_1", S), ("english_name", S)))),
    ("production_companies", ArrayType(_struct(("logo_path", S), ("name", S), ("origin_country", S)))),
    ("reviews", _struct(("results", ArrayType(_struct(("id", S), ("content", S), ("created_at", S),
                                                       ("url", S)))))),
    ("videos", _struct(("results", ArrayType(_struct(
        ("id", S), ("name", S), ("site", S), ("size", L), ("type", S), ("official", B),
        ("published_at", S), ("key", S), ("iso_639_1", S)))))),
    ("credits", _struct(
        ("cast", ArrayType(_struct(("credit_id", S), ("cast_id", L), ("character", S), ("name", S),
                                   ("original_name", S), ("known_for_department", S), ("popularity", D),
                                   ("profile_path", S)))),
        ("crew", ArrayType(_struct(("credit_id", S), ("gender", L), ("known_for_department", S), ("name", S),
                                   ("original_name", S), ("popularity", D), ("profile_path", S),
                                   ("department", S), ("job", S)))))),
    ("success", B), ("status_code", L), ("status_message", S),
)

CORRUPT = "_corrupt_record"

# Arrays the loads explode, as JSON paths.
EXPLODED_PATHS = ["genres", "spoken_languages", "production_companies", "reviews.results", "videos.results",
                  "credits.cast", "credits.crew"]

# Names of the files that Spark's JSON writer leaves: one document per line.
PART_FILE = r"(^|/)part-[0-9]{5}-[^/]*\.json$"

NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _kind_pattern(data_type) -> str:
    if isinstance(data_type, StringType):
        return r"^STRING$"
    if isinstance(data_type, BooleanType):
        return r"^BOOLEAN$"
    if isinstance(data_type, (LongType, DoubleType)):
        return NUMBER_KIND
    if isinstance(data_type, ArrayType):
        return r"^ARRAY<(OBJECT.*|VOID)>$"
    return r"^OBJECT.*$"


def json_kind(variant: Column, path: str) -> Column:
    """Kind of the JSON value at ``path`` ('STRING', 'ARRAY<...>', 'OBJECT<...>', 'VOID'
    for JSON null), null when the path is absent."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{path}", "variant"))


def _declared_kinds() -> list[tuple[str, str]]:
    checks = []
    for f in DOCUMENT_SCHEMA.fields:
        checks.append((f.name, _kind_pattern(f.dataType)))
        if isinstance(f.dataType, StructType):
            for sub in f.dataType.fields:
                checks.append((f"{f.name}.{sub.name}", _kind_pattern(sub.dataType)))
    return checks


def _elements_fit(variant: Column, path: str, element: StructType) -> Column:
    """Whether every declared field of every element of an array has its declared kind."""
    def misfit(e: Column) -> Column:
        wrong = F.lit(False)
        for field in element.fields:
            kind = json_kind(e, field.name)
            wrong = wrong | (kind.isNotNull() & (kind != F.lit("VOID")) & ~kind.rlike(_kind_pattern(field.dataType)))
        return F.coalesce(wrong, F.lit(False))

    elements = F.try_variant_get(variant, f"$.{path}", "array<variant>")
    return F.coalesce(~F.exists(elements, misfit), F.lit(True))


def _exploded_elements() -> list[tuple[str, StructType]]:
    found = []
    for path in EXPLODED_PATHS:
        data_type = DOCUMENT_SCHEMA
        for name in path.split("."):
            data_type = data_type[name].dataType
        found.append((path, data_type.elementType))
    return found


def _single_value(text: Column) -> Column:
    """The JSON value that makes up the whole text, null if there is none or another follows."""
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, values[0])


def document_units(files: DataFrame) -> DataFrame:
    """One row per considered unit: ``(path, line, modified_at, text, file_reason)``.

    ``.json`` files are one unit at line 0; ``.jsonl`` files, and the part files that Spark
    lands, give one unit per non-blank line, numbered from 1.  Paths with other endings and zero-length bodies are units of
    their own whose ``file_reason`` is already set."""
    path, body = F.col("path"), F.col("body")
    is_json = path.endswith(".json")
    is_jsonl = path.endswith(".jsonl") | path.rlike(PART_FILE)
    whole = files.select(
        "path", F.lit(0).alias("line"), "modified_at", body.alias("text"),
        F.when(~(is_json | is_jsonl), F.lit("not_document_file"))
        .when(F.coalesce(F.length(body), F.lit(0)) == 0, F.lit("empty")).alias("file_reason"),
        is_jsonl.alias("split"))
    single = whole.where(~F.col("split") | F.col("file_reason").isNotNull()).drop("split")
    lines = (whole.where(F.col("split") & F.col("file_reason").isNull())
             .select("path", "modified_at", F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
             .select("path", (F.col("pos") + 1).cast("int").alias("line"), "modified_at",
                     F.regexp_replace("raw", "\r$", "").alias("text"), F.lit(None).cast("string").alias("file_reason"))
             .where(~F.col("text").rlike(r"^\s*$")))
    return single.unionByName(lines)


def classified_units(files: DataFrame) -> DataFrame:
    """Units with their parsed document and ``reason`` (null when accepted)."""
    units = document_units(files)
    units = units.withColumn("v", _single_value(F.col("text"))).withColumn(
        "doc", F.try_variant_get("v", "$", DOCUMENT_SCHEMA.simpleString()))
    top_kind = F.schema_of_variant(F.col("v"))
    id_kind = json_kind(F.col("v"), "id")
    has_id = id_kind.isNotNull() & (id_kind != F.lit("VOID"))
    status_present = F.coalesce(json_kind(F.col("v"), "status_code").isNotNull()
                                | json_kind(F.col("v"), "success").isNotNull(), F.lit(False))
    wrong = F.col("doc").isNull() | ~id_kind.rlike(NUMBER_KIND)
    for path, pattern in _declared_kinds():
        kind = json_kind(F.col("v"), path)
        wrong = wrong | (kind.isNotNull() & (kind != F.lit("VOID")) & ~kind.rlike(pattern))
    for path, element in _exploded_elements():
        wrong = wrong | ~_elements_fit(F.col("v"), path, element)
    reason = (F.when(F.col("file_reason").isNotNull(), F.col("file_reason"))
              .when(F.col("v").isNull() | ~top_kind.startswith("OBJECT"), F.lit("corrupt"))
              .when(~has_id & status_present, F.lit("error_body"))
              .when(~has_id, F.lit("missing_id"))
              .when(F.coalesce(wrong, F.lit(True)), F.lit("wrong_type")))
    return units.withColumn("reason", reason)


def parsed_documents(files: DataFrame) -> DataFrame:
    """Accepted documents with every declared field, plus ``path``, ``line`` (1 for a
    ``.json`` file) and ``modified_at``."""
    return accepted_documents(classified_units(files))


def accepted_documents(units: DataFrame) -> DataFrame:
    """``parsed_documents`` of classified units."""
    return units.where(F.col("reason").isNull()).select(
        "path", F.greatest(F.col("line"), F.lit(1)).cast("int").alias("line"), "modified_at",
        *[F.col(f"doc.{f.name}").alias(f.name) for f in DOCUMENT_SCHEMA.fields])


def quarantined_units(files: DataFrame) -> DataFrame:
    """Rejected units: ``(path, line, reason)``, line 0 for whole files."""
    return classified_units(files).where(F.col("reason").isNotNull()).select("path", "line", "reason")


def documents_as_batch(units: DataFrame) -> DataFrame:
    """Accepted documents of classified units, shaped like fetched documents: fetched and
    landed at the file's modification time, with the file path as ``source_file``."""
    return accepted_documents(units).select(
        *[f.name for f in DOCUMENT_SCHEMA.fields], F.col("path").alias("source_file"),
        F.col("modified_at").alias("fetched_at"), F.col("modified_at").alias("landed_at"))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder as ``(path, modified_at, body)`` rows, reading each file whole
    as UTF-8 text."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))
    return files.select("path", F.col("modificationTime").alias("modified_at"),
                        F.decode("content", "UTF-8").alias("body"))


def shape_guard(files: DataFrame) -> DataFrame:
    """Per exploded array path: 'proceed' when every non-null value in the batch is an
    array of objects and at least one element exists, else 'skip'.

    Computed as one global aggregate over all readable JSON objects, error bodies
    included, before any type check."""
    units = document_units(files).where(F.col("file_reason").isNull())
    objects = (units.select(_single_value(F.col("text")).alias("v"))
               .where(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT")))
    aggs = []
    for i, path in enumerate(EXPLODED_PATHS):
        kind = json_kind(F.col("v"), path)
        present = kind.isNotNull() & (kind != F.lit("VOID"))
        parent_ok = F.lit(True)
        if "." in path:
            parent = json_kind(F.col("v"), path.rsplit(".", 1)[0])
            parent_ok = parent.isNull() | (parent == F.lit("VOID")) | parent.startswith("OBJECT")
        shape_ok = ~present | kind.rlike(r"^ARRAY<(OBJECT.*|VOID)>$")
        elements = F.when(present & kind.startswith("ARRAY"),
                          F.size(F.try_variant_get("v", f"$.{path}", "array<variant>")))
        no_null_element = ~present | ~kind.startswith("ARRAY") | F.coalesce(~F.exists(
            F.try_variant_get("v", f"$.{path}", "array<variant>"),
            lambda e: e.isNull() | F.is_variant_null(e)), F.lit(True))
        ok = F.coalesce(parent_ok & shape_ok & no_null_element, F.lit(False))
        aggs += [F.bool_and(ok).alias(f"ok{i}"), F.sum(F.coalesce(elements, F.lit(0))).alias(f"n{i}")]
    summary = objects.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("field"),
                 F.when(F.coalesce(F.col(f"ok{i}"), F.lit(False)) & (F.coalesce(F.col(f"n{i}"), F.lit(0)) > 0),
                        F.lit("proceed")).otherwise(F.lit("skip")).alias("status"))
        for i, p in enumerate(EXPLODED_PATHS)]))
    return summary.select(rows.alias("r")).select("r.*")


def read_json_documents(spark: SparkSession, path: str, layout: str = "lines",
                        schema: StructType | None = DOCUMENT_SCHEMA) -> DataFrame:
    """Read documents straight from JSON files: ``layout="lines"`` for JSON Lines
    (splittable, one document per line), ``"multiline"`` for one indented document per
    file.  The layout is explicit because JSON Lines read as multi-line silently yield
    only each file's first document.  With the declared schema a mistyped field marks
    only its own document in ``_corrupt_record``; ``schema=None`` infers one from the
    batch."""
    if layout not in ("lines", "multiline"):
        raise ValueError(f"unknown layout {layout!r}")
    reader = (spark.read.option("multiLine", layout == "multiline").option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", "true"))
    reader = reader.option("pathGlobFilter", "*.json" if layout == "multiline" else "{*.jsonl,part-*.json}")
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(CORRUPT, S, True)]))
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    return reader.json(path)
