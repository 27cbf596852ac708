"""Licence detection by matching digests of normalised text, using only built-in Spark functions.

Normalisation ignores case, whitespace, punctuation, list markers, copyright lines and known spelling
variants. Any other difference in wording prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    lit,
    lower,
    nullifzero,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from pricewright.llm.license_texts import ALL_RIGHTS_RESERVED, iter_license_texts
from pricewright.llm.support.rows import KeyedRows
from pricewright.sources.tables import create_small_dataframe

# Ordered from least to most restrictive. A document gets the most restrictive category among its licences.
CATEGORIES = ("permissive", "copyleft", "unclassified", "restricted")

# Maps spelling variants in licence texts to their canonical forms. Entries are stems without spaces.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_DECORATION = r"[^\p{L}\p{N}\n©(]*+"
# Require a copyright symbol, year or placeholder, since a line of wrapped prose can also start with "copyright".
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+(?:\d{4}|copyright))[^\n]*?"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_LINE_PREFIX_PATTERN = (
    rf"\n{_DECORATION}(?:{_COPYRIGHT}(?=all rights reserved|\n|\z)|{_LIST_MARKER})"
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the ``license_id``, ``category`` and ``text`` of common licences and their standard notices."""
    return create_small_dataframe(
        spark, iter_license_texts(), "license_id string, category string, text string"
    )


def read_license_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per licence, using file names as identifiers."""
    license_id = regexp_replace(col("_metadata.file_name"), r"\.(txt|md)\z", "").alias(
        "license_id"
    )
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        license_id, lit("unclassified").alias("category"), col("value").alias("text")
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect licences by matching the digest of each full text, paragraph and line against a catalogue.

    Adds ``licenses`` (sorted identifiers), ``license_category`` (the most restrictive category, or null) and
    ``is_license_text`` (true if the full text matches a catalogue entry). "All rights reserved" is reported only
    if no other licence matches. The built-in catalogue is always broadcast; Spark decides by size for a custom one.

    Null or empty texts have no licences, and long texts are not truncated. A text listed under several catalogue
    identifiers matches all of them. Rows with duplicate or null ids are scanned individually.
    Empty input returns no rows. Other columns are preserved unless an output column of the same name overwrites them.
    """
    catalogue_df = (
        load_builtin_licenses(docs.sparkSession) if catalogue is None else catalogue
    )
    strictness = array_position(lit(list(CATEGORIES)), col("category")).cast("int")
    digests_df = catalogue_df.withColumn("part", _normalize_lines(col("text"))).select(
        _hash_lines(col("part")).alias("digest"),
        "license_id",
        coalesce(
            nullifzero(strictness), lit(CATEGORIES.index("unclassified") + 1)
        ).alias("strictness"),
    )

    keyed_docs = KeyedRows(docs, id_column)
    normalized_df = keyed_docs.select(text=text_column).select(
        "key", _normalize_lines(col("text")).alias("lines")
    )
    paragraphs = when(col("lines").contains("\n\n"), split("lines", "\n\n")).otherwise(
        array()
    )
    parts = concat(array("lines"), paragraphs, split("lines", "\n"))
    matches_df = (
        normalized_df.select("key", posexplode(parts).alias("position", "part"))
        .where(btrim("part", lit("\n")) != "")
        .select("key", "position", _hash_lines(col("part")).alias("digest"))
        .join(broadcast(digests_df) if catalogue is None else digests_df, "digest")
    )

    is_grant = col("license_id") != ALL_RIGHTS_RESERVED
    license_ids = sort_array(collect_set(when(is_grant, col("license_id"))))
    max_strictness = coalesce(
        F.max(when(is_grant, col("strictness"))), F.max("strictness")
    )
    doc_licenses_df = matches_df.groupBy("key").agg(
        when(bool_or(is_grant), license_ids)
        .otherwise(lit([ALL_RIGHTS_RESERVED]))
        .alias("licenses"),
        element_at(lit(list(CATEGORIES)), max_strictness).alias("license_category"),
        (F.min("position") == 0).alias("is_license_text"),
    )
    return keyed_docs.attach(
        doc_licenses_df,
        licenses=array().cast("array<string>"),
        is_license_text=lit(False),
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and newlines."""
    lowercased = concat(lit("\n"), lower(text))
    return regexp_replace(
        regexp_replace(lowercased, _LINE_PREFIX_PATTERN, "\n"),
        r"[^a-z\n\p{L}\p{N}]++",
        "",
    )


def _hash_lines(lines: Column) -> Column:
    """Return the SHA-256 digest of normalised lines after concatenating them and replacing spelling variants.

    "All rights reserved" is dropped unless it is the entire text.
    """
    replacements = [
        ("\n", ""),
        (_RIGHTS_RESERVED_TEXT, ""),
        *EQUIVALENT_SPELLINGS.items(),
    ]
    canonical = reduce(
        lambda text, replacement: replace(text, *map(lit, replacement)),
        replacements,
        lines,
    )
    return sha2(
        when(
            btrim(lines, lit("\n")) == _RIGHTS_RESERVED_TEXT, _RIGHTS_RESERVED_TEXT
        ).otherwise(canonical),
        256,
    )
