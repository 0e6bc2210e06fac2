"""Keyed JSON documents: one object per file mapping museum names to lists.

Parsing happens in the JVM with ``from_json``.  The body is wrapped as the
first field of an object whose second field is a sentinel, and parsed as a
map whose list items are variants.  Spark's parser stops at the end of the
first complete value, so the sentinel is what proves the body was consumed
whole; this gives three things at once:

* a body holding anything but exactly one object (truncated text, trailing
  junk, concatenated objects, a bare list) fails to parse, yields no map, or
  leaves the sentinel unread;
* repeated names survive in body order, since the map keeps duplicate keys;
* item types stay visible, so lists holding numbers or objects are rejected.

Entry rules used by every staging job: invalid bodies are skipped, and a name
that occurs more than once, in one body or across bodies, keeps its last
occurrence in (src_file, position in body) order.  Names are compared exactly
as decoded.  The winner is chosen with ``max_by`` under ``groupBy(name)``,
which aggregates partially on the map side, so a name repeated across a large
share of all files never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of the wrapper; the control character keeps them apart from any
# key a document could hold.
_DOC_FIELD, _END_FIELD = "\u0001doc", "\u0001end"
_WRAPPED_SCHEMA = T.MapType(T.StringType(), T.MapType(T.StringType(), T.ArrayType(T.VariantType())))

_ITEMS_ARE_STRINGS = (
    "forall(map_values(doc), a -> a is null or "
    "forall(a, v -> v is null or is_variant_null(v) or schema_of_variant(v) = 'STRING'))"
)


def _parsed_object() -> Column:
    """The body's object, if the body is that one object and nothing more.

    Wrapped as the first of two fields, a body with trailing text, a second
    object or further fields breaks the wrapper or adds a key to it.
    """
    text = F.concat(F.lit('{"\\u0001doc":'), F.col("body"), F.lit(',"\\u0001end":{}}'))
    wrapped = F.from_json(text, _WRAPPED_SCHEMA, {"allowSingleQuotes": "false"})
    whole = F.map_keys(wrapped) == F.array(F.lit(_DOC_FIELD), F.lit(_END_FIELD))
    return F.when(whole, F.map_values(wrapped)[0])


def parse_docs(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed name -> list map, null when invalid) and ``valid``.

    A body is valid when, apart from surrounding white space, it is one JSON
    object whose values are lists of strings or nulls (or null).
    """
    parsed = docs.withColumn("doc", _parsed_object())
    valid = F.col("doc").isNotNull() & F.coalesce(F.expr(_ITEMS_ARE_STRINGS), F.lit(False))
    return parsed.withColumn("valid", valid).withColumn("doc", F.when(F.col("valid"), F.col("doc")))


def entries(docs: DataFrame) -> DataFrame:
    """One row per name entry of every valid body, repeats kept.

    Columns: src_file, loaded_at, pos (0-based place in the body), name,
    items (array<string>, null for a null list).
    """
    return entries_of_parsed(parse_docs(docs))


def entries_of_parsed(parsed: DataFrame) -> DataFrame:
    """``entries`` of documents already passed through ``parse_docs``."""
    exploded = parsed.where("valid").select("src_file", "loaded_at", F.posexplode("doc").alias("pos", "name", "raw"))
    items = F.transform("raw", lambda v: F.variant_get(v, "$", "string"))
    return exploded.select("src_file", "loaded_at", "pos", "name", items.alias("items"))


def latest_entries(docs: DataFrame) -> DataFrame:
    """One row per distinct name: its last entry by (src_file, position).

    Columns: name, items, src_file, pos.
    """
    return latest_of(entries(docs))


def latest_of(all_entries: DataFrame) -> DataFrame:
    """``latest_entries`` from rows already produced by ``entries``."""
    winner = F.max_by(F.struct("items", "src_file", "pos"), F.struct("src_file", "pos"))
    return (
        all_entries
        .groupBy("name")
        .agg(winner.alias("w"))
        .select("name", "w.items", "w.src_file", "w.pos")
    )


def doc_summary(docs: DataFrame) -> DataFrame:
    """Per document: validity, name entries (repeats counted), repeated names.

    Columns: src_file, loaded_at, valid, key_count, repeated_keys; the counts
    are null for invalid bodies.  Computed per row from the parsed map, with
    no shuffle.
    """
    return summarize_parsed(parse_docs(docs))


def summarize_parsed(parsed: DataFrame) -> DataFrame:
    """``doc_summary`` of documents already passed through ``parse_docs``;
    any extra columns (such as a dataset label) are kept in front."""
    extra = [c for c in parsed.columns if c not in ("src_file", "loaded_at", "body", "doc", "valid")]
    parsed = parsed.withColumn("s", F.array_sort(F.map_keys("doc")))
    names = F.map_keys("doc")
    key_count = F.when(F.col("valid"), F.size(names))
    # Sort the names once; a name is repeated when it equals its predecessor.
    repeated = F.when(
        F.col("valid"),
        F.expr(
            "size(array_distinct(filter(transform(sequence(2, greatest(size(s), 2)), "
            "i -> if(i <= size(s) and element_at(s, i) = element_at(s, i - 1), element_at(s, i), null)), "
            "x -> x is not null)))"
        ),
    )
    return parsed.select(
        *extra,
        "src_file",
        "loaded_at",
        "valid",
        key_count.cast("int").alias("key_count"),
        repeated.cast("int").alias("repeated_keys"),
    )


def read_keyed_json_files(spark, path: str) -> DataFrame:
    """Keyed JSON files under ``path`` as document rows (src_file, loaded_at,
    body): one row per file, read whole, with the file's path and
    modification time as provenance.  Each file is one task, so large sets
    should come as many files."""
    text = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value").alias("body"),
    )
    return text
