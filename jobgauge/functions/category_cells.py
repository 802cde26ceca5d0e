"""Parse the category list that an export serializes into a single text cell.

Nearly every cell is JSON and is parsed in the JVM: the export's canonical format with regexes, and
other JSON as a variant. Only non-JSON cells (Python literals, malformed text) use a Python UDF.
"""

import ast
import json
import re
import sys
import warnings
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from jobgauge.functions.text import strip_white_space

_INTEGER = r"[+-]?[0-9]+"
_ITEMS_TYPE = "array<struct<id:int,category:string>>"
_ITEMS_ARROW_TYPE = pa.list_(pa.struct({"id": pa.int32(), "category": pa.string()}))

# A canonical cell is a list of objects with only an id and a name that needs no escaping.
_CANONICAL_ITEM = (
    r'\{"id": ?(0|[1-9][0-9]{0,8}+), ?"category": ?"([^"\\\x00-\x1F]*+)"\}'
)
_CANONICAL_CELL = rf"\A\[(?:{_CANONICAL_ITEM}(?:, ?{_CANONICAL_ITEM})*+)?\]\z"
# Valid JSON can't contain a single quote, parenthesis or semicolon before its first string.
_NON_JSON_PREFIX = r"""\A[^"'(;]*+['(;]"""

# Pickle the helpers below by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_elements(cell: str) -> list:
    for decode in (json.loads, ast.literal_eval):
        with suppress(ValueError, SyntaxError, TypeError, RecursionError, MemoryError):
            value = decode(cell.strip())
            return value if isinstance(value, list) else [value]
    return []


def _parse_item(element: object) -> tuple[int, str] | None:
    match element:
        case {"id": str() as id_text} if not re.fullmatch(_INTEGER, id_text.strip()):
            return None
        case {"id": int() | float() | str() as raw_id, "category": name} if (
            name is not None
        ):
            with suppress(ValueError, OverflowError):
                if -(2**31) <= int(raw_id) < 2**31:
                    # An escape sequence can produce a lone surrogate, which UTF-8 can't encode.
                    return int(raw_id), str(name).encode(errors="replace").decode()
    return None


def _parse_literals(cells: pa.Array) -> pa.Array:
    encoded = cells.dictionary_encode()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        items = [
            [item for item in map(_parse_item, _parse_elements(cell)) if item]
            for cell in encoded.dictionary.to_pylist()
        ]
    return pa.array(items, _ITEMS_ARROW_TYPE).take(encoded.indices)


def _parse_canonical(cell: Column) -> Column:
    ids, names = (
        regexp_extract_all(cell, lit(_CANONICAL_ITEM), group) for group in (1, 2)
    )
    return arrays_zip(ids, names).cast(_ITEMS_TYPE)


def _json_values(cell: Column) -> Column:
    """Parse comma-separated JSON values as variants, or null. Spark rejects duplicate keys."""
    # Without the brackets, the parser would stop after the first value and ignore trailing content.
    wrapped = concat(lit("["), strip_white_space(cell), lit("]"))
    # A failed parse costs an exception, so skip the common kinds of non-JSON cells.
    parsed = when(~cell.rlike(_NON_JSON_PREFIX), try_parse_json(wrapped))
    return try_variant_get(parsed, "$", "array<variant>")


def _json_item(element: Column) -> Column:
    def get_field(name: str, data_type: str) -> Column:
        return try_variant_get(element, f"$.{name}", data_type)

    id_text = strip_white_space(get_field("id", "string"))
    numeric_id = when(
        schema_of_variant(get_field("id", "variant")) != "STRING",
        get_field("id", "double"),
    )
    numeric_id = numeric_id.when(
        id_text.rlike(rf"\A{_INTEGER}\z"), id_text.try_cast("double")
    )
    name = get_field("category", "string")
    return struct(numeric_id.try_cast("int").alias("id"), name.alias("category"))


def _is_complete(item: Column) -> Column:
    return item["id"].isNotNull() & item["category"].isNotNull()


def _parse_json(cell: Column) -> Column:
    def ensure_array(value: Column) -> Column:
        return coalesce(try_variant_get(value, "$", "array<variant>"), array(value))

    elements = flatten(transform(_json_values(cell), ensure_array))
    return F.filter(transform(elements, _json_item), _is_complete)


def with_category_items(df: DataFrame) -> DataFrame:
    """Add ``items``: the valid (``id``, ``category``) entries parsed from ``categories``.

    A valid item is an object with a 32-bit ``id`` (fractions are truncated, integer strings are
    accepted) and a ``category``. A single object is treated as a one-element list, invalid elements
    are dropped individually, and an unparseable cell yields an empty array. Supports streaming.

    ``df`` is scanned twice: once for cells parsed in the JVM and once for the Python fallback.
    """
    cell = coalesce("categories", lit("[]"))
    is_canonical = cell.rlike(_CANONICAL_CELL)
    is_json = when(is_canonical, True).otherwise(
        array_size(_json_values(cell)).eqNullSafe(1)
    )
    jvm_items = when(is_canonical, _parse_canonical(cell)).otherwise(_parse_json(cell))
    udf_items = arrow_udf(_parse_literals, _ITEMS_TYPE)(cell)
    json_df = df.where(is_json).withColumn("items", jvm_items)
    return json_df.union(df.where(~is_json).withColumn("items", udf_items))
