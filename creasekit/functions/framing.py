"""Splitting a landed file body into its JSON documents.

A landed body can be one document, one array of documents, or several documents
separated only by white space.  parse_json stops after the first value without
checking that the rest of the text is empty, so a body is parsed as the first
element of an array that ends with a mark: if the mark comes second, the body is
exactly one JSON value.  Such bodies, nearly all, are framed by Spark expressions.
Only the others go to a small Arrow-batched helper, which walks the body with the
standard library's decoder and also tells broken ones.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"
_WHITE = " \t\n\r"
_MARK = "end of the body 5f3a9c"
_OBJECT = "map<string, variant>"

FRAME_TYPE = T.ArrayType(T.StructType([
    T.StructField("row_number", T.LongType()),
    T.StructField("doc", T.StringType()),
    T.StructField("is_match", T.BooleanType()),
    T.StructField("match_type_number", T.LongType()),
]))


def _integral(value) -> int | None:
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -(2**63) <= value < 2**63 else None
    if isinstance(value, float) and value.is_integer() and abs(value) < 2**63:
        return int(value)
    return None


def _describe(obj) -> tuple[bool, int | None]:
    """(is_match, match number) of one parsed document."""
    if not isinstance(obj, dict):
        return False, None
    info = obj.get("info")
    is_match = (isinstance(obj.get("meta"), dict) and isinstance(info, dict)
                and isinstance(obj.get("innings"), list))
    number = _integral(info.get("match_type_number")) if isinstance(info, dict) else None
    return is_match, number


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _decoder() -> json.JSONDecoder:
    """The standard decoder without its extras NaN and Infinity."""
    return json.JSONDecoder(parse_constant=_no_constant)


def split_documents(body: str | None, decoder: json.JSONDecoder | None = None) -> list[dict] | None:
    """Documents of one body, or None when the body is not entirely JSON.

    A leading byte-order mark is ignored.  A body holding exactly one array
    yields its elements (in ASCII, so that unpaired surrogates stay escaped); otherwise every top-level value is a document.
    """
    if body is None:
        return None
    decoder = decoder or _decoder()
    text = body[1:] if body.startswith(BOM) else body
    n = len(text)
    pos = _skip_white(text, 0)
    if pos == n:
        return None
    values = []
    while pos < n:
        try:
            obj, end = decoder.raw_decode(text, pos)
        except (ValueError, RecursionError):  # not JSON, or nested too deeply to read
            return None
        values.append((obj, text[pos:end]))
        pos = _skip_white(text, end)
    if len(values) == 1 and isinstance(values[0][0], list):
        pairs = [(e, json.dumps(e, separators=(",", ":"))) for e in values[0][0]]
    else:
        pairs = values
    out = []
    for i, (obj, doc) in enumerate(pairs, start=1):
        is_match, number = _describe(obj)
        out.append({"row_number": i, "doc": doc, "is_match": is_match, "match_type_number": number})
    return out


def _skip_white(text: str, pos: int) -> int:
    n = len(text)
    while pos < n and text[pos] in _WHITE:
        pos += 1
    return pos


@F.pandas_udf(FRAME_TYPE)
def _frame_udf(bodies: pd.Series) -> pd.Series:
    decoder = _decoder()
    return bodies.map(lambda body: split_documents(body, decoder))


def _described(row_number: Column, text: Column, value: Column) -> Column:
    """The struct of one document, from its text and its parsed value."""
    def holds(path: str, kind: str) -> Column:
        return F.try_variant_get(value, path, kind).isNotNull()

    is_match = holds("$.meta", _OBJECT) & holds("$.info", _OBJECT) & holds("$.innings", "array<variant>")
    number = F.try_variant_get(value, "$.info.match_type_number", "variant")
    exact = F.try_variant_get(number, "$", "decimal(38,10)")
    numeric = F.schema_of_variant(number).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.struct(
        row_number.cast("bigint").alias("row_number"), F.when(holds("$", _OBJECT), text).alias("doc"),
        F.coalesce(is_match, F.lit(False)).alias("is_match"),
        F.when(numeric & (exact == F.floor(exact)), exact.try_cast("bigint")).alias("match_type_number"))


def with_documents(files: DataFrame, body: str = "body") -> DataFrame:
    """Adds `docs`, the body's documents (array of structs), NULL when the body does not parse.

    The text of a document that is no object may be null, as it has no roots.
    """
    text = F.btrim(F.when(F.startswith(body, F.lit(BOM)), F.substring(body, 2, 1 << 30)).otherwise(F.col(body)), F.lit(_WHITE))
    marked = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))
    # Array elements are copied as text, which an escaped half of a surrogate pair would not survive.
    plain = ~F.contains(body, F.lit(_MARK)) & ~(F.startswith(text, F.lit("[")) & F.col(body).rlike(r"\\u[dD][89a-fA-F]"))
    parsed = files.withColumn("_text", text).withColumn("_values", F.when(plain, marked))
    single = F.coalesce(F.try_variant_get("_values", "$[1]", "string") == _MARK, F.lit(False))
    value = F.try_variant_get("_values", "$[0]", "variant")
    elements = F.try_variant_get("_values", "$[0]", "array<variant>")
    of_array = F.transform(F.from_json("_text", "array<string>"), lambda t, i: _described(i + 1, t, F.get("_elements", i)))
    framed = (parsed.withColumn("_single", single).withColumn("_value", value).withColumn("_elements", elements)
              .withColumn("_others", _frame_udf(F.when(~F.col("_single"), F.col(body)))))
    docs = (F.when(~F.col("_single"), F.col("_others")).when(F.startswith("_text", F.lit("[")), of_array)
            .otherwise(F.array(_described(F.lit(1), F.col("_text"), F.col("_value")))))
    return framed.select(*files.columns, docs.cast(FRAME_TYPE).alias("docs"))
