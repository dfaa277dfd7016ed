"""Reverse-geocoder answers: validity, business areas and points of interest.

Each document is parsed once with ``try_parse_json`` into a VARIANT, so
malformed, truncated or empty bodies become NULL instead of failing the job,
and arrays that mix objects with other values (``[{...}, [], {...}]``) keep
their good elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.once import with_computed_once
from adlens.functions.text import not_blank

_DOC = "__doc"


def _is_object(v: Column) -> Column:
    """True when the VARIANT ``v`` holds a JSON object (never NULL)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def _with_doc(responses: DataFrame) -> DataFrame:
    """The responses with each body parsed once into ``__doc`` (NULL when malformed).

    The parser stops after the first value and would accept text behind it.
    As the first element of an array with a known end, a body must be exactly one value.
    A repeated key is allowed, and its last value counts.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = with_computed_once(responses, {"__framed": F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]'))), "$", "array<variant>")})
    whole = (F.size("__framed") == 2) & (F.try_variant_get(F.get("__framed", 1), "$", "string") == "end")
    return framed.withColumn(_DOC, F.when(whole, F.get("__framed", 0))).drop("__framed")


def _usable(doc: Column) -> Column:
    """Non-zero ``status`` (number or numeric text) and an object ``regeocode``."""
    status = F.try_variant_get(doc, "$.status", "variant")
    number = F.when(F.schema_of_variant(status) != "BOOLEAN", F.try_variant_get(status, "$", "bigint"))
    return (F.coalesce(number, F.lit(0)) != 0) & _is_object(F.try_variant_get(doc, "$.regeocode", "variant"))


def valid_geo_responses(responses: DataFrame) -> DataFrame:
    """Documents that are JSON objects with a non-zero status and a regeocode object."""
    return (_with_doc(responses).filter(_usable(F.col(_DOC)))
            .select("doc_id", "lon_deg", "lat_deg", "body"))


def _area_names(doc: Column) -> Column:
    items = F.try_variant_get(doc, "$.regeocode.addressComponent.businessAreas", "array<variant>")
    names = F.transform(items, lambda x: F.when(_is_object(x), F.try_variant_get(x, "$.name", "string")))
    return F.filter(names, lambda n: not_blank(n))


def response_business_areas(responses: DataFrame) -> DataFrame:
    """``[doc_id, areas]`` for every document.

    ``areas`` holds the ``name`` of each object in
    ``regeocode.addressComponent.businessAreas``, in order with repeats;
    non-object elements and missing or blank names are skipped.  Unusable
    documents get an empty list.
    """
    doc = F.col(_DOC)
    empty = F.array().cast("array<string>")
    areas = F.when(_usable(doc), F.coalesce(_area_names(doc), empty)).otherwise(empty)
    return _with_doc(responses).select("doc_id", areas.alias("areas"))


def response_areas_with_points(responses: DataFrame) -> DataFrame:
    """``[doc_id, lon_deg, lat_deg, areas]`` for usable documents with at least one area."""
    doc = F.col(_DOC)
    return (_with_doc(responses)
            .filter(_usable(doc))
            .select("doc_id", "lon_deg", "lat_deg", _area_names(doc).alias("areas"))
            .filter(F.size("areas") > 0))


def flatten_pois(responses: DataFrame) -> DataFrame:
    """``[doc_id, pos, businessarea, type]``: one row per object in ``regeocode.pois``.

    ``pos`` counts every element, skipped ones too.  ``businessarea`` keeps a
    string as is and renders any other value as compact JSON (``[]``);
    ``type`` is kept only when it is a string.
    """
    doc = F.col(_DOC)
    pois = F.try_variant_get(doc, "$.regeocode.pois", "array<variant>")
    exploded = (_with_doc(responses)
                .filter(_usable(doc))
                .select("doc_id", F.posexplode(pois).alias("pos", "__poi"))
                .filter(_is_object(F.col("__poi"))))
    poi = F.col("__poi")
    type_value = F.try_variant_get(poi, "$.type", "variant")
    return exploded.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(poi, "$.businessarea", "string").alias("businessarea"),
        F.when(F.schema_of_variant(type_value) == "STRING",
               F.try_variant_get(poi, "$.type", "string")).alias("type"),
    )
