"""Operators over mixed-entity dump records (field arrays from ``parse_mixed_records``).

Field positions (0-based): 0 record id, 2 business id, 3 full address, 10 categories,
20 stars, 22 entity type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.records import plain_decimal

RECORD_ID, BUSINESS_ID, FULL_ADDRESS, CATEGORIES, STARS, ENTITY = 0, 2, 3, 10, 20, 22


def _f(i: int):
    return F.get(F.col("fields"), i)


def split_entities(records: DataFrame, entities: tuple[str, ...] = ("review", "business")) -> DataFrame:
    """Typed rows for the chosen entity types (exact match on field 22).

    Address and categories are filled for businesses only; stars is the plain-decimal value
    of field 20 or null.
    """
    entity = _f(ENTITY)
    is_business = entity == "business"
    return records.where(entity.isin(*entities)).select(
        "line_id",
        entity.alias("entity"),
        _f(RECORD_ID).alias("record_id"),
        _f(BUSINESS_ID).alias("business_id"),
        F.when(is_business, _f(FULL_ADDRESS)).alias("full_address"),
        F.when(is_business, _f(CATEGORIES)).alias("categories"),
        plain_decimal(_f(STARS)).alias("stars"),
    )


def _reviews(records: DataFrame) -> DataFrame:
    return records.where(_f(ENTITY) == "review")


def _businesses(records: DataFrame, needle: str) -> DataFrame:
    return records.where((_f(ENTITY) == "business") & _f(FULL_ADDRESS).contains(needle))


def cogroup_tagged(records: DataFrame, needle: str = "Palo") -> DataFrame:
    """Tagged rows keyed by business id: every review as ``rev::<stars>`` and every business
    whose address contains ``needle`` as ``bus::<categories> <address>``; never paired."""
    review = _f(ENTITY) == "review"
    business = (_f(ENTITY) == "business") & _f(FULL_ADDRESS).contains(needle)
    return records.where(review | business).select(
        _f(BUSINESS_ID).alias("business_id"),
        F.when(review, F.concat(F.lit("rev::"), _f(STARS)))
        .otherwise(F.concat(F.lit("bus::"), _f(CATEGORIES), F.lit(" "), _f(FULL_ADDRESS))).alias("value"))


def join_reviews(records: DataFrame, needle: str = "Palo") -> DataFrame:
    """Every (review, matching business) pair with equal business id.

    A shuffled equi-join; adaptive execution splits a business id that holds many reviews
    across tasks.
    """
    rev = _reviews(records).select(_f(BUSINESS_ID).alias("business_id"), _f(STARS).alias("stars"))
    bus = _businesses(records, needle).select(
        _f(BUSINESS_ID).alias("business_id"), _f(FULL_ADDRESS).alias("full_address"),
        _f(CATEGORIES).alias("categories"))
    return rev.join(bus, "business_id").select("business_id", "full_address", "categories", "stars")
