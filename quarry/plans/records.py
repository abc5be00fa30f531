"""Jobs over ``mixed_records``: '::'-separated dump lines holding several entity types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import records as ops
from quarry.session import table
from quarry.sources.delimited import parse_mixed_records
from quarry.sources.sinks import write_grouped


def _records(spark, base_dir) -> DataFrame:
    return parse_mixed_records(table(spark, base_dir, "mixed_records")).rows


def mixed_record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, fields) of every dump line with at least 24 fields."""
    return _records(spark, base_dir)


def rejected_mixed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump lines set aside for having fewer than 24 fields."""
    return parse_mixed_records(table(spark, base_dir, "mixed_records")).rejected


def split_mixed_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed review and business rows of the dump."""
    return ops.split_entities(_records(spark, base_dir))


def cogroup_reviews_businesses(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Tagged review ratings and 'Palo' business descriptions keyed by business id;
    optionally written grouped and sorted by business id."""
    result = ops.cogroup_tagged(_records(spark, base_dir), "Palo")
    if out_dir:
        write_grouped(result, out_dir, "business_id")
    return result


def join_reviews_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review paired with each 'Palo' business record of its business id."""
    return ops.join_reviews(_records(spark, base_dir), "Palo")


# --- The same results in DuckDB SQL ------------------------------------------------------

_PARTS = "string_split(line, '::')"
_KEEP = ("(SELECT line_id, CASE WHEN p IS NULL OR p = 0 THEN [] ELSE parts[1:len(parts) - p + 1] END "
         "AS fields FROM (SELECT line_id, parts, list_position(list_reverse(list_transform(parts, "
         "lambda s: s <> '')), true) AS p FROM (SELECT line_id, " + _PARTS + " AS parts FROM mixed_records)))")
_RECORDS = f"(SELECT * FROM {_KEEP} WHERE len(fields) >= 24)"
_DECIMAL = r"'^\s*([0-9]+(\.[0-9]+)?)\s*$'"

MIXED_RECORD_FIELDS_SQL = f"SELECT line_id, fields FROM {_RECORDS}"
MIXED_ENTITIES_SQL = (
    f"SELECT line_id, fields[23] AS entity, fields[1] AS record_id, fields[3] AS business_id, "
    f"CASE WHEN fields[23] = 'business' THEN fields[4] END AS full_address, "
    f"CASE WHEN fields[23] = 'business' THEN fields[11] END AS categories, "
    f"CASE WHEN regexp_matches(fields[21], {_DECIMAL}) "
    f"THEN CAST(regexp_extract(fields[21], {_DECIMAL}, 1) AS DOUBLE) END AS stars "
    f"FROM {_RECORDS} WHERE fields[23] IN ('review', 'business')")
TAGGED_REVIEWS_BUSINESSES_SQL = (
    f"SELECT fields[3] AS business_id, 'rev::' || fields[21] AS value FROM {_RECORDS} "
    f"WHERE fields[23] = 'review' UNION ALL "
    f"SELECT fields[3], 'bus::' || fields[11] || ' ' || fields[4] FROM {_RECORDS} "
    f"WHERE fields[23] = 'business' AND contains(fields[4], 'Palo')")
PALO_REVIEW_PAIRS_SQL = (
    f"SELECT b.fields[3] AS business_id, b.fields[4] AS full_address, b.fields[11] AS categories, "
    f"r.fields[21] AS stars FROM {_RECORDS} AS r JOIN {_RECORDS} AS b ON r.fields[3] = b.fields[3] "
    f"WHERE r.fields[23] = 'review' AND b.fields[23] = 'business' AND contains(b.fields[4], 'Palo')")
REJECTED_MIXED_RECORDS_SQL = (
    f"SELECT line_id, printf('fewer than 24 fields: %d', len(fields)) AS reason FROM {_KEEP} "
    f"WHERE len(fields) < 24")
