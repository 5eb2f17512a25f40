"""Readers for Wikidata sitelinks: the entity dump and flattened site -> title lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Only the fields the jobs need; from_json skips every other key of an entity.
ENTITY_SCHEMA = "struct<id string, sitelinks map<string, struct<site string, title string>>>"


def read_wikidata_sitelinks(spark: SparkSession, path: str) -> DataFrame:
    """``entity_id, sitelinks map<site, title>`` from a Wikidata JSON dump.

    The dump is one JSON array with one entity per line, each line but the last ending in
    a comma. Lines that do not start with ``{`` (the brackets) are skipped and only a
    trailing comma is removed, so the last entity stays whole. Empty sitelinks give an empty
    map and missing ones a null map; a damaged line fails the job. Bzip2 dumps are splittable, so lines are read in parallel.
    """
    line = F.regexp_replace(F.col("value"), r"^\s+", "")
    entities = (
        spark.read.text(path)
        .select(line.alias("value"))
        .where(F.col("value").startswith("{"))
        .select(F.from_json(F.regexp_replace("value", r",\s*$", ""), ENTITY_SCHEMA).alias("e"))
    )
    damaged = F.raise_error(F.lit("damaged entity line: no JSON object with an id"))
    return entities.select(
        F.coalesce("e.id", damaged.cast("string")).alias("entity_id"),
        F.transform_values("e.sitelinks", lambda k, v: v["title"]).alias("sitelinks"),
    )


def read_flat_sitelinks(spark: SparkSession, path: str) -> DataFrame:
    """``sitelinks map<site, title>`` from JSON lines of site -> title objects; no entity id."""
    return spark.read.text(path).select(F.from_json("value", "map<string,string>").alias("sitelinks"))
