"""How the fields of raw files differ from the feeds' fixed schemas.

Ingestion ignores fields that a feed doesn't have and stores NULL for values that don't
fit their type. This module counts both, so that a changed export shows before its data
is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from cobbler.sources.feeds import CORRUPT, Feed
from cobbler.sources.raw_files import csv_headers, csv_records, csv_value, fitting, parse_json

TEXTS = "map<string,string>"
FOUND = "array<struct<field:string,filled:boolean>>"


def expected_fields(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Names and types of a schema's fields; those of a row image follow it as ``image.field``."""
    for f in schema.fields:
        yield prefix + f.name, f.dataType
        if isinstance(f.dataType, StructType):
            yield from expected_fields(f.dataType, f"{prefix}{f.name}.")


def _lost(values: dict[str, Column]) -> Column:
    """The names of the values that are NULL once they have their type."""
    return F.array_compact(F.array(*[F.when(v.isNull(), F.lit(name)) for name, v in values.items()]).cast("array<string>"))


def json_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """For each JSON record the fields it has (``found``) and those without a typed value (``lost``)."""

    def named(values: Column, prefix: str = "") -> Column:
        entry = lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("field"), e["value"].isNotNull().alias("filled"))
        return F.coalesce(F.transform(F.map_entries(values), entry), F.array().cast(FOUND))

    images = [f.name for f in feed.schema.fields if isinstance(f.dataType, StructType)]
    found = [named(F.from_json("line", TEXTS))]
    if images:
        parsed = F.from_json("line", ", ".join(f"{i} {TEXTS}" for i in images))
        found += [named(parsed[i], f"{i}.") for i in images]
    typed = {name: F.col(name) for name, kind in expected_fields(feed.schema) if not isinstance(kind, StringType)}
    return parse_json(lines, feed).filter(F.col(CORRUPT).isNull()).select(F.array_distinct(F.flatten(F.array(*found))).alias("found"), _lost(typed).alias("lost"))


def csv_file_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """The same for CSV records, and for each header the fields that it names, none of them filled."""
    present = lambda value: F.transform(F.array_compact(F.array_distinct("_names")), lambda n: F.struct(n.alias("field"), value(n).alias("filled"))).alias("found")
    typed = {f.name: fitting(csv_value(F.lit(f.name)), f.dataType) for f in feed.schema.fields if not isinstance(f.dataType, StringType)}
    records = csv_records(lines).select(present(lambda n: csv_value(n).isNotNull()), _lost(typed).alias("lost"))
    return records.unionByName(csv_headers(lines).select(present(lambda n: F.lit(False)), F.array().cast("array<string>").alias("lost")))


def field_report(lines: DataFrame, feed: Feed) -> DataFrame:
    """One row for each field that the feed expects or a record or header of its files has.

    ``expected_type`` is NULL for unknown fields, ``filled_records`` counts the records with a
    value, and ``misfit_records`` those whose value is lost because it doesn't fit the type.
    """
    found = (csv_file_fields if feed.fmt == "csv" else json_fields)(lines, feed)
    found = found.select("lost", F.inline("found")).groupBy("field").agg(
        F.count_if("filled").alias("filled_records"), F.count_if(F.col("filled") & F.array_contains("lost", F.col("field"))).alias("misfit_records"))
    kinds = [(name, "struct" if isinstance(kind, StructType) else kind.simpleString()) for name, kind in expected_fields(feed.schema)]
    expected = lines.sparkSession.range(1).select(F.inline(F.array(*[F.struct(F.lit(n).alias("field"), F.lit(k).alias("expected_type")) for n, k in kinds])))
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return expected.join(found, "field", "full").select(F.lit(feed.source).alias("feed"), "field", "expected_type", count("filled_records"), count("misfit_records"))
