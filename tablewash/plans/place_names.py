"""Misspelt place names in the listings and the emergency calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.misspellings import misspellings, value_counts
from tablewash.session import cut_lineage
from tablewash.sources.tables import read_table

PLACES = {"listings_raw": ("neighbourhood_group", "neighbourhood"), "emergency_calls": ("twp", "addr")}

MISSPELT_PLACE_NAMES_SQL = """
with counts as (
    select 'neighbourhood_group' as column_name, neighbourhood_group as value, count(*) as row_count from listings_raw group by all
    union all select 'neighbourhood', neighbourhood, count(*) from listings_raw group by all
    union all select 'twp', twp, count(*) from emergency_calls group by all
    union all select 'addr', addr, count(*) from emergency_calls group by all
), pairs as (
    select a.column_name, a.value, a.row_count, b.value as correction, b.row_count as others,
        levenshtein(lower(a.value), lower(b.value))::int as distance
    from counts a join counts b on a.column_name = b.column_name and b.row_count >= 100 * a.row_count
    where a.value is not null and b.value is not null
)
select column_name, value, row_count, correction, distance from pairs where distance <= 2
qualify row_number() over (partition by column_name, value order by distance, others desc, correction) = 1
"""


def misspelt_place_names_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare boroughs, neighbourhoods, townships and addresses with the frequent name that was probably meant."""
    counts = [value_counts(read_table(spark, tables_dir, table), columns) for table, columns in PLACES.items()]
    return misspellings(cut_lineage(counts[0].unionByName(counts[1]), "place_names"))
