"""Export the fact table, partitioned by year and month, for consumers outside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from playmart.plans.star import SONGPLAYS
from playmart.sources.warehouse import TableSpec, Warehouse

EXPORTED_FACTS = TableSpec(
    "songplays_by_month",
    SONGPLAYS.columns,
    {"year": "year(start_time)", "month": "month(start_time)"},
)
MANIFEST = TableSpec(
    "songplays_manifest",
    {
        "year": "smallint",
        "month": "smallint",
        "fact_rows": "bigint",
        "matched_rows": "bigint",
        "users": "bigint",
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
    },
)


def export_facts(source: Warehouse, target: Warehouse) -> DataFrame:
    """Overwrite the fact export in `target`, then read it back to write and return a manifest of its partitions."""
    export_table = target.table(EXPORTED_FACTS)
    manifest = target.table(MANIFEST)
    export_table.replace_all(source.table(SONGPLAYS).read(), clustered=True)
    manifest.replace_all(
        target.spark.table(export_table.name)
        .groupBy("year", "month")
        .agg(
            count("*").alias("fact_rows"),
            count("song_id").alias("matched_rows"),
            count_distinct("user_id").alias("users"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
    )
    return manifest.read()
