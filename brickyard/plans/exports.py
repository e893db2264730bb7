"""Daily exports to delimited files, partitioned by site and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, substring_index

from brickyard.operators.keyed import broadcast_if_small
from brickyard.records.complexes import publish_complexes
from brickyard.records.flats import FLAT_COLUMNS, clean_flats
from brickyard.sources.delimited import read_delimited, write_delimited
from brickyard.sources.stored import quarantine
from brickyard.sources.tables import CRAWL_KEYS, POSITION_KEYS, read_sites, read_table
from brickyard.workspace import new_temp_path


def resolve_sites(records: DataFrame, sites: DataFrame, output: str) -> DataFrame:
    """Return the records' crawls with their site's ``root``, quarantining those of unknown sites."""
    crawls = broadcast_if_small(
        records.select(*CRAWL_KEYS).distinct().join(sites, "site", "left")
    )
    unmatched = crawls.where("root IS NULL").selectExpr(
        *CRAWL_KEYS, "'unknown_site' AS reason"
    )
    quarantine(unmatched, output, "crawls")
    return crawls.where("root IS NOT NULL")


def _with_date_stamp(records: DataFrame) -> DataFrame:
    return records.withColumn("stamp", date_format("snapshot_date", "yyyyMMdd"))


def _deduplicate_with_date_stamp(records: DataFrame) -> DataFrame:
    return _with_date_stamp(records.dropDuplicates(POSITION_KEYS)).drop("snapshot_date")


def _export(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    separator: str,
    partitions: DataFrame | None = None,
) -> DataFrame:
    write_delimited(df, path, partition_cols, separator)
    return read_delimited(
        df.sparkSession, path, df.schema, partition_cols, separator, partitions
    )


def export_flats(records: DataFrame, sites: DataFrame, output: str) -> DataFrame:
    """Write cleaned flats as CSV to ``<output>/flats/host=.../stamp=...`` and read all dates back."""
    matched = records.join(resolve_sites(records, sites, output), list(CRAWL_KEYS))
    flats = _deduplicate_with_date_stamp(clean_flats(matched))
    host = substring_index("root", "/", -1).alias("host")
    export_df = flats.select(
        "site", host, "stamp", "page_num", "pos", "url", *FLAT_COLUMNS
    )
    return _export(export_df, f"{output}/flats", ["host", "stamp"], ",")


def export_complexes(records: DataFrame, sites: DataFrame, output: str) -> DataFrame:
    """Write flattened complexes as TSV to ``<output>/complexes/site=.../stamp=...``.

    The schema depends on the labels in ``records``, so only the written partitions are read back.
    """
    crawls = resolve_sites(records, sites, output)
    export_df = _deduplicate_with_date_stamp(
        publish_complexes(records.join(crawls, list(CRAWL_KEYS), "left_semi"))
    )
    written_partitions = _with_date_stamp(crawls)
    min_stamp, max_stamp = written_partitions.agg(
        F.min("stamp"), F.max("stamp")
    ).first()
    exported = _export(
        export_df, f"{output}/complexes", ["site", "stamp"], "\t", written_partitions
    )
    return exported.where(col("stamp").between(min_stamp, max_stamp))


def flats_daily_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored flats of all known sites as CSV, partitioned by host and date."""
    records = read_table(spark, data_dir, "flat_records")
    sites = read_sites(spark, data_dir)
    return export_flats(records, sites, output or new_temp_path(spark, "export"))


def complexes_daily_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored complexes of all known sites as TSV, partitioned by site (city) and date."""
    records = read_table(spark, data_dir, "complex_records")
    sites = read_sites(spark, data_dir)
    return export_complexes(
        records, sites, output or new_temp_path(spark, "export")
    ).select(
        "site",
        "stamp",
        "page_num",
        "pos",
        "Naimenovanie_kompleksa",
        "Ssylka",
        "V_belom_spiske",
        "V_cernom_spiske",
        "Narodnyj_rejting_Agregirovanyj_rejting",
        "Zastrojsik_Nazvanie",
        "Zastrojsik_Rejting",
        "Adres_GPS",
        "Etajej",
        "Srok_sdaci_Status",
        "O_jilisnom_komplekse",
    )
