"""Parse the legacy CSV flats data and union it with the two newer storage formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline, lit, struct, transform

from brickyard.functions.fragments import cell_fragments, parse_json_fragments
from brickyard.functions.variants import as_text, get_path
from brickyard.operators.keyed import get_latest_per_key
from brickyard.operators.reshape import union_batches
from brickyard.records.flats import ADDRESS, HOUSE_PREFIX, MAIN_PREFIX, METRO
from brickyard.records.typed import HOUSE_CLASS
from brickyard.sources.batches import WRITE_ORDER, parse_batches, read_batch_table
from brickyard.sources.tables import CRAWL_KEYS, PAGE_KEYS, POSITION_KEYS, read_table

CSV_ROW_KEYS = (*CRAWL_KEYS, "row_index")
CSV_FIELDS = ("address", "metro", "price", "deadline", "description")


def csv_cells_to_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cell of the legacy CSV exports into fragments and join them with '|'."""
    return (
        read_table(spark, data_dir, "flat_csv_rows")
        .dropDuplicates(CSV_ROW_KEYS)
        .unpivot(CSV_ROW_KEYS, CSV_FIELDS, "field", "cell")
        .withColumn("items", cell_fragments(col("cell")))
        .selectExpr(
            *CSV_ROW_KEYS,
            "field",
            "array_size(items) AS fragments",
            "array_join(items, '|') AS value"
        )
    )


def _location_columns(address: Column, metro: Column) -> list[Column]:
    return [
        array_join(address, ", ").alias("address"),
        array_join(metro, ", ").alias("metro"),
    ]


def _from_csv(csv_rows: DataFrame) -> DataFrame:
    location_cols = _location_columns(
        cell_fragments(col("address")), cell_fragments(col("metro"))
    )
    return csv_rows.dropDuplicates(CSV_ROW_KEYS).select(*CRAWL_KEYS, *location_cols)


def _from_records(records: DataFrame) -> DataFrame:
    location_cols = _location_columns(col("main")[ADDRESS], col("main")[METRO])
    house_class = col("house")[HOUSE_CLASS].alias("house_class")
    return (
        records.select(*POSITION_KEYS, "url", *location_cols, house_class)
        .dropDuplicates(POSITION_KEYS)
        .drop("pos")
    )


def _from_batches(batch_files: DataFrame) -> DataFrame:
    def summarize_flat(flat: Column) -> Column:
        fragments = [
            parse_json_fragments(get_path(flat, MAIN_PREFIX + label))
            for label in (ADDRESS, METRO)
        ]
        house_class = as_text(get_path(flat, HOUSE_PREFIX + HOUSE_CLASS))
        return struct(*_location_columns(*fragments), house_class.alias("house_class"))

    valid_batches = parse_batches(batch_files).where("reason IS NULL")
    summaries = valid_batches.select(
        *PAGE_KEYS, *WRITE_ORDER, transform("objects", summarize_flat).alias("flats")
    )
    return get_latest_per_key(summaries, PAGE_KEYS, WRITE_ORDER).select(
        *PAGE_KEYS, inline("flats")
    )


def flat_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the flats from the CSV exports, stored records and current batches."""
    flats_by_source = {
        "csv": _from_csv(read_table(spark, data_dir, "flat_csv_rows")),
        "records": _from_records(read_table(spark, data_dir, "flat_records")),
        "batches": _from_batches(read_batch_table(spark, data_dir, "flats")),
    }
    tagged = [
        flats.withColumn("source", lit(name)) for name, flats in flats_by_source.items()
    ]
    return union_batches(*tagged).select(
        "source", *PAGE_KEYS, "url", "address", "metro", "house_class"
    )
