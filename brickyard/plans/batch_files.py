"""Write stored records as batch files and extract the contents of batch files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    map_values,
    size,
    transform,
    when,
)

from brickyard.functions.fragments import parse_json_fragments
from brickyard.functions.variants import as_map, as_number, as_text, get_path
from brickyard.operators.reshape import extract_json_leaves
from brickyard.plans.jobs import COMPLEXES, FLATS, JobConfig
from brickyard.records.complexes import OVERALL_SCORE, SOURCE_KEYS
from brickyard.sources.batches import (
    explode_batch_objects,
    parse_batches,
    read_batch_folder,
    read_batch_table,
    get_rejected_files,
    write_batches,
)
from brickyard.sources.stored import quarantine
from brickyard.sources.tables import CRAWL_KEYS, PAGE_KEYS, POSITION_KEYS, read_table
from brickyard.workspace import new_temp_path

_FLOOR_KEY = "main_Этаж"


def extract_flat_fields(files: DataFrame, output: str) -> DataFrame:
    """Return one row per key of each flat in ``files``, quarantining unreadable files."""
    parsed = parse_batches(files)
    validated = parsed.withColumn("reason", when(isnull("records"), "unreadable"))
    quarantine(get_rejected_files(validated), output, "batch_files")
    return (
        explode_batch_objects(parsed, "file_id")
        .select(
            "file_id", "pos", explode(as_map(col("object"))).alias("field", "value")
        )
        .withColumn("items", explode(array(parse_json_fragments(col("value")))))
        .where("items IS NOT NULL")
        .selectExpr(
            "file_id",
            "pos",
            "field",
            "try_cast(value AS array<string>) IS NOT NULL AS is_list",
            "size(items) AS fragments",
            "array_join(items, '|') AS value",
        )
    )


def read_flat_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every key and value in the flats batch files, without assuming a fixed schema."""
    files = read_batch_table(spark, data_dir, FLATS.name)
    return extract_flat_fields(files, output or new_temp_path(spark, "batches"))


def extract_leaf_values(files: DataFrame) -> DataFrame:
    """Return one row per string or numeric leaf of each object in the readable files."""
    objects = explode_batch_objects(parse_batches(files), "file_id")
    value = col("value")
    return (
        extract_json_leaves(objects, col("object"), ["file_id", "pos"])
        .select("file_id", "pos", inline("leaves"))
        .withColumns({"text_value": as_text(value), "number_value": as_number(value)})
        .where("text_value IS NOT NULL OR number_value IS NOT NULL")
        .drop("value")
    )


def flatten_complex_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested records in the complexes batch files into paths and values."""
    return extract_leaf_values(read_batch_table(spark, data_dir, COMPLEXES.name))


def save_as_batches(
    job: JobConfig,
    records: DataFrame,
    output: str,
    empty_pages: DataFrame | None = None,
) -> DataFrame:
    """Write one file per listing page to ``<output>/batches``, then read and parse that folder."""
    folder = f"{output}/batches"
    objects = records.dropDuplicates(POSITION_KEYS).select(
        *POSITION_KEYS, job.as_json().alias("text")
    )
    write_batches(objects, folder, job.name, empty_pages)
    return parse_batches(read_batch_folder(records.sparkSession, folder, job.name))


def _top_level_values() -> Column:
    """Return one array element per top-level key of each object in a file; null for non-lists."""
    object_maps = col("objects").try_cast("array<map<string,array<struct<>>>>")
    return flatten(transform(object_maps, map_values))


def _concat_field_values(key: str) -> Column:
    return array_join(
        transform("objects", lambda obj: as_text(get_path(obj, key))), "|"
    )


def write_flat_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored flats as batch files, then read back and summarize each file.

    Each crawl ends with an empty batch, as it does when the crawler pages past the last flat.
    """
    records = read_table(spark, data_dir, "flat_records")
    empty_pages = (
        records.groupBy(*CRAWL_KEYS)
        .agg(expr("try_add(max(page_num), 1) AS page_num"))
        .dropna()
    )
    files = save_as_batches(
        FLATS, records, output or new_temp_path(spark, "batches"), empty_pages
    )
    return files.withColumn("values", _top_level_values()).select(
        *PAGE_KEYS,
        "records",
        size("values").cast("bigint").alias("fields"),
        size(array_compact("values")).cast("bigint").alias("list_fields"),
        _concat_field_values(_FLOOR_KEY).alias("floors"),
    )


def write_complex_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored complexes as nested batch files, then read back and summarize each file."""
    records = read_table(spark, data_dir, "complex_records")
    files = save_as_batches(
        COMPLEXES, records, output or new_temp_path(spark, "batches")
    )
    scores = transform("objects", lambda obj: as_number(get_path(obj, *OVERALL_SCORE)))
    score_sum = aggregate(
        scores,
        lit(None).cast("double"),
        lambda total, score: coalesce(total + score, total, score),
    )
    return files.select(
        *PAGE_KEYS,
        "records",
        size(_top_level_values()).cast("bigint").alias("fields"),
        _concat_field_values(SOURCE_KEYS["href"]).alias("links"),
        score_sum.alias("score_sum"),
    )
