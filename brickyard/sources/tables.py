"""Schemas, keys and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from brickyard.workspace import is_smaller_than

# A crawl covers one site on one day. These keys identify a crawl, a listing page within a crawl,
# a position on a listing page, and a detail page.
CRAWL_KEYS = ("site", "snapshot_date")
PAGE_KEYS = (*CRAWL_KEYS, "page_num")
POSITION_KEYS = (*PAGE_KEYS, "pos")
DETAIL_KEYS = (*CRAWL_KEYS, "url")

_FETCH_DDL = "url string, fetched_at timestamp_ntz, html string"
_CRAWL_DDL = "site string, snapshot_date date"
_LISTED_RECORD_DDL = f"{_CRAWL_DDL}, page_num bigint, pos int, url string"

SCHEMAS = {
    "sites": "site string, root string",
    "run_requests": f"""request_id bigint, job string, {_CRAWL_DDL}, page_limit string,
        table_suffix string, requested_at timestamp_ntz""",
    "listing_pages": f"fetch_id bigint, job string, {_CRAWL_DDL}, page_num bigint, {_FETCH_DDL}",
    "flat_pages": f"fetch_id bigint, {_CRAWL_DDL}, {_FETCH_DDL}",
    "complex_pages": f"fetch_id bigint, {_CRAWL_DDL}, {_FETCH_DDL}",
    "batch_files": f"""file_id bigint, job string, {_CRAWL_DDL}, file_name string,
        written_at timestamp_ntz, content string""",
    "flat_records": f"""{_LISTED_RECORD_DDL}, main map<string,array<string>>, description array<string>,
        house map<string,string>""",
    "complex_records": f"""{_LISTED_RECORD_DDL}, name string, href string, white string, black string,
        expert map<string,string>,
        people struct<votes:string, score:double, max:bigint,
                      criteria:map<string,struct<score:double, max:bigint>>>,
        builder struct<name:string, rating:string>, address struct<address:string, gps:string>,
        metro string, sales_status string, apartments string, floors string,
        ceiling_height string, project_type string, parking string,
        deadline map<string,struct<status:string, buildings:string>>, description string""",
    "flat_csv_rows": f"""{_CRAWL_DDL}, row_index bigint, address string, metro string, price string,
        deadline string, description string""",
    "pages": "page_id bigint, url string, html string",
}

_MAX_BROADCAST_BYTES = 4 << 20
_SMALLEST_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of HTML or JSON documents with enough partitions to parse on every core."""
    documents = read_table(spark, data_dir, name)
    return repartition_small_input(
        documents, table_path(data_dir, name), documents.columns[0]
    )


def repartition_small_input(df: DataFrame, location: str, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if its source at ``location`` is too small to use every core.

    Text compresses so well that a small table has fewer input splits than the cluster has cores.
    Only such tables are repartitioned; large tables are parsed without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = is_smaller_than(
        df.sparkSession, location, parallelism * _SMALLEST_SPLIT_BYTES
    )
    return df.repartition(parallelism, key) if is_small else df


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known sites and their root URLs, with a broadcast hint if the table is small."""
    sites = read_table(spark, data_dir, "sites")
    is_small = is_smaller_than(
        spark, table_path(data_dir, "sites"), _MAX_BROADCAST_BYTES
    )
    return broadcast(sites) if is_small else sites


def read_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table's files as a stream with its schema, including files that land later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # A glob pattern also works when the table is a single file or does not exist yet.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
