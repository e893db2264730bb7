"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output. All but the last return input rows unmodified,
including any extra columns. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from brickyard.llm.corpus import read_benchmark, read_corpus, materialize
from brickyard.llm.decontamination import drop_contaminated
from brickyard.llm.mixing import cycle_weights, mix_sources
from brickyard.llm.near_duplicates import drop_near_duplicates
from brickyard.llm.quality import filter_by_quality
from brickyard.llm.queries import MIX_BUDGET, MIX_MAX_REPEATS, MIX_WEIGHTS, store_tokens


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. IDs are ignored."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Rows with no ID or no words are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item from ``sf_dir``. Null texts are retained."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 2x) each source, including null, to its target word share."""
    return mix_sources(
        docs, cycle_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_REPEATS
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location."""
    return store_tokens(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing to Parquet between stages.

    Token files are written to ``output``, or to a new folder in shared storage by default.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir, output)
