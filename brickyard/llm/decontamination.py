"""Detect benchmark contamination in a corpus, even when numbers, names and units are changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    initcap,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from brickyard.functions.maps import bind
from brickyard.llm.corpus import (
    slice_array,
    join_document_results,
    select_keyed_texts,
    text_or_empty,
    with_document_results,
)
from brickyard.operators.keyed import (
    broadcast_if_small,
    join_with_adaptive_skew,
    screen,
)
from brickyard.workspace import checkpoint

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches words, numbers with their inner separators, and unit symbols. Other punctuation is ignored.
_TOKEN = r"[\p{L}\p{M}]++|[0-9](?:[0-9.,:/]*[0-9])?|[%°\p{Sc}]"
_CAPITALISED = r"^\p{Lu}.*\p{Ll}"

# English number words, units of measure, and stopwords that are not names even when capitalised.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
_COUNTED_UNITS = (
    """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile acre hectare milligram gram kilogram ton tonne ounce pound milliliter liter millilitre
    litre pint quart gallon cup second minute hour day week month year cent dollar euro rupee degree
    volt watt joule calorie byte kilobyte megabyte gigabyte""".split()
)
UNITS = [
    *_COUNTED_UNITS,
    *(f"{unit}s" for unit in _COUNTED_UNITS),
    *"""inch inches foot feet percent yen mm cm km ft yd mg kg lb lbs oz ml mph kph hr hrs min sec
    kw kwh kb mb gb usd eur gbp % ° $ € £ ¥""".split(),
]
NAME_STOPWORDS = """a after all an and are as at be before but by calculate can did do does each every
    find for from given he her his how if in is it its let my no not of on or our she so suppose
    that the their then there these they this those to was we were what when where which while who
    why will with you your""".split()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, min_words: int = 6
) -> DataFrame:
    """Add ``n_matches``, the matching benchmark ``item_ids`` and a ``contaminated`` flag.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each text is normalized to a template:
    lowercased, without punctuation, and with typed slots for numbers, names and units. A ``window``
    of tokens matches if an item contains the same template and the slots are consistent: values
    repeat at the same positions in both, so they map one-to-one. A window that is mostly slots, or
    has fewer than two content words, must match on the values as well. Items are also matched in
    lower case and title case, since casing can hide names or make other words look like names.

    Items shorter than the window must match in full, and those under ``min_words`` tokens are
    ignored. A window shared by several items is attributed to the smallest id. Null and empty texts
    and items never match. All rows are scanned, including those with null or duplicate ids.
    """
    annotated = with_document_results(
        docs, _find_matches(docs, benchmark, window, min_words)
    )
    return annotated.withColumns(
        {
            "n_matches": coalesce("n_matches", lit(0)),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("n_matches").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, min_words: int = 6
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    annotated = join_document_results(
        docs, _find_matches(docs, benchmark, window, min_words)
    )
    return annotated.where("n_matches IS NULL").select("row.*")


def template_of(tokens: Column) -> Column:
    def normalize_token(token: Column, lower: Column) -> Column:
        return (
            when(
                F.ascii(token).between(ord("0"), ord("9")) | lower.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(lower.isin(UNITS), UNIT)
            .when(
                (token != lower)
                & token.rlike(_CAPITALISED)
                & ~lower.isin(NAME_STOPWORDS),
                NAME,
            )
            .otherwise(lower)
        )

    lowercase_tokens = transform(tokens, lambda token: F.lower(token))
    return zip_with(tokens, lowercase_tokens, normalize_token)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Prefilter windows by prefix hash, then join the candidates on the full template and slots."""
    benchmark_windows = _benchmark_windows(benchmark, window, min_words)
    widths = [
        width
        for (width,) in benchmark_windows.select(size("template")).distinct().collect()
    ]
    widths = sorted(widths) or [window]
    benchmark_prefixes = benchmark_windows.select(
        _hash_prefix(col("template"), lit(0), widths[0]).alias("opening")
    )

    def hash_window_prefixes(template: Column) -> Column:
        starts = _window_starts(template, lit(widths[0]))
        return transform(starts, lambda start: _hash_prefix(template, start, widths[0]))

    prefix_hashes = bind(
        bind(_tokenize(col("text")), template_of), hash_window_prefixes
    )
    doc_prefixes = select_keyed_texts(docs).select(
        "document", posexplode(prefix_hashes).alias("start", "opening")
    )
    candidates = screen(doc_prefixes, benchmark_prefixes, ["opening"])[0]
    candidates = candidates.groupBy("document").agg(
        collect_set("start").alias("starts")
    )

    def build_candidate_windows(tokens: Column) -> Column:
        return concat(
            *[_build_windows(tokens, col("starts"), lit(width)) for width in widths]
        )

    candidate_windows = (
        join_document_results(docs.select("doc_id", "text"), candidates)
        .where("starts IS NOT NULL")
        .select(
            "document",
            inline(bind(_tokenize(col("row.text")), build_candidate_windows)),
        )
    )
    return (
        join_with_adaptive_skew(
            candidate_windows,
            broadcast_if_small(benchmark_windows),
            ["template", "slots"],
            "inner",
        )
        .groupBy("document")
        .agg(
            size(collect_set("start")).cast("long").alias("n_matches"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _benchmark_windows(benchmark: DataFrame, window: int, min_words: int) -> DataFrame:
    """Deduplicate item windows on ``template`` and ``slots``, keeping the smallest ``item_id``."""
    if not 1 <= min_words <= window:
        raise ValueError("min_words must be from 1 to the size of the window")

    def build_item_windows(tokens: Column) -> Column:
        width = greatest(least(size(tokens), lit(window)), lit(min_words))
        return _build_windows(tokens, _window_starts(tokens, width), width)

    case_variants = array(
        text_or_empty(), F.lower(text_or_empty()), initcap(text_or_empty())
    )
    return checkpoint(
        benchmark.select("item_id", explode(case_variants).alias("text"))
        .select("item_id", inline(bind(_tokenize(col("text")), build_item_windows)))
        .groupBy("template", "slots")
        .agg(F.min("item_id").alias("item_id"))
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _window_starts(tokens: Column, width: Column) -> Column:
    return when(size(tokens) >= width, sequence(lit(0), size(tokens) - width))


def _hash_prefix(template: Column, start: Column, width: int) -> Column:
    return xxhash64(*[template[start + i] for i in range(width)])


def _build_windows(tokens: Column, starts: Column, width: Column) -> Column:
    """Build a ``start``, ``template`` and ``slots`` struct for each window that is within bounds."""

    def build_window_struct(start: Column, values: Column) -> Column:
        return bind(
            template_of(values),
            lambda template: struct(
                start.alias("start"),
                template.alias("template"),
                _encode_slots(template, values).alias("slots"),
            ),
        )

    def extract_window(start: Column) -> Column:
        return bind(
            slice_array(tokens, start, width),
            lambda values: build_window_struct(start, values),
        )

    return transform(
        F.filter(starts, lambda start: start + width <= size(tokens)), extract_window
    )


def _encode_slots(template: Column, values: Column) -> Column:
    """Encode slots by each value's first position, or use the tokens if the template is generic."""

    def find_first_position(token: Column, value: Column) -> Column:
        position = array_position(values, value).cast("string")
        return when(token.isin(NUMBER, NAME, UNIT), position)

    def choose_encoding(positions: Column) -> Column:
        content_words = F.filter(
            template, lambda token: ~token.isin(NUMBER, NAME, UNIT, *NAME_STOPWORDS)
        )
        is_distinctive = (2 * size(positions) <= size(values)) & (
            size(content_words) > 1
        )
        return when(is_distinctive, positions).otherwise(values)

    positions = array_compact(zip_with(template, values, find_first_position))
    return F.lower(array_join(bind(positions, choose_encoding), " "))
