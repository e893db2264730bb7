"""Small test corpora. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq

from tests.support import sample_folder

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = """row document size draw copies origin start end key key_hash node words removed kept
    filter_word rules starts n_matches licences failed_rule col a.b""".split()


def generate_text(seed, n_words: int, words_per_line: int = 9) -> str:
    """Generate ``n_words`` synthetic words, split into lines of ``words_per_line``."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ñé zü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def mutate_text(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 40_000)
SHARED_TEXT = generate_text("shared", 80)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "word"),
    (5, "WORD\n"),
    (6, SHARED_TEXT),
    (6, SHARED_TEXT),
    (7, SHARED_TEXT),
    (7, SHARED_TEXT),
    (None, SHARED_TEXT),
    (None, None),
    (8, f"😀 naïve ΟΔΟΣ \x00\x01\x1c {SHARED_TEXT.replace(' ', '  \t')} İstanbul end"),
    (9, "a" * 3000),
    (10, "ab " * 700),
    (11, "x " + "ab " * 400),
    (12, LONG_TEXT),
    (13, f"{generate_text('opening', 30)} {LONG_TEXT[100_000:103_000]}"),
    (-(2**63), generate_text("least", 60)),
    (2**63 - 1, generate_text("least", 60)),
]


def make_docs_df(spark, rows, *extra_columns: str):
    """Create a DataFrame of doc_id, text and any extra string columns, with a few partitions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_columns)]
    )
    return spark.createDataFrame(rows, schema)


def with_conflicting_columns(docs):
    return docs.selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS])


def sample_rows(name: str, table: str = "documents") -> list[tuple]:
    columns = pq.read_table(f"{sample_folder(name)}/{table}.parquet").columns[:2]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
