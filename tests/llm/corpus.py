"""Test documents and helpers. All texts, names, numbers and credentials in these tests are fictitious."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.workspace import create_small_df

# Names that collide with the operators' output or intermediate columns, plus some that are error-prone in any query.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "features",
    "probability",
    "row",
    "number",
    "names",
    "node",
    "kept",
    "count",
    "receiver",
    "length",
    "offset",
    "leaks",
    "notices",
    "replacements",
    "_0_working",
    "_0_LEAKS",
    "a.b",
)
SENTINEL_VALUE = "mine"


def random_text(
    seed: int, num_words: int, syllables: str = "ba ko li mu ne ra si to vu de"
) -> str:
    """Generate text whose words have two to four random syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: list[int], prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"{prefix}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


# Null, empty, blank and very long texts, duplicate rows, an ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, random_text(903, 40_000)),
    (904, random_text(904, 30)),
    (904, random_text(904, 30)),
    (905, random_text(905, 30)),
    (905, random_text(906, 30)),
    (None, random_text(904, 30)),
    (None, None),
    (-(2**62), "\x00É́ ß İ \U0001f34e 漢字 " * 9),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return docs_df.withColumns(
        {name: lit(SENTINEL_VALUE) for name in CONFLICTING_COLUMNS}
    )


def assert_preserves_other_columns(
    result_df: DataFrame, rows: list, added_columns: tuple[str, ...] = ()
) -> None:
    """Assert that the result has the input and added columns, and only added columns overwrite sentinel values."""
    input_columns = ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert result_df.columns == [
        *input_columns,
        *(name for name in added_columns if name not in input_columns),
    ]
    assert all(
        row[name] == SENTINEL_VALUE
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in added_columns
    )


def read_provided_table(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a table from a provided dataset as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def edit_distance_row(pattern, text, free_start: bool) -> list[int]:
    """Return the last row of the standard Levenshtein distance matrix."""
    row = [0] * (len(text) + 1) if free_start else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row
