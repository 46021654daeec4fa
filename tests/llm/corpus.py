"""Synthetic documents for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ta ri so wa ye hu ne".split(),
    "bb": "sch ung ver eit ach ber ötz gen lich pf über st".split(),
    "cc": "до ми на ро ка ли ве ту жи ся ны бо".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "row_key finding position content origin copy others owner leaf line words nearest number a.b".split()


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    text = " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return f"{text.capitalize()}."


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "X"),
    (904, "ÉCOLE École İ \U0001f600 a\x00b <|endoftext|>"),
    (905, generate_text(905, 25_000)),
    (906, "z" * 3000),
    (907, generate_text(907, 120)),
    (907, generate_text(907, 120)),
    (907, generate_text(908)),
    (None, generate_text(909)),
    (None, None),
    (-5, generate_text(910)),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], **extra_columns: list
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) ``rows`` in up to three partitions, with the extra and clashing columns."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **columns})
    ).coalesce(3)
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_kept(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
