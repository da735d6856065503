"""Sample documents and test helpers. All texts are synthetic; some are deliberately malformed."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "copies fingerprint firsts grade keep length n_removed n_tokens piece row salt spans start"
    " starts stream count a.b"
).split()
SYLLABLES = "an be ción der è fo gu hi ja kö lu me no pa qui ra ß te ul vi".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (-(2**63), generate_text(1, 60)),
    (-5, None),
    (0, ""),
    (1, " \t\n\r\x0b\x0c "),
    (2, "one"),
    (3, "Two WORDS"),
    (4, generate_text(1, 60)),
    (5, generate_text(2, 200)),
    (5, generate_text(2, 200)),
    (6, "an id with two texts"),
    (6, "the text that sorts last"),
    (6, None),
    (7, generate_text(2, 200).replace(".", "!", 1)),
    (
        8,
        "it's  we'll <|endoftext|> a  <|endoftext|><|startoftext|>b, 12.5%\n\n \n c\x7f d\x00e ",
    ),
    (9, "no  break　  wide \n\u0085 é İSTANBUL ΟΔΟΣ, 漢字 👩‍👩‍👧 ."),
    (10, "echo " * 300),
    (11, "echo " * 20 + generate_text(3, 30)),
    (12, generate_text(4, 40).replace("\n", "\r\n") + "\n\n" + generate_text(1, 60)),
    (13, "x" * 5000),
    (14, generate_text(5, 60_000)),
    (2**63 - 1, generate_text(6, 20) + "\n" + generate_text(2, 200)[300:900]),
]


def expected_texts(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Return the text that operators should process for each document id, sorted by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


EDGE_CASE_TEXTS = expected_texts(EDGE_CASE_ROWS)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding metadata and ``CLASHING_COLUMNS``."""
    clashing_cols = {name: lit("extra") for name in CLASHING_COLUMNS}
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return create_df(spark, rows, "doc_id long, text string").withColumns(
        metadata_cols | clashing_cols
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in (
            "documents",
            "embeddings",
            "benchmark",
            "labels",
            "conversations",
        ):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return sorted(connection.sql(query).fetchall())


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def has_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains a hash-partitioned shuffle."""
    return "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()
