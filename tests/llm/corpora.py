"""Small synthetic corpora for tests."""

import random
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from darkhours.llm.statements import load_sql_query
from darkhours.session import create_small_df

SYLLABLES = "ba ko ri su ne ta mo li fe du vé sön pra ul ex".split()
FILLERS = "the of and to in a is it".split()
INSULTS = ["dimwit", "numbskull", "blockhead"]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "score row doc_no row_hash fingerprint component_id group first spans content start end words "
    "n_words hash at gram label seed slab shard ids length offset sequence_id kept size a.b"
).split()


def random_words(seed: int, count: int, fillers=FILLERS) -> list[str]:
    """Generate random words, about a third of which are stop words from ``fillers``."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(fillers)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(seed: int, count: int = 80, fillers=FILLERS) -> str:
    """Format the output of ``random_words`` as ten-word sentences."""
    words = random_words(seed, count, fillers)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def insulting(seed: int, count: int = 80) -> str:
    """Generate prose with one synthetic toxic sentence in the middle."""
    insult = f"{random_words(-seed - 2, 1)[0]} {INSULTS[seed % len(INSULTS)]} {random_words(-seed - 3, 1)[0]}"
    return f"{prose(seed, count // 2)} {insult}! {prose(seed + 10**6, count // 2)}"


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_small_df(spark, (dict(zip(columns, row)) for row in rows), schema)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, null IDs, and duplicate IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, prose(4, 100_000)),
        (5, prose(5)),
        (5, prose(5)),
        (6, prose(6)),
        (6, prose(60)),
        (None, prose(7)),
        (None, prose(8)),
        (0, "𝔘ñí \x00 字 İ x"),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``edge_case_rows`` as a DataFrame with extra null and ``CLASHING_NAMES`` columns."""
    null_columns = {"lang": "string", "source": "string", "n_chars": "bigint"}
    return make_documents(spark, edge_case_rows()).select(
        "*",
        *(lit(None).cast(dtype).alias(name) for name, dtype in null_columns.items()),
        *(lit("mine").alias(name) for name in CLASHING_NAMES),
    )


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_reference_sql(name: str, data_dir: Path) -> list[tuple]:
    """Run the reference query ``name`` on the documents in ``data_dir`` and return sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.sql(load_sql_query(name)).fetchall())


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
