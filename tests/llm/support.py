"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from hiretrace.sources.scratch import new_scratch_path

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Caller-supplied column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row document size block offset total slot shard rank variant fingerprint n_words kept x0"
    " stratum words topic count score position part conversation content fault hits high low"
    " lane term weight a.b"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÉCOLE école İstanbul K\N{KELVIN SIGN} no\N{NO-BREAK SPACE}break \x1cfile\x85next",
    "nul\0byte 🚀🚀 日本語のテキスト #*$%&|<> it's",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a " * 3000,
    "x" * 70_000,
)


def prose(seed, length=120, vocab_size=4000):
    """Generate sentences of synthetic words, skewed towards the start of the vocabulary."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) + 30 for _ in range(length))
    syllables = "ba de ki lo mu na pe ri so tu".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, length, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_edge_case_rows():
    """Return rows covering edge cases in both text and id.

    Includes each edge-case text twice, a very long text, duplicate rows, and non-unique,
    null and extreme ids.
    """
    rows = [(n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (100, prose(100, 30_000), None, None),
        *[(101, prose(101), "en", None)] * 2,
    ]
    rows += [(102, prose(102), None, "web"), (102, prose(102) + prose(103), "en", "")]
    rows += [(None, prose(101), "en", "web"), (None, prose(104), "en", "web")]
    return [
        *rows,
        (-(2**63), prose(105), "en", "web"),
        (2**63 - 2, prose(105), "en", "web"),
    ]


def create_df(spark, rows, column_types, clashing=False):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    # Stage in Parquet: a long text embedded as a literal would be copied at every plan step.
    pq.write_table(table, path := urlsplit(new_scratch_path(spark, "rows")).path)
    return (
        spark.read.schema(from_arrow_schema(table.schema)).parquet(path).repartition(2)
    )


def documents(spark, rows, clashing=False):
    return create_df(spark, rows, DOCUMENT_TYPES, clashing)


def read_generated_rows(data_dir, table, *columns):
    """Read the given columns of a generated table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()
