"""Small corpora and pure-Python helpers for the corpus operator tests. All text is synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ren tus vel dor phi gan wu bex zy qua sto nem jar".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "with", "that"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) + {
            5: ",",
            11: ".",
        }.get(position % 12, "")

    return " ".join(map(generate_word, range(n_words)))


# Covers null, blank, multi-script, very long and duplicate text, a duplicate row, a reused ID and null IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two  WORDS\n"),
    (6, "Ünïcode ÉTÉ\xa0joined 日本語 の 文 🙂 end\x00of text \u3000 wide"),
    (7, generate_text(7, 30_000)),
    (8, generate_text(8, 80)),
    (9, generate_text(8, 80)),
    (10, generate_text(10, 70)),
    (10, generate_text(10, 70)),
    (11, generate_text(11, 60)),
    (11, generate_text(12, 60)),
    (None, generate_text(13, 90)),
    (None, None),
    (-(2**63), generate_text(14, 55)),
]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most two partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    ).coalesce(2)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, each set to the literal "extra"."""
    return df.withColumns({name: F.lit("extra") for name in column_names})


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return {node: frozenset(members) for node, members in component_by_node.items()}


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Compute connected components by testing every pair of nodes for an edge."""
    nodes = set(nodes)
    return components(
        nodes, (pair for pair in combinations(nodes, 2) if has_edge(*pair))
    )
