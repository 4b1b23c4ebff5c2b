"""Synthetic texts and DataFrames for tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from vicinage.sources.small import create_local_table

SYLLABLES = {
    "en": "th e an in er on re ed nd ha at en es of or nt ea ti to it st io le is ou".split(),
    "de": "ch ei ie ge un st be au ß ü ö keit ung sch ver zu en er lich pf tz".split(),
    "fr": "é è ê ç ou ai eau eux ment le la que ré oi on an elle ier tre pa".split(),
    "es": "ñ á ó os as ci ón ar do la que ue ra ta co es ien mi dad llo".split(),
}

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "two words",
    "ÀB\u00a0CD\u2003ef \x1cgh\x85 \x00 İ 𝒳😀 漢字。",
    "a" * 700,
    "ab " * 300,
    "line\n\nline\n \n \nline\r\n#*$%&|<> 12 34",
    "it's  they'll've 'l '' <|endoftext|>  <|endoftext <|endoftext|>\n\n\nEnd.  ",
]


def prose(n_words, seed, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark, rows, parts=3):
    """Create a DataFrame from (doc_id, text) pairs, or from texts using their index as doc_id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_table(spark, pairs, "doc_id bigint, text string").repartition(
        parts
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("extra") for name in names})


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    component_ids = {}
    for node in sorted(nodes):
        frontier = [] if node in component_ids else [node]
        component_ids.setdefault(node, node)
        while frontier:
            current = frontier.pop()
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and has_edge(current, other)
            ]
            component_ids |= dict.fromkeys(neighbours, node)
            frontier += neighbours
    return component_ids
