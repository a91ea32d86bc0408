"""Synthetic text, vectors and tables for tests, plus shared reference implementations."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "nor", "di", "ßu", "pe", "gho"]

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "node",
        "root",
        "id",
        "id_hash",
        "text_hash",
        "serial",
        "shard",
        "start",
        "spans",
    ),
    *(
        "kept",
        "group",
        "vector",
        "host",
        "path",
        "paths",
        "fit",
        "rule",
        "component_id",
        "a.b",
    ),
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_df(spark, rows, schema_ddl):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df, *extra_cols):
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_cols]
        )
    )


def create_documents_df(spark, rows):
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def create_embeddings_df(spark, rows):
    return create_df(
        spark, rows, "vec_id long, embedding array<float>, label int"
    ).repartition(3)


def create_pages_df(spark, rows):
    return create_df(spark, rows, "page_id long, url string, html string").repartition(
        3
    )


def connected_components(n_nodes, edges):
    """Return each node's connected component as a list of sets indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            for node in merged:
                components[node] = merged
    return components


def get_min_id(ids, members):
    return min(
        (ids[member] for member in members if ids[member] is not None), default=None
    )
