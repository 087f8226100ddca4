"""Clean a corpus for language-model training in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept. ``docs`` has the columns of the table ``documents``; all
stages but the last return these columns. ``run`` writes each stage's result
as Parquet before the next one starts, so a lost executor or a stop costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridform.llm import queries
from gridform.session import new_run_dir

STAGES = [
    ("quality rules", queries.keep_quality),
    ("near-duplicates", queries.drop_near_duplicates),
    ("benchmark decontamination", queries.drop_contaminated),
    ("personal data", queries.sanitise_private_data),
    ("piece encoding", queries.encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
