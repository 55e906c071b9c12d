"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes the session, the documents that the stages before it kept, and
the folder of the source tables. Each result is written to the cluster's shared
folder before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.byte_bpe import encode_documents
from starloom.llm.mixing import keep_mix
from starloom.llm.near_duplicates import keep_one_of_each_group
from starloom.llm.passages import drop_repeated_passages
from starloom.llm.quality import keep_good_documents
from starloom.llm.tables import stored
from starloom.session import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("target mix", keep_mix),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the documents in ``source_dir`` that every stage keeps."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
