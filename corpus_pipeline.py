"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve the ``documents`` schema. To run the full pipeline:

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.llm import queries
from zonelab.llm.columns import unused_column_name
from zonelab.llm.markov import build_training_samples, train_markov_pair
from zonelab.llm.mixing import plan_mix, repeated_documents
from zonelab.llm.packing import pack_documents
from zonelab.llm.quality import keep_good_documents
from zonelab.llm.secret_scan import redact_secrets
from zonelab.llm.simhash import drop_near_duplicates
from zonelab.llm.tokenizing import tokenizer_path
from zonelab.runtime import resolve_output_folder
from zonelab.settings import session_builder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier trained on the labels in ``sf_dir``.

    Null, empty and blank texts are dropped. All others are scored without truncation and kept if
    they score at least 0.5, so identical texts and duplicate rows get the same result. Other
    columns pass through regardless of name or null values. Empty input produces empty output.
    """
    return keep_good_documents(docs, queries.quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash within Hamming distance 3, keeping the smallest id in each group.

    Texts are fingerprinted without truncation; null, empty and blank texts form one group. Null
    ids sort last, a row hash breaks ties between equal ids, and one copy of duplicate rows is kept.
    Other columns pass through regardless of name or null values. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars`` on changed rows. No rows are dropped.

    Texts are scanned without truncation, and overlapping or adjacent secrets share one marker. Null
    and empty texts are unchanged, and duplicate rows are redacted identically. Other columns pass
    through regardless of name or null values. Empty input produces empty output.
    """
    original_col = unused_column_name(docs)
    model = train_markov_pair(build_training_samples(docs))
    redacted_df = redact_secrets(docs.withColumn(original_col, F.col("text")), model)
    length = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", length).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by dropping documents or emitting a row per repeat.

    Rows are not repartitioned by shard because packing re-sorts them. Null, empty and blank texts
    are dropped, long texts are never truncated, and null counts as its own source. Duplicate rows
    and rows with null ids are separate documents, and a seeded order breaks ties. Other columns
    pass through regardless of name or null values. Empty input produces empty output.
    """
    return repeated_documents(docs, plan_mix(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequence segments with their token ids.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Ties
    in the curve ordering are broken by id, then text. Duplicate rows and rows with null ids are all
    packed and distinguished by ``doc_place``. Other columns are ignored. Empty input produces empty
    output.
    """
    tokenizer = tokenizer_path(queries.PACKING_TOKENIZER)
    return queries.add_checksums(
        pack_documents(docs, tokenizer, queries.SEQUENCE_LENGTH)
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet to a directory named after the stage and read back, so
    executor loss recomputes at most part of one stage. The directories are created under
    ``output_dir``, where they must not already exist, or by default under a new directory in
    ``spark.checkpoint.dir``. Empty input produces empty output.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    run(session_builder("corpus pipeline").getOrCreate(), *sys.argv[1:])
