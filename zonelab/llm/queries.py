"""Queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.llm.approximate_search import nearest_by_cosine
from zonelab.llm.exact_search import top_inner_products
from zonelab.llm.html_extraction import extract_main_text
from zonelab.llm.license_scan import scan_licenses
from zonelab.llm.markov import build_training_samples, train_markov_pair
from zonelab.llm.mixing import mix_report, plan_mix
from zonelab.llm.packing import pack_documents
from zonelab.llm.quality import QualityModel, score_quality, train_quality
from zonelab.llm.secret_scan import RULE_KINDS, find_secrets
from zonelab.llm.simhash import near_duplicate_groups
from zonelab.llm.token_counts import count_tokens
from zonelab.llm.tokenizing import tokenizer_path
from zonelab.llm.toxicity import score_toxicity, train_toxicity
from zonelab.llm.vector_grid import exact_sums, quantize_vector, scaled_deviation
from zonelab.llm.whitening import fit_whitening, whiten
from zonelab.runtime import cached

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 1024
CONTEXT_TOKENS = 2048

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

# The four most common notices, whose occurrences the licence report counts separately.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")

# Quantization steps per unit for whitening, and the number of components to retain.
WHITENING_STEPS, WHITENED_COMPONENTS = 256, 4

# DuckDB equivalent of ``highest_inner_products``.
HIGHEST_INNER_PRODUCTS_SQL = """
WITH grid AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM grid q JOIN grid c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_LENGTH)
    return add_checksums(chunks).drop("ids")


def add_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed chunk's token ids so that readers can verify them."""
    return chunks.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "curve_key", "doc_place", "ids"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its group at Hamming distance <= 3."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, max_distance=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50."""
    corpus = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(corpus.where("vec_id % 50 = 0"), corpus, k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 2,048-token context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for each embedding whose id is divisible by 20.

    Vectors are quantized to steps of 1/64.
    """
    corpus = read_table(spark, data_dir, "embeddings")
    return top_inner_products(corpus.where("vec_id % 20 = 0"), corpus, k=20, scale=64)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, upsampling at most 3x."""
    return mix_report(
        plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the rule-based matches.

    Spans are formatted as ``kind:start:end``, so the output contains no secrets. A rule-based span
    covers the full match, so an assignment span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(
        docs, train_markov_pair(build_training_samples(docs)), with_names=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic passages, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, of=5)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_holdout)
    )
    return _select_predictions(
        score_toxicity(docs, model), is_holdout, "toxicity", "toxic_passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and ``good_share``, holding out a third of the labels."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return _select_predictions(
        scored_df, _is_quality_holdout(), "quality", "good_share"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_quality_holdout())
    return train_quality(read_table(spark, data_dir, "documents"), labels)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, their terms, and the positions of the most common notices.

    ``score`` is the confidence that any licence applies to the document.
    """
    base_mentions = F.filter(
        "license_mentions", lambda mention: mention["phrase"].isin(*BASE_NOTICES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_mentions).cast("long").alias("n_base"),
        F.array_min(base_mentions["word"]).alias("first_word"),
        F.array_max(base_mentions["word"]).alias("last_word"),
        format_labels(base_mentions["label"]).alias("base_labels"),
        format_labels(F.concat(base_mentions["label"], "licenses")).alias("labels"),
        F.col("license_confidence").alias("score"),
        *("license_expression", "license_terms", "license_allowed"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings quantized to 1/256, returning a row for each of their top four components.

    The model is fitted on the ``n`` distinct vectors so that duplicates do not bias it.
    ``deviation`` is a vector's exact squared distance from their mean, times ``n`` squared, or null
    on 64-bit overflow. Vectors that cannot be whitened are dropped, and a value outside the
    quantization range raises an error.
    """
    embedding = F.col("embedding")
    quantized_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(embedding, WHITENING_STEPS).alias("embedding")
    )
    with cached(quantized_df.select("embedding").distinct()) as distinct_df:
        model = fit_whitening(distinct_df, WHITENED_COMPONENTS)
        sums = exact_sums(distinct_df, "embedding", len(model.mean))
    deviation = scaled_deviation(embedding, model.rows, sums)
    return (
        whiten(quantized_df.withColumn("deviation", deviation), model)
        .select("vec_id", "deviation", F.posexplode_outer("whitened"))
        .where("pos IS NOT NULL")
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(F.lit(model.explained), "pos").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    df: DataFrame, is_holdout: Column, score_column: str, detail_column: str
) -> DataFrame:
    return df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col(score_column).alias("score"),
        (F.col(score_column) >= 0.5).cast("int").alias("predicted"),
        detail_column,
    )
