"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

Large outputs, such as token ids, are reported as counts and digests that other tools can compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.llm import (
    bpe,
    decontamination,
    language_id,
    pii,
    sharding,
    simhash,
    token_counts,
    url_filter,
)
from backboard.llm.frames import text_digest
from backboard.llm.token_files import read_token_files, write_token_files
from backboard.llm.url_filter import ALLOW, BLOCK, Rule
from backboard.llm.vector_search import quantize, top_inner_products
from backboard.llm.vocabulary import Vocabulary
from backboard.session import new_scratch_path, stage

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Keywords that flag a host as an advertising, gambling, drug, loan or adult site.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "loans",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, favoring co-location of duplicate texts."""
    text = F.col("text").cast("string")
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    items = stage(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
            F.crc32(text_bytes).alias("text_crc32"),
            text_digest(text).alias("digest"),
        )
    )
    assignments = sharding.assign_balanced_shards(
        items.drop("digest"), sharding.build_group_edges(items, "digest"), NUM_SHARDS
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every fiftieth embedding by inner product, quantizing vectors to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary,
        END_OF_DOCUMENT_ID,
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document of its near-duplicate component."""
    components = simhash.find_near_duplicate_components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each length in tokens, return its document count, its quantile, and the tokens left at that context limit."""
    return token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model weakly supervised by the rules and spam keywords."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(
        url_filter.weak_labels(pages, URL_RULES, SPAM_WORDS)
    )
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, and a count and digest of the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.contamination_report(documents, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's unobfuscated PII, plus all spans, including obfuscated ones."""

    def format_spans(column_name: str) -> Column:
        return F.array_join(
            F.transform(
                column_name,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("plain", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    spans_df = pii.find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return spans_df.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *map(count_spans, pii.PII_TYPES),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (_array_size("spans") - _array_size("plain")).alias("n_disguised"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, Vocabulary.load(RANK_FILE)).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training. Null ids are never held out."""
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2").alias("held_out")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = language_id.train_language_model(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")
