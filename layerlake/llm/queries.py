"""Predefined training-data queries. Each takes a Spark session and a directory of input tables.

Queries expressible in SQL have an independent DuckDB reference implementation in `sql/<name>.sql`.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from layerlake.llm.documents import DOC_KEY
from layerlake.llm.exact_dedup import find_exact_duplicates
from layerlake.llm.html_extraction import extract_main_text
from layerlake.llm.language_id import identify_languages, train_language_model
from layerlake.llm.line_dedup import drop_duplicate_lines
from layerlake.llm.mixing import MixConfig, cyclic_weights, plan_mix
from layerlake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from layerlake.llm.packing import pack_documents
from layerlake.llm.secret_scan import BASE_RULES, BlobScanCache, format_findings
from layerlake.llm.tokenizer import Tokenizer
from layerlake.llm.top_k import quantize_vector, top_k_inner_products
from layerlake.sources.tables import read_table
from layerlake.workspace import work_folder

SOURCE_MIX_CONFIG = MixConfig(
    cyclic_weights((5, 2, 1)), budget_share=1.0, max_repeats=3
)


def expected_sql(name: str) -> str:
    """Return the reference SQL for the query function called `name`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by quantized inner product, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize_vector(col("embedding")).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors, k=10, skip_own_id=True
    )


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return drop_duplicate_lines(read_table(spark, sf_dir, "documents"), max_edits=1)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), Tokenizer(spark)
    ).drop(DOC_KEY)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules and spans for all rules."""
    scan_cache = BlobScanCache(spark, work_folder(spark, "blob-ledger"))
    scanned = scan_cache.scan(read_table(spark, sf_dir, "documents"), ["doc_id"])
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the 25% `held_out` split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the largest id among the documents with identical text."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(DOC_KEY)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component at word-bigram Jaccard similarity >= 0.8."""
    config = SimilarityConfig(shingle_words=2, threshold=0.8)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), config).drop(
        DOC_KEY
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words to take from each document, with source weights cycling through 5, 2 and 1."""
    return plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_MIX_CONFIG).drop(
        DOC_KEY
    )
