"""Build packed training sequences from raw documents: filter by language, deduplicate, mix and pack.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input schema. See each operator for how it handles nulls,
empty and long texts, ties, duplicate rows and empty tables.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from layerlake.llm.documents import DOC_KEY
from layerlake.llm.exact_dedup import drop_exact_duplicates
from layerlake.llm.language_id import filter_by_language, train_language_model
from layerlake.llm.mixing import mix_documents
from layerlake.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from layerlake.llm.packing import pack_documents
from layerlake.llm.queries import SOURCE_MIX_CONFIG
from layerlake.llm.tokenizer import Tokenizer
from layerlake.sources.tables import read_table
from layerlake.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model and drop texts that have no letters or are not mostly in one labelled language."""
    return filter_by_language(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, 0.8 similarity), and texts with no words."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match each source's target share of words. Texts with no words are dropped."""
    return mix_documents(docs, SOURCE_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences."""
    return pack_documents(docs, Tokenizer(spark)).drop(DOC_KEY)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as the input of the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the placements")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
