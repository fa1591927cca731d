"""From raw documents to training tokens: drop toxic, repeated and benchmark text, mask secrets, and tokenize.

    spark-submit --py-files loanlake.zip --conf spark.checkpoint.dir=... corpus_pipeline.py FOLDER OUTPUT

Each stage takes the SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless of name.
Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from loanlake.llm import contamination, minhash, queries, secret_scan, toxicity
from loanlake.llm.corpus import read_table
from loanlake.llm.secret_examples import build_synthetic_findings
from loanlake.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and rows are not deduplicated.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one document per near-duplicate cluster, choosing the smallest id.

    Null ids sort last. Texts with no words are never treated as duplicates.
    """
    return minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark by 5% or more. Null and empty texts are kept."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``, keeping all rows. Null texts and texts without secrets are unchanged."""
    return secret_scan.redact(docs, secret_scan.train(build_synthetic_findings(spark)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with digests of the ids and the decoded text.

    A document with no text yields only the EOS id.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token table")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
