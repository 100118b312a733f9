"""Pipeline that converts raw documents into training-ready token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables,
and processes the full output of the previous stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillroll.llm.importance import resample
from tillroll.llm.mixing import explode_epochs
from tillroll.llm.near_duplicates.groups import drop_near_duplicates
from tillroll.llm.pieces.tokenizer import PieceTokenizer, with_token_ids
from tillroll.llm.queries import fit_quality_model, build_standard_mix
from tillroll.llm.secrets.scan import SecretScanner
from tillroll.llm.tables import pack_rows, read_table, unpack_rows
from tillroll.scratch import IterationCheckpointer, scratch_scope
from tillroll.session import create_session


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents labelled as high quality, dropping junk and documents with no words."""
    return resample(docs, fit_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping the lowest document ID in each group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials. No rows are dropped, and documents without credentials are unchanged."""
    return _unwrap_with_updated_text(
        SecretScanner.for_corpus(docs).redact(_wrap_rows(docs))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget, emitting one row per document per epoch and truncating the last."""
    return _unwrap_with_updated_text(
        explode_epochs(build_standard_mix(_wrap_rows(docs)))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``token_ids`` and ``n_tokens``. Null text yields null token IDs."""
    return with_token_ids(docs, PieceTokenizer.load(spark)).drop("text")


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's checkpoint in shared storage replaces the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.next(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the original row into a struct so outputs cannot overwrite its columns."""
    return pack_rows(docs, doc_id=col("doc_id"), text=col("text"), source=col("source"))


def _unwrap_with_updated_text(packed_df: DataFrame) -> DataFrame:
    """Unpack the original rows with the updated text, recomputing ``n_chars`` (if present) where it changed."""
    if "n_chars" not in packed_df.schema["row"].dataType.names:
        return unpack_rows(packed_df, ["text"])
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    return unpack_rows(packed_df.withColumn("n_chars", n_chars), ["text", "n_chars"])


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids that are ready for training."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    with scratch_scope():
        run(create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
