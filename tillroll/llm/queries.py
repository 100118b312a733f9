"""Ready-to-run corpus queries over a folder containing the ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from tillroll.llm.importance import ImportanceModel, fit_importance, score_quality
from tillroll.llm.mixing import assign_cyclic_weights, mix_sources
from tillroll.llm.near_duplicates.groups import near_duplicate_groups
from tillroll.llm.near_duplicates.minhash import MinHash
from tillroll.llm.pieces.tokenizer import PieceTokenizer, with_token_ids
from tillroll.llm.search.top_k import quantize, top_k_inner_products
from tillroll.llm.secrets.scan import SecretScanner
from tillroll.llm.tables import read_table
from tillroll.llm.token_counts import length_histogram
from tillroll.llm.toxicity.classifier import fit_toxicity, with_toxicity


def find_leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position and score of each detected credential, with a SHA-256 digest instead of its value."""
    documents = read_table(spark, folder, "documents")
    secrets = (
        SecretScanner.for_corpus(documents).findings(documents).filter("is_secret")
    )
    digest = sha2("value", 256).alias("value_sha256")
    return secrets.select(
        "doc_id", "start", length("value").alias("length"), "score", digest
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = with_token_ids(
        read_table(spark, folder, "documents"), PieceTokenizer.load(spark), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def build_standard_mix(documents: DataFrame) -> DataFrame:
    """Build a mix targeting 150% of the corpus word count, with cyclic source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, (3, 1, 2)),
        total_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    mixed = build_standard_mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of document token counts, with how much of the corpus each context limit would retain."""
    return length_histogram(
        read_table(spark, folder, "documents"),
        PieceTokenizer.load(spark).count(col("text")),
    )


def fit_quality_model(documents: DataFrame, folder: str) -> ImportanceModel:
    """Fit an importance model using documents labelled high quality as the target distribution."""
    return fit_importance(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter("quality = 1"),
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight and whether resampling towards high-quality documents selects it."""
    documents = read_table(spark, folder, "documents")
    return score_quality(documents, fit_quality_model(documents, folder))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHash(percent=85)
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a quarter of the labels held out."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    return with_toxicity(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)
