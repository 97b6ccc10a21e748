"""Pipeline that chains the ``orderloom.llm`` operators to turn raw documents into token ids.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables and ``docs`` is the output of the previous stage. Stages never truncate their input texts,
and return an empty DataFrame for empty input. All but the last pass extra columns through
unchanged, regardless of their names.

Executors and their Python workers retain allocated memory between stages, so the stages that run
Python configure the session to use small Arrow batches; see ``use_small_batches``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.repeats import remove_repeated_passages
from orderloom.llm.reports import (
    TOXICITY_THRESHOLD,
    encode_with_digests,
    read_table,
    fit_toxicity_model,
)
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.tasks import use_small_batches
from orderloom.llm.toxicity import drop_toxic
from orderloom.session import scratch_scope, new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are similar to examples labelled toxic.

    Null and empty texts are scored like any text with no informative terms. Rows with identical
    text are kept or dropped together, regardless of id. If there are no labels, all rows are kept.
    """
    use_small_batches(spark)
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null texts and texts with no words form one cluster. Duplicate rows are reduced to one. Null ids
    sort last, and ties on id are broken by a hash of the text.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words or 400 bytes, dropping documents left empty.

    Null and empty input texts are unchanged. Duplicate rows count as separate occurrences, and ids
    are ignored. ``n_chars`` is set to the length of the remaining text.
    """
    use_small_batches(spark)
    deduplicated = remove_repeated_passages(docs, min_bytes=400, min_words=50)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark items.

    Null and empty texts are kept. Rows with identical text are kept or dropped together, regardless
    of id. If there are no benchmark items, all rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute digests of its token ids and decoded text.

    Returns one row per input row, regardless of id. Null and empty texts produce no tokens.
    """
    use_small_batches(spark)
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmarks),
    ("bpe_encoding", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in a scratch directory.

    Null and empty texts are near duplicates of one another, so they collapse into one document with
    no tokens. Duplicate rows are reduced to one. Extra columns are preserved until the last stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
