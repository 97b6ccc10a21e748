"""Reports that run each corpus operator on stored tables and summarize texts and ids as digests.

The data directory holds ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``, each as ``<name>.parquet``. The digests make it cheap to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from orderloom.llm.bpe import encode_documents
from orderloom.llm.chat import format_conversations, extract_masked_text, parse_turns
from orderloom.llm.decontamination import compute_contamination
from orderloom.llm.digests import digest_parts
from orderloom.llm.language import identify_languages, train_language_model
from orderloom.llm.neighbours import nearest_neighbours
from orderloom.llm.repeats import find_repeated_passages
from orderloom.llm.simhash import find_near_duplicate_groups
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.tokenizer_files import tokenizer_path
from orderloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from orderloom.llm.urls import apply_url_rules
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import dataset_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7
# The crawl's URL policy, as (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. The default is to allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def chat_digests(turns: DataFrame, **sizes: int) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed from the output.

    ``sizes`` are passed to ``format_conversations`` and do not affect the result.
    """
    formatted = col("formatted")
    parsed = format_conversations(turns, **sizes).select(
        "conv_id",
        "part",
        parse_turns(formatted).alias("parsed"),
        extract_masked_text(formatted, col("loss_mask")).alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    newline = lit("\n")
    lines = transform(
        "parsed", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    summary = parsed.select(
        "conv_id",
        "part",
        size("parsed").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        length("loss").cast("long").alias("loss_chars"),
        "loss",
        "formatted_chars",
    )
    text_cols = ["turns", "loss"]
    unsplit = summary.filter(isnull("part"))
    parts = summary.filter(isnotnull("part"))
    digests = unsplit.drop("part").withColumns(
        {name: sha2(name, 256) for name in text_cols}
    )
    if not parts.isEmpty():
        digests = digests.unionByName(digest_parts(parts, "conv_id", text_cols))
    return digests.withColumnsRenamed({name: f"{name}_sha256" for name in text_cols})


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 100 == 0))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in a new scratch directory and list their contents."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        documents, output_dir, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    records = read_token_files(spark, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Encode each document as packed ``ids``, with digests of the ids and the decoded text."""
    return encode_documents(
        documents, tokenizer_path(TOKENIZER_FILE), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark item and flag contaminated documents."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third of labels from training."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_toxicity_model(documents, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        get("evidence", 0)["doc_id"].alias("nearest_example"),
    )


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on the stored labels, holding out a third of them for evaluation."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.filter(~_in_fold(1, of=3)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining text.

    A 50-word passage is often shorter than that. ``n_repeated_words`` and ``n_word_spans`` count
    the words in repeats of at least 50 words and their maximal spans, whether removed or not.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeated_passages(
        documents, min_bytes=400, min_words=50, cut_words=False
    ).select(
        "document.doc_id",
        zeroifnull(octet_length("document.text")).cast("long").alias("n_bytes"),
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2(array_join(col("kept").cast("array<string>"), ""), 256).alias(
            "kept_sha256"
        ),
        _total_length("repeated_words").alias("n_repeated_words"),
        size("repeated_words").cast("long").alias("n_word_spans"),
    )


def _total_length(spans_col: str) -> Column:
    total = aggregate(spans_col, lit(0), lambda acc, span: acc + span.end - span.start)
    return total.cast("long")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` modulo ``of``. Null ids belong to no fold."""
    assigned_fold = crc32(col("doc_id").cast("string")) % of
    return assigned_fold.eqNullSafe(fold).alias("held_out")
