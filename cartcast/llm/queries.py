"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from cartcast.llm import toxicity, warc
from cartcast.llm.batches import limit_arrow_batch_size
from cartcast.llm.boilerplate import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)
from cartcast.llm.columns import in_fold
from cartcast.llm.embeddings import link_embeddings
from cartcast.llm.language_model import fit_language_model, score_language
from cartcast.llm.main_text import extract_main_text
from cartcast.llm.mixing import plan_mix
from cartcast.llm.near_duplicates import duplicate_classes
from cartcast.llm.packing import pack_documents
from cartcast.llm.secret_scan import PATTERN_KINDS, scan_secrets
from cartcast.sources.store import materialize, create_scratch_folder

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer() -> Path:
    """Return the path of the byte-level BPE tokenizer in the directory set by ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_toxicity_holdout() -> Column:
    return in_fold("doc_id", folds=4, fold=2)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    train_labels = corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return toxicity.fit_toxicity(
        corpus_table(spark, data_dir, "documents"), train_labels
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents in id order into 2,048-token sequences and return the position of each piece."""
    pieces = pack_documents(
        corpus_table(spark, data_dir, "documents"),
        default_tokenizer(),
        order=["doc_id"],
    )
    return piece_digests(pieces).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    limit_arrow_batch_size(spark)
    scored = toxicity.score_toxicity(
        corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label links (cosine similarity threshold 0.98) and its connected component."""
    return link_embeddings(corpus_table(spark, data_dir, "embeddings"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and holdout flag, using a model trained on six of seven folds."""
    documents = corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=7, fold=2)
    model = fit_language_model(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_language(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a weighted mix the same size as the corpus."""
    report = plan_mix(
        corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the one to keep."""
    return duplicate_classes(corpus_table(spark, data_dir, "documents"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove the lines that are common across its host."""
    pages = corpus_table(spark, data_dir, "pages")
    page_texts = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    return remove_boilerplate(page_texts, "host", count_column="n_dropped")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back, resolving revisit records."""
    archive_dir = create_scratch_folder(spark).path("archives")
    warc.write_warc(corpus_table(spark, data_dir, "pages"), archive_dir)
    page_id = col("headers")[warc.PAGE_ID_FIELD.lower()].cast("long")
    payload_columns = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
        "original": page_id,
    }
    records = warc.read_warc(spark, archive_dir).withColumns(
        payload_columns | {"page_id": page_id}
    )
    records = materialize(
        records.select(
            "record_id", "record_type", "refers_to", "page_id", *payload_columns
        )
    )
    refers_to = when(col("record_type") == "revisit", col("original")).alias(
        "refers_to"
    )
    resolved = warc.resolve_revisits(records, list(payload_columns))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using wrappers inferred from pages on the same host."""
    extracted = extract_main_text(
        corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
