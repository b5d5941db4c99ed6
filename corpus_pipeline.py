"""Five-stage pipeline that turns a folder's ``documents`` table into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the document schema. ``run`` checkpoints each stage's output to shared storage and reads it back for the next,
so losing an executor reruns a task rather than a whole stage. Stages that run Python use small Arrow batches because
they share executors with large sorts.

Every stage processes texts without truncation and returns no rows for empty input. Extra columns, regardless of their
names or nulls, pass through the first four stages unchanged and are ignored by the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartcast.llm.batches import limit_arrow_batch_size
from cartcast.llm.boilerplate import remove_boilerplate
from cartcast.llm.mixing import plan_mix
from cartcast.llm.near_duplicates import drop_near_duplicates
from cartcast.llm.packing import pack_as_stored
from cartcast.llm.queries import (
    SOURCE_WEIGHTS,
    corpus_table,
    default_tokenizer,
    piece_digests,
    toxicity_model,
)
from cartcast.llm.toxicity import drop_toxic
from cartcast.sources.store import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the folder's labels.

    Rows are scored on text alone, so duplicates are kept or dropped together. Null and empty texts have no features
    and are kept unless toxic labels predominate. A document scoring exactly the threshold is dropped.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped.

    Identical texts count as one page, so a heavily duplicated article reaches the next stage intact. Null and empty
    texts, and texts with a null source, are unchanged.
    """
    cleaned_df = remove_boilerplate(docs, "source", copies_count_once=True)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Null and empty texts form one cluster. Among rows that share an id, the longest is kept. All rows with a null id
    are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. A document appears once for each time it is sampled, possibly not at all.

    Null and empty texts are never sampled, and long texts are never truncated. A null source is treated as a separate
    source, and duplicate rows are sampled or skipped together.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, in the order written by the mixing stage. Null text is treated as empty.

    An empty text yields only the EOS token, and a long one spans several sequences. Null ids get no special handling.
    """
    limit_arrow_batch_size(spark)
    return piece_digests(pack_as_stored(docs, default_tokenizer()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the segments of the packed sequences with their token ids.

    Each stage's scratch data and broadcasts are released when it finishes.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    folder = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            docs = folder.save(name, stage(spark, docs, sf_dir))
    return docs
