"""Transform raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage is checkpointed to Parquet, so losing an executor only recomputes part of one stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from slabworks.llm.credentials import find_secrets
from slabworks.llm.frames import settle
from slabworks.llm.jaccard import drop_near_duplicates
from slabworks.llm.quality import clean_lines
from slabworks.llm.queries import build_training_pieces
from slabworks.llm.substrings import remove_duplicate_passages
from slabworks.runtime import build_session

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTORED_SETTING = "parquet.hadoop.vectored.io.enabled"


def _configure_small_buffers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and disable vectored I/O, unless already configured.

    Executors retain their largest off-heap buffers, adding to the memory later stages need.
    These include Arrow batch buffers and one buffer for each of the many threads started by
    vectored reads of local files.
    """
    conf = spark.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, "4m"))
    vectored_io_default = conf.get(f"spark.hadoop.{_VECTORED_SETTING}", "false")
    conf.set(_VECTORED_SETTING, conf.get(_VECTORED_SETTING, vectored_io_default))


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the other columns in a struct to avoid name collisions."""
    metadata = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", metadata.alias("document"))


def _unwrap_documents(results: DataFrame, text_col: str) -> DataFrame:
    """Restore the original columns with text from ``text_col``, updating ``n_chars`` if present."""
    document = col("document").withField("text", col(text_col))
    if "n_chars" in results.schema["document"].dataType.names:
        document = document.withField("n_chars", length(text_col).cast("long"))
    return results.select(document.alias("document")).select("document.*")


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including documents with null text."""
    _configure_small_buffers(spark)
    return _unwrap_documents(
        clean_lines(_wrap_documents(docs)).filter("kept"), "clean_text"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest ID per group."""
    _configure_small_buffers(spark)
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Drop documents this leaves blank."""
    _configure_small_buffers(spark)
    deduped = remove_duplicate_passages(_wrap_documents(docs))
    return _unwrap_documents(
        deduped.filter((size("removed") == 0) | col("text").rlike(r"\S")), "text"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text without dropping any documents."""
    _configure_small_buffers(spark)
    return _unwrap_documents(find_secrets(_wrap_documents(docs)), "clean_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows. Return one row per piece with token IDs and sequence position."""
    _configure_small_buffers(spark)
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vectored_io_was_set = spark.conf.get(_VECTORED_SETTING, None) is not None
    try:
        for _, stage in STAGES:
            docs = settle(stage(spark, docs, sf_dir))
    finally:
        if not vectored_io_was_set:
            spark.conf.unset(_VECTORED_SETTING)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
