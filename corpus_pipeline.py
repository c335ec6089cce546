"""Convert raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All stages but the last preserve their input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitledger.llm import jaccard, mixing, packing, quality, suffix_dedup, tasks
from pitledger.session import build_session, configure_shuffle_partitions
from pitledger.storage import files
from pitledger.storage.scratch import release, releasing_steps
from pitledger.tables import read_table, table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and those rejected by the base rules or a classifier fit on ``labels``."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(tasks.repartition_if_small(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard on five-word shingles).

    Duplicate rows are kept once. Texts with no words match nothing and are retained.
    """
    return jaccard.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring. Rows are kept even if their text becomes empty."""
    deduplicated = suffix_dedup.remove_repeated_spans(
        docs.select(F.struct("*").alias("given"), "doc_id", "text")
    )
    updated_row = F.col("given").withField("text", F.col("text")).alias("changed")
    return _with_char_count(deduplicated.select(updated_row).select("changed.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to per-source targets, dropping texts with no words."""
    return _with_char_count(mixing.mix(docs, mixing.cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence chunks with token ids. Each upsampled copy is packed separately."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table. Empty input produces an empty result.

    Each stage's output is written to the shared directory as Parquet and read back by the next,
    so losing an executor only recomputes tasks of the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    with tasks.dropping_shuffle_files(spark):
        for _, stage in STAGES:
            stage_input, docs = docs, releasing_steps(stage)(spark, docs, sf_dir)
            release(stage_input)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    configure_shuffle_partitions(
        spark, files.size(spark, table_path(args.tables, "documents"))
    )
    run(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
