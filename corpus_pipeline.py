"""Turn raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage's output is materialized as Parquet on shared storage, so losing an executor never
recomputes a completed stage. The first stage filters out null, empty and short texts, and the
second removes duplicate rows. Null ids and sources are kept, other columns pass through, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shelftrail.execution import materialize_as_parquet
from shelftrail.functions.columns import as_column
from shelftrail.llm.bpe import ByteLevelBpe
from shelftrail.llm.mixing import mix_sources
from shelftrail.llm.quality import filter_quality
from shelftrail.llm.queries import TRAINING_MIX, read_table, with_round_trip
from shelftrail.llm.simhash import drop_near_duplicates
from shelftrail.llm.substring_dedup import remove_repeated_windows
from shelftrail.operators.selection import columns_except


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and update `n_chars`. Texts may become empty."""
    other_cols = columns_except(docs, ["text"])
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", struct(*map(as_column, other_cols)).alias("row"))
    )
    columns = {name: col("row")[name] for name in other_cols}
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, text_length).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(
        *[columns.get(name, col("text")).alias(name) for name in docs.columns]
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return mix_sources(docs, TRAINING_MIX)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus digests of the ids and the decoded text."""
    return with_round_trip(docs, ByteLevelBpe(spark)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
