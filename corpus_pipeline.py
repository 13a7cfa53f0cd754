"""Build a training mix: filter by language, deduplicate, decontaminate and mix sources.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reviewloom.llm import stages
from reviewloom.llm.corpus import read_documents
from reviewloom.session import build_session
from reviewloom.sources.scratch import materialize

PIPELINE_STAGES = [
    ("language_id", stages.filter_languages),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("source_mixing", stages.mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and read by the next
    stage, so losing an executor requires recomputing at most the current stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
