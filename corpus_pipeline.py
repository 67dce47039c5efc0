"""Pipeline that converts raw documents into token shards for language model training.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--stages FOLDER]

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns rows of
``docs`` with all columns unchanged, including any extra columns. Null text is treated as an empty
string, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import recipe
from wardflow.llm.decontamination import find_benchmark_matches, drop_contaminated
from wardflow.llm.mixing import Mixer
from wardflow.llm.simhash_dedup import drop_near_duplicates
from wardflow.session import start_session
from wardflow.storage.scratch import create_scratch_folder, scratch_scope, store
from wardflow.storage.table import Table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter on a quality classifier trained on the corpus labels, scoring rows independently."""
    return docs.where(
        recipe.quality_classifier(spark, sf_dir).score() >= recipe.MIN_QUALITY
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group (smallest ID, nulls last), even if rows are identical."""
    return drop_near_duplicates(
        docs, recipe.SIMHASH_SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose own text contains a benchmark item."""
    benchmark = recipe.table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights. Null counts as a source."""
    mixer = Mixer(docs)
    return mixer.draw(recipe.plan_mix(mixer))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and list the documents written."""
    return recipe.export_tokens(docs, output_dir)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages_dir: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and write shards to ``output_dir`` (default: scratch space).

    Each stage's output is written as Parquet to the shared scratch directory and read by the next
    stage, so losing an executor only recomputes part of one stage. Each intermediate output is
    deleted once the next one has been written.

    If ``stages_dir`` is set, stage outputs are retained there instead, so you can inspect what each
    stage dropped and resume an interrupted run after its last completed stage. Use a new directory
    whenever the corpus changes.
    """
    docs = (
        _run_with_saved_stages(stages_dir, spark, sf_dir)
        if stages_dir
        else _run_in_temp_dir(spark, sf_dir)
    )
    _, export = STAGES[-1]
    return export(spark, docs, sf_dir, output_dir)


def _run_in_temp_dir(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = recipe.table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES[:-1]:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), folder, free_shuffles=True)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def _run_with_saved_stages(
    stages_dir: str, spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = recipe.table(spark, sf_dir, "documents")
    provenance = {"corpus": sf_dir}
    for name, stage in STAGES[:-1]:
        stage_table = Table(spark, f"{stages_dir}/{name}")
        if not stage_table.exists():
            with scratch_scope():
                stage_table.replace(stage(spark, docs, sf_dir), provenance)
        elif stage_table.version().progress != provenance:
            raise FileExistsError(f"{stages_dir} holds the stages of another corpus")
        docs = stage_table.read()
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into token shards.")
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards and their manifest")
    parser.add_argument(
        "--stages", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args()
    written_docs = run(start_session(), args.corpus, args.output, args.stages)
    print(f"{written_docs.count()} documents written to {args.output}")


if __name__ == "__main__":
    main()
