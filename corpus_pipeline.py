"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage's output is materialized as Parquet in shared cluster storage and read back by the next stage,
so losing an executor does not trigger recomputation. All stages except the last preserve their input
columns, regardless of name, and every stage returns an empty result for empty input.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pennant.llm.dedup import drop_near_duplicates
from pennant.llm.domains import derive_content_domains
from pennant.llm.mixing import fit_mixture, resample_documents
from pennant.llm.packing import assemble, pack_documents
from pennant.llm.quality import drop_low_quality
from pennant.llm.secret_scan import redact_secrets
from pennant.session import build_session
from pennant.sources.folders import join_path
from pennant.sources.tables import read_table
from pennant.sources.workspace import materialize, load_or_compute

# Target share of training tokens per domain. Low-quality text is filtered out before mixing.
DOMAIN_WEIGHTS = {"clean": 0.98, "toxic": 0.02}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or atypical for its language."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null or credential-free text is unchanged."""
    return redact_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents without replacement to match the target domain weights. No-op if `labels` is empty."""
    domain_labels = derive_content_domains(read_table(spark, sf_dir, "labels"))
    return resample_documents(
        docs, fit_mixture(docs, domain_labels, DOMAIN_WEIGHTS, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into sequences of at most 2,048 tokens. Null or empty text becomes a single EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build_corpus(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Write each stage's result and the padded `sequences` under `output`, and return them by name.

    A rerun after a failure resumes from the first incomplete stage. Changes to the source tables
    are not detected, so use a separate `output` for each corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = load_or_compute(
            spark, join_path(output, name), partial(stage, spark, docs, sf_dir)
        )
    return results | {
        "sequences": load_or_compute(
            spark, join_path(output, "sequences"), partial(assemble, docs)
        )
    }


def main(argv: list[str] | None = None) -> None:
    """Build a corpus from the command line and print each stage's output row count."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; name it again to resume"
    )
    args = parser.parse_args(argv)
    for name, df in build_corpus(
        build_session("pennant-corpus"), args.tables, args.output
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
