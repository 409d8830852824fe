"""Named queries that run each operator with standard settings over a full source table in a data directory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm.columns import text_or_empty
from pennant.llm.dedup import find_near_duplicates
from pennant.llm.domains import derive_content_domains
from pennant.llm.language import fit_language_identifier, identify_language
from pennant.llm.language_model import fit_language_model, score_documents
from pennant.llm.mixing import fit_mixture, with_rates
from pennant.llm.packing import pack_documents
from pennant.llm.pii import find_personal_data
from pennant.llm.pii_rules import RULES
from pennant.llm.quality import assess_quality
from pennant.llm.search import top_k
from pennant.llm.secret_scan import BASE_RULES, find_secrets
from pennant.llm.sharding import write_shards
from pennant.llm.spans import format_spans
from pennant.sources.tables import read_table
from pennant.sources.workspace import new_work_dir


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference profile, and pass/fail flags."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return assess_quality(docs).drop("text", "lang")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantising to steps of 1/64."""

    def quantise(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        # `floor` would turn NaN and infinity into finite values, and doubles beyond 2**53 are already integers.
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled)).otherwise(scaled)

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    neighbours = top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates for a token mix of 96% clean, 2% toxic and 2% low quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    domain_labels = derive_content_domains(read_table(spark, data_dir, "labels"))
    mixture = fit_mixture(
        docs, domain_labels, {"clean": 0.96, "toxic": 0.02, "low_quality": 0.02}
    )
    return with_rates(docs, mixture).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(2, of=4), "text", "lang"
    )
    return identify_language(
        docs.drop("lang"), fit_language_identifier(docs.filter("NOT held_out"))
    ).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(1, of=5)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 balanced shards and return each stored document's size, checksum and location."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        new_work_dir(spark, "shards"),
        n_shards=16,
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and flag the one retained from each cluster."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base rule matches."""
    detections = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return _span_report(
        detections, "personal_data", [rule.kind for rule in RULES if rule.is_base]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the base rule matches."""
    detections = find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return _span_report(detections, "secrets", [rule.kind for rule in BASE_RULES])


def _is_held_out(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _span_report(
    detections: DataFrame, spans_col: str, base_kinds: Iterable[str]
) -> DataFrame:
    base_spans = F.filter(spans_col, lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans(F.col(spans_col)).alias("spans"),
    )
