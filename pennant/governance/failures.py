"""Group the error messages of failed attempts by cause, so that alerts report each cause once.

A cause is a message template. Obviously variable tokens are masked with a regex. Other variable
words, such as table names, are detected by comparing templates with one another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.text import WHITE_SPACE
from pennant.governance.runs import FAILED_OUTCOMES
from pennant.operators.joins import null_safe_join
from pennant.sources.workspace import (
    checkpoint_reliably,
    materialize,
    materialize_with_metrics,
)

WILDCARD = "<*>"
NO_MESSAGE = "<no message>"

# JVM and Python stack frames. They identify an error's location rather than its cause.
_STACK_FRAME = r'(?m)^[ \t]++(?:at \S|\.\.\. \d++ more|File ").*+'
# Quoted text, or a token containing a digit or punctuation typical of paths, IDs and addresses.
_VARIABLE_TOKEN = r"""(?<!\S)(?:'[^']*+'|"[^"]*+"|[^\s\d/\\_=@]*+[\d/\\_=@])\S*+"""


def summarize_failure_causes(attempts: DataFrame, min_variants: int = 5) -> DataFrame:
    """Return each cause's template, attempt and job counts, first and last occurrence, and latest message."""
    return (
        with_causes(attempts, min_variants)
        .groupBy("cause", "job_name")
        .agg(
            F.count("*").alias("n_attempts"),
            F.min("started_at").alias("first_at"),
            F.max(F.struct("started_at", "attempt_id", "message")).alias("latest"),
        )
        .groupBy(F.xxhash64("cause").alias("cause_id"), "cause")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.count("*").alias("n_jobs"),
            F.min("first_at").alias("first_at"),
            F.max("latest")["started_at"].alias("last_at"),
            F.max("latest")["attempt_id"].alias("example_attempt_id"),
            F.max("latest")["message"].alias("example_message"),
        )
    )


def with_causes(attempts: DataFrame, min_variants: int = 5) -> DataFrame:
    """Return failed attempts with their `message` (error text without stack frames) and `cause`.

    An attempt with a null outcome counts as failed if its error text is not null.

    Args:
        min_variants: Minimum number of templates that must differ only at the same positions to mask them.
    """
    has_failed = F.coalesce(
        F.col("outcome").isin(*FAILED_OUTCOMES), F.isnotnull("error_text")
    )
    failed_attempts = checkpoint_reliably(
        attempts.filter(has_failed)
        .select(
            "attempt_id",
            "run_id",
            "job_name",
            "started_at",
            _normalize_message().alias("message"),
        )
        .withColumn(
            "template",
            F.coalesce(
                F.regexp_replace("message", _VARIABLE_TOKEN, WILDCARD),
                F.lit(NO_MESSAGE),
            ),
        )
    )
    causes = _cluster_templates(
        failed_attempts.select("template").distinct(), min_variants
    )
    return null_safe_join(failed_attempts, causes, ["template"]).drop("template")


def _normalize_message() -> Column:
    without_frames = F.regexp_replace("error_text", _STACK_FRAME, "")
    return F.nullif(
        F.trim(F.regexp_replace(without_frames, f"[{WHITE_SPACE}]++", " ")), F.lit("")
    )


def _cluster_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Map each `template` to its `cause` by iteratively masking variable words until convergence."""
    causes = materialize(templates.withColumn("cause", F.col("template")))
    for mask_fn in (_mask_single_word, _mask_rare_words):
        while True:
            tokenized = (
                causes.select("cause")
                .distinct()
                .withColumn("words", F.split("cause", " "))
            )
            generalized = mask_fn(tokenized, min_variants).select(
                "cause", F.array_join("masked", " ").alias("general")
            )
            generalized, (n_changed,) = materialize_with_metrics(
                generalized.filter("general != cause"), "count(*)"
            )
            if not n_changed:
                break
            relabelled = null_safe_join(causes, generalized, ["cause"], "left")
            causes = materialize(
                relabelled.select(
                    "template", F.coalesce("general", "cause").alias("cause")
                )
            )
    return causes


def _mask_single_word(causes: DataFrame, min_variants: int) -> DataFrame:
    """Mask one word per cause, where at least `min_variants` causes differ only at that position.

    Variants are grouped by a hash of their remaining words. It is computed in constant time per word
    by XORing that word's hash out of the hash of the whole cause.
    """
    hashed = causes.withColumn(
        "hashes",
        F.transform("words", lambda word, position: F.xxhash64(position, word)),
    )
    hashed = hashed.withColumn(
        "whole", F.reduce("hashes", F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    )
    tokens = hashed.select(
        "whole",
        _count_unmasked_words("words").alias("n_fixed"),
        F.posexplode("words").alias("slot", "word"),
    )
    # Keep at least one unmasked word, or all short messages would collapse into a single cause.
    tokens = tokens.filter(F.col("n_fixed") > (F.col("word") != WILDCARD).cast("int"))
    tokens = tokens.select(
        "whole",
        "slot",
        "word",
        F.col("whole").bitwiseXOR(F.xxhash64("slot", "word")).alias("others"),
    )

    variable_slots = (
        tokens.groupBy("others", "slot").count().filter(F.col("count") >= min_variants)
    )
    slots_to_mask = (
        null_safe_join(
            tokens.filter(F.col("word") != WILDCARD), variable_slots, ["others", "slot"]
        )
        .groupBy("whole")
        .agg(F.array(F.max(F.struct("count", "slot"))["slot"]).alias("slots"))
    )
    return hashed.join(slots_to_mask, "whole").select("cause", _apply_mask())


def _mask_rare_words(causes: DataFrame, min_variants: int) -> DataFrame:
    """Mask words that vary together, which single-word comparison cannot detect.

    A word is rare if fewer than `min_variants` causes of the same length have it at that position.
    Rare words are masked if at least `min_variants` causes are otherwise identical.
    """
    token_keys = ["length", "slot", "word"]
    hashed = causes.withColumns(
        {"whole": F.xxhash64("cause"), "length": F.size("words")}
    )
    tokens = hashed.select(
        "whole", "length", F.posexplode("words").alias("slot", "word")
    )
    rare_tokens = null_safe_join(
        tokens,
        tokens.groupBy(*token_keys).count().filter(F.col("count") < min_variants),
        token_keys,
    )
    masked = hashed.join(
        rare_tokens.groupBy("whole").agg(F.collect_list("slot").alias("slots")), "whole"
    )
    masked = masked.select("cause", _apply_mask()).filter(
        _count_unmasked_words("masked") > 0
    )
    return null_safe_join(
        masked,
        masked.groupBy("masked").count().filter(F.col("count") >= min_variants),
        ["masked"],
    )


def _apply_mask() -> Column:
    masked = F.transform(
        "words",
        lambda word, position: F.when(
            F.array_contains("slots", position), WILDCARD
        ).otherwise(word),
    )
    return masked.alias("masked")


def _count_unmasked_words(words_column: str) -> Column:
    return F.size(F.array_remove(words_column, WILDCARD))
