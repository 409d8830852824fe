"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import re
from collections.abc import Iterable, Sequence
from importlib import resources
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic languages: their stop words, and the syllables used to generate all other words.
LANGUAGES = {
    "en": ("the of and to in is that it", "th er on an re he in ed nd ha at ing"),
    "fr": ("le la de et un une des est", "ai ou eau ré ment que tre ier oi é elle"),
    "de": ("der die und das mit von den zu", "sch ein ung keit ver ge ach pf ü ö lich"),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng, (stop_words, syllables) = Random(seed), (
        part.split() for part in LANGUAGES[lang]
    )
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` rows."""
    full_rows = [
        (doc_id, text, *(lang or ["en"]), "web", text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return table(spark, DOCUMENT_SCHEMA, full_rows).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank texts, unusual whitespace, a duplicate and a very long text."""
    return [
        (900, None, None),
        (901, "", "en"),
        (902, " \t\r\n\x0b\x0c", "en"),
        (903, "Ünï çödé 😀   İ\x00x\x1c", "xx"),
        (904, generate_text(904, 60), None),
        (905, generate_text(905, 80), "en"),
        (905, generate_text(905, 80), "en"),
        (None, generate_text(906, 70), "en"),
        (907, generate_text(907, 60_000), "en"),
    ]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("theirs") for name in (*names, "row", "count", "col", "a.b c")}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def load_sql(name: str) -> str:
    """Load a SQL query bundled with `pennant.llm`."""
    return (resources.files("pennant.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(df))
