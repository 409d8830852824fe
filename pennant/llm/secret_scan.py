"""Credential detection and redaction, using three regex rules and a conditional random field for what they miss."""

import re
import zlib
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pennant.llm.batches import BroadcastModel, iter_text_slices, get_utf8_buffer
from pennant.llm.columns import text_or_empty, with_struct_fields, with_text
from pennant.llm.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    CRFTagger,
    decode_sequences,
    fit_tagger,
)
from pennant.llm.sampling import bounded_sample
from pennant.llm.secret_examples import random_look_alike, random_secret
from pennant.llm.secret_tokens import N_TEMPLATES, TEMPLATE_SIZE, tokenise


class BaseRule(NamedTuple):
    """A regex rule. A match is a secret if its last capture group has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


class Secret(NamedTuple):
    """A span in code points, end exclusive. The credential itself starts at `value_start`, after any key."""

    start: int
    end: int
    value_start: int
    kind: str
    is_base: bool


BASE_RULES = (
    BaseRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    BaseRule("access", "(AKIA[A-Z0-9]+)", 20),
    BaseRule("hex", "([0-9a-f]{24,})", 24),
)
TAGGER_KIND = "tagged"

_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(zip(Secret._fields, [pa.int32()] * 3 + [pa.string(), pa.bool_()]))
)
_TEXT_BYTES_PER_BATCH = 256 << 10
_MIN_PASSAGES = 2000
_PASSAGE_TOKENS = 96


def fit_secret_tagger(docs: DataFrame, *, max_training_rows: int = 3000) -> CRFTagger:
    """Train the tagger on passages sampled from the documents, so that it learns their ordinary text.

    No manual labels are needed. The base rules label existing secrets, and synthetic credentials and benign
    look-alikes are injected into each passage. If there are no documents, only synthetic examples are used.

    Args:
        max_training_rows: Maximum sample size. Each row yields one passage, or several if the sample is small.
    """
    n_passages = -(-_MIN_PASSAGES // max(min(docs.count(), max_training_rows), 1))

    @F.arrow_udf("binary")
    def sample_passages_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_sample_passages(text.as_py(), n_passages).tobytes() for text in texts],
            pa.binary(),
        )

    def to_passages(sample: DataFrame) -> DataFrame:
        return sample.select(
            "doc_id", sample_passages_udf(text_or_empty()).alias("passages")
        )

    packed = b"".join(
        row.passages
        for row in bounded_sample(docs, max_training_rows, to_passages).collect()
    )
    passages = (
        np.frombuffer(packed, np.int32) if packed else _sample_passages("", n_passages)
    )
    passages = passages.reshape(-1, N_TEMPLATES + 1, _PASSAGE_TOKENS).transpose(1, 0, 2)
    return fit_tagger(passages[:-1], passages[-1], N_TEMPLATES * TEMPLATE_SIZE)


def find_secrets(docs: DataFrame, tagger: CRFTagger | None = None) -> DataFrame:
    """Add a `secrets` column with each text's `Secret` spans, ordered by start and then by rule.

    Every base rule match is reported. Tagger spans are added with kind `tagged`, unless base spans
    already cover them. By default the tagger is trained on the input documents.

    Null or empty texts have no spans, and long texts are decoded in full. Tagging ties resolve to `OUTSIDE`.
    Returns one row per input row, including duplicates, so empty input gives empty output. No shuffle is needed.
    """
    broadcast_tagger = BroadcastModel(
        docs.sparkSession, tagger or fit_secret_tagger(docs)
    )

    @F.arrow_udf(from_arrow_type(_SECRETS_ARROW_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(scan_texts(texts, broadcast_tagger.value)), _SECRETS_ARROW_TYPE
        )

    return with_struct_fields(
        docs, F.struct(scan_udf(text_or_empty()).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame, tagger: CRFTagger | None = None, *, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each credential that `find_secrets` detects with `marker`, and update `n_chars` if present.

    Overlapping credentials share one marker. Null texts and texts without credentials are unchanged.
    """
    broadcast_tagger = BroadcastModel(
        docs.sparkSession, tagger or fit_secret_tagger(docs)
    )

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, scan_texts(texts, broadcast_tagger.value))
        return pa.array(
            [
                _redact_text(text.as_py(), spans, marker) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return with_text(docs, redact_udf(text_or_empty()))


def scan_texts(texts: pa.Array, tagger: CRFTagger) -> Iterator[list[Secret]]:
    """Yield the secrets found in each text. Texts must be non-null."""
    for batch_slice in iter_text_slices(texts, _TEXT_BYTES_PER_BATCH):
        has_base_match = pc.match_substring_regex(
            texts[batch_slice], "|".join(rule.pattern for rule in BASE_RULES)
        ).to_pylist()
        for text, is_matched, tagged_secrets in zip(
            texts[batch_slice],
            has_base_match,
            _find_tagged_secrets(texts[batch_slice], tagger),
        ):
            base_secrets = _find_base_secrets(text.as_py()) if is_matched else []
            reported, max_end = [], 0
            for secret in sorted(
                base_secrets + tagged_secrets, key=lambda secret: secret.start
            ):
                if secret.is_base or secret.end > max_end:
                    reported.append(secret)
                max_end = max(max_end, secret.end)
            yield reported


def _find_base_secrets(text: str) -> list[Secret]:
    return [
        Secret(*match.span(), match.start(1), rule.kind, True)
        for rule in BASE_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]


def _find_tagged_secrets(texts: pa.Array, tagger: CRFTagger) -> list[list[Secret]]:
    content, offsets = get_utf8_buffer(texts)
    tokens = tokenise(content, offsets)
    tags = decode_sequences(
        tagger.emissions(tokens.features), tagger.transitions, tokens.bounds
    )
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
    text_indices = np.searchsorted(tokens.bounds, first_tokens, "right") - 1

    # Convert byte offsets to code point offsets by subtracting the preceding UTF-8 continuation bytes.
    byte_offsets = np.array(
        [offsets[text_indices], tokens.starts[first_tokens], tokens.ends[last_tokens]]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(content & 0xC0 == 0x80), byte_offsets
    )
    secrets_by_text = [[] for _ in range(len(texts))]
    for text_index, start, end in zip(
        text_indices, (starts - text_starts).tolist(), (ends - text_starts).tolist()
    ):
        secrets_by_text[text_index].append(
            Secret(start, end, start, TAGGER_KIND, False)
        )
    return secrets_by_text


def _redact_text(text: str, secrets: list[Secret], marker: str) -> str:
    parts, max_end = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > max_end or not parts:
            parts += [text[max_end:start], marker]
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def _sample_passages(text: str, n_passages: int) -> np.ndarray:
    """Sample labelled passages at random positions. Each has one row per feature template, then a row of tags."""
    random = Random(zlib.crc32(text.encode()))
    words = text.split()
    return np.array(
        [_build_labelled_passage(words, random) for _ in range(n_passages)], np.int32
    )


def _build_labelled_passage(words: list[str], random: Random) -> np.ndarray:
    start = random.randrange(len(words) or 1)
    injection_rate = random.choice([0.02, 0.05, 0.1, 0.5])
    passage, injected_spans = "", []
    for i in range(start, start + _PASSAGE_TOKENS):
        if words and random.random() > injection_rate:
            passage += f"{words[i % len(words)]} "
            continue
        before, secret, after = random.choice([random_secret, random_look_alike])(
            random
        )
        injected_spans.append((len(passage + before), len(passage + before + secret)))
        passage += f"{before}{secret}{after} "

    content = np.frombuffer(passage.encode(), np.uint8)
    is_secret = np.zeros(len(content), bool)
    for span in injected_spans + [
        (secret.value_start, secret.end) for secret in _find_base_secrets(passage)
    ]:
        is_secret[slice(*[len(passage[:offset].encode()) for offset in span])] = True
    tokens = tokenise(content, np.array([0, len(content)]))
    tags = np.select(
        [~is_secret[tokens.starts], is_secret[tokens.starts - 1]],
        [OUTSIDE, INSIDE],
        BEGIN,
    )
    return np.vstack([tokens.features, tags])[:, :_PASSAGE_TOKENS]
