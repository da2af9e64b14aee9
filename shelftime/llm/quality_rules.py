"""Document quality filtering based on tokeniser fertility.

Public vocabularies are trained on prose, so token metrics for prose fall in a narrow range.
Mojibake and encoded data produce many tokens or trigger byte fallback, separator lines and padding
produce very few, and spam or tables have low token entropy. Each document is measured with the
vocabulary that yields the fewest tokens, and must meet the thresholds for its language, falling
back to those for its script.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.llm.batches import run_offsets, split_batches
from shelftime.llm.documents import doc_id, sanitized_text
from shelftime.llm.repetition import count_repetition
from shelftime.llm.scripts import NO_SCRIPT, OTHER_SCRIPT, detect_dominant_script
from shelftime.llm.vocabularies import Vocabulary
from shelftime.session import ship_package

_RULE_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, script string, vocabulary string, "
    "n_tokens long, chars_per_token double, fallback_share double, entropy_bits double, "
    "relative_entropy double"
)

# The entropy of prose grows with length up to about this many tokens, then plateaus.
ENTROPY_TOKEN_CAP = 256


@dataclass(frozen=True)
class QualityThresholds:
    """Acceptable ranges of token metrics for prose.

    Entropy is normalised by its maximum for the token count, with the count capped at
    ``ENTROPY_TOKEN_CAP``.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_relative_entropy: float = 0.7

    def breach(
        self, chars_per_token: float, fallback_share: float, entropy: float
    ) -> str | None:
        """Return the name of the first metric that violates its threshold, or None if all pass."""
        if fallback_share > self.max_fallback_share:
            return "fallback_share"
        if not self.min_chars_per_token <= chars_per_token <= self.max_chars_per_token:
            return "chars_per_token"
        return "relative_entropy" if entropy < self.min_relative_entropy else None


# Scripts that are tokenised almost character by character have lower entropy per token.
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.3, 8.0, 0.2),
    "Cyrillic": QualityThresholds(1.2, 7.0, 0.2, 0.65),
    "Greek": QualityThresholds(0.9, 6.0, 0.3, 0.5),
    "Arabic": QualityThresholds(0.9, 6.0, 0.3, 0.5),
    "Hebrew": QualityThresholds(0.9, 6.0, 0.3, 0.5),
    "Devanagari": QualityThresholds(0.7, 5.0, 0.4, 0.5),
    "Thai": QualityThresholds(0.7, 5.0, 0.4, 0.5),
    "Hangul": QualityThresholds(0.7, 5.0, 0.5, 0.6),
    "Han": QualityThresholds(0.5, 4.0, 0.7, 0.6),
    OTHER_SCRIPT: QualityThresholds(0.25, 5.0, 1.0, 0.3),
    NO_SCRIPT: QualityThresholds(3.0, 8.0, 0.05),
}
# Keyed by language and script, so a wrong language tag does not reject a text in another script.
LANGUAGE_THRESHOLDS = {
    ("en", "Latin"): QualityThresholds(1.7, 8.0, 0.1),
    ("de", "Latin"): QualityThresholds(1.5, 7.0, 0.1),
    ("es", "Latin"): QualityThresholds(1.5, 7.0, 0.1),
    ("fr", "Latin"): QualityThresholds(1.5, 7.0, 0.1),
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings: vocabularies, thresholds, and base length and repetition rules."""

    vocabularies: Sequence[Vocabulary]
    script_bands: Mapping[str, QualityThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )
    language_bands: Mapping[tuple[str, str], QualityThresholds] = field(
        default_factory=LANGUAGE_THRESHOLDS.copy
    )
    min_words: int = 20
    max_repeat_percent: int = 30

    def judge(self, texts: pa.Array, languages: pa.Array) -> dict[str, Sequence]:
        """Evaluate the rules on one batch and return the result columns."""
        counts = count_repetition(texts)
        metrics = self._fertility(texts)
        is_short = counts["n_words"] < self.min_words
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        scripts = [*map(detect_dominant_script, texts.to_pylist())]
        thresholds = map(self._band, languages.to_pylist(), scripts)
        checked_metrics = map(
            metrics.get, ("chars_per_token", "fallback_share", "relative_entropy")
        )
        reasons = np.array(
            [*map(QualityThresholds.breach, thresholds, *checked_metrics)], object
        )
        reasons[is_repetitive], reasons[is_short] = "n_repeat_words", "n_words"
        reasons = pa.array(reasons, pa.string())
        outcome = {
            "base_failed": is_short | is_repetitive,
            "kept": reasons.is_null(),
            "reason": reasons,
        }
        return {**counts, **outcome, "script": scripts, **metrics}

    def _band(self, language: str | None, script: str) -> QualityThresholds:
        return self.language_bands.get((language, script)) or self.script_bands[script]

    def _fertility(self, texts: pa.Array) -> dict[str, Sequence]:
        """Compute each text's token metrics using the vocabulary that yields the fewest tokens."""
        encoders = [vocabulary.encoder() for vocabulary in self.vocabularies]
        is_fallback = [encoder.is_fallback() for encoder in encoders]
        vocabulary_names, stats = [], []
        for encodings in zip(*(encoder.encode(texts) for encoder in encoders)):
            best_idx, ids = min(enumerate(encodings), key=lambda pair: len(pair[1]))
            probs = np.diff(run_offsets(np.sort(ids))) / max(len(ids), 1)
            vocabulary_names.append(self.vocabularies[best_idx].name)
            stats.append(
                (len(ids), is_fallback[best_idx][ids].sum(), probs @ np.log2(1 / probs))
            )
        n_tokens, n_fallbacks, entropy = np.array(stats).T
        return {
            "vocabulary": vocabulary_names,
            "n_tokens": n_tokens.astype(np.int64),
            "chars_per_token": pc.utf8_length(texts).to_numpy()
            / np.maximum(n_tokens, 1),
            "fallback_share": n_fallbacks / np.maximum(n_tokens, 1),
            "entropy_bits": entropy,
            "relative_entropy": entropy
            / np.log2(np.clip(n_tokens, 2, ENTROPY_TOKEN_CAP)),
        }


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> Column:
    @F.arrow_udf(_RULE_RESULT_SCHEMA)
    def evaluate_batches(
        pairs: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch([*pair], ["text", "lang"]) for pair in pairs
        ):
            yield pa.record_batch(
                rules.judge(batch["text"], batch["lang"])
            ).to_struct_array()

    ship_package(docs.sparkSession)
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return evaluate_batches(sanitized_text(), language.cast("string"))


def evaluate_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the counts, metrics, ``kept`` flag and rejection ``reason`` for each row of ``docs``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty
    texts, whose metrics are 0. A null, missing or unknown ``lang`` falls back to the script's
    thresholds. Texts are never truncated. Thresholds are inclusive, and ties between vocabularies
    go to the first. Null and duplicate ids pass through. No shuffle is required.
    """
    return docs.select(doc_id(), _evaluate_rules(docs, rules).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all input columns."""
    return docs.where(_evaluate_rules(docs, rules)["kept"])
