"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm.byte_network import ByteNetwork, byte_windows
from fallwatch.llm.tables import in_fold, read_table, unused_column_name
from fallwatch.llm.workers import Columns, with_computed_columns
from fallwatch.operators.skew import top_n_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_EXCERPT_BYTES = 2048
_STEPS_PER_LANGUAGE = 150
_OVERSAMPLING_FACTOR = 2


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each window that may be part of a letter."""
    return np.count_nonzero(windows != ord(" "), axis=1)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _sample_training_excerpts(
    docs: DataFrame, sample_rows: int
) -> list[tuple[str, bytes]]:
    """Sample (lang, excerpt) pairs from at most ``sample_rows`` distinct texts, with an equal quota per language."""
    labelled = (
        docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    labelled = labelled.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 40)))
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"There are over {min(MAX_LANGUAGES, sample_rows)} distinct language labels."
        )
    if not lang_counts:
        return []
    quota = sample_rows // len(lang_counts)
    thresholds = F.create_map(
        *(
            F.lit(x)
            for lang, count in lang_counts
            for x in (lang, (_OVERSAMPLING_FACTOR * quota << 40) / count)
        )
    )
    text_bytes = F.col("text").cast("binary")
    start = 1 + F.col("draw") % F.greatest(
        F.length(text_bytes) - _EXCERPT_BYTES + 1, F.lit(1)
    )
    candidates = labelled.filter(F.col("draw") < thresholds[F.col("lang")])
    excerpts = candidates.select(
        "lang",
        "draw",
        F.substring(text_bytes, start.cast("int"), _EXCERPT_BYTES).alias("excerpt"),
    )
    sample = top_n_per_key(excerpts.distinct(), ["lang"], [F.col("draw")], quota)
    return sorted((row.lang, bytes(row.excerpt)) for row in sample.collect())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_rows: int = 4000, filters_per_width: int = 16
    ) -> "LanguageModel":
        """Train on at most ``sample_rows`` rows that have a ``lang`` and at least one letter in their ``text``.

        Each row contributes up to 2 KiB, from an offset determined by a hash of the text. Duplicate texts count
        once. If no rows qualify, the model has no languages.
        """
        sample = _sample_training_excerpts(docs, sample_rows)
        if not sample:
            return cls([], None)
        languages = sorted({lang for lang, _ in sample})
        windows, text_indices = byte_windows([excerpt for _, excerpt in sample])
        labels = np.array([languages.index(lang) for lang, _ in sample])[text_indices]
        network = ByteNetwork.untrained(len(languages), filters_per_width)
        if (has_letters := _count_letter_bytes(windows) > 0).any():
            network.train(
                windows[has_letters],
                labels[has_letters],
                _STEPS_PER_LANGUAGE * len(languages),
            )
        return cls(languages, network)

    def predict(self, texts: list[bytes]) -> Columns:
        """Predict each text's language by averaging the probabilities of all its windows, weighted by letter bytes."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, text_indices = byte_windows(texts)
        scores = (
            self.network.probabilities(windows) * _count_letter_bytes(windows)[:, None]
        )
        scores = np.add.reduceat(
            scores, np.searchsorted(text_indices, np.arange(len(texts)))
        )
        has_letters = np.array([_has_letter(text) for text in texts])
        label_names = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": label_names[np.where(has_letters, scores.argmax(axis=1), -1)],
            "score": np.divide(
                scores.max(axis=1),
                scores.sum(axis=1),
                np.zeros(len(texts)),
                where=has_letters,
            ),
        }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite ``lang_pred`` and its probability ``score``, predicted from the full ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    Ties go to the language whose name sorts first. All rows are returned, including duplicates.
    """
    return with_computed_columns(docs, model.predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for one of the model's languages.

    If the model has no languages, only texts without letters are dropped.
    """
    keep_col = unused_column_name(docs, "identified")

    def compute_keep_mask(texts: list[bytes]) -> Columns:
        is_confident = model.predict(texts)["score"] >= (
            min_score if model.languages else 0
        )
        return {
            keep_col: is_confident & np.array([_has_letter(text) for text in texts])
        }

    return (
        with_computed_columns(docs, compute_keep_mask, f"{keep_col} boolean")
        .filter(keep_col)
        .drop(keep_col)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(0).alias("held_out")
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
