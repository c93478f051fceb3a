"""Toxicity scoring that is robust to obfuscated spelling: texts are deobfuscated before they are scored.

The score is a logistic function of term densities over a learned lexicon. Weights are non-negative, so adding
non-toxic words cannot cancel out toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.llm.adam import Adam
from fallwatch.llm.deobfuscation import CharacterModel, deobfuscate, with_restored_text
from fallwatch.llm.tables import bounded_sample, in_fold, read_table, materialize
from fallwatch.llm.words import Words, distinct
from fallwatch.llm.workers import Columns, text_slices, with_computed_columns

THRESHOLD = 0.5

# A word's terms are the word itself and its prefixes of these lengths, so inflected forms share features.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# A candidate term must be at least this many times as frequent in toxic texts as in non-toxic ones.
_MIN_LIFT = 2
_STEPS, _RATE, _PENALTY = 400, 1.0, 0.01


def _extract_terms(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return the words, their vocabulary ids, and parallel arrays of (vocabulary id, term)."""
    words = Words.made_of(str.isalpha, texts)
    vocabulary, codes = distinct(words.strings())
    vocabulary = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    vocab_ids = [np.arange(len(vocabulary))]
    terms = [vocabulary]
    for length in _STEM_LENGTHS:
        vocab_ids.append(np.flatnonzero(lengths > length))
        stems = pc.utf8_slice_codeunits(vocabulary.take(vocab_ids[-1]), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "", "-"))
    return words, codes, np.concatenate(vocab_ids), pa.concat_arrays(terms)


def _count_terms(
    words: Words, codes: np.ndarray, vocab_ids: np.ndarray, term_ids: np.ndarray
) -> pa.Table:
    """Return the term frequencies of each text as (row, term, count)."""
    has_terms = np.isin(codes, vocab_ids)
    tokens = pa.table(
        {"row": words.text_index[has_terms], "word": codes[has_terms].astype(np.int64)}
    )
    tokens = tokens.join(
        pa.table({"word": vocab_ids, "term": term_ids}),
        "word",
        join_type="inner",
        use_threads=False,
    )
    counts = tokens.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns(["row", "term", "count"])


def _term_densities(
    texts: list[str], lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, term, density) for lexicon terms, where density is term count / sqrt(word count).

    With this scaling, one insult flags a short text, but one spurious match does not flag a long text.
    """
    words, codes, vocab_ids, terms = _extract_terms(texts)
    term_ids = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()
    counts = _count_terms(
        words, codes, vocab_ids[term_ids >= 0], term_ids[term_ids >= 0]
    )
    row, term, count = (
        column.to_numpy()
        for column in counts.sort_by([("row", "ascending"), ("term", "ascending")])
    )
    return row, term, count / np.sqrt(words.counts[row])


def _candidate_terms(
    sample: DataFrame, num_toxic: int, num_non_toxic: int, max_terms: int
) -> list[str]:
    """Select the terms most overrepresented in toxic texts, ranked by toxic document frequency times log lift."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (False, True):
                for texts in text_slices(
                    batch["restored"].filter(pc.equal(batch["toxic"], label))
                ):
                    words, codes, vocab_ids, terms = _extract_terms(
                        [text.decode() for text in texts]
                    )
                    terms, term_ids = distinct(terms)
                    doc_freq = np.bincount(
                        _count_terms(words, codes, vocab_ids, term_ids)[
                            "term"
                        ].to_numpy()
                    )
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "toxic": doc_freq * label,
                            "harmless": doc_freq * (not label),
                        }
                    )

    counts = sample.mapInArrow(
        count_documents, "term string, toxic long, harmless long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    ).filter("toxic > 0")
    lift = (F.col("toxic") / num_toxic) / (
        (F.col("harmless") + 0.5) / (num_non_toxic + 1)
    )
    top_terms = (
        counts.filter(lift >= _MIN_LIFT)
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_weights(sample: DataFrame, lexicon: pa.Array) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights and an L1 penalty that zeroes out uninformative terms."""

    def extract_features(texts: list[bytes]) -> Columns:
        row, term, density = _term_densities([text.decode() for text in texts], lexicon)
        offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return {
            name: pa.ListArray.from_arrays(offsets, arr)
            for name, arr in [("terms", term), ("densities", density)]
        }

    features = with_computed_columns(
        sample, extract_features, "terms array<int>, densities array<float>", "restored"
    )
    table = (
        features.select("draw", "toxic", "terms", "densities").toArrow().sort_by("draw")
    )
    row = pc.list_parent_indices(table["terms"]).to_numpy()
    labels = table["toxic"].to_numpy()
    term, density = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "densities")
    )
    weights = np.zeros(len(lexicon))
    bias = np.zeros(1)
    optimizer = Adam([weights, bias])
    for step in range(_STEPS):
        error = (
            _sigmoid(np.bincount(row, weights[term] * density, len(labels)) + bias)
            - labels
        )
        gradient = np.bincount(term, error[row] * density, len(weights)) + _PENALTY
        optimizer.step(
            [gradient, error.sum(keepdims=True) + _PENALTY * bias],
            _RATE * (1 - step / _STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    terms: list[str]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        max_terms: int = 512,
    ) -> "ToxicityModel":
        """Fit the character model on all ``docs``, and learn the lexicon from at most ``sample_rows`` of them.

        ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Rows with a null in either are ignored, and conflicting
        labels resolve to toxic. Texts are deduplicated by id. If either class has no examples, every text gets
        the same score: the toxic rate, smoothed with one extra non-toxic example.
        """
        char_model = CharacterModel.fit(docs)
        doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
        doc_labels = doc_labels.agg(
            F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
        )
        doc_labels = doc_labels.join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = materialize(
            bounded_sample(doc_labels, "doc_id", doc_labels.count(), sample_rows),
            "labels",
        )
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        labelled = labelled.groupBy("draw", "toxic").agg(F.min("text").alias("text"))
        sample = materialize(
            with_restored_text(labelled, char_model).drop("text"), "restored-sample"
        )
        num_toxic, num_non_toxic = sample.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        if not num_toxic or not num_non_toxic:
            return cls(
                char_model,
                [],
                np.zeros(0),
                float(np.log((num_toxic + 0.01) / (num_non_toxic + 1))),
            )
        terms = _candidate_terms(sample, num_toxic, num_non_toxic, max_terms)
        weights, bias = _fit_weights(sample, pa.array(terms, pa.string()))
        return cls(
            char_model,
            [term for term, weight in zip(terms, weights) if weight],
            weights[weights > 0],
            bias,
        )

    def predict(self, texts: list[bytes]) -> Columns:
        row, term, density = _term_densities(
            deobfuscate(texts, self.characters), pa.array(self.terms, pa.string())
        )
        scores = _sigmoid(
            np.bincount(row, self.weights[term] * density, len(texts)) + self.bias
        )
        return {"score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)}


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``predicted`` columns, computed from the full ``text``.

    A null or empty text scores the same as one with no lexicon terms. All rows are preserved, including duplicates.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs, lambda texts: model_bc.value.predict(texts), "score double, predicted int"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one of the five folds from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(0).alias("held_out")
    )
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0))
    )
    return score_toxicity(docs, model).drop("text")
