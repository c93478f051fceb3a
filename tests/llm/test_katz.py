import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from fallwatch.llm.blocks import FAN_OUT_CONF_KEY
from fallwatch.llm.katz import (
    MAX_DISCOUNTED_COUNT,
    KatzModel,
    document_log_probabilities,
    good_turing_cuts,
)
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, split

START, END = " start", " end"


def tokens(text):
    return [*split(ascii_lower(text)), END]


def build_reference_scorer(texts, order):
    """Build a reference Katz backoff scorer using plain dictionaries."""
    counts_by_history = defaultdict(Counter)
    for text in texts:
        padded = [START] * (order - 1) + tokens(text)
        for i in range(order - 1, len(padded)):
            for width in range(order):
                counts_by_history[tuple(padded[i - width : i])][padded[i]] += 1
    counts_of_counts = [Counter() for _ in range(order)]
    for history, word_counts in counts_by_history.items():
        counts_of_counts[len(history)].update(word_counts.values())
    discounts = list(map(good_turing_cuts, counts_of_counts))

    @cache
    def discounted_probs(history):
        counts = counts_by_history.get(history, Counter())
        discounted = {
            word: n - discounts[len(history)][min(n, MAX_DISCOUNTED_COUNT + 1)]
            for word, n in counts.items()
        }
        return {
            word: n / (counts.total() + (discounted == counts))
            for word, n in discounted.items()
        }

    @cache
    def backoff_weight(history):
        lower_order_mass = (
            sum(probability(history[1:], word) for word in discounted_probs(history))
            if history
            else 0
        )
        return (1 - sum(discounted_probs(history).values())) / (1 - lower_order_mass)

    def probability(history, word):
        return discounted_probs(history).get(word) or backoff_weight(history) * (
            probability(history[1:], word) if history else 1
        )

    def score(text):
        padded = [START] * (order - 1) + tokens(text)
        ngrams = zip(*(padded[offset:] for offset in range(order)))
        return sum(
            math.log10(probability(tuple(history), word)) for *history, word in ngrams
        )

    return score


def generate_zipf_rows(num_rows, seed, vocab_size=60):
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(vocab_size)]
    weights = [1 / (n + 1) ** 1.5 for n in range(vocab_size)]
    return [
        (n, " ".join(rng.choices(words, weights, k=rng.randrange(30))))
        for n in range(num_rows)
    ]


def test_discounts_sum_to_good_turing_unseen_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_cuts(counts_of_counts)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.216) / (1 - 0.216))
    assert sum(
        discounts[count] * num_ngrams for count, num_ngrams in counts_of_counts.items()
    ) == pytest.approx(1000)
    assert good_turing_cuts({2: 7}).tolist() == [0, 0.5, 0.5, 0.5, 0.5, 0.5, 0]


@pytest.mark.parametrize(("order", "fan_out"), [(2, 3), (4, 512)])
def test_scores_match_reference_implementation(spark, configure, order, fan_out):
    configure({FAN_OUT_CONF_KEY: fan_out})
    train_rows = (
        generate_zipf_rows(150, 0) + make_edge_case_rows()[:11] + [(0, "only this")] * 7
    )
    rows = train_rows[::5] + generate_zipf_rows(300, 1, 70) + make_edge_case_rows()
    model = KatzModel.fit(documents(spark, train_rows), order, bundle_bytes=4_000)
    docs = documents(spark, rows).selectExpr("text", "text AS original")
    actual = model.score(docs, bundle_bytes=1_500).collect()
    reference_scorer = build_reference_scorer([t for _, t in train_rows], order)
    assert len(actual) == len(rows)
    assert [row.score for row in actual] == pytest.approx(
        [reference_scorer(row.original) for row in actual], rel=1e-9
    )


def test_saved_model_probabilities_sum_to_one_for_each_history(spark, tmp_path):
    train_rows = generate_zipf_rows(150, 0) + [(0, "only this")] * 7
    KatzModel.fit(documents(spark, train_rows), 3, str(tmp_path), bundle_bytes=4_000)
    model = KatzModel.load(spark, str(tmp_path))
    words = {word for _, text in train_rows for word in split(text)} | {"unknown", ""}
    histories = [
        "w0 w0",
        "w1 w7",
        "w40 w0",
        "only this",
        "w0 only",
        "unknown w2",
        "w2 unknown",
    ]
    docs = spark.createDataFrame(
        [(f"{history} {word}", history) for history in histories for word in words],
        ["text", "history"],
    )
    totals = Counter()
    for row in model.score(docs, per_token=True).collect():
        totals[row.history] += 10 ** row.token_scores[2]
    assert totals == pytest.approx(dict.fromkeys(histories, 1), abs=1e-12)


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    scored_df = KatzModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "a b")])
    )
    assert tuple(
        scored_df.select("n_tokens", "n_known", "base_score", "score").first()
    ) == (3, 0, 0, 0)


def test_document_log_probabilities_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample
):
    doc_tokens = {
        doc_id: tokens(text)
        for doc_id, text in sample("documents")[["doc_id", "text"]].values
    }
    held_out_ids = {
        doc_id for doc_id in doc_tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token
        for doc_id in doc_tokens.keys() - held_out_ids
        for token in doc_tokens[doc_id]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    actual = document_log_probabilities(spark, sample_dir).collect()
    assert len(actual) == len(doc_tokens) and {row.train_tokens for row in actual} == {
        train_counts.total()
    }
    for row in actual:
        token_counts = [train_counts[token] for token in doc_tokens[row.doc_id]]
        assert (row.held_out, row.n_tokens, row.n_known) == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
