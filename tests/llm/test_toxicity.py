"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscated forms are synthetic."""

from itertools import product

import numpy as np
import pytest

from fallwatch.llm import deobfuscation
from fallwatch.llm.deobfuscation import deobfuscate, viterbi
from fallwatch.llm.toxicity import ToxicityModel, document_toxicity, score_toxicity
from fallwatch.llm.words import code_points
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

INSULTS = ("blatherskite", "gormless")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(30, n)} {INSULTS[n % 2] if n % 5 == 0 else 'coffee'} {generate_text(30, -n)}",
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (5, 1),
        (777, 1),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "stray"), (301, None)])
    return ToxicityModel.fit(
        docs_df,
        spark.createDataFrame([*labels, (301, 0)], LABEL_SCHEMA),
        sample_rows=250,
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("Ka 8l4th3r$k1t3, tor", "ka blatherskite, tor"),
        ("ka g o r m l e s s\ttor", "ka gormless\ttor"),
        ("g.o.r.m.l.e.s.s.", "gormless."),
        ("gooooormlessssss!!", "gormless!!"),
        ("b 1 @ t h e e e r s k i 7 e", "blatherskite"),
        ("Coffee  1984 (kator)\n\n3.5% \0 ", "coffee  1984 (kator)\n\n3.5% \0 "),
    ],
)
def test_deobfuscate_restores_obfuscated_words_and_preserves_plain_text(
    model, written, meant
):
    assert deobfuscate(
        [b"", written.encode(), b" ", written.encode()], model.characters
    ) == ["", meant, " ", meant]


@pytest.mark.parametrize("span", ["k4t0r", "v 1 n", "5kk-u1", "h33j!", "0m..y5"])
def test_viterbi_finds_minimum_cost_path(model, span):
    span_code_points = code_points(span + "\n").astype(np.uint64)
    candidates, costs = deobfuscation._build_lattice(
        span_code_points, np.array([len(span)])
    )
    arcs = [
        [(chr(code), cost) for code, cost in zip(*row) if cost < np.inf]
        for row in zip(candidates, costs)
    ]

    def compute_path_cost(path):
        cost, word = sum(cost for _, cost in path), ""
        for candidate, _ in path:
            if candidate == "\0":
                cost += 0 if word else np.inf
            elif word or candidate.isalpha():
                history = sum(
                    ord(char) << 21 * lag
                    for lag, char in enumerate(word.rjust(3)[:-4:-1])
                )
                symbol, word = (
                    (candidate, word + candidate) if candidate.isalpha() else (" ", "")
                )
                cost += model.characters.costs(
                    np.array([history], np.uint64), np.array([ord(symbol)], np.uint64)
                )[0]
        return cost

    best_decoding = "".join(
        candidate for candidate, _ in min(product(*arcs), key=compute_path_cost)
    )
    assert (
        viterbi(["k4", span], model.characters)[1]
        == best_decoding.replace("\0", "")[:-1]
    )


def test_obfuscated_insult_scores_like_plain_insult_at_any_position(spark, model):
    variants = ["gormless", "G0RML355", "g o r m l e s s", "gormmmmless", "coffee"]
    rows = [
        (n, f"{generate_text(50, 1_000)} {variant}")
        for n, variant in enumerate(variants)
    ]
    rows.append((5, f"{generate_text(20_000, 1_001)}{' bl4th3rskite' * 200}"))
    results = score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [row.predicted for row in results] == [1, 1, 1, 1, 0, 1]
    assert len({row.score for row in results[:4]}) == 1


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    results = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert len(results) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.5 and row.predicted == 0 for row in results
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, predicted):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    results = score_toxicity(
        docs_df, ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    ).collect()
    assert results[0].score == results[1].score and results[0].predicted == predicted


def test_held_out_f1_score(spark, sample_dir, sample):
    results = document_toxicity(spark, sample_dir).toPandas()
    assert list(results) == ["doc_id", "held_out", "score", "predicted"] and len(
        results
    ) == len(sample("documents"))
    results = results[results.held_out].merge(sample("labels"), on="doc_id")
    assert (
        2
        * (results.toxic & results.predicted).sum()
        / (results.toxic.sum() + results.predicted.sum())
        > 0.85
    )
