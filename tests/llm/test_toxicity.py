import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from stratafit.errors import InvalidArgumentError
from stratafit.llm.positive_unlabelled import (
    Examples,
    estimate_prior,
    fit_weights,
    logistic_loss,
    non_negative_risk,
    sigmoid_loss,
)
from stratafit.llm.queries import load, toxicity_scores
from stratafit.llm.toxicity import (
    drop_toxic,
    fit_from_labels,
    fit_toxicity_model,
    score_toxicity,
)
from stratafit.plans.summaries import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows

# Synthetic insults: one stem with several suffixes.
INSULTS = [f"Grumbl{suffix}" for suffix in "er ing ed est ish oid ix um".split()]


def make_document_text(number: int) -> str:
    insults = [INSULTS[number % 7], INSULTS[number % 3 + 4]] * (number % 5 == 0)
    return " ".join([generate_text(number, 20 + number % 90), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, make_document_text(n)) for n in range(100, 500)] + EDGE_CASE_ROWS
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100, 300)] + [
        (100, 0),
        (0, None),
        (None, 1),
    ]
    return fit_from_labels(
        docs, create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
    )


@pytest.mark.parametrize("loss", [logistic_loss, sigmoid_loss])
def test_risk_matches_supervised_risk_and_gradient_matches_finite_differences(loss):
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, 30)
    negatives = rng.normal(-1, 1, 70)
    margins = np.concatenate([positives, positives, negatives])
    is_positive = np.arange(130) < 30
    risk, gradient = non_negative_risk(margins, is_positive, 0.3, loss)
    assert risk == pytest.approx(
        loss(np.concatenate([positives, -negatives]))[0].mean()
    )
    steps = np.eye(130) / 1e6
    perturbed = [
        non_negative_risk(margins + step, is_positive, 0.3, loss) for step in steps
    ]
    assert gradient == pytest.approx(
        [(new_risk - risk) * 1e6 for new_risk, _ in perturbed], abs=1e-7
    )


def test_overfitting_positives_is_not_rewarded():
    margins = np.array([9.0, 9.0, -9.0, -9.0])
    is_positive = np.array([True, True, False, False])
    risk, gradient = non_negative_risk(margins, is_positive, 0.5, logistic_loss)
    assert 0 <= risk < 1e-3 and (gradient[:2] > 0).all() and (gradient[2:] < 0).all()


def test_recovers_unlabelled_positives():
    is_positive = np.arange(1100) < 100
    rows = np.flatnonzero(is_positive | (np.arange(1100) % 5 == 0))
    examples = Examples(rows, np.zeros_like(rows), np.ones(len(rows)), (1100, 1))
    margins = examples.margins(fit_weights(examples, is_positive, prior=0.2))
    assert np.array_equal(np.flatnonzero(margins > 2), rows) and np.median(margins) < -2
    assert estimate_prior(examples, is_positive) == pytest.approx(0.2, abs=0.01)


def test_drops_unseen_toxic_documents_and_keeps_the_rest(spark, model):
    unseen = [(n, make_document_text(n)) for n in range(1000, 1100)]
    trailing_insults_row = (2000, f"{generate_text(1, 1500)} {' '.join(INSULTS)}")
    docs = documents(spark, [*EDGE_CASE_ROWS, *unseen, trailing_insults_row])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row[:2] for row in collect_rows(filtered_df)] == EDGE_CASE_ROWS + [
        row for row in unseen if row[0] % 5
    ]


@pytest.mark.parametrize("separator", ["\N{NO-BREAK SPACE}", "”“", "\N{EM DASH}", "😀"])
def test_unicode_separators_score_the_same_as_spaces(spark, model, separator):
    texts = [
        make_document_text(n).replace(" ", sep)
        for n in range(1000, 1020)
        for sep in (" ", separator)
    ]
    scores = collect_rows(
        score_toxicity(documents(spark, enumerate(texts)), model).select("toxicity")
    )
    assert scores[::2] == scores[1::2]


def test_scores_match_reference_implementation(spark, model):
    def reference_score(text: str) -> float:
        words = set()
        for token in re.findall(r"[^\W\d_]+", text.lower()):
            is_unsegmented = len(token.encode()) > 32 or max(token) >= "\u0800"
            words |= (
                {token[n : n + 8] for n in range(len(token))}
                if is_unsegmented
                else {token}
            )
        term_counts = Counter(
            term for w in words for term in {f"{w}$", *(w[:n] for n in range(2, 9))}
        )
        total = sum(
            weight * math.log1p(term_counts[t])
            for t, weight in zip(model.terms, model.weights)
        )
        return 1 / (
            1 + math.exp(-total / math.sqrt(1 + len(words) / 300) - model.weights[-1])
        )

    texts = [
        "",
        *map(make_document_text, range(10)),
        make_document_text(5).replace(" ", ""),
        "語grumbler語",
        "Größe grum",
    ]
    scores = collect_rows(
        score_toxicity(documents(spark, enumerate(texts)), model).select("toxicity")
    )
    assert [score for (score,) in scores] == pytest.approx(
        list(map(reference_score, texts)), rel=1e-9
    )


def test_detects_insult_at_any_offset_in_unsegmented_text(spark):
    def make_unsegmented_text(number: int) -> str:
        text = generate_text(number, 60, [chr(0x4E00 + n) for n in range(200)]).replace(
            " ", ""
        )
        # Insert a synthetic insult into every fifth document.
        return text[: number % 97] + "鱼伞" * (number % 5 == 0) + text[number % 97 :]

    docs = documents(spark, [(n, make_unsegmented_text(n)) for n in range(400)])
    model = fit_toxicity_model(
        docs.filter("doc_id % 5 = 0 AND doc_id < 200"), docs.filter("doc_id < 300")
    )
    retained_ids = collect_rows(
        drop_toxic(docs.filter("doc_id >= 300"), model).select("doc_id")
    )
    assert retained_ids == [(n,) for n in range(300, 400) if n % 5]


@pytest.mark.parametrize(("toxic", "clean"), [(40, 0), (40, 1), (1, 0)])
def test_few_or_no_clean_labels_cause_no_false_positives(spark, toxic, clean):
    docs = documents(spark, [(n, make_document_text(n)) for n in range(500)])
    labels = [(5 * n, 1) for n in range(toxic)] + [(1, 0)] * clean
    model = fit_from_labels(
        docs, create_local_dataframe(spark, labels, "doc_id bigint, toxic int")
    )
    retained_ids = collect_rows(drop_toxic(docs, model).select("doc_id"))
    assert retained_ids == [(n,) for n in range(500) if n % 5 or toxic == 1]


def test_vocabulary_size_is_not_capped(spark):
    toxic_text = " ".join(map("".join, product("bcgjqwxyzäö", repeat=3)))
    docs = documents(
        spark, [(n, toxic_text if n < 6 else generate_text(n, 30)) for n in range(60)]
    )
    assert (
        len(fit_toxicity_model(docs.filter("doc_id < 6"), docs, prior=0.1).terms)
        == 11**3
    )


def test_scores_edge_case_rows_and_treats_null_as_empty(odd_docs, no_docs, model):
    scores = [
        score
        for (score,) in collect_rows(score_toxicity(odd_docs, model).select("toxicity"))
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 < scores[0] == scores[1] == min(
        scores
    )
    assert collect_rows(score_toxicity(no_docs, model)) == []


def test_scores_equal_prior_without_toxic_examples(odd_docs, no_docs):
    scored_df = score_toxicity(
        odd_docs, fit_toxicity_model(no_docs, odd_docs, prior=0.25)
    )
    assert collect_rows(scored_df.select("toxicity").distinct()) == [
        (pytest.approx(0.25),)
    ]
    with pytest.raises(InvalidArgumentError):
        fit_toxicity_model(no_docs, odd_docs, prior=1)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, larger_data_dir
):
    labels = dict(
        collect_rows(load(spark, larger_data_dir, "labels").select("doc_id", "toxic"))
    )
    rows = collect_rows(toxicity_scores(spark, larger_data_dir))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )
    held_out = [
        (labels[id_], prediction)
        for id_, is_held_out, _, prediction in rows
        if is_held_out and id_ in labels
    ]
    is_toxic, predicted = np.array(held_out).T == 1
    assert predicted[is_toxic].mean() >= 0.6 and predicted[~is_toxic].mean() <= 0.02
