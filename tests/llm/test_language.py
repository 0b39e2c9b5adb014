import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stratafit.llm.language import LanguageModel, fit_language_model, identify_languages
from stratafit.llm.lattice import Lattice, Vocabulary
from stratafit.llm.queries import load, predicted_languages
from stratafit.llm.ragged import Ragged
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbab"]
WORDS = [b"a", b"abab", b"bbababa", b"bbb"]

# Synthetic test languages.
SYLLABLES = {
    "xa": "ka lo mi ren".split(),
    "xb": "sch ung ei ö".split(),
    "xc": "на то ли ж".split(),
}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    word_counts = np.array([1, 2, 3, 4])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(Ragged.from_strings(pa.array(WORDS)), vocabulary)
    likelihoods = np.array(
        [
            sum(piece_probs[path].prod(axis=0) for path in enumerate_segmentations(w))
            for w in WORDS
        ]
    )
    assert lattice.log_likelihoods(vocabulary.weights(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )

    expected_counts = sum(
        n
        * piece_probs[path, 0].prod()
        / likelihood
        * np.bincount(path, minlength=len(PIECES))
        for word, n, likelihood in zip(WORDS, word_counts, likelihoods[:, 0])
        for path in enumerate_segmentations(word)
    )
    assert lattice.expected_counts(
        vocabulary.weights(piece_probs)[:, 0], word_counts
    ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("probability", [1e-8, 1.0])
def test_long_word_does_not_underflow_or_overflow(probability):
    vocabulary = Vocabulary([b"a"])
    lattice = Lattice(Ragged.from_strings(pa.array([b"a" * 5000])), vocabulary)
    log_likelihood = lattice.log_likelihoods(
        vocabulary.weights(np.array([[probability]]))
    ).item()
    assert log_likelihood == pytest.approx(
        5000 * math.log(probability), rel=1e-12, abs=1e-9
    )


def test_full_text_scores_match_reference_forward_pass(spark):
    pieces = [
        *PIECES,
        b" ",
        b" a",
        b" ab",
        *map(str.encode, ("日", "本", "日本", "語の")),
    ]
    pieces += [bytes([byte]) for byte in range(128, 256)]
    # Near-identical languages keep the posterior from saturating at 1, so every term affects it.
    piece_probs = np.random.default_rng(0).uniform(0.00699, 0.00701, (len(pieces), 2))
    texts = [
        "Abba, ab 12 ba!",
        "日本語の" * 420,
        generate_text(0, 1500, ["a", "b", "ab"]).replace(" ", ""),
    ]

    def reference_predict(text: str) -> tuple[str, float]:
        normalized = "".join(
            f" {word}" for word in re.findall(r"[^\W\d]+", text.lower())
        ).encode()
        log_alpha = [np.zeros(2)]
        for end in range(1, len(normalized) + 1):
            suffix_matches = [
                (n, len(p))
                for n, p in enumerate(pieces)
                if normalized.endswith(p, 0, end)
            ]
            log_alpha.append(
                np.logaddexp.reduce(
                    [
                        log_alpha[-size] + np.log(piece_probs[n])
                        for n, size in suffix_matches
                    ]
                )
            )
        return "xy"[log_alpha[-1].argmax()], np.exp(
            log_alpha[-1].max() - np.logaddexp.reduce(log_alpha[-1])
        )

    model = LanguageModel(Vocabulary(pieces), ["x", "y"], piece_probs)
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    expected = [
        (lang, pytest.approx(score, abs=1e-8))
        for lang, score in map(reference_predict, texts)
    ]
    assert collect_rows(predictions.select("lang_pred", "lang_score")) == expected


def test_identifies_full_texts_and_marks_texts_without_letters_undetermined(spark):
    labelled_rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    unusable_rows = [
        (50, None, "xa"),
        (51, "12 …", "no-letter"),
        (52, "unlabelled", None),
    ]
    model = fit_language_model(
        documents(spark, labelled_rows + unusable_rows, "lang string"), iterations=2
    )
    assert model.languages == ["xa", "xb", "xc"]
    assert model.probabilities.sum(axis=0) == pytest.approx(1)

    mixed_language_text = (
        generate_text(1, 500, SYLLABLES["xa"])
        + " "
        + generate_text(2, 3000, SYLLABLES["xb"])
    )
    rows = [
        *EDGE_CASE_ROWS,
        (40, mixed_language_text),
        (41, "НАТОЛИ" * 400),
        (42, "… 😀"),
    ]
    docs = documents(spark, [(*row, "misleading") for row in rows], "lang string")
    predictions = collect_rows(
        identify_languages(docs, model).select("doc_id", "lang_pred", "lang_score")
    )
    assert len(predictions) == len(rows)
    assert all(
        score == 0 if lang == "und" else 1 / 3 <= score <= 1
        for _, lang, score in predictions
    )
    assert {id_ for id_, lang, _ in predictions if lang == "und"} == {0, 1, 2, 4, 42}
    assert {(8, "xa"), (40, "xb"), (41, "xc")} <= {
        prediction[:2] for prediction in predictions
    }


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = documents(spark, [(1, "same", "xb"), (2, "same", "xa")], "lang string")
    predictions = identify_languages(docs, fit_language_model(docs, iterations=1))
    assert (
        collect_rows(predictions.select("lang_pred", "lang_score")) == [("xa", 0.5)] * 2
    )


def test_empty_training_set_marks_all_texts_undetermined(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert set(
        collect_rows(identify_languages(odd_docs, model).select("lang_pred"))
    ) == {("und",)}
    assert collect_rows(identify_languages(no_docs, model)) == []


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    labels = dict(
        collect_rows(load(spark, data_dir, "documents").select("doc_id", "lang"))
    )
    rows = collect_rows(predicted_languages(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(labels)
    assert all(
        is_held_out == (zlib.crc32(str(id_).encode()) % 3 == 1)
        for id_, is_held_out, _, _ in rows
    )
    assert (
        np.mean(
            [lang == labels[id_] for id_, is_held_out, lang, _ in rows if is_held_out]
        )
        >= 0.93
    )
