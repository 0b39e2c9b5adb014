"""Language identification with unigram models marginalised over segmentations.

All languages share a fixed vocabulary of byte-level tokens, each with its own token probabilities.
The likelihood of a text is summed over all segmentations rather than taken from one tokenization.
The probabilities are fitted by expectation maximisation (Kudo, ACL 2018); the vocabulary is never
updated. Tokens do not cross word boundaries, so the likelihood factorises over words and each
distinct word only needs to be scored once.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafit.functions.arrays import to_lists, to_matrix
from stratafit.llm.lattice import Lattice, Vocabulary
from stratafit.llm.ragged import Ragged, iter_row_slices
from stratafit.llm.sampling import sample_per_class
from stratafit.llm.texts import (
    MEMO_WORDS,
    WordCache,
    split_lowercase_words,
    map_texts,
    cache_per_worker,
    sanitize_text,
    iter_text_slices,
)
from stratafit.llm.tokens import read_vocabulary
from stratafit.plans.lineage import materialize
from stratafit.plans.sizing import parallelism
from stratafit.plans.summaries import aggregate
from stratafit.validation import require_int

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED_LANGUAGE = "und"

# Matches tokens that can occur in a lowercase word with a leading space.
WORD_PIECE_PATTERN = re.compile(rb" ?[a-z\x80-\xff]*")
# Weight of the uniform distribution mixed into each language, so no word has zero probability.
SMOOTHING = 0.01
# Approximate per-task limits on the number of scores held in a lattice and in the word cache.
MAX_LATTICE_CELLS = 1 << 19
MAX_CACHE_CELLS = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape (tokens, languages)."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the full ``text`` of up to ``docs_per_language`` documents per ``lang``.

    ``doc_id`` is only used for sampling. Rows with no language or no letters are ignored; if no
    rows remain, the model has no languages. The vocabulary file lists base64-encoded tokens and
    their ranks.
    """
    require_int("docs_per_language", docs_per_language, low=1)
    require_int("iterations", iterations, low=1)
    vocabulary = load_vocabulary(vocabulary_path)
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    sample = sample_per_class(labelled, "lang", docs_per_language)
    word_counts = sample.mapInArrow(_count_words, "lang string, word binary, n bigint")
    word_counts = word_counts.repartition(
        parallelism(docs.sparkSession), "lang", "word"
    )
    word_counts = materialize(aggregate(word_counts, ["lang", "word"], "sum(n) AS n"))

    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    uniform = np.full((len(vocabulary), len(languages)), 1 / len(vocabulary))
    model = LanguageModel(vocabulary, languages, uniform)
    for _ in range(iterations if languages else 0):
        counts = _compute_expected_counts(word_counts, model)
        probabilities = (1 - SMOOTHING) * counts / counts.sum(
            axis=0
        ) + SMOOTHING * uniform
        model = LanguageModel(vocabulary, languages, probabilities)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to the documents, overwriting any existing values.

    Each row is classified from its full ``text`` alone. The score is the posterior probability of
    the predicted language under a uniform prior, and ties are broken by language name. Null texts
    and texts without letters get ``und`` with score 0, as do all rows if the model is empty.
    """
    get_classifier = cache_per_worker(
        docs.sparkSession, partial(_LanguageClassifier, model)
    )
    prediction = map_texts(
        "text", lambda texts: get_classifier().guess(texts), "lang string, score double"
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a rank file, add all single bytes, and keep the tokens that can occur in words."""
    lines = read_vocabulary(path, DEFAULT_VOCABULARY).splitlines()
    tokens = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    tokens |= {bytes([byte]) for byte in range(256)}
    return Vocabulary(sorted(filter(WORD_PIECE_PATTERN.fullmatch, tokens - {b""})))


class _LanguageClassifier:
    """Executor-side classifier that caches per-word scores."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._width = len(model.languages)
        self._weights = model.vocabulary.weights(model.probabilities)
        if self._width:
            self._memo = WordCache(
                self._score_words, min(MEMO_WORDS, MAX_CACHE_CELLS // self._width)
            )

    def guess(self, texts: pa.Array) -> pa.StructArray:
        lang_indices = np.full(len(texts), self._width)
        scores = np.zeros(len(texts))
        if self._width:
            has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
            log_probs = self._log_likelihoods(texts)[has_letter]
            lang_indices[has_letter] = log_probs.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self._model.languages, UNDETERMINED_LANGUAGE]).take(
            lang_indices
        )
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words = split_lowercase_words(texts)
        word_scores, rows = self._memo.look_up(words.values)
        text_indices = pc.list_parent_indices(words).to_numpy()
        by_language = to_matrix(word_scores, self._width).T
        return np.column_stack(
            [
                np.bincount(text_indices, scores[rows], len(texts))
                for scores in by_language
            ]
        )

    def _score_words(self, words: pa.Array) -> pa.ListArray:
        scores = np.zeros((len(words), self._width))
        for rows, lattice in _build_lattices(
            words, self._model.vocabulary, self._width
        ):
            scores[rows] = lattice.log_likelihoods(self._weights)
        return to_lists(scores)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary, num_models: int
) -> Iterator[tuple[slice, Lattice]]:
    """Yield size-bounded lattices over the words, each prefixed with a space to mark its start."""
    prefixed = pc.binary_join_element_wise(b"", words, b" ")
    for rows in iter_row_slices(
        Ragged.from_strings(prefixed).offsets, MAX_LATTICE_CELLS // max(num_models, 4)
    ):
        yield rows, Lattice(Ragged.from_strings(prefixed[rows]), vocabulary)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for rows in iter_text_slices(batch["text"]):
            words = split_lowercase_words(batch["text"][rows])
            langs = batch["lang"][rows].take(pc.list_parent_indices(words))
            occurrences = pa.table({"lang": langs, "word": words.values})
            groups = occurrences.group_by(["lang", "word"], use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run the E-step. At most one row per language and token is collected to the driver."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = model.vocabulary.weights(model.probabilities)
        counts = np.zeros_like(weights)
        for batch in batches:
            for lang_index, language in enumerate(model.languages):
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                for rows, lattice in _build_lattices(
                    lang_batch["word"], model.vocabulary, 1
                ):
                    frequencies = lang_batch["n"][rows].to_numpy()
                    counts[:, lang_index] += lattice.expected_counts(
                        weights[:, lang_index], frequencies
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.take(flat_indices)})

    totals = aggregate(
        word_counts.mapInArrow(compute_partition_counts, "cell bigint, n double"),
        ["cell"],
        "sum(n) AS n",
    )
    totals = totals.toArrow()
    counts = np.zeros_like(model.probabilities)
    counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    return counts
