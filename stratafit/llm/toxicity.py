"""Toxicity scoring with positive-unlabelled learning.

Training needs only confirmed toxic documents and unlabelled text: no negative labels and no
built-in word list. The *terms* of a document are its words and their prefixes, which covers
inflected forms. In scripts written without spaces a word may start at any letter, so the terms are
all character n-grams. Spark selects the terms that are over-represented in the toxic examples, and
their weights are then fitted with the non-negative risk estimator of
:mod:`stratafit.llm.positive_unlabelled`.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafit.errors import InvalidArgumentError
from stratafit.llm.positive_unlabelled import (
    Examples,
    estimate_prior,
    fit_weights,
    sigmoid,
)
from stratafit.llm.ragged import Ragged, distinct, lengths_to_offsets
from stratafit.llm.sampling import sample_per_class
from stratafit.llm.texts import (
    WordCache,
    select_id_and_text,
    split_lowercase_words,
    map_texts,
    cache_per_worker,
    iter_text_slices,
)
from stratafit.plans.filters import BloomKeyFilter
from stratafit.plans.lineage import observe_counts, materialize
from stratafit.plans.sizing import cores
from stratafit.plans.summaries import aggregate
from stratafit.validation import require_int, require_positive

log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.7
# Unless the caller passes a prior, assume most texts are not toxic, so that no text is dropped
# without evidence.
MAX_DERIVED_PRIOR = 0.5

# Two-letter prefixes count as terms only in scripts that take three UTF-8 bytes per letter.
PREFIX_LENGTHS = range(2, 9)
LEAST_PREFIX_BYTES = {2: 6}
# Longer tokens, and all tokens in those scripts, are treated as text written without spaces.
MAX_WORD_BYTES = 32
NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM]"
WORD_END_MARKER = "$"
# Minimum log-likelihood ratio for a term to count as over-represented in toxic documents.
# Below it many terms qualify by chance, which makes texts like the toxic examples look too rare.
MIN_EVIDENCE = 4.0
# Long texts match more terms by chance, so features are scaled down beyond about this many words.
TYPICAL_WORD_COUNT = 300

FEATURES_SCHEMA = "columns array<bigint>, values array<double>"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model. ``weights`` holds one weight per term, followed by the intercept."""

    terms: list[str]
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Score each whole text from 0 to 1. Texts that match no term get the lowest score."""
        featurizer = cache_per_worker(spark, partial(_Featurizer, self.terms))
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(featurizer().examples(texts).margins(weights)))

        return map_texts(text, score_batch, "double")


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_examples: int = 8000,
    audited_share: float = 1.0,
) -> ToxicityModel:
    """Fit a model on toxic and unlabelled DataFrames of ``(doc_id, text)``.

    ``prior`` is the fraction of ``unlabelled`` that is toxic. If omitted, it is estimated from how
    often unlabelled texts resemble the toxic ones. ``audited_share``, the toxic fraction of a
    random audit, is more accurate and is used instead unless it is over twice the estimate.

    At most ``max_examples`` whole documents are sampled from each input, and every term that
    qualifies in the sample gets a weight. A null text is an example without terms. If either input
    is empty, or the toxic examples are indistinguishable from the rest, a warning is logged and
    the model scores every text as the prior, capped at 0.5 unless it was passed explicitly.
    """
    if prior is not None:
        require_positive("prior", prior)
        if prior >= 1:
            raise InvalidArgumentError(f"prior must be below 1, not {prior}")
    require_int("max_examples", max_examples, low=1)
    require_positive("audited_share", audited_share, high=1)
    spark = unlabelled.sparkSession
    combined = select_id_and_text(toxic).withColumn("is_toxic", F.lit(True))
    combined = combined.union(
        select_id_and_text(unlabelled).withColumn("is_toxic", F.lit(False))
    )
    sample = sample_per_class(combined, "is_toxic", max_examples).repartition(
        cores(spark)
    )
    sample, class_counts = observe_counts(
        sample, toxic="is_toxic", unlabelled="NOT is_toxic"
    )
    sample = materialize(sample)
    n_toxic = class_counts.get["toxic"]
    n_total = sum(class_counts.get.values())
    terms = (
        _select_informative_terms(sample, n_toxic / n_total)
        if 0 < n_toxic < n_total
        else []
    )
    if not terms:
        return _constant_model(prior or min(audited_share, MAX_DERIVED_PRIOR))

    featurizer = cache_per_worker(spark, partial(_Featurizer, terms))
    features = map_texts(
        "text", lambda texts: featurizer().as_rows(texts), FEATURES_SCHEMA
    )
    table = sample.select(
        "is_toxic", F.xxhash64("text").alias("order"), features.alias("features")
    )
    # Sort the examples so that the sums, and therefore the weights, are deterministic.
    table = table.toArrow().sort_by([("is_toxic", "ascending"), ("order", "ascending")])
    columns, values = map(
        Ragged.from_lists, table["features"].combine_chunks().flatten()
    )
    examples = Examples(
        columns.owners(), columns.values, values.values, (len(table), len(terms))
    )
    is_toxic = table["is_toxic"].to_numpy()
    if prior is None:
        estimate = estimate_prior(examples, is_toxic)
        prior = audited_share if audited_share < min(2 * estimate, 1) else estimate
        if prior > MAX_DERIVED_PRIOR:
            return _constant_model(MAX_DERIVED_PRIOR)
    return ToxicityModel(terms, fit_weights(examples, is_toxic, prior))


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_examples: int = 8000,
) -> ToxicityModel:
    """Run :func:`fit_toxicity_model` with the documents labelled 1 in ``labels(doc_id, toxic)``.

    All documents serve as unlabelled text. Labels of 0 are optional and only used to compute the
    audited share. Null labels are ignored, and a duplicate id takes its highest label.
    """
    valid = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid = aggregate(
        valid, ["bigint(doc_id) AS doc_id"], "bool_or(int(toxic) = 1) AS is_toxic"
    )
    valid, counts = observe_counts(valid, toxic="is_toxic", all="true")
    toxic = BloomKeyFilter(
        materialize(valid).filter("is_toxic").select("doc_id")
    ).matching(docs)
    n_toxic = counts.get["toxic"]
    n_labels = counts.get["all"]
    audited_share = (n_toxic + 0.5) / (n_labels + 1) if n_toxic < n_labels else 1.0
    return fit_toxicity_model(toxic, docs, prior, max_examples, audited_share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column, replacing any existing column of that name.

    Each score depends only on the row's ``text``. A null text is scored as an empty string.
    """
    return docs.withColumn("toxicity", model.score(docs.sparkSession, "text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    require_positive("threshold", threshold, high=1)
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)


def _constant_model(score: float) -> ToxicityModel:
    log.warning(
        "the toxic examples do not stand out from other texts; all will score %.3g",
        score,
    )
    return ToxicityModel([], np.log([score / (1 - score)]))


class _Featurizer:
    """Builds sparse features from the log-scaled count of distinct words that match each term."""

    def __init__(self, terms: list[str]):
        self._terms = pa.array(terms, pa.string())
        self._memo = WordCache(self._columns_of)

    def examples(self, texts: pa.Array) -> Examples:
        words = _words(texts)
        word_columns, word_ids = self._memo.look_up(words.values)
        text_ids, word_ids = _distinct_pairs(
            pc.list_parent_indices(words).to_numpy(), word_ids
        )
        columns = Ragged.from_lists(word_columns.take(word_ids))
        cell_keys = np.repeat(text_ids, columns.lengths) << 32 | columns.values
        cell_keys, counts = np.unique(cell_keys, return_counts=True)
        rows, columns = np.divmod(cell_keys, 1 << 32)
        length_norm = np.sqrt(
            1 + np.bincount(text_ids, minlength=len(texts)) / TYPICAL_WORD_COUNT
        )
        shape = len(texts), len(self._terms)
        return Examples(rows, columns, np.log1p(counts) / length_norm[rows], shape)

    def as_rows(self, texts: pa.Array) -> pa.StructArray:
        rows, columns, values, _ = self.examples(texts)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        list_arrays = [Ragged(array, offsets).to_lists() for array in (columns, values)]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    def _columns_of(self, words: pa.Array) -> pa.ListArray:
        return _group_by_word(pc.index_in(_terms(words), self._terms))


def _words(texts: pa.Array) -> pa.ListArray:
    """Tokenize into lowercase words, using a sliding character window for unspaced text."""
    tokens = split_lowercase_words(
        pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR, " ")
    )
    utf8 = Ragged.from_strings(tokens.values)
    is_unspaced = utf8.lengths > MAX_WORD_BYTES
    wide_starts = np.flatnonzero(utf8.values >= 0xE0)
    is_unspaced[np.searchsorted(utf8.offsets, wide_starts, "right") - 1] = True
    is_start = np.append(
        np.repeat(is_unspaced, utf8.lengths) & (utf8.values >> 6 != 2), True
    )
    is_start[utf8.offsets] = True
    starts = np.flatnonzero(is_start)
    segments = Ragged(utf8.values, starts).to_binary()
    offsets = np.searchsorted(starts, utf8.offsets)

    is_letter = np.repeat(is_unspaced, np.diff(offsets))
    positions = np.flatnonzero(is_letter)
    ends = np.repeat(offsets[1:], np.diff(offsets))[is_letter]
    shifted = (positions + shift for shift in range(PREFIX_LENGTHS[-1]))
    columns = [
        segments.take(pa.array(indices, mask=indices >= ends)) for indices in shifted
    ]
    windows = pc.binary_join_element_wise(*columns, b"", null_handling="replace")
    words = pc.replace_with_mask(segments, pa.array(is_letter), windows)
    return pa.ListArray.from_arrays(
        pa.array(offsets[tokens.offsets.to_numpy()], pa.int32()), words
    )


def _terms(words: pa.Array) -> pa.Array:
    """Return every word's first term, then every word's second, and so on; null where absent."""
    words = words.cast(pa.string())
    lengths = pc.utf8_length(words)
    terms = [pc.binary_join_element_wise(words, WORD_END_MARKER, "")]
    for size in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, size)
        has_bytes = pc.greater_equal(
            pc.binary_length(prefixes), LEAST_PREFIX_BYTES.get(size, 0)
        )
        terms.append(
            pc.if_else(pc.and_(pc.less_equal(size, lengths), has_bytes), prefixes, None)
        )
    return pa.concat_arrays(terms)


def _group_by_word(term_ids: pa.Array) -> pa.ListArray:
    """Regroup term ids from the layout of :func:`_terms` into one list per word, dropping nulls."""
    matrix = term_ids.fill_null(-1).to_numpy().reshape(len(PREFIX_LENGTHS) + 1, -1).T
    return Ragged(
        matrix[matrix >= 0], lengths_to_offsets((matrix >= 0).sum(axis=1))
    ).to_lists()


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(left.astype(np.int64) << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of each term, per slice of the sample."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            words = _words(batch["text"][row_slice])
            encoded = words.values.dictionary_encode()
            terms = _terms(encoded.dictionary).dictionary_encode()
            text_ids = pc.list_parent_indices(words).to_numpy()
            matches = Ragged.from_lists(
                _group_by_word(terms.indices).take(encoded.indices)
            )
            text_ids, term_ids = _distinct_pairs(
                np.repeat(text_ids, matches.lengths), matches.values
            )
            is_toxic = batch["is_toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_ids
            ]
            count = partial(np.bincount, minlength=len(terms.dictionary))
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "toxic": count(term_ids[is_toxic]),
                    "n": count(term_ids),
                }
            )


def _select_informative_terms(sample: DataFrame, toxic_share: float) -> list[str]:
    """Return the terms whose documents are toxic significantly more often than ``toxic_share``.

    A term is skipped if one of its prefixes ranks higher, as it would only add noise.
    """
    counts = sample.mapInArrow(_count_terms, "term string, toxic bigint, n bigint")
    counts = aggregate(counts, ["term"], "sum(toxic) AS toxic", "sum(n) AS n")
    evidence = (
        f"toxic * ln(toxic / (n * {toxic_share}D))"
        f" + coalesce((n - toxic) * ln((n - toxic) / (n * {1 - toxic_share}D)), 0)"
    )
    counts = counts.filter(f"toxic > greatest(1, n * {toxic_share}D)")
    significant = counts.withColumn("evidence", F.expr(evidence)).filter(
        f"evidence > {MIN_EVIDENCE}"
    )
    ranked = significant.select("term", "evidence").toArrow()
    ranked = ranked.sort_by([("evidence", "descending"), ("term", "ascending")])
    rank = {term: index for index, term in enumerate(ranked["term"].to_pylist())}
    prefix_rank = {
        term: min(rank.get(term[:n], rank[term]) for n in PREFIX_LENGTHS)
        for term in rank
    }
    return [term for term in rank if rank[term] <= prefix_rank[term]]
