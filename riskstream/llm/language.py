"""Language identification with span-level labels for mixed-language text.

A word's script determines its candidate languages, which are scored by character n-grams. Viterbi
decoding then finds the best label sequence, applying a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from riskstream.llm.arrays import to_list_array, iter_chunk_slices
from riskstream.llm.columns import with_struct_fields
from riskstream.llm.scripts import N_SCRIPTS, TokenizedTexts, split_words
from riskstream.llm.viterbi import decode_best_spans

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
# Probability mass that each language reserves for unseen n-grams.
_SMOOTHING_FRACTION = 0.01
# A language is a candidate for a script if at least this fraction of its training words use it.
_MIN_SCRIPT_FRACTION = 0.05
# Fixed-point scale: scores are quantized to this many steps per nat so that sums are exact.
_STEPS_PER_NAT = 16
# Cap, in nats, on one word's evidence against a candidate, since it may be a name or loanword.
_MAX_WORD_EVIDENCE = 10
_EXCLUDED_SCORE = -(2**24)
# Size of the chunk a task scores at once, in bytes of text times number of languages.
_CELLS_PER_CHUNK = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model. Uses about 0.5 MB per language."""

    languages: tuple[str, ...]  # sorted by training word count, descending
    gram_weights: np.ndarray  # [language, n-gram bucket]: log probability
    candidates: (
        np.ndarray
    )  # [language, script]: whether the language is a candidate for the script


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model by counting the hashed character n-grams and scripts of ``text`` per ``lang``.

    Rows with a null in either column or with no letters are ignored. Counts are pre-aggregated per
    task, so the data shuffled and collected is bounded by the model size.
    """
    totals = (
        labelled_docs.filter("lang IS NOT NULL AND text IS NOT NULL")
        .select(col("lang").cast("string"), col("text").cast("binary"))
        .mapInArrow(_count_features, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(langs), _N_BUCKETS + N_SCRIPTS))
    lang_indices = pc.index_in(totals["lang"], langs).to_numpy()
    counts[lang_indices, totals["feature"].to_numpy()] = totals["n"].to_numpy()
    order = np.argsort(-counts[:, _N_BUCKETS:].sum(axis=1), kind="stable")
    ngram_probs, script_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[order], [_N_BUCKETS])
    )
    weights = np.log(
        (1 - _SMOOTHING_FRACTION) * ngram_probs + _SMOOTHING_FRACTION / _N_BUCKETS
    )
    uses_script = script_probs >= _MIN_SCRIPT_FRACTION
    return LanguageModel(
        languages=tuple(langs.take(order).to_pylist()),
        gram_weights=weights.astype(np.float32),
        candidates=uses_script | ~uses_script.any(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, predicted from ``text`` only.

    ``lang_spans`` are half-open code point ranges ``start, end`` with their ``lang``; each language
    switch costs ``switch_penalty`` nats. A span's letters count towards its language, weighted by
    the probability that the span is in that language. ``lang_pred`` has the highest weighted count,
    and ``score`` is that count as a fraction of all letters. Ties go to the language with more
    training words.

    A null text or one with no letters is ``und`` with score 0 and no spans, as is every text if the
    model has no languages. Every language is a candidate for a script that no language uses.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    penalty = round(switch_penalty * _STEPS_PER_NAT)
    spans_type = "array<struct<start:long,end:long,lang:string>>"

    @arrow_udf(f"lang_pred string, score double, lang_spans {spans_type}")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        for texts in batches:
            for chunk in iter_chunk_slices(
                texts, _CELLS_PER_CHUNK // max(len(local_model.languages), 4)
            ):
                yield _predict_languages(texts[chunk], local_model, penalty)

    return with_struct_fields(docs, identify(col("text").cast("binary")))


def _hash_ngrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's spelling id and hash bucket. Word boundaries count as characters."""
    padded = np.insert(words.letters, words.letter_offsets, 0).astype(np.uint64)
    lengths = np.diff(words.letter_offsets)
    spelling_by_pos = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
    is_letter = padded != 0
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    hashes = (padded + np.uint64(1)) * multiplier
    starts = np.flatnonzero(is_letter)
    spelling_ids = [spelling_by_pos[starts]]
    ngram_hashes = [hashes[starts]]
    starts = np.arange(len(spelling_by_pos))
    hashes = hashes[:-1]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> np.uint64(29)) ^ padded[starts + offset]
        ) * multiplier
        spelling_ids.append(spelling_by_pos[starts])
        ngram_hashes.append(hashes)
        can_extend = is_letter[starts + offset]
        starts = starts[can_extend]
        hashes = hashes[can_extend]
    buckets = [
        (h >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32) for h in ngram_hashes
    ]
    return np.concatenate(spelling_ids), np.concatenate(buckets)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_N_BUCKETS + N_SCRIPTS))
    for batch in batches:
        langs, all_texts = batch.columns
        for lang in langs.unique():
            texts = all_texts.filter(pc.equal(langs, lang))
            counts = totals[lang.as_py()]
            for chunk in iter_chunk_slices(texts, _CELLS_PER_CHUNK // 4):
                words = split_words(texts[chunk])
                spelling_ids, buckets = _hash_ngrams(words)
                frequencies = np.bincount(words.spelling)[spelling_ids]
                counts[:_N_BUCKETS] += np.bincount(buckets, frequencies, _N_BUCKETS)
                counts[_N_BUCKETS:] += np.bincount(words.script, minlength=N_SCRIPTS)
    for lang, counts in totals.items():
        features = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(features)),
            features,
            counts[features].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "feature", "n"])


def _score_words(words: TokenizedTexts, model: LanguageModel) -> np.ndarray:
    """Return a [language, word] matrix of scores relative to each word's best language."""
    spelling_ids, buckets = _hash_ngrams(words)
    sums = np.array(
        [np.bincount(spelling_ids, weights[buckets]) for weights in model.gram_weights]
    )
    script = np.empty(sums.shape[1], np.int8)
    script[words.spelling] = words.script
    is_candidate = model.candidates[:, script]
    # N-grams of different lengths cover the same letters, so average their evidence.
    deltas = (
        sums - sums.max(axis=0, where=is_candidate, initial=-np.inf)
    ) / _MAX_NGRAM_LENGTH
    scores = np.rint(np.maximum(deltas, -_MAX_WORD_EVIDENCE) * _STEPS_PER_NAT)
    return (
        np.where(is_candidate, scores, _EXCLUDED_SCORE)
        .astype(np.int32)
        .take(words.spelling, axis=1)
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: int
) -> pa.StructArray:
    words = split_words(texts)
    n_texts = len(texts)
    undetermined_index = len(model.languages)
    support = np.zeros((n_texts, undetermined_index + 1))
    first = last = label = np.zeros(0, np.int64)
    if model.languages and len(words.text):
        scores = _score_words(words, model)
        first, label = decode_best_spans(
            scores, np.diff(words.text, prepend=-1) > 0, penalty
        )
        last = np.append(first[1:], len(words.text)) - 1
        span_scores = (
            np.add.reduceat(scores, first, axis=1, dtype=np.int64) / _STEPS_PER_NAT
        )
        odds = np.exp(span_scores - span_scores.max(axis=0))
        confidence = odds[label, np.arange(len(label))] / odds.sum(axis=0)
        lengths = np.add.reduceat(words.end - words.start, first)
        rows = words.text[first]
        np.add.at(
            support,
            (rows, label),
            confidence * lengths / np.bincount(rows, lengths)[rows],
        )

    langs = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [words.start[first], words.end[last], langs.take(label)],
        ["start", "end", "lang"],
    )
    span_offsets = np.searchsorted(words.text[first], np.arange(n_texts + 1))
    best = np.where(
        np.diff(span_offsets) > 0, support.argmax(axis=1), undetermined_index
    )
    return pa.StructArray.from_arrays(
        [
            langs.take(best),
            np.minimum(support.max(axis=1), 1.0),
            to_list_array(span_offsets, spans),
        ],
        ["lang_pred", "score", "lang_spans"],
    )
