"""Hierarchical language identification: predict the language family, then the language within it.

One-vs-rest linear support vector machines (SVMs) select the family. Within each family, a one-vs-one SVM is trained
for every pair of languages, and the language with the most pairwise votes is predicted.
Features are hashed character n-grams of the full text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    cell_sizes,
    run_start_mask,
    to_code_points,
    row_sums,
    slice_by_size,
)
from tallystar.llm.columns import (
    broadcast_model,
    apply_arrow_kernel,
    limit_arrow_batch_size,
    named,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from tallystar.llm.svm import fit_svm
from tallystar.operators.frames import collect_bounded, literal_frame
from tallystar.runtime import materialize

UNDETERMINED = "und"

# Language families by ISO 639-1 code. Unlisted labels are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "si", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "bantu": ("rw", "sn", "sw", "xh", "zu"),
}

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
# Caps the size of the broadcast model. With more than 256 SVMs, each gets fewer hashed features.
MAX_MODEL_WEIGHTS = 1 << 24

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_CASE_FOLD_TABLE = np.array(
    [ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, range(1 << 16))],
    np.uint16,
)
# Knuth's multiplier for hashing 32-bit values.
_HASH_FACTOR = np.uint32(2654435761)


def ngram_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse rows ``(features, values, offsets)`` of square-rooted relative n-gram frequencies.

    Letters are lowercased, and each run of non-letter characters is collapsed to a single space.
    """
    code_points, offsets = to_code_points(texts)
    code_points = np.where(
        code_points >> 16, code_points, _CASE_FOLD_TABLE.take(code_points, mode="clip")
    )
    code_points = np.insert(code_points, np.repeat(offsets, 2)[1:-1], _SPACE)
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << bits, np.diff(offsets) + 2
    )
    keep_mask = (code_points != _SPACE) | run_start_mask(code_points, row_keys)
    code_points = code_points[keep_mask]
    row_keys = row_keys[keep_mask]
    hashes, keys = code_points * _HASH_FACTOR, []
    for lag in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[lag:]) * _HASH_FACTOR
        keys.append(
            (row_keys[lag:] | hashes >> 32 - bits)[row_keys[lag:] == row_keys[:-lag]]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint32) << bits)
    frequencies = counts / np.repeat(row_sums(counts, offsets), np.diff(offsets))
    return (
        (keys % (1 << bits)).astype(np.uint16),
        np.sqrt(frequencies, dtype=np.float32),
        offsets,
    )


@dataclass(frozen=True)
class LanguageClassifier:
    """Languages grouped by family, with one weight vector per SVM in :func:`plan_binary_classifiers` order."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def predict(
        self, texts: pa.Array, has_letter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its score, P(family) * P(language | family)."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return predictions, scores
        features, values, offsets = ngram_features(
            texts, int(np.log2(self.weights.shape[1] - 1))
        )

        def log_odds(svm_id: int) -> np.ndarray:
            return (
                row_sums(self.weights[svm_id].take(features) * values, offsets)
                + self.weights[svm_id, -1]
            )

        svm_offset = len(self.families)
        family_probs = np.exp(
            -np.logaddexp(
                0, -np.array([log_odds(family) for family in range(svm_offset)], float)
            )
        )
        for family, languages in enumerate(self.families):
            pairs = list(combinations(range(len(languages)), 2))
            rows = np.flatnonzero((family_probs.argmax(axis=0) == family) & has_letter)
            if len(rows):
                logits = np.zeros((len(rows), len(languages), len(languages)))
                for svm_id, (first, second) in enumerate(pairs, svm_offset):
                    logits[:, first, second] = log_odds(svm_id)[rows]
                best_classes, language_probs = _one_vs_one_vote(
                    logits - logits.transpose(0, 2, 1)
                )
                predictions[rows] = np.array(languages, object)[best_classes]
                scores[rows] = (
                    language_probs
                    * family_probs[family, rows]
                    / family_probs[:, rows].sum(axis=0)
                )
            svm_offset += len(pairs)
        return predictions, scores


def _one_vs_one_vote(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most-voted class and its probability from pairwise coupling. Probability breaks ties."""
    probs = 1 / np.exp(-logits.clip(-50, 50)).sum(axis=2)
    probs /= probs.sum(axis=1, keepdims=True)
    best_classes = ((logits > 0).sum(axis=2) + probs).argmax(axis=1)
    return best_classes, probs[np.arange(len(logits)), best_classes]


def plan_binary_classifiers(families: Sequence[Sequence[str]]) -> list[dict[str, int]]:
    """Map languages to +1/-1 labels for each SVM: one-vs-rest per family first, then one-vs-one pairs by family."""
    languages = [language for family in families for language in family]
    one_vs_rest = [
        {language: 1 if language in family else -1 for language in languages}
        for family in families
    ]
    return one_vs_rest + [
        {first: 1, second: -1}
        for family in families
        for first, second in combinations(family, 2)
    ]


def fit_language_classifier(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = 4000,
    cost: float = 4.0,
) -> LanguageClassifier:
    """Fit all SVMs in parallel, one per task, on at most ``sample_rows`` labelled texts.

    Texts are sampled by hash and stratified equally by language, so ``sample_rows`` must be at least the number of
    languages. Rows with no label or no letters are skipped, and texts are deduplicated. If no usable rows remain,
    the classifier has no languages.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    labelled = docs.select(
        text_of(text).alias("text"), named(label).cast("string").alias("lang")
    ).dropna()
    labelled = labelled.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    # Duplicate texts share a hash, so counting rows would undersample languages with many duplicates.
    distinct_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts_by_language = dict(
        collect_bounded(distinct_counts, sample_rows, "languages for the sample")
    )
    quota = sample_rows // max(len(counts_by_language), 1)
    # Downsample large languages to about twice the quota before shuffling any text.
    fractions = [
        (lang, (2 * quota + 10) / count) for lang, count in counts_by_language.items()
    ]
    sample_df = (
        labelled.join(
            F.broadcast(literal_frame(spark, fractions, "lang string, share double")),
            "lang",
        )
        .filter("draw <= share")
        .dropDuplicates(["lang", "draw"])
    )
    return _fit_binary_classifiers(materialize(sample_df), quota, families, cost)


def _fit_binary_classifiers(
    sample_df: DataFrame, quota: int, families: Mapping[str, Sequence[str]], cost: float
) -> LanguageClassifier:
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    within_quota = sample_df.select("lang", "draw", rank.alias("place")).filter(
        F.col("place") <= quota
    )
    hash_cutoffs = dict(within_quota.groupBy("lang").max("draw").collect())

    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    grouped: dict[str | None, list[str]] = {}
    for language in sorted(hash_cutoffs):
        grouped.setdefault(family_by_language.get(language), []).append(language)
    plan = plan_binary_classifiers(list(grouped.values()))
    bits = min(FEATURE_BITS, int(np.log2(MAX_MODEL_WEIGHTS / max(len(plan), 1))))
    svm_labels = literal_frame(
        sample_df.sparkSession,
        [
            (svm_id, lang, sign, hash_cutoffs[lang])
            for svm_id, signs in enumerate(plan)
            for lang, sign in signs.items()
        ],
        "machine int, lang string, sign int, last_draw double",
    )

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
        texts = examples["text"].combine_chunks()
        sparse_rows = []
        for row_slice in slice_by_size(cell_sizes(texts)):
            features, values, offsets = ngram_features(texts[row_slice], bits)
            sparse_rows += zip(
                np.split(features, offsets[1:-1]),
                np.split(values, offsets[1:-1]),
                strict=True,
            )
        weights = fit_svm(
            sparse_rows, examples["sign"].to_numpy(), 1 << bits, cost
        ).astype(np.float32)
        return pa.table(
            {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
        )

    examples = sample_df.join(F.broadcast(svm_labels), "lang").filter(
        "draw <= last_draw"
    )
    examples = examples.select("machine", "sign", "draw", "text").repartitionById(
        max(len(plan), 1), "machine"
    )
    weights = dict(
        examples.groupBy("machine")
        .applyInArrow(fit, "machine int, weights binary")
        .collect()
    )
    return LanguageClassifier(
        list(grouped.values()),
        np.array(
            [np.frombuffer(weights[svm_id], np.float32) for svm_id in range(len(plan))]
        ),
    )


def predict_language(
    docs: DataFrame, classifier: LanguageClassifier, text: str = "text"
) -> Column:
    """Return a ``(lang_pred, score)`` struct column for a text column of ``docs``."""
    model_broadcast = broadcast_model(docs.sparkSession, classifier)

    def predict(texts: pa.Array, has_letter: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return model_broadcast.value.predict(
            texts, has_letter.to_numpy(zero_copy_only=False)
        )

    return apply_arrow_kernel(
        predict,
        "lang_pred string, score double",
        text_of(text),
        text_of(text).rlike(_LETTER_PATTERN),
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns without a shuffle.

    Each row is classified independently on its full text. Null text and text without letters get ``und`` and 0, as
    does every row if the classifier has no languages. Ties resolve to the first language in code point order.
    """
    return with_struct_fields(docs, predict_language(docs, classifier, text))


def filter_by_language_score(
    docs: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = 0.5,
    text: str = "text",
    label: str = "lang",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, and fill null labels with the prediction.

    A classifier with no languages cannot score rows, so in that case only texts without letters are dropped.
    """
    if not classifier.families:
        return docs.filter(text_of(text).rlike(_LETTER_PATTERN))
    temp_col = unique_column_name(docs, "language")
    prediction = F.col(temp_col)
    scored = docs.withColumn(temp_col, predict_language(docs, classifier, text))
    filtered = scored.filter(
        (prediction["score"] >= min_score) & (prediction["lang_pred"] != UNDETERMINED)
    )
    return filtered.withColumn(
        label, F.coalesce(named(label).cast("string"), prediction["lang_pred"])
    ).drop(temp_col)
