"""Two-stage language identification: predict the language family, then the language within that family.

Every classifier is a linear support vector machine (SVM) over hashed words and character n-grams. Each family has a
one-vs-rest classifier, and each pair of languages within a family has a one-vs-one classifier.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import Columns, annotate, map_batches, small_batches
from tapehouse.llm.sampling import sample_labelled_documents
from tapehouse.llm.words import NgramBags, NgramHashing, SparseVector
from tapehouse.session import create_literal_df

UNDETERMINED = "und"
_LETTER = r"\p{L}"

# ISO 639-1 codes of languages that are related closely enough to be confused.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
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
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

Languages = tuple[str, ...]
ClassPair = tuple[Languages, Languages]


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Classifier training settings. Training uses at most ``max_rows`` documents, balanced across languages.

    ``cost`` is the SVM penalty (C) for margin violations. A language not listed in ``families`` forms its own family.
    """

    families: Mapping[str, Languages] = field(default_factory=lambda: FAMILIES)
    hashing: NgramHashing = NgramHashing(shortest=1, longest=3, bits=16)
    max_rows: int = 8_000
    cost: float = 1000.0
    epochs: int = 10


@dataclass(frozen=True)
class LanguageModel:
    """The trained language families and SVM weights per class pair. A positive margin predicts the first class."""

    hashing: NgramHashing
    families: Sequence[Languages]
    machines: Mapping[ClassPair, np.ndarray]

    def predict(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and confidence. Only the predicted family's one-vs-one classifiers are run."""
        languages = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if self.families and len(valid_indices):
            family_preds, confidence[valid_indices] = self._choose_family(
                texts.take(valid_indices)
            )
            for family_idx in np.unique(family_preds):
                row_indices = valid_indices[family_preds == family_idx]
                language_preds, language_confidence = self._hold_duels(
                    texts.take(row_indices), self.families[family_idx]
                )
                languages[row_indices] = np.array(self.families[family_idx], object)[
                    language_preds
                ]
                confidence[row_indices] *= language_confidence
        return languages, confidence

    def _choose_family(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.families) == 1:
            return np.zeros(len(texts), int), np.ones(len(texts))
        bags = _build_ngram_bags(texts, self.hashing)
        margins = np.stack(
            [
                bags.dot(self.machines[class_pair])
                for class_pair in _family_class_pairs(self.families)
            ]
        )
        second_best, best = np.sort(margins, axis=0)[-2:]
        return margins.argmax(axis=0), _margin_to_confidence((best - second_best) / 2)

    def _hold_duels(
        self, texts: pa.StringArray, family: Languages
    ) -> tuple[np.ndarray, np.ndarray]:
        """Predict the language by one-vs-one voting, breaking ties by highest minimum margin, then alphabetically."""
        if len(family) == 1:
            return np.zeros(len(texts), int), np.ones(len(texts))
        bags = _build_ngram_bags(texts, self.hashing)
        votes = np.zeros((len(family), len(texts)))
        min_margins = np.full((len(family), len(texts)), np.inf)
        for i, j in combinations(range(len(family)), 2):
            margin = bags.dot(self.machines[(family[i],), (family[j],)])
            for language_idx, signed_margin in ((i, margin), (j, -margin)):
                votes[language_idx] += signed_margin > 0
                min_margins[language_idx] = np.minimum(
                    min_margins[language_idx], signed_margin
                )
        confidence = _margin_to_confidence(min_margins)
        language_preds = (votes + confidence / 2).argmax(axis=0)
        return language_preds, confidence[language_preds, np.arange(len(texts))]


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train each classifier in its own task, using the full ``text`` and ``lang`` of a bounded sample of ``docs``.

    Rows with no id, no language or no letters are ignored, and duplicate texts count once. The model holds one
    fixed-size weight array per classifier.
    """
    labels_df = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample_df = sample_labelled_documents(
        docs, labels_df, config.max_rows, balanced=True
    ).where(F.col("text").rlike(_LETTER))
    families = _group_by_family(
        [row.label for row in sample_df.select("label").distinct().collect()],
        config.families,
    )
    language_pairs = [
        ((first,), (second,))
        for family in families
        for first, second in combinations(family, 2)
    ]
    class_pairs = [*_family_class_pairs(families), *language_pairs]
    return LanguageModel(
        config.hashing,
        families,
        _fit_classifiers(sample_df, class_pairs, config) if class_pairs else {},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text only, and ``score``, a margin-based confidence from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Every row gets its own result, including duplicates and rows with a null id. Empty
    input returns no rows. Existing columns with the same names as the output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.StringArray) -> Columns:
        return dict(
            zip(
                ("lang_pred", "score"),
                broadcast_model.value.predict(texts),
                strict=True,
            )
        )

    return annotate(docs, predict_batch, "lang_pred string, score double")


def fit_svm(
    examples: Sequence[SparseVector],
    signs: Sequence[int],
    n_features: int,
    cost: float,
    epochs: int,
) -> np.ndarray:
    """Fit a linear hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    There is no separate bias term: a text's feature values sum to one, so a constant added to all weights acts as one.
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(examples))
    squared_norms = [float(values @ values) for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            buckets, values = examples[i]
            residual = 1 - signs[i] * (weights.take(buckets) @ values)
            delta = min(max(residual / squared_norms[i], -duals[i]), cost - duals[i])
            if delta:
                duals[i] += delta
                weights[buckets] += delta * signs[i] * values
    return weights.astype(np.float32)


def _build_ngram_bags(texts: pa.StringArray, hashing: NgramHashing) -> NgramBags:
    return NgramBags(pc.utf8_lower(texts), hashing)


def _margin_to_confidence(margin: np.ndarray) -> np.ndarray:
    """Map a margin to a confidence: 0.5 on the decision boundary and about 0.98 at the target margin of 1."""
    return (1 + np.tanh(2 * margin)) / 2


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Languages]
) -> list[Languages]:
    family_by_language = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        groups[family_by_language.get(language, language)].append(language)
    return [tuple(members) for members in groups.values()]


def _family_class_pairs(families: Sequence[Languages]) -> list[ClassPair]:
    class_pairs = [
        (family, tuple(code for other in families if other != family for code in other))
        for family in families
    ]
    return class_pairs if len(families) > 1 else []


def _fit_classifiers(
    sample_df: DataFrame, class_pairs: list[ClassPair], config: LanguageTrainingConfig
) -> dict[ClassPair, np.ndarray]:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for classifier_id, classifier_batches in groupby(
            small_batches(batches), lambda batch: batch["machine"][0].as_py()
        ):
            examples, signs = [], []
            for batch in classifier_batches:
                examples += _build_ngram_bags(batch["text"], config.hashing).vectors()
                signs += batch["sign"].to_pylist()
            weights = fit_svm(
                examples, signs, config.hashing.buckets, config.cost, config.epochs
            )
            yield {"machine": [classifier_id], "weights": [weights.tobytes()]}

    assignments = [
        (classifier_id, language, sign)
        for classifier_id, class_pair in enumerate(class_pairs)
        for languages, sign in zip(class_pair, (1, -1), strict=True)
        for language in languages
    ]
    assignments_df = create_literal_df(
        sample_df.sparkSession, assignments, "machine int, label string, sign int"
    )
    training_df = sample_df.join(F.broadcast(assignments_df), "label")
    partitioned_df = training_df.repartitionById(
        len(class_pairs), F.col("machine")
    ).sortWithinPartitions(F.xxhash64("text", "label"))
    weight_rows = map_batches(
        partitioned_df, fit_partition, "machine int, weights binary"
    ).collect()
    return {
        class_pairs[classifier_id]: np.frombuffer(weights, np.float32)
        for classifier_id, weights in weight_rows
    }
