"""Dense toxicity features: lexicon matches, second-person proximity, all-caps words, punctuation and obfuscation."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.batches import lengths_to_offsets
from tapehouse.llm.words import TokenizedBatch

# Common insults in English, German, French and Spanish. The rest of the lexicon is learned from labels.
INSULTS = """
    asshole bastard bitch cretin dumb fool fuck fucking idiot imbecile jerk loser moron pathetic scum shit stupid
    arschloch depp dummkopf trottel vollidiot
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Second-person pronouns and possessives in the same languages, with apostrophes removed.
SECOND_PERSON = """
    you your youre yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi ton ta tes vous votre vos
    tú te tus usted ustedes vosotros
""".split()

# Digits and symbols used as substitutes for the letters they resemble.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (4, 5, 6, 7)
PROXIMITY_WINDOW = 5
STRONG_WEIGHT_THRESHOLD = 3.0

_LEETSPEAK_PATTERN = re.compile(rf"[{re.escape(''.join(LEETSPEAK_MAP))}](?=[^\W\d_])")
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\n]+"
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_OBFUSCATED_WORD_PATTERN = r"(?:\p{L}[^\p{L}\p{M}'’-]+|^[013457@$!])\p{L}"


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (suffixed with ``*``), each weighted by how much it raises the log odds of toxicity."""

    terms: pa.StringArray
    weights: np.ndarray

    def weigh(self, terms: pa.StringArray) -> np.ndarray:
        """Look up the weight of each term, defaulting to 0 for terms not in the lexicon."""
        return np.r_[self.weights, 0.0][
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


def deobfuscate(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Normalize words to lowercase letters and flag the obfuscated ones, such as ``1d.i.0t`` or ``idiooot``."""
    lines = "".join(
        f"{word}\n" for word in pc.utf8_lower(words).to_numpy(zero_copy_only=False)
    )
    decoded = pa.array(
        [_LEETSPEAK_PATTERN.sub(lambda match: LEETSPEAK_MAP[match[0]], lines)]
    )
    letters = pc.replace_substring_regex(decoded, _NON_LETTER_PATTERN, "")[0].as_py()
    collapsed = _REPEATED_CHAR_PATTERN.sub(r"\1", letters)
    uncollapsed, normalized = (
        pc.split_pattern([text], "\n").flatten()[:-1] for text in (letters, collapsed)
    )
    is_obfuscated = pc.or_(
        pc.not_equal(uncollapsed, normalized),
        pc.match_substring_regex(words, _OBFUSCATED_WORD_PATTERN),
    )
    return normalized, is_obfuscated.to_numpy(zero_copy_only=False)


def extract_lexicon_terms(words: pa.StringArray) -> list[pa.StringArray]:
    """Return the lookup terms for normalized words: the words, then their stems (null where a word is too short)."""
    lengths = pc.utf8_length(words)
    stems = {
        n: pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in STEM_LENGTHS
    }
    return [
        pc.if_else(pc.greater_equal(lengths, min_length), terms, None)
        for min_length, terms in {1: words, **stems}.items()
    ]


def extract_toxicity_features(
    texts: pa.StringArray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per text."""
    words = TokenizedBatch(texts)
    normalized, is_obfuscated = deobfuscate(words.vocabulary)
    weights = np.max(
        [lexicon.weigh(terms) for terms in extract_lexicon_terms(normalized)], axis=0
    )
    is_insult, is_second_person = (
        pc.is_in(normalized, pa.array(word_list)).to_numpy(False)
        for word_list in (INSULTS, SECOND_PERSON)
    )
    is_strong = is_insult | (weights >= STRONG_WEIGHT_THRESHOLD)
    n_words = np.maximum(words.counts(), 1)

    features = {"words": words.counts()}
    for name, values in {
        "insults": is_insult,
        "strong_terms": is_strong,
        "terms": weights > 0,
        "weight": weights,
    }.items():
        features[name] = words.totals(values)
        features[f"{name}_density"] = features[name] / n_words
    rate_inputs = {
        "second_person": is_second_person,
        "capitals": pc.and_(
            pc.utf8_is_upper(words.vocabulary),
            pc.greater(pc.utf8_length(normalized), 1),
        ).to_numpy(False),
        "exclamations": sum(
            pc.count_substring(words.vocabulary, char).to_numpy() for char in "!?"
        ),
        "punctuation": ~pc.utf8_is_alnum(words.vocabulary).to_numpy(False),
        "disguise": is_obfuscated,
        "disguised_terms": is_obfuscated & is_strong,
    }
    features |= {
        f"{name}_rate": words.totals(values) / n_words
        for name, values in rate_inputs.items()
    }
    return (
        features
        | _compute_top_weight_features(words, weights)
        | _compute_proximity_features(words, is_strong, is_second_person)
    )


def _compute_top_weight_features(
    words: TokenizedBatch, weights: np.ndarray, top_k: int = 3
) -> dict[str, np.ndarray]:
    """Return the ``top_k`` highest word weights per text. These are not diluted by text length."""
    hits = np.flatnonzero((weights > 0)[words.index])
    doc_idx = words.owner[hits]
    hit_weights = weights[words.index[hits]]
    sorted_weights = np.r_[
        hit_weights[np.lexsort((-hit_weights, doc_idx))], np.zeros(top_k)
    ]
    hit_counts = np.bincount(doc_idx, minlength=words.n_texts)
    starts = lengths_to_offsets(hit_counts)[:-1]
    return {
        f"heaviest_{rank + 1}": np.where(
            hit_counts > rank, sorted_weights[starts + rank], 0
        )
        for rank in range(top_k)
    }


def _compute_proximity_features(
    words: TokenizedBatch, is_strong: np.ndarray, is_second_person: np.ndarray
) -> dict[str, np.ndarray]:
    """Return, per text, the number of strong terms near a second-person word and the inverse of the minimum distance."""
    hits, pronouns = (
        np.flatnonzero(mask[words.index]) for mask in (is_strong, is_second_person)
    )
    doc_idx = words.owner[hits]

    # Pad positions between texts so that the proximity window never reaches into another text.
    padding = PROXIMITY_WINDOW + 1
    hit_pos = hits + padding * doc_idx
    pronoun_pos = np.r_[-np.inf, pronouns + padding * words.owner[pronouns], np.inf]
    next_pos = pronoun_pos[np.searchsorted(pronoun_pos, hit_pos, "right")]
    prev_pos = pronoun_pos[np.searchsorted(pronoun_pos, hit_pos) - 1]
    distances = np.minimum(next_pos - hit_pos, hit_pos - prev_pos)
    in_window = distances <= PROXIMITY_WINDOW

    closeness = np.zeros(words.n_texts)
    np.maximum.at(closeness, doc_idx[in_window], 1 / distances[in_window])
    return {
        "addressed_terms": np.bincount(doc_idx[in_window], minlength=words.n_texts),
        "address_closeness": closeness,
    }
