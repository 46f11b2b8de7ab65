"""Word-level text quality signals and the heuristic labelling functions that separate prose from junk."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.arrays import count_per_item, flatten_bytes, factorize_pairs
from tillwise.llm.text import TokenizedBatch, is_any_of

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be at by this are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    le la les de et un une du que est pour qui dans pas sur
    el en y los se del las por con no una para lo
""".split()

_PUNCTUATION = ".,;:?\"'()«»“”‘’¿¡"
_SYMBOLS = b"#*$%&|<>^~=\\{}"

WORD_FEATURES = (
    "alphabetic",
    "lower_case",
    "upper_case",
    "stop_word",
    "symbol",
    "sentence_end",
    "stutter",
    "repeat",
)
SIGNALS = ("n_words", "top_word", *WORD_FEATURES)


@dataclass(frozen=True)
class Labeller:
    """A labelling function defined by two SQL predicates over ``SIGNALS``.

    Abstains if neither predicate holds or the text has fewer than ``min_words`` words.
    """

    name: str
    bad_if: str = "false"
    good_if: str = "false"
    min_words: int = 4

    def vote(self) -> Column:
        too_short = F.col("n_words") < self.min_words
        return (
            F.when(too_short, 0)
            .when(F.expr(self.bad_if), -1)
            .when(F.expr(self.good_if), 1)
            .otherwise(0)
        )


LABELLERS = (
    Labeller("symbols", bad_if="symbol > 0.15"),
    Labeller("shouting", bad_if="upper_case > 0.5"),
    Labeller("stuttering", bad_if="stutter > 0.3"),
    Labeller("repetition", bad_if="repeat > 0.6"),
    Labeller("few_letters", bad_if="alphabetic < 0.6"),
    Labeller("one_word_dominates", bad_if="top_word > 0.25", min_words=20),
    Labeller(
        "function_words",
        "stop_word < 0.02",
        "stop_word BETWEEN 0.1 AND 0.6 AND repeat < 0.6",
        min_words=20,
    ),
    Labeller(
        "sentences",
        "sentence_end < 0.005",
        "sentence_end > 0.02 AND symbol < 0.1 AND repeat < 0.6",
        min_words=20,
    ),
    Labeller(
        "plain_words", good_if="lower_case > 0.5 AND alphabetic > 0.8 AND repeat < 0.6"
    ),
)


def extract_word_features(words: TokenizedBatch) -> list[np.ndarray]:
    """Return a boolean mask over the words for each feature in ``WORD_FEATURES``."""
    vocabulary = words.vocabulary.cast(pa.large_string())
    trimmed = pc.utf8_trim(vocabulary, _PUNCTUATION)
    data, bounds = flatten_bytes(vocabulary)
    vocab_features = (
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_lower(trimmed),
        pc.and_(pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)),
        pc.is_in(pc.ascii_lower(trimmed), pa.array(STOP_WORDS, pa.large_string())),
        count_per_item(is_any_of(data, _SYMBOLS), bounds) > 0,
        is_any_of(data[bounds[1:] - 1], b".?"),
    )
    repeats_prev = np.zeros(len(words), bool)
    repeats_prev[1:] = (np.diff(words.codes) == 0) & (np.diff(words.text_of) == 0)
    return [
        *(np.asarray(flags)[words.codes] for flags in vocab_features),
        repeats_prev,
        words.in_repeated_window(3),
    ]


def text_signals(texts: pa.Array) -> pa.StructArray:
    """Compute ``SIGNALS`` per text: word count, top-word frequency and the fraction of words with each feature."""
    words = TokenizedBatch(texts)
    text_word_ids = factorize_pairs(words.text_of, words.codes)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_count, words.text_of, np.bincount(text_word_ids)[text_word_ids]
    )
    counts = [top_word_count, *map(words.count_words, extract_word_features(words))]
    fractions = [count / np.maximum(words.counts, 1) for count in counts]
    return pa.StructArray.from_arrays(
        [words.counts.astype(np.float64), *fractions], SIGNALS
    )
