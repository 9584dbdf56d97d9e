"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Both models give the probability of each character given the previous one. A token's score is its
log-likelihood ratio under the two models, so only the table of ratios is stored. Counting and
scoring use only built-in Spark functions.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import bind
from tallyloom.llm.corpus import bounded_sample, collection_literal, text

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# A state is a one-based index into the alphabet; state 0 is the start of a token.
_NUM_STATES = len(ALPHABET) + 1
# Weight of the character-class backoff estimate, which covers unseen transitions.
_BACKOFF = 0.1
_LOG_RATIO_SCALE = 1000

# Words that are common in source code identifiers but rare in prose.
CODE_WORDS = """
abstract access account adapter address api application array async attribute auth backup buffer
builder by cache callback change check child class click client column command component config
connection content context controller count create current data default delete dispatch document
element error event exception execute export factory field file find format function get global
group handler header http id image index input instance interface item java json key layout length
list listener load lock manager map max message method module name network next node null number
object open option output package page parse path project property provider proxy public query
queue read remove request resource response result row schema selector server service session set
size sql start state stream string style system table tag task template test text thread timeout
to type update url user utils value version view widget window with worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each state transition, stored in thousandths."""

    ratios: tuple[int, ...]

    def score(self, token: Column) -> Column:
        """Return ln(P(token | random) / P(token | ordinary)), or 0 for an empty token."""
        log_ratios = collection_literal(self.ratios, "array<int>")
        zero = F.lit(0).cast("long")
        return (
            F.aggregate(
                _state_transitions(token), zero, lambda acc, idx: acc + log_ratios[idx]
            )
            / _LOG_RATIO_SCALE
        )


def _state_transitions(token: Column) -> Column:
    """Encode the token's state transitions. Characters outside the alphabet reset to state 0."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, idx: F.coalesce(F.get(states, idx - 1), F.lit(0))
            * _NUM_STATES
            + state,
        )

    ascii_to_state = collection_literal(
        [ALPHABET.find(chr(code)) + 1 for code in range(128)], "array<int>"
    )
    characters = F.split(token, "")
    return bind(
        F.transform(
            characters, lambda c: ascii_to_state[F.least(F.ascii(c), F.lit(127))]
        ),
        encode_transitions,
    )


def fit(samples: DataFrame) -> RandomnessModel:
    """Fit the model by counting transitions in all labelled ``samples`` (``token``, ``is_random``).

    Rows with nulls are ignored, and duplicates are counted each time. Only the counts are collected
    to the driver, at most two per character pair. With no samples, every score is 0.
    """
    transitions = samples.dropna(subset=["token", "is_random"]).select(
        "is_random", F.explode(_state_transitions(F.col("token"))).alias("step")
    )
    next_char_counts = defaultdict(Counter)
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        prev_state, next_state = divmod(transition, _NUM_STATES)
        if next_state:
            next_char_counts[bool(is_random), prev_state][
                ALPHABET[next_state - 1]
            ] = count
    ratios = []
    for prev_state in range(_NUM_STATES):
        p_random, p_ordinary = (
            _smoothed_probabilities(next_char_counts[label, prev_state])
            for label in (True, False)
        )
        ratios += [
            0,
            *(
                round(_LOG_RATIO_SCALE * math.log(p / q))
                for p, q in zip(p_random, p_ordinary)
            ),
        ]
    return RandomnessModel(tuple(ratios))


def _smoothed_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed probability of each character in the alphabet."""
    total, probs = counts.total(), []
    weight = (1 - _BACKOFF) * total / (total + len(_CHARACTER_CLASSES))
    for chars in _CHARACTER_CLASSES:
        backoff_prob = (sum(counts[c] for c in chars) / len(chars) + 1) / (
            total + len(ALPHABET)
        )
        probs += [
            weight * counts[c] / max(total, 1) + (1 - weight) * backoff_prob
            for c in chars
        ]
    return probs


def build_labelled_samples(
    documents: DataFrame, max_documents: int = 1000, per_style: int = 20_000
) -> DataFrame:
    """Build training samples for ``fit`` from an unlabelled corpus.

    Ordinary samples are the distinct words of at most ``max_documents`` documents, sampled by hash,
    plus ``per_style`` synthetic identifiers and numbers in each common style. Random samples are
    ``per_style`` digests in each encoding commonly used for secret keys.
    """
    texts = documents.select(F.col("doc_id").alias("id"), text().alias("text"))
    sampled = texts.join(
        bounded_sample(texts.select("id").dropna(), max_documents), "id", "semi"
    )
    tokens = F.regexp_extract_all("text", F.lit(f"{TOKEN_CHARACTER}+"), 0)
    word = F.col("word")
    words = sampled.select(F.explode(tokens).alias("word")).filter(
        word.rlike("^[A-Z]?[a-z]+$")
    )
    case_variants = [word, F.upper(word)]
    seeds = documents.sparkSession.range(per_style)

    def label_tokens(df: DataFrame, styles: list[Column], is_random: bool) -> DataFrame:
        token = F.explode(F.array(*styles)).alias("token")
        return df.select(token, F.lit(is_random).alias("is_random"))

    return (
        label_tokens(words.distinct(), case_variants, False)
        .union(label_tokens(seeds, _generate_identifiers(F.col("id")), False))
        .union(label_tokens(seeds, _generate_random_strings(F.col("id")), True))
    )


def _generate_identifiers(seed: Column) -> list[Column]:
    vocabulary = collection_literal(CODE_WORDS, "array<string>")
    indices = (
        F.pmod(F.xxhash64(seed, F.lit(part)), F.lit(len(CODE_WORDS)))
        for part in range(3)
    )
    first, second, third = (vocabulary[idx] for idx in indices)
    separator = F.array(*map(F.lit, "__-/"))[seed % 4]
    suffix = F.when(seed % 8 == 0, (seed % 97).cast("string")).otherwise("")
    return [
        F.concat(first, F.initcap(second), F.initcap(third), suffix),
        F.concat(first, separator, second, separator, third),
        F.upper(F.concat_ws("_", second, third)),
        F.pmod(F.xxhash64(seed), F.lit(10**16)).cast("string"),
        # Horizontal rules and placeholders repeat a single character.
        F.repeat(
            F.substr(F.lit(ALPHABET), (seed % len(ALPHABET) + 1).cast("int"), F.lit(1)),
            3,
        ),
        F.format_string("%d-%02d-%02d", 1970 + seed % 61, 1 + seed % 12, 1 + seed % 29),
    ]


def _generate_random_strings(seed: Column) -> list[Column]:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.substring(F.unhex(digest), 1, 30))
    return [
        F.substring(digest, 1, 40),
        F.upper(F.substring(digest, 41, 24)),
        base64,
        F.translate(F.reverse(base64), "+/", "-_"),
        F.regexp_replace(base64, "[^A-Z0-9]", ""),
        F.regexp_replace(base64, "[^a-z0-9]", ""),
    ]
