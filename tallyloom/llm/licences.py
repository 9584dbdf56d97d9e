"""Detect licence texts and notices anywhere in a document.

Documents and templates are tokenised into lowercase words and compared by the Dice coefficient of
their word bigram multisets: twice the shared bigram count divided by the combined count. To reach a
threshold ``t``, a passage needs between ``t / (2 - t)`` and ``(2 - t) / t`` times the template's
bigram count, and its overlap must also reach that lower bound. These bounds prune nearly every
template before scoring, and limit the candidate passages for the rest.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyloom.llm.corpus import utf8_text
from tallyloom.llm.licence_templates import CATEGORIES, Template, standard_templates
from tallyloom.llm.words import TERM_PATTERN, lower_preserving_offsets

MAX_TEMPLATE_CHARACTERS = 8 << 20
_EPSILON = 1e-9
_MATCH_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "category": pa.string(),
        "dice": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)

_Bigram = tuple[str, str]


class Match(NamedTuple):
    licence: str
    category: str
    dice: float
    start: int
    end: int


def _normalise_text(text: bytes) -> str:
    """Lowercase the text and normalise "licence" to "license", preserving character offsets."""
    return lower_preserving_offsets(text).replace("licenc", "licens")


class LicenceMatcher:
    """Matches text against licence templates using an inverted index of their bigrams."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._templates = list(templates)
        self._threshold = threshold
        tokenised = (
            TERM_PATTERN.findall(_normalise_text(template.text.encode()))
            for template in templates
        )
        self._bags = [Counter(pairwise(words)) for words in tokenised]
        ratio = threshold / (2 - threshold)
        self._fewest = [math.ceil(bag.total() * ratio - _EPSILON) for bag in self._bags]
        self._most = [math.floor(bag.total() / ratio + _EPSILON) for bag in self._bags]
        self._holders: dict[_Bigram, list[int]] = {}
        for template_idx in sorted(
            range(len(self._bags)), key=self._fewest.__getitem__
        ):
            for bigram in self._bags[template_idx]:
                self._holders.setdefault(bigram, []).append(template_idx)

    def matches(self, text: bytes) -> list[Match]:
        """Return the best non-overlapping matches, sorted by position."""
        content = _normalise_text(text)
        words = TERM_PATTERN.findall(content)
        bigram_positions = defaultdict(list)
        for pos in compress(count(), map(self._holders.__contains__, pairwise(words))):
            bigram_positions[words[pos], words[pos + 1]].append(pos)
        passages = [
            p
            for idx in self.candidates(bigram_positions)
            for p in self._passages(idx, bigram_positions)
        ]
        if not passages:
            return []
        spans = [word.span() for word in TERM_PATTERN.finditer(content)]
        is_matched = bytearray(len(words))
        selected = []
        for dice, _, template_idx, first, last in sorted(
            passages, key=lambda p: (-p[0], -p[1], *p)
        ):
            if not any(is_matched[first : last + 1]):
                is_matched[first : last + 1] = b"\x01" * (last + 1 - first)
                licence, category, _ = self._templates[template_idx]
                selected.append(
                    Match(licence, category, dice, spans[first][0], spans[last][1])
                )
        return sorted(selected, key=lambda match: match.start)

    def candidates(self, bigram_positions: dict[_Bigram, list[int]]) -> list[int]:
        """Return the indices of templates that meet the minimum bigram overlap with the text."""
        num_hits = sum(map(len, bigram_positions.values()))
        overlaps = Counter()
        for bigram, positions in bigram_positions.items():
            for template_idx in self._holders[bigram]:
                if self._fewest[template_idx] > num_hits:
                    break
                overlaps[template_idx] += min(
                    len(positions), self._bags[template_idx][bigram]
                )
        return [
            template_idx
            for template_idx, overlap in overlaps.items()
            if overlap >= self._fewest[template_idx]
        ]

    def _passages(
        self, template_idx: int, bigram_positions: dict[_Bigram, list[int]]
    ) -> Iterator[tuple]:
        """Yield the best passage starting at each matching bigram, if it meets the threshold.

        Each tuple is (Dice score, overlap count, ``template_idx``, first word index, last word index).
        """
        bag = self._bags[template_idx]
        template_size = self._bags[template_idx].total()
        # Clip each bigram's count to k, its count in the template: an occurrence is not counted
        # if the passage also includes the k-th previous occurrence of the same bigram.
        hits = sorted(
            (
                pos,
                (
                    bigram_positions[bigram][nth - bag[bigram]]
                    if nth >= bag[bigram]
                    else -1
                ),
            )
            for bigram in bag.keys() & bigram_positions.keys()
            for nth, pos in enumerate(bigram_positions[bigram])
        )
        positions, kth_previous = np.array(hits).T
        for first, (start, _) in enumerate(hits):
            stop = bisect_left(hits, (start + self._most[template_idx],))
            if stop - first < self._fewest[template_idx]:
                continue
            overlaps = np.cumsum(kth_previous[first:stop] < start)
            dice = 2 * overlaps / (positions[first:stop] - start + 1 + template_size)
            best = int(dice.argmax())
            if dice[best] >= self._threshold:
                yield float(dice[best]), int(overlaps[best]), template_idx, start, hits[
                    first + best
                ][0] + 1


def detect_licences(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Scan each document's full text and add licence columns, replacing any with the same names.

    ``matches`` lists the passages whose ``dice`` score against a template meets ``threshold``, with
    code point offsets ``start`` and ``end`` (exclusive). Overlaps are resolved by highest score,
    then longest match, then template order. ``licence``, ``category`` and ``dice`` come from the
    most restrictive match, with ties broken by score; a bare "all rights reserved" ranks below any
    other licence. They are null if nothing matches, including for null or empty text.

    Rows are scanned independently, without a shuffle. The templates are sent to every executor, so
    their total length is limited to ``MAX_TEMPLATE_CHARACTERS``.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "too many templates for one scan; scan for them in several parts"
        )
    if unknown := {template.category for template in templates} - set(CATEGORIES):
        raise ValueError(f"unknown categories: {', '.join(sorted(unknown))}")
    matcher = LicenceMatcher(templates, threshold)

    @F.arrow_udf(from_arrow_type(pa.list_(_MATCH_TYPE)))
    def licence_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.matches(text.as_py()) for text in texts], pa.list_(_MATCH_TYPE)
        )

    # Rank "proprietary" lowest: "all rights reserved" often precedes a licence that grants rights.
    category_order = F.lit(
        [category for category in CATEGORIES if category != "proprietary"]
    )
    ranked = F.transform(
        "matches",
        lambda m: F.struct(
            F.array_position(category_order, m.category), m.dice, m.alias("match")
        ),
    )
    top_match = F.array_max(ranked).match
    summary = {name: top_match[name] for name in ("licence", "category", "dice")}
    return documents.withColumn("matches", licence_matches(utf8_text())).withColumns(
        summary
    )
