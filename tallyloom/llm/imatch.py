"""I-Match document fingerprints, using only built-in Spark functions.

Very common terms are uninformative, and very rare ones are mostly typos, names and numbers. The
terms in between form the lexicon, and the hash of a document's lexicon terms is unaffected by edits
to other terms. A single hash is brittle, so several are computed over random subsets of the
lexicon: a changed term only affects the subsets that contain it.

The subsets are organised in tiers. The first tier splits the whole lexicon into parts, and each
later tier independently splits a smaller sample of it. Large subsets distinguish near-duplicates,
while small ones still match when two long texts overlap by only half, so the fraction of matching
hashes measures similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import bind
from tallyloom.llm.corpus import collection_literal, text
from tallyloom.operators.joins import GROUP_ROWS, broadcast_if_small, join_group_values
from tallyloom.sources.scratch import checkpoint_to_shared_dir

# The signature of a lexicon subset that contains none of the document's terms.
EMPTY_SIGNATURE = 0
_PART_BITS = 4
PARTS = 1 << _PART_BITS
MAX_TIERS = 32 // _PART_BITS
# Maximum number of lexicon terms to inline in a query plan; each uses about 1 KB of memory.
MAX_LISTED_TERMS = 250_000


@dataclass(frozen=True)
class IMatchConfig:
    """Settings for the lexicon's inverse document frequency (IDF) range and its subsets.

    A term's IDF is ln(distinct term sets / distinct term sets containing the term). Tier ``n``
    (zero-based) includes each term with probability ``shrink ** n``, in one of its ``PARTS``
    subsets. A document with fewer than ``min_terms`` lexicon terms would match too many others, so
    all of its terms are assigned to subsets instead, using the same rule.
    """

    min_idf: float = math.log(5)
    max_idf: float = math.log(2000)
    tiers: int = 4
    shrink: float = 0.25
    min_terms: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.tiers <= MAX_TIERS or not 0 < self.shrink <= 1:
            raise ValueError(
                f"tiers must lie between 1 and {MAX_TIERS}, and shrink in (0, 1]"
            )


def _term_hashes() -> Column:
    """Return the sorted, distinct hashes of the text's lowercased alphanumeric terms."""
    terms = F.regexp_extract_all(F.lower(text()), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.sort_array(
        F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))
    )


def build_lexicon(
    documents: DataFrame, config: IMatchConfig = IMatchConfig()
) -> DataFrame:
    """Return the ``term`` hashes within the IDF range, computed over the full text of every row.

    Documents with identical term sets count once, so duplicates cannot push their own terms out of
    the range. The lexicon has at most ``exp(max_idf)`` times as many terms as the average term set,
    so it does not grow with the corpus.
    """
    doc_terms = documents.select(_term_hashes().alias("terms"))
    doc_terms = doc_terms.withColumn("whole", F.xxhash64("terms"))
    term_sets = checkpoint_to_shared_dir(
        doc_terms.groupBy("whole").agg(F.count("*").alias("copies"))
    )
    duplicate_sets = term_sets.filter(F.col("copies") > 1).withColumn(
        GROUP_ROWS, F.col("copies")
    )
    # Dividing by the copy count is exact and avoids shuffling all terms to deduplicate documents.
    doc_freqs = (
        join_group_values(doc_terms, duplicate_sets, ["whole"])
        .select(
            F.explode("terms").alias("term"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
        .groupBy("term", "copies")
        .count()
        .groupBy("term")
        .agg(F.sum(F.expr("count div copies")).alias("sets"))
    )
    idf = F.log(F.lit(term_sets.count()) / F.col("sets"))
    return doc_freqs.filter(idf.between(config.min_idf, config.max_idf)).select("term")


def compute_fingerprints(
    documents: DataFrame,
    lexicon: DataFrame,
    config: IMatchConfig = IMatchConfig(),
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint``, an array with one signature per lexicon subset.

    Identical texts get identical fingerprints, and null text is treated as empty. Rows with the
    same keys (including nulls) and terms are deduplicated. Terms are looked up within each row, or
    with a join if the lexicon has more than ``MAX_LISTED_TERMS`` terms. Input already partitioned
    by one of the keys is not reshuffled unless the lexicon is too large to broadcast.
    """
    aliases = [f"key_{idx}" for idx in range(len(keys))]
    doc_terms = documents.select(*map(F.col, keys), _term_hashes()).toDF(
        *aliases, "terms"
    )
    doc_terms = doc_terms.withColumn("whole", F.xxhash64("terms"))
    lexicon_terms = broadcast_if_small(lexicon.select(F.col("term").alias("known")))
    if lexicon_terms.count() <= MAX_LISTED_TERMS:
        matched = _match_lexicon_in_row(doc_terms, lexicon_terms)
    else:
        matched = _match_lexicon_by_join(doc_terms, lexicon_terms, aliases)
    terms = F.when(F.size("known") < config.min_terms, F.col("terms")).otherwise(
        F.col("known")
    )
    signatures = F.concat(
        *(_tier_signatures(tier, config) for tier in range(config.tiers))
    )
    return (
        matched.withColumn("terms", terms)
        .select(*aliases, "whole", signatures.alias("fingerprint"))
        .groupBy(*aliases, "whole")
        .agg(F.first("fingerprint"))
        .drop("whole")
        .toDF(*keys, "fingerprint")
    )


def _match_lexicon_in_row(doc_terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``known``, the row's ``terms`` that are in the lexicon, processing one row at a time."""
    # Keep the list in the JVM, since ``isin`` would make one Py4J call per term.
    jvm_terms = lexicon.agg(F.collect_list("known"))._jdf.first().getList(0)
    in_lexicon = F.filter(
        "terms", lambda term: Column(term._jc.isInCollection(jvm_terms))
    )
    return doc_terms.withColumn("known", in_lexicon)


def _match_lexicon_by_join(
    doc_terms: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``_match_lexicon_in_row``, for any lexicon size. Tasks sort one row per matched term."""
    is_first = F.coalesce("at", F.lit(0)) == 0
    return (
        doc_terms.select("*", F.posexplode_outer("terms").alias("at", "term"))
        # Always keep each document's first row; only that row carries the full term array.
        .withColumn("terms", F.when(is_first, F.col("terms")))
        .join(lexicon, F.col("term") == F.col("known"), "left")
        .filter(F.col("known").isNotNull() | is_first)
        .groupBy("whole", *keys)
        .agg(
            F.sort_array(F.collect_set("known")).alias("known"),
            F.first("terms", ignorenulls=True).alias("terms"),
        )
    )


def _tier_signatures(tier: int, config: IMatchConfig) -> Column:
    """Compute a tier's signatures. A term's high bits select its tiers, its low bits its parts."""
    terms = F.col("terms")
    if tier:
        cutoff = int(config.shrink**tier * 2**32)
        terms = F.filter(terms, lambda term: F.shiftrightunsigned(term, 32) < cutoff)

    def part_index(term: Column) -> Column:
        return F.shiftright(term, tier * _PART_BITS).bitwiseAND(PARTS - 1)

    def signature(hashes: Column, part: Column) -> Column:
        # XOR with the empty array's hash so that an empty subset maps to EMPTY_SIGNATURE.
        empty_hash = F.xxhash64(F.array().cast("array<long>"))
        subset = F.filter(hashes, lambda term: part_index(term) == part)
        return _truncate_hash(F.xxhash64(subset).bitwiseXOR(empty_hash))

    return bind(
        terms,
        lambda hashes: F.transform(_range_array(PARTS), lambda n: signature(hashes, n)),
    )


def _range_array(stop: int) -> Column:
    return collection_literal(list(range(stop)), "array<long>")


def _truncate_hash(digest: Column) -> Column:
    return F.shiftright(digest, 32).cast("int")


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets empty in both documents."""
    comparisons = F.zip_with(
        a,
        b,
        lambda x, y: F.when((x != EMPTY_SIGNATURE) | (y != EMPTY_SIGNATURE), x == y),
    )
    num_equal = F.size(F.filter(comparisons, lambda is_equal: is_equal))
    return F.coalesce(
        F.try_divide(num_equal, F.size(F.array_compact(comparisons))), F.lit(1.0)
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format the signatures as hyphen-separated groups of 8 hexadecimal digits."""
    return F.array_join(
        F.transform(fingerprint, lambda sig: F.format_string("%08x", sig)), "-"
    )
