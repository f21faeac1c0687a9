"""Fingerprinting by consistent weighted sampling (Ioffe, 2010), using only DataFrame functions.

For each sample, r and c from Gamma(2, 1) and beta from Uniform(0, 1) are derived by hashing the
term, so its random draws are the same in every document. For a term with weight w, compute

    t = floor(ln w / r + beta),    ln a = ln c - r * (t - beta + 1),

and take the minimum key ln a as the sample. The key depends only on the term and t, so it
represents that pair. Two documents share a sample with probability equal to their generalised
Jaccard similarity: the sum of the per-term minimum weights over the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.rows import column, let, clean_text

SAMPLES = 64

# The minimum a, times the document's total weight, is exponentially distributed. A term whose lower
# bound on a exceeds this multiple of the mean is selected once in 500 million samples, so it is
# pruned before computing the logarithms, which dominate the cost.
_REACH = 20


def compute_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    samples: int = SAMPLES,
) -> DataFrame:
    """Return each document's ``keys`` and ``signature``, using word counts as term weights.

    Equal texts have equal signatures. Null, empty and blank texts share a signature that no other
    text has. Rows are deduplicated on keys and text together, and keys may be null.
    """
    text = clean_text(text_column)
    group_keys = [*map(column, keys), xxhash64(text)]
    signatures = compute_weighted_signatures(
        docs, group_keys, term_counts(text), samples
    )
    return signatures.drop(f"key{len(keys)}").toDF(*keys, "signature")


def compute_weighted_signatures(
    df: DataFrame, keys: Sequence[Column], terms: Column, samples: int = SAMPLES
) -> DataFrame:
    """Return ``key0``, ``key1``, ... and the ``signature`` of distinct ``term``-``weight`` pairs.

    Terms may have any type, and weights may be fractional. Terms without a positive, finite
    weight are ignored. Only the minima are shuffled, never the terms, and no shuffle is needed
    if ``df`` is already partitioned by one of the keys.
    """
    key_names = [f"key{i}" for i in range(len(keys))]
    valid_terms = F.filter(
        terms, lambda term: (term.weight > 0) & (term.weight < float("inf"))
    )
    total_weight = aggregate("terms", lit(0.0), lambda acc, term: acc + term.weight)
    weighted_terms = (
        df.select(*keys, valid_terms)
        .toDF(*key_names, "terms")
        .withColumn("total", total_weight)
        .select(*key_names, "total", inline_outer("terms"))
    )
    hashed_terms = weighted_terms.select(
        *key_names,
        xxhash64("term").alias("term"),
        log("weight").alias("log_weight"),
        (col("weight") / col("total") * _REACH).alias("reach"),
    )
    minhashes = [
        F.hash(F.min(_weighted_sample_key(sample))) for sample in range(samples)
    ]
    return hashed_terms.groupBy(*key_names).agg(array(*minhashes).alias("signature"))


def _weighted_sample_key(sample: int) -> Column:
    def uniform(seed: int, slice_idx: int) -> str:
        bits = f"shiftright(xxhash64(term, {seed}), {16 * slice_idx}) & 65535"
        return f"((({bits}) + 0.5D) * {1 / 65536}D)"

    # The negative log of the product of two uniform variates is Gamma(2, 1) distributed.
    exp_minus_r, exp_minus_c = (
        f"{uniform(sample, i)} * {uniform(sample, i + 1)}" for i in (0, 2)
    )
    r = f"(-ln({exp_minus_r}))"
    c = f"(-ln({exp_minus_c}))"
    beta = uniform(~sample, 0)
    t = f"IF(log_weight = 0, 0, floor(log_weight / {r} + {beta}))"
    weighted_a_lower_bound = f"(1 - {exp_minus_c}) * {exp_minus_r}"
    log_a = f"ln({c}) - {r} * ({t} - {beta} + 1)"
    return expr(f"IF({weighted_a_lower_bound} <= reach, float({log_a}), NULL)")


def term_counts(text: Column) -> Column:
    """Return the hash (``term``) and count (``weight``) of each distinct lowercased word."""

    def run_length_encode(terms: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_idx: Column) -> Column:
                length = end - coalesce(get(run_ends, run_idx - 1), lit(-1))
                return struct(terms[end].alias("term"), length.alias("weight"))

            return transform(run_ends, encode_run)

        positions = transform(terms, lambda _, pos: pos)
        run_ends = F.filter(
            positions, lambda pos: ~terms[pos].eqNullSafe(get(terms, pos + 1))
        )
        return let(run_ends, encode_runs)

    words = regexp_extract_all(lower(text), lit(r"\S+"), 0)
    return let(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalised Jaccard similarity as the fraction of matching samples."""
    matches = F.filter(left, lambda sample, pos: sample == right[pos])
    return size(matches) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per sample."""

    def to_hex(sample: Column) -> Column:
        return lpad(F.hex(sample.bitwiseAND(0xFFFFFFFF)), 8, "0")

    return array_join(transform(signature, to_hex), "")
