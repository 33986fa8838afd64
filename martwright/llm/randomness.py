"""Statistical tests to distinguish random strings, such as keys, from identifiers, paths and words.

Each test measures how far a token deviates from uniform, independent draws from its encoding's
alphabet. For a random token the total deviation stays small at any length. For ordinary text it
grows with length, so passing is strong evidence for a long token and weak evidence for a short one.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.columns import array_sum, let

# Alphabets used to encode keys, smallest first: hex, base32, base36, base62 and base64.
ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_uppercase + ascii_lowercase,
    ascii_uppercase + ascii_lowercase + digits + "+/",
)
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits + "+/")
_NUMBER_OR_WORDS = r"^(?:[0-9+/_-]+|[A-Z]?[a-z+/_-]+|[A-Z+/_-]+)$"
_DEGREES_OF_FREEDOM = 5
# Assumed minimum deviation per character for ordinary (non-random) tokens.
_TEXT_DEPARTURE = 1.0


def is_encoded(token: Column) -> Column:
    """Check whether a token could be encoded bytes rather than a number or single-case words."""
    return ~token.rlike(_NUMBER_OR_WORDS)


def battery(token: Column) -> Column:
    """Compute randomness statistics for a token of three or more base64 or base64url characters.

    The encoding is the smallest of ``ALPHABETS`` that covers the token. Returns a struct with:

    * ``alphabet_size``;
    * ``symbol_z``: chi-squared of the symbol counts against a uniform distribution, as a z-score;
    * ``class_chi2``: chi-squared over character classes (lowercase, uppercase and other), which
      retains statistical power when a token is shorter than its alphabet;
    * ``runs_z``: z-score of the number of character class runs;
    * ``serial_z``: z-score of the lag-1 serial correlation of symbol values.
    """

    def compute_stats(symbols: Column, encoding: Column) -> Column:
        values = F.transform(
            F.split(symbols, ""), lambda s: F.instr(encoding["alphabet"], s) - 1
        )
        return let(
            values, lambda bound_values: _randomness_statistics(bound_values, encoding)
        )

    return let(
        F.translate(token, "-_", "+/"),
        lambda symbols: let(
            _detect_encoding(symbols), lambda encoding: compute_stats(symbols, encoding)
        ),
    )


def text_p_value(token: Column) -> Column:
    """Return the probability that an ordinary token of this length would look at least as random.

    The summed statistics of such a token are modelled by a non-central chi-squared distribution
    with non-centrality proportional to the length. Its square root is approximately normal.
    """

    def total_deviation(stats: Column) -> Column:
        squares = [stats[name] ** 2 for name in ("symbol_z", "runs_z", "serial_z")]
        return sum(squares, stats["class_chi2"])

    expected = F.length(token) * _TEXT_DEPARTURE + (_DEGREES_OF_FREEDOM - 1)
    return let(
        F.sqrt(let(battery(token), total_deviation)) - F.sqrt(expected), _normal_cdf
    )


def select_random_tokens(candidates: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs to those whose ``token`` is classified as random.

    Uses the Benjamini-Hochberg step-up procedure with each token weighted by its length
    (Genovese, Roeder and Wasserman, 2006), so a text with many identifiers gets a stricter
    threshold than a text with a single candidate.
    """

    def with_weighted_p(candidate: Column) -> Column:
        p = text_p_value(candidate["token"]) / F.length(candidate["token"])
        return F.struct(p.alias("p"), candidate.alias("candidate"))

    def step_up(ranked: Column) -> Column:
        total_weight = array_sum(
            F.transform(ranked, lambda x: F.length(x["candidate"]["token"]))
        )
        passing = let(
            F.try_divide(F.lit(false_discovery_rate), total_weight),
            lambda step: F.transform(
                ranked, lambda x, i: F.when(x["p"] <= step * (i + 1), i)
            ),
        )
        return F.slice(
            ranked["candidate"], 1, F.coalesce(F.array_max(passing) + 1, F.lit(0))
        )

    return let(F.sort_array(F.transform(candidates, with_weighted_p)), step_up)


def _detect_encoding(symbols: Column) -> Column:
    """Return the smallest matching ``alphabet`` with its symbol classes and class probabilities."""

    def build_encoding(alphabet: str) -> Column:
        classes = [
            next(i for i, chars in enumerate(_CHAR_CLASSES) if s in chars)
            for s in alphabet
        ]
        class_probs = [
            classes.count(i) / len(alphabet) for i in range(len(_CHAR_CLASSES))
        ]
        return F.struct(
            F.lit(alphabet).alias("alphabet"),
            F.expr(f"array{tuple(classes)}").alias("classes"),
            F.lit(class_probs).alias("shares"),
        )

    encodings = F.array(*map(build_encoding, ALPHABETS))
    return F.get(
        F.filter(encodings, lambda x: F.btrim(symbols, x["alphabet"]) == ""), 0
    )


def _randomness_statistics(values: Column, encoding: Column) -> Column:
    alphabet_size = F.size(encoding["classes"])
    class_probs = encoding["shares"]
    symbol_chi2 = _chi_squared(values, F.array_repeat(1 / alphabet_size, alphabet_size))
    return let(
        F.transform(values, lambda value: encoding["classes"][value]),
        lambda classes: F.struct(
            alphabet_size.alias("alphabet_size"),
            _wilson_hilferty(symbol_chi2, alphabet_size - 1).alias("symbol_z"),
            _chi_squared(classes, class_probs).alias("class_chi2"),
            _runs_z(classes, class_probs).alias("runs_z"),
            _serial_z(values, alphabet_size).alias("serial_z"),
        ),
    )


def _chi_squared(values: Column, probs: Column) -> Column:
    def term(prob: Column, value: Column) -> Column:
        observed = F.size(F.filter(values, lambda v: v == value))
        expected = prob * F.size(values)
        return F.when(prob > 0, (observed - expected) ** 2 / expected).otherwise(0.0)

    return array_sum(F.transform(probs, term), "double")


def _runs_z(classes: Column, class_probs: Column) -> Column:
    n = F.size(classes)
    p_pair = array_sum(F.transform(class_probs, lambda prob: prob**2), "double")
    p_triple = array_sum(F.transform(class_probs, lambda prob: prob**3), "double")
    transitions = _sum_adjacent_pairs(
        classes, lambda prev, curr: (prev != curr).cast("int")
    )
    variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2)
    return (transitions - (n - 1) * (1 - p_pair)) / F.sqrt(variance)


def _serial_z(values: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = _sum_adjacent_pairs(
        values, lambda prev, curr: (prev - mean) * (curr - mean)
    )
    return products / variance / F.sqrt(F.size(values) - 1)


def _sum_adjacent_pairs(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    tail = F.slice(values, 2, F.size(values))
    return array_sum(
        F.transform(tail, lambda value, i: term(values[i], value)), "double"
    )


def _wilson_hilferty(chi2: Column, dof: Column) -> Column:
    variance = 2 / (9 * dof)
    return (F.cbrt(chi2 / dof) - 1 + variance) / F.sqrt(variance)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 using Page's logistic formula (1977)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z**3))
