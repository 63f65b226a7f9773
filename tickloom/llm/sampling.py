"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted with its length and how often it occurs.
For each of `SAMPLES` positions every word draws two gamma variates and a uniform
one, fixed by the word alone, and the word with the least value is the sample,
together with the step of its weight.  Two texts agree at a position with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
#: Samples taken in one pass over the words, for all versions of a text; generated code for more is too large for Java to compile.
PASS = 16
#: Hex digits that a sample takes in the fingerprint.
DIGITS = 4


def fingerprints(texts: DataFrame, *keys: str, text: str = "text", version: str | None = None, versions: int = 1) -> DataFrame:
    """For each distinct combination of `keys` the fingerprints of its texts, as an array `fingerprints`.

    The column `version` numbers a text's versions from 0 to `versions` - 1; words that
    several of them hold draw once.  Rows with equal keys and version count as one
    text.  Null, empty and blank texts share one fingerprint; a missing version's is null.
    If the rows are already partitioned by one of the keys, nothing is shuffled.
    """
    if SAMPLES * versions % PASS or versions > PASS:
        raise ValueError(f"cannot sample {versions} versions together")
    number = F.col(version) if version else F.lit(0)
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")
    counted = texts.select(*keys, number.alias("version"), F.explode(words).alias("word")).groupBy(*keys, F.xxhash64("word").alias("term"), F.length("word").alias("size"))
    counts = counted.agg(*(F.sum((F.col("version") == v).cast("int")).alias(f"count{v}") for v in range(versions)))
    weights = (F.when(F.col(f"count{v}") > 0, F.ln((F.col("size") + F.lit(1.0)) * F.col(f"count{v}"))).alias(f"weight{v}") for v in range(versions))
    width_of_pass = PASS // versions
    passes = counts.select(*keys, "term", *weights).select("*", F.explode(F.array(*map(F.lit, range(0, SAMPLES, width_of_pass)))).alias("pass"))

    def uniform(draw: Column, at: int, bits: int) -> Column:
        """A number between 0 and 1 from some bits of a hash."""
        return (F.shiftrightunsigned(draw, at).bitwiseAND(F.lit((1 << bits) - 1)) + F.lit(0.5)) * F.lit(2.0**-bits)

    def gamma(draw: Column) -> Column:
        """The sum of two exponential variates: a gamma variate of shape 2."""
        return -F.ln(uniform(draw, 0, 20) * uniform(draw, 20, 20))

    def least(k: int, v: int) -> Column:
        draw = F.xxhash64("term", F.col("pass") + k)
        width, shift = gamma(draw), uniform(draw, 40, 24)
        step = F.floor(F.col(f"weight{v}") / width + shift)
        value = F.ln(gamma(F.xxhash64("term", F.col("pass") + (SAMPLES + k)))) - width * (step - shift + 1)
        # The value, above -64, in the upper bits of a long, so that the least long brings its word and step along.
        upper = F.shiftleft(((value + 64) * F.lit(2.0**40)).cast("long"), 4 * DIGITS)
        return F.min(upper.bitwiseOR(F.col("term").bitwiseXOR(step).bitwiseAND(F.lit(16**DIGITS - 1)))).alias(f"s{k}_{v}")

    samples = passes.groupBy(*keys, "pass").agg(*(least(k, v) for k in range(width_of_pass) for v in range(versions)))
    digits = lambda v: F.lower(F.concat(*(F.lpad(F.hex(F.col(f"s{k}_{v}").bitwiseAND(F.lit(16**DIGITS - 1))), DIGITS, "0") for k in range(width_of_pass)))).alias(f"digits{v}")
    parts = samples.select(*keys, F.struct("pass", *map(digits, range(versions))).alias("part")).groupBy(*keys).agg(F.sort_array(F.collect_list("part")).alias("parts"))
    found = (F.when(F.col("parts")[0][f"digits{v}"].isNotNull(), F.array_join(F.col(f"parts.digits{v}"), "")) for v in range(versions))
    return parts.select(*keys, F.array(*found).alias("fingerprints"))


def likeness(one: str, other: str) -> Column:
    """The share of positions at which two fingerprint columns agree; null if either is null."""
    at = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    same = F.filter(at, lambda k: F.substr(F.col(one), k * DIGITS + 1, F.lit(DIGITS)) == F.substr(F.col(other), k * DIGITS + 1, F.lit(DIGITS)))
    return F.when(F.col(one).isNotNull() & F.col(other).isNotNull(), F.size(same) / SAMPLES)
