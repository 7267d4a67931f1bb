"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Transitions are counted in Spark. Each model is a fixed 68 x 68 matrix regardless of training set
size, and strings are scored by log-likelihood ratio using Spark SQL functions.
"""

import json
import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelab.llm.columns import let, sanitize_text
from zonelab.llm.training import bounded_sample

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Symbol 0 is the start of a string, or any character outside the alphabet.
SYMBOL_CLASSES = (
    0,
    *(n for n, members in enumerate(CHARACTER_CLASSES, 1) for _ in members),
)
NUM_SYMBOLS = len(SYMBOL_CLASSES)

# Per-state pseudo-count and minimum interpolation weight of the character-class backoff model.
# This smoothing keeps character sequences unseen in training from being scored as random.
CLASS_PRIOR, CLASS_SHARE = 20, 0.25

# Probability the ordinary model reserves for repeated characters, as in dividers and placeholders.
REPEAT_SHARE = 0.05

# Number of UUIDs added to the ordinary samples per generated random string.
UUID_SHARE = 0.2

# Common words in source code identifiers, for corpora with few Latin-script words.
CODE_WORDS = """
abstract access account add application array async block buffer build cache callback check class
client column config connection context controller count create data default delete document event
exception execute factory field file filter format function get group handler http image index input
item job json key length level list load manager map max message method model module name network
node number object option output page parser path project provider public query queue read request
response result return schema server service set size source state stream string system table test
thread time type update user utils value version view window with wrapper write xml zone
""".split()


class MarkovPair(NamedTuple):
    """Per-transition log-probability ratios of the random model to the ordinary model."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Score a string in nats. Positive values mean it is more likely random than ordinary."""

        def sum_log_ratios(table: Column) -> Column:
            def add_transition(acc: Column, symbol: Column) -> Column:
                total = acc["total"] + table[acc["last"] * NUM_SYMBOLS + symbol]
                return F.struct(symbol.alias("last"), total.alias("total"))

            initial = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
            return F.aggregate(_encode_symbols(value), initial, add_transition)["total"]

        return let(
            F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>"),
            sum_log_ratios,
        )


def train_markov_pair(samples: DataFrame) -> MarkovPair:
    """Fit both models on the strings in ``value``, labeled by the boolean ``is_random`` column.

    Rows with a null in either column are ignored. With no samples, every ratio is zero.
    """
    counts = (
        samples.where("length(value) > 0 AND is_random IS NOT NULL")
        .select("is_random", _encode_symbols(F.col("value")).alias("symbols"))
        .selectExpr(
            "is_random",
            "inline(transform(symbols, (next, i) -> (ifnull(get(symbols, i - 1), 0), next))) "
            "AS (last, next)",
        )
        .groupBy("is_random", "last", "next")
        .count()
    )
    transitions = {True: Counter(), False: Counter()}
    for is_random, src, dst, count in counts.collect():
        transitions[is_random][src, dst] = count
    pairs = zip(
        _transition_probabilities(transitions[True], 0),
        _transition_probabilities(transitions[False], REPEAT_SHARE),
    )
    return MarkovPair(
        tuple(
            round(math.log(p_random / p_ordinary), 3) for p_random, p_ordinary in pairs
        )
    )


def build_training_samples(
    docs: DataFrame,
    text_column: str = "text",
    max_documents: int = 200,
    num_synthetic: int = 5_000,
) -> DataFrame:
    """Generate labeled samples for ``train_markov_pair`` when the corpus has none.

    Random samples are ``num_synthetic`` hash digests in encodings commonly used for secret keys.
    Ordinary samples are identifiers in common naming styles: the same number built from source code
    words, plus others built from up to ``max_documents`` documents so that the corpus's languages
    count as ordinary. UUIDs are also labeled ordinary, since they are identifiers, not credentials.
    """
    ids_df = docs.sparkSession.range(num_synthetic)
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    base62 = F.translate(base64, "+/", "")
    encodings = F.array(
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
    )
    random_df = ids_df.select(_random_choice(encodings, F.col("id")).alias("value"))

    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    sampled_words = [
        _random_choice(code_words, F.xxhash64("id", F.lit(i))) for i in range(3)
    ]
    corpus_phrases = (
        bounded_sample(
            docs.select(sanitize_text(text_column).alias("text")), max_documents
        )
        .select(
            F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{1,24}\b"), 0).alias(
                "words"
            )
        )
        .where("size(words) >= 3")
        .selectExpr(
            "explode(transform(sequence(1, size(words) - 2, 3), i -> slice(words, i, 3))) AS words"
        )
    )
    phrases = ids_df.select(F.array(*sampled_words).alias("words")).union(
        corpus_phrases
    )
    ordinary_df = phrases.select(_make_identifier(F.col("words")).alias("value"))
    uuid = F.regexp_replace(
        F.md5(digest), "(.{8})(.{4})(.{4})(.{4})(.+)", "$1-$2-$3-$4-$5"
    )
    ordinary_df = ordinary_df.union(
        ids_df.where(F.col("id") < UUID_SHARE * num_synthetic).select(uuid)
    )
    return random_df.withColumn("is_random", F.lit(True)).union(
        ordinary_df.withColumn("is_random", F.lit(False))
    )


def _make_identifier(words: Column) -> Column:
    """Join words using a common naming style, occasionally adding a numeric suffix."""
    capitalized = F.transform(words, lambda word: F.initcap(word))
    styles = F.array(
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        F.upper(F.array_join(words, "_")),
        F.array_join(capitalized, ""),
        F.concat(words[0], capitalized[1], capitalized[2]),
    )
    number = F.pmod(F.hash(words), F.lit(10**6)).cast("string")
    suffixes = F.array(
        F.right(number, F.lit(2)), F.concat(F.lit("_"), number), *[F.lit("")] * 6
    )
    return F.concat(
        _random_choice(styles, F.xxhash64(words)),
        _random_choice(suffixes, F.xxhash64(words)),
    )


def _random_choice(choices: Column, seed: Column) -> Column:
    return choices[F.pmod(seed, F.size(choices)).cast("int")]


def _encode_symbols(value: Column) -> Column:
    return F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(ALPHABET), character)
    )


def _transition_probabilities(transitions: Counter, repeat_prob: float) -> list[float]:
    """Return the smoothed transition matrix, flattened in row-major order."""
    class_sizes = Counter(SYMBOL_CLASSES)
    class_transitions = Counter()
    for (src, dst), count in transitions.items():
        class_transitions[SYMBOL_CLASSES[src], SYMBOL_CLASSES[dst]] += count

    probabilities = []
    for src, src_class in enumerate(SYMBOL_CLASSES):
        row_total = sum(transitions[src, dst] for dst in range(NUM_SYMBOLS))
        class_total = sum(
            class_transitions[src_class, dst_class] + 1 for dst_class in class_sizes
        )
        for dst, dst_class in enumerate(SYMBOL_CLASSES):
            p_backoff = (
                (class_transitions[src_class, dst_class] + 1)
                / class_total
                / class_sizes[dst_class]
            )
            p_symbol = (transitions[src, dst] + CLASS_PRIOR * p_backoff) / (
                row_total + CLASS_PRIOR
            )
            p_interpolated = CLASS_SHARE * p_backoff + (1 - CLASS_SHARE) * p_symbol
            probabilities.append(
                (1 - repeat_prob) * p_interpolated + repeat_prob * (dst == src)
            )
    return probabilities
