"""Rule-based document quality as one Spark projection.

A table of rules, each a ratio with a lower and an upper bound, is compiled
into column expressions over the measures of the whole text. No Python runs on
the executors and nothing is shuffled, so the job scales with the scan.

Words are maximal runs of characters other than space, tab, newline, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
SHORT_WORD = 4
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STOP_WORD_PERCENT = 2

# Frequent function words of English, German, French and Spanish. In other languages the short words
# that a text repeats take their place: function words are short and recur in any prose.
STOP_WORDS = """
the of and to in is that was for on with as it by be are this at from or an have not
der die und das den von zu mit sich des auf für im dem nicht ein eine als auch es an
le la les et des en un une du que est pour qui dans par sur au pas plus ne se avec
el los las de y que por con para del una su al lo como más no sus
""".split()


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``low <= measure <= high``; a missing bound is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Measures per document; every ratio is null for a text without words.
RATIOS = {
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbol_ratio": "try_divide(n_symbols, n_words)",
    "stop_word_ratio": "try_divide(greatest(n_stop_words, n_short_repeats), n_words)",
    "duplicate_line_ratio": "try_divide(n_dup_lines, n_lines)",
}

DEFAULT_RULES = (
    Rule("word_length", "mean_word_length", 2.0, 15.0),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=STOP_WORD_PERCENT / 100),
    Rule("duplicate_lines", "duplicate_line_ratio", high=0.5),
)


def _repeat_words(words: str, n: str) -> list[tuple[str, str]]:
    """Steps counting the words inside 3-word windows that occur twice or more.

    Each window becomes its 64-bit hash and its position. Sorting puts equal
    windows side by side in O(n log n), where a lookup per window would be
    quadratic in long repetitive texts.
    """
    return [
        ("__windows", f"""sort_array(slice(transform({words}, (w, i) -> named_struct(
            'hash', xxhash64(w, get({words}, i + 1), get({words}, i + 2)), 'place', i)),
            1, cast(greatest({n} - 2, 0) as int)))"""),
        ("__repeated", """transform(filter(__windows, (x, i) ->
            x.hash = get(__windows, i - 1).hash or x.hash = get(__windows, i + 1).hash), x -> x.place)"""),
        ("n_repeat_words", """cast(size(array_distinct(concat(__repeated,
            transform(__repeated, x -> x + 1), transform(__repeated, x -> x + 2)))) as bigint)"""),
    ]


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of its whole texts; a null text counts as empty.

    Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words,
    n_stop_words and n_short_repeats, replacing columns of these names.
    ``n_short_repeats`` counts words of up to four letters that stand in the text
    before; it is only needed, and else 0, where there are few stop words.
    """
    stops = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    steps = [
        ("__text", f"coalesce(`{text}`, '')"),
        ("__words", f"filter(split(__text, '{SPACE}'), w -> w != '')"),
        ("__lines", f"filter(split(__text, '\\n'), l -> l rlike '[^ \\t-\\r]')"),
        ("n_words", "cast(size(__words) as bigint)"),
        ("word_chars", "cast(length(array_join(__words, '')) as bigint)"),
        ("n_symbols", f"cast(length(__text) - length(translate(__text, '{SYMBOLS}', '')) as bigint)"),
        ("n_lines", "cast(size(__lines) as bigint)"),
        ("n_dup_lines", "cast(size(__lines) - size(array_distinct(__lines)) as bigint)"),
        ("n_stop_words", f"cast(size(filter(__words, w -> lower(w) in ({stops}))) as bigint)"),
        ("__short", f"""if(100 * n_stop_words >= {STOP_WORD_PERCENT} * n_words, array(),
            filter(__words, w -> length(w) <= {SHORT_WORD} and w rlike '^\\\\p{{L}}+$'))"""),
        ("n_short_repeats", "cast(size(__short) - size(array_distinct(__short)) as bigint)"),
        *_repeat_words("__words", "n_words"),
    ]
    measured = reduce(lambda df, s: df.withColumn(s[0], F.expr(s[1])), steps, docs)
    return measured.drop(*[name for name, _ in steps if name.startswith("__")])


def verdict(rules=DEFAULT_RULES) -> Column:
    """True where every rule holds; a ratio that cannot be computed breaks its rule."""
    checks = []
    for rule in rules:
        value = F.expr(RATIOS.get(rule.measure, rule.measure))
        if rule.low is not None:
            checks.append(value >= F.lit(rule.low))
        if rule.high is not None:
            checks.append(value <= F.lit(rule.high))
    return F.coalesce(reduce(Column.__and__, checks, F.lit(True)), F.lit(False))


def apply_quality_rules(docs: DataFrame, rules=DEFAULT_RULES, text: str = "text") -> DataFrame:
    """``docs`` with its text measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and texts with more than half
    of their words inside repeated 3-word windows; null and empty texts fail.
    Other documents are kept when every rule holds. Rows are judged one by one,
    so repeated rows get equal results and an empty table gives an empty one.
    """
    base_failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    # Always true, but not for the optimizer: it would else move a filter on ``kept`` below the
    # measures and write them out again inside each other.
    in_place = F.monotonically_increasing_id() >= 0
    return (measure_texts(docs, text).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules) & in_place))
