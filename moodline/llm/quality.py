"""Document quality rules, with results stored in a ledger table of metrics and failure bitmasks.

Texts are scanned once. Each rule maps to one bit of `failure_bits`, and a policy is a pair of masks over those
bits, so applying another policy or running an ablation reads one long per document and never rescans the texts.
Implemented entirely with Spark expressions.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.frames import WORD_REGEX, let, text_or_empty, with_struct_fields
from moodline.plans.workspace import materialize

# Failure predicates over a text's metrics. A rule's position determines its bit: append only, never reorder.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 12 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "bullet_list": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "cut_off_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
}


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rules. Raises `ValueError` for an unknown rule name."""
    return sum({1 << list(RULES).index(rule) for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no `fatal` rule and at most `tolerance` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, bits: Column) -> Column:
        minor_failures = F.bit_count(bits.bitwiseAND(mask_of(self.minor)))
        return (bits.bitwiseAND(mask_of(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "few_letters", "shouting"),
    minor=(
        "repeated_lines",
        "short_words",
        "long_words",
        "bullet_list",
        "cut_off_lines",
    ),
    tolerance=1,
)


def with_rule_bits(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add quality metric columns (all of type long) and `failure_bits` for each text.

    | Column | Counts |
    |---|---|
    | `n_words`, `word_chars` | Words delimited by ASCII whitespace, and their code points |
    | `n_symbols`, `n_letters`, `n_capitals` | Characters in `#*$%&|<>`, letters and combining marks, capitals |
    | `n_lines`, `n_dup_lines` | Non-blank lines, and those that duplicate an earlier line |
    | `n_bullet_lines`, `n_ellipsis_lines` | Lines that start with a bullet, or end in an ellipsis |
    | `n_repeat_words` | Words covered by repeated word trigrams, including the first occurrence |

    Rows are processed independently without a shuffle, in O(n log n) time for n words, so duplicate rows
    get identical results and empty input gives empty output. Null texts are treated as empty, with all
    counts 0. Texts are never truncated. Input columns with the same name as an output column are
    overwritten; all others are preserved.
    """
    metrics = let(text_or_empty(text), _compute_text_metrics)
    return with_struct_fields(
        docs,
        let(metrics, lambda m: m.withField("failure_bits", _compute_failure_bits(m))),
    )


def write_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise and return a table of `doc_id`, metrics and failure bits, with one row per document."""
    return materialize(with_rule_bits(docs.select("doc_id", "text")).drop("text"), path)


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add `base_failed`, `kept` (passes both the base policy and `policy`) and `policy_version`."""
    bits = F.col("failure_bits")
    base_passed = BASE_POLICY.keeps(bits)
    passed = base_passed & policy.keeps(bits)
    return ledger_df.withColumns(
        {
            "base_failed": ~base_passed,
            "kept": passed,
            "policy_version": F.lit(policy.version),
        }
    )


def ablate_rules(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return one row of ablation statistics per rule under `policy`, even if the ledger is empty.

    `n_failed` counts documents that fail the rule, `n_regained` those recovered by removing it, and `n_lost`
    those dropped by making it fatal. `always_with` and `ever_with` are bitmasks of the other rules failed by
    all, or any, of its failing documents. The ledger is first aggregated to one row per distinct bitmask.
    """
    bits = F.col("failure_bits")
    doc_count = F.col("count")

    def build_rule_stats(rule: str) -> Column:
        rule_mask = mask_of([rule])
        failed = bits.bitwiseAND(rule_mask) != 0
        other_bits = bits.bitwiseAND(~rule_mask)
        aggregations = {
            "n_failed": F.sum(F.when(failed, doc_count)),
            "n_regained": F.sum(
                F.when(~policy.keeps(bits) & policy.keeps(other_bits), doc_count)
            ),
            "n_lost": F.sum(F.when(policy.keeps(bits) & failed, doc_count)),
            "always_with": F.bit_and(F.when(failed, other_bits)),
            "ever_with": F.bit_or(F.when(failed, other_bits)),
        }
        fields = (
            F.coalesce(expr, F.lit(0)).alias(name)
            for name, expr in aggregations.items()
        )
        return F.struct(F.lit(rule).alias("rule"), *fields)

    bitmask_counts_df = ledger_df.groupBy("failure_bits").count()
    return bitmask_counts_df.agg(
        F.array(*map(build_rule_stats, RULES)).alias("rules")
    ).select(F.inline("rules"))


def _compute_failure_bits(metrics: Column) -> Column:
    bits = (
        F.when(predicate(metrics), mask_of([rule])).otherwise(0)
        for rule, predicate in RULES.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits).cast("long")


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column, filtered_chars: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.regexp_count(filtered_chars, F.lit(pattern))

        word_chars = F.length(F.concat_ws("", words))
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": word_chars - count_matches(r"[^\s\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_REGEX), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_REGEX))
    # The three expensive character-count regexes never match a-z or spaces, so strip those in one cheap pass first.
    filtered_text = F.regexp_replace(text, "[abcdefghijklmnopqrstuvwxyz ]+", "")
    parts = F.struct(
        all_words.alias("words"),
        nonblank_lines.alias("lines"),
        filtered_text.alias("signs"),
    )
    return let(parts, lambda part: build_metrics(part.words, part.lines, part.signs))


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting by 64-bit hash so that duplicates are adjacent."""

    def hash_trigram(start: Column) -> Column:
        digest = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(digest.alias("digest"), start.alias("start"))

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram.digest.isin(
                F.get(trigrams, index - 1).digest, F.get(trigrams, index + 1).digest
            )

        return F.sort_array(F.filter(trigrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(F.lit(3), start - F.get(starts, index - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    )
    return F.when(
        F.size(words) > 3,
        let(let(trigrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
