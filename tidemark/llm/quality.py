"""Quality filters with thresholds derived from the corpus, per language and source. Everything runs in the JVM.

A threshold tuned for English prose rejects much German text and many table-heavy sources. Each signal is
therefore aggregated into a quantile sketch per language and source, and a document is rejected when a
signal lies far outside its group's interquartile range (Tukey's fences). Unlike a percentile cutoff,
this removes nothing from a source that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, xxhash64

from tidemark.functions.sql import array_of, let, literal
from tidemark.llm import quantile_sketch
from tidemark.operators.joins import lookup
from tidemark.runtime import materialize

WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
SYMBOL_PATTERN = "'[#*$%&|<>]'"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Signal:
    """A document quality metric, defined as a SQL expression over the columns of `compute_text_statistics`.

    least_spread: lower bound on the interquartile range (IQR). Most clean documents have no symbols,
        and a single symbol should not make a document an outlier.
    two_sided: whether unusually low values are rejected as well as high ones.
    """

    name: str
    value: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.75, two_sided=True),
    Signal("symbols", "n_symbols / n_words", 0.04),
    Signal("capitals", "n_capitals / word_chars", 0.06),
    Signal("stutter", "n_stutters / n_words", 0.05),
    Signal("repeated_lines", "n_dup_lines / n_lines", 0.12),
    Signal("repeated_words", "n_repeat_words / n_words", 0.09),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for document quality filtering.

    min_words, max_repeat_percent: the base rules, applied to every language and source. Documents that fail
        them are excluded from threshold estimation.
    fence: how many IQRs beyond a quartile a signal may lie.
    language_weight: each source's sketch is merged with its language's sketch, rescaled to this many documents.
        Small sources thus fall back on the language's distribution, while large ones rely on their own.
    """

    signals: Sequence[Signal] = SIGNALS
    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 3.0
    language_weight: int = 50


DEFAULT_RULES = QualityRules()


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text, along with ``doc_id``, ``lang``, ``source`` and a ``text_hash``.

    n_words, word_chars: words delimited by ASCII whitespace, and their total length in code points.
    n_symbols, n_capitals: characters matching `SYMBOL_PATTERN`, and uppercase letters.
    n_lines, n_dup_lines: lines containing a word, and how many of those duplicate an earlier line.
    n_stutters: words identical to the preceding word.
    n_repeat_words: words covered by any n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    metadata_cols = ("doc_id", "lang", "source")
    texts = docs.selectExpr(
        *metadata_cols, "xxhash64(text) AS text_hash", "coalesce(text, '') AS text"
    )
    tokenized_df = texts.selectExpr(
        "*",
        f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(text, {SYMBOL_PATTERN})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_expr("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    return tokenized_df.selectExpr(
        *metadata_cols,
        "text_hash",
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
    )


def build_signal_sketches(
    statistics: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Sketch the `compute_text_statistics` rows that pass the base rules, per ``lang``, ``source`` and ``signal``."""
    signals_expr = array_of(
        f"struct({literal(s.name)} AS signal, double({s.value}) AS value)"
        for s in rules.signals
    )
    valid_df = statistics.filter(f"n_words > 0 AND NOT {_base_failed_expr(rules)}")
    return quantile_sketch.build_sketches(
        valid_df.selectExpr("lang", "source", f"inline({signals_expr})"),
        ["lang", "source", "signal"],
        "value",
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``bounds`` per ``lang`` and ``source``: a map from each signal to its ``low`` and ``high`` Tukey fences."""
    lang_keys = ["lang", "signal"]
    source_keys = ["lang", "source", "signal"]
    lang_priors = quantile_sketch.rescale_sketches(
        quantile_sketch.merge(sketches, lang_keys), lang_keys, rules.language_weight
    )
    packed_priors = lang_priors.groupBy(*lang_keys).agg(
        F.expr("collect_list(struct(bucket, n)) AS buckets")
    )
    source_priors = lookup(
        sketches.select(source_keys).distinct(), packed_priors, lang_keys
    ).select(*source_keys, inline("buckets"))
    merged_sketches = quantile_sketch.merge(
        sketches.unionByName(source_priors), source_keys
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged_sketches, source_keys, {"q1": 0.25, "q3": 0.75}
    )
    min_iqr_entries = ", ".join(
        f"{literal(s.name)}, double({s.least_spread})" for s in rules.signals
    )
    margin = f"{rules.fence} * greatest(q3 - q1, map({min_iqr_entries})[signal])"
    bounds_entry = (
        f"struct(signal, struct(q1 - {margin} AS low, q3 + {margin} AS high))"
    )
    return quartiles.groupBy("lang", "source").agg(
        F.expr(f"map_from_entries(collect_list({bounds_entry})) AS bounds")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return each document's `compute_text_statistics` columns, ``base_failed``, ``outliers`` (signal names) and ``kept``.

    ``earlier_sketches`` is the output of `build_signal_sketches` for other batches. It lets a small batch be
    evaluated against the whole corpus without rescanning it.

    A null or empty text has no words and fails the base rules. Texts are never truncated. A null language
    or source forms its own group. A signal exactly on a threshold passes. Ids are not used, so rows with a
    null or duplicate id are each evaluated and each counted in the sketches. Other columns are ignored,
    and empty input returns no rows.
    """
    statistics = materialize(compute_text_statistics(docs))
    sketches = build_signal_sketches(statistics, rules)
    if earlier_sketches is not None:
        sketches = quantile_sketch.merge(
            sketches.unionByName(earlier_sketches), ["lang", "source", "signal"]
        )
    thresholds = materialize(compute_thresholds(materialize(sketches), rules))
    outliers_expr = f"array_compact({array_of(f'IF({_is_outlier_expr(s)}, {literal(s.name)}, NULL)' for s in rules.signals)})"
    evaluated_df = lookup(
        statistics, thresholds, ["lang", "source"], "left"
    ).selectExpr(
        "* EXCEPT (bounds)",
        f"{_base_failed_expr(rules)} AS base_failed",
        f"IF(n_words > 0, {outliers_expr}, array()) AS outliers",
    )
    return evaluated_df.selectExpr(
        "*", "NOT base_failed AND size(outliers) = 0 AS kept"
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows of ``docs`` that `evaluate_quality` marks as kept, unchanged."""
    rejected_df = (
        evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select("doc_id", "lang", "source", "text_hash")
    )
    rejected_df = materialize(rejected_df.distinct())
    join_conditions = [
        docs[name].eqNullSafe(rejected_df[name])
        for name in ("doc_id", "lang", "source")
    ]
    return docs.join(
        rejected_df,
        [*join_conditions, xxhash64(docs["text"]) == rejected_df["text_hash"]],
        "left_anti",
    )


def _base_failed_expr(rules: QualityRules) -> str:
    return f"(n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"


def _is_outlier_expr(signal: Signal) -> str:
    bounds = f"bounds[{literal(signal.name)}]"
    too_high = f"{signal.value} > {bounds}.high"
    return (
        f"{too_high} OR {signal.value} < {bounds}.low" if signal.two_sided else too_high
    )


def _repeated_words_expr(words_col: str) -> str:
    """Build SQL counting words in repeated n-grams. A cheap hash check rules out most texts; the rest sort their n-grams."""
    ngram_size = REPEAT_WINDOW
    start_positions = f"sequence(1, size({words_col}) - {ngram_size - 1})"
    distinct_hash_count = let(
        "hashes",
        f"transform({words_col}, word -> xxhash64(word))",
        f"size(array_distinct(transform({start_positions}, i -> xxhash64(slice(hashes, i, {ngram_size})))))",
    )
    sorted_ngrams = f"sort_array(transform({start_positions}, i -> struct(array_join(slice({words_col}, i, {ngram_size}), ' ') AS run, i)))"
    is_duplicate = "(one, k) -> one.run = get(sorted, k - 1).run OR one.run = get(sorted, k + 1).run"
    duplicate_starts = let(
        "sorted",
        sorted_ngrams,
        f"sort_array(transform(filter(sorted, {is_duplicate}), one -> one.i))",
    )
    # Each n-gram counts only the words before the next one starts; `least` ignores the null after the last n-gram.
    word_counts = (
        f"transform(hits, (i, k) -> least({ngram_size}, get(hits, k + 1) - i))"
    )
    covered_count = let(
        "hits",
        duplicate_starts,
        f"aggregate({word_counts}, 0, (total, more) -> total + more)",
    )
    return (
        f"CASE WHEN size({words_col}) <= {ngram_size} THEN 0 "
        f"WHEN {distinct_hash_count} = size({words_col}) - {ngram_size - 1} THEN 0 ELSE {covered_count} END"
    )
