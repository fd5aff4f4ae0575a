"""Quality rules whose limits follow the text they judge.

Every document is measured (symbols, punctuation, repeated words and lines).
For each language and source a mergeable KLL quantile sketch of every measure
is built, and a document is rejected when a measure lies far outside the
middle half of its own group. A fixed cutoff would reject whole sources that
merely write differently; quantiles barely move when a minority is junk.
Groups with few documents borrow the merged sketch of their language, and
languages with few documents that of the whole table.

Null text counts as empty and fails the base rules. Null languages or sources
form groups of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.rows import WHITE_SPACE, bind, packed, read_table, unpacked, words_of
from inkwell.plans.workspace import checkpointed

SYMBOLS = "#*$%&|<>"

#: Measure -> least width of its middle half. Most clean text has no symbols and repeats no
#: line, and a width of zero would reject a document for a single one.
MEASURES = {"symbol_share": 0.01, "mark_share": 0.01, "repeat_share": 0.1, "dup_line_share": 0.15}


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Sorting (hash, position) pairs keeps
    the cost near-linear for texts that repeat a single phrase throughout."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(pairs, lambda s: F.filter(
            s, lambda x, k: F.coalesce(x.h == F.get(s, k - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, k + 1).h, F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with the counts and shares the rules are about."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE + " ", "")) > 0)
    counted = docs.withColumns({"words": words_of(text), "lines": lines}).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": _without(text, WHITE_SPACE + " ").cast("long"),
        "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
        "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s]+", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("words")).cast("long"),
    }).drop("words", "lines")
    return counted.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "mark_share": F.try_divide("n_marks", "word_chars"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
    })


def group_limits(measures: DataFrame, spread: float = 4.0, least_docs: int = 200) -> DataFrame:
    """The highest acceptable value of every measure per (lang, source).

    Documents that fail the base rules don't count towards the quantiles.
    """
    sketch, merge, quantile = F.kll_sketch_agg_double, F.kll_merge_agg_double, F.kll_sketch_get_quantile_double
    sound = lambda m: F.when(~F.col("base_failed"), F.coalesce(F.col(m), F.lit(0.0)))
    own = measures.groupBy("lang", "source").agg(
        F.count(F.when(~F.col("base_failed"), 1)).alias("n"), *[sketch(sound(m)).alias(m) for m in MEASURES])
    merged = lambda df, *by: df.groupBy(*by).agg(F.sum("n").alias("n"), *[merge(m).alias(m) for m in MEASURES])
    own = checkpointed(own, "quality-sketches")
    by_lang = merged(own, "lang")
    everywhere = merged(own)
    joined = (own.alias("own").join(by_lang.alias("lang"), F.col("own.lang").eqNullSafe(F.col("lang.lang")), "left")
              .join(everywhere.alias("whole"), F.lit(True), "left"))

    def limit(m: str) -> Column:
        chosen = (F.when(F.col("own.n") >= least_docs, F.col(f"own.{m}"))
                  .when(F.col("lang.n") >= least_docs, F.col(f"lang.{m}")).otherwise(F.col(f"whole.{m}")))
        low, high = quantile(chosen, F.lit(0.25)), quantile(chosen, F.lit(0.75))
        return F.when(F.col("whole.n") > 0, high + spread * F.greatest(high - low, F.lit(MEASURES[m])))

    return joined.select("own.lang", "own.source", *[limit(m).alias(f"most_{m}") for m in MEASURES])


def judged(measures: DataFrame, limits: DataFrame) -> DataFrame:
    """``measures`` with ``kept``: passes the base rules and all limits of its group."""
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    within = ~F.col("base_failed")
    for m in MEASURES:
        within = within & F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return measures.join(limits, same_group, "left").withColumn("kept", within).drop("limit_lang", "limit_source")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only.

    Texts are measured once for the limits and again for the verdict, so whole
    documents are neither written in between nor moved in a shuffle: the limits are
    a row per group, which Spark sees from the size of their table."""
    rows = packed(docs).withColumns({"lang": F.col("row.lang"), "source": F.col("row.source")})
    measures = measured(rows, F.col("row.text"))
    limits = checkpointed(group_limits(checkpointed(measures.drop("row"), "quality-measures")), "quality-limits")
    # As one condition on both sides of the join: a part of it alone would be tested before, and measure texts twice.
    return unpacked(judged(measures, limits).where(F.least("kept", F.lit(True))))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    measures = checkpointed(measured(docs, F.col("text")).drop("text"), "quality-measures")
    limits = checkpointed(group_limits(measures), "quality-limits")
    return judged(measures, limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES, *[f"most_{m}" for m in MEASURES])
