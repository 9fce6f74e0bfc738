"""Filter documents per language by their perplexity under a model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from tarnview.llm.kneser_ney import KneserNey
from tarnview.llm.staging import ROW_ID, stage
from tarnview.operators.skew import salted_join

#: Histogram resolution. Each bin spans about 0.1% of perplexity, and values in the same bin are treated as equal.
STEPS_PER_NAT = 1000


def held_out_perplexity(
    docs: DataFrame, trusted: DataFrame, passes: int = 1
) -> DataFrame:
    """Add each text's ``perplexity`` under a `KneserNey` model not trained on that text or its duplicates.

    A model gives its own training data far too low a perplexity. Texts are therefore split into two folds
    by hash, and each fold is scored in ``passes`` passes by a model fitted on the other fold's ``trusted`` texts.

    Texts are scored in full, and null or empty texts on the end token only. Duplicate rows get the same
    score, as do all rows if there are no trusted texts. An existing ``perplexity`` column is overwritten,
    and empty input produces empty output.
    """
    in_first_fold = F.hash("text") < 0
    scored_folds = []
    for is_held_out in (in_first_fold, ~in_first_fold):
        model = KneserNey.fit(trusted.filter(~is_held_out))
        scored_folds.append(model.with_perplexity(docs.filter(is_held_out), passes))
        model.discard()
    return DataFrame.union(*scored_folds)


def threshold_by_language(
    scored_df: DataFrame,
    keep_fraction: float,
    trusted: DataFrame | None = None,
    trusted_fraction: float = 0.99,
) -> DataFrame:
    """Add ``band`` and ``kept`` columns based on the ``perplexity`` quantiles of each ``lang``.

    The bands ``head``, ``middle`` and ``tail`` are per-language tertiles, lowest perplexity first.
    Documents up to the ``keep_fraction`` quantile are kept. The threshold is raised if needed to keep
    ``trusted_fraction`` of the language's ``trusted`` rows. Upper bounds are inclusive, so identical
    texts and duplicate rows get the same result. A null ``lang`` is treated as its own language.

    Quantiles are accurate to one bin. They are computed from a histogram of all documents, which
    avoids sorting an entire language in a single task.
    """
    if not 0 <= keep_fraction <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")
    # Wrap the language in a struct to make the join key null-safe.
    language = struct(col("lang").alias("name"))
    bin_index = ceil(log("perplexity") * STEPS_PER_NAT)
    join_key = f"{ROW_ID}_language"
    thresholds_col = f"{ROW_ID}_limits"
    weighted = scored_df.select(
        "lang", "perplexity", lit(1).alias("rows"), lit(0).alias("trusted")
    )
    if trusted is not None:
        weighted = weighted.union(trusted.select("lang", "perplexity", lit(0), lit(1)))
    counts = (F.sum(name).alias(name) for name in ("rows", "trusted"))
    histogram = weighted.groupBy(language.alias(join_key), bin_index.alias("step")).agg(
        *counts
    )

    def cumulative_fraction(count_col: str) -> Column:
        lang_window = Window.partitionBy(join_key)
        return try_divide(
            F.sum(count_col).over(lang_window.orderBy("step")),
            F.sum(count_col).over(lang_window),
        )

    def quantile(cdf_col: str, fraction: float) -> Column:
        return F.min(when(col(cdf_col) >= fraction, col("step")))

    keep_threshold = greatest(
        quantile("of_all", keep_fraction), quantile("of_trusted", trusted_fraction)
    )
    quantiles = array(
        quantile("of_all", 1 / 3), quantile("of_all", 2 / 3), keep_threshold
    ).alias(thresholds_col)
    cdf = histogram.withColumns(
        {
            "of_all": cumulative_fraction("rows"),
            "of_trusted": cumulative_fraction("trusted"),
        }
    )
    by_language = cdf.groupBy(join_key).agg(quantiles, F.sum("rows").alias("rows"))
    staged = stage(by_language, documents=coalesce(F.sum("rows"), lit(0)))
    joined = salted_join(
        scored_df.withColumn(join_key, language),
        staged.rows.drop("rows"),
        [join_key],
        row_count=staged.measured["documents"],
    )
    thresholds = col(thresholds_col)
    band = (
        when(bin_index <= thresholds[0], "head")
        .when(bin_index <= thresholds[1], "middle")
        .otherwise("tail")
    )
    return joined.withColumns({"band": band, "kept": bin_index <= thresholds[2]}).drop(
        join_key, thresholds_col
    )
