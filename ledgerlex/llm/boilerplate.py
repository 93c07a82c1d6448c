"""Remove boilerplate lines that recur across sites, such as menus, notices and licence text.

Boilerplate is detected by a line's distinct site count rather than its total frequency, so a single
large site cannot get a line flagged. Only built-in Spark functions are used.

Lines are split on line feeds, trimmed of ASCII whitespace and compared by a 64-bit hash.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.llm.documents import annotate, document_key, unique_column_name
from ledgerlex.operators.lookup import lookup_join
from ledgerlex.sources.scratch import stage_and_release_shuffles

MIN_SITES = 10
SKETCH_BITS = 12

_WHITE_SPACE = " \t\r\x0b\x0c"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    count_column: str = "lines_removed",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text`` and count the removals.

    No rows are dropped, and all other lines, including blank ones, are unchanged. Text that is all
    boilerplate becomes empty, and null text stays null. Rows with a null site are cleaned but do
    not contribute to site counts. See ``documents`` for other edge cases.
    """
    lines = stage_and_release_shuffles(explode_line_hashes(docs, site_column))
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
    matches = stage_and_release_shuffles(
        lookup_join(lines, boilerplate, ["line_hash"], "left_semi")
        .groupBy("document")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )

    flagged_column = unique_column_name(docs, "doomed")
    lines_column = unique_column_name(docs, "split")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_column) - 1), flagged_column
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_column)[line_no]),
        "\n",
    )
    return (
        annotate(
            docs,
            matches,
            lambda annotation: {flagged_column: annotation["line_nos"]},
            sparse=True,
        )
        .withColumn(
            lines_column,
            F.when(F.col(flagged_column).isNotNull(), F.split("text", "\n")),
        )
        .withColumn(
            "text",
            F.when(F.col(flagged_column).isNotNull(), cleaned_text).otherwise(
                F.col("text")
            ),
        )
        .withColumn(count_column, F.coalesce(F.array_size(flagged_column), F.lit(0)))
        .drop(flagged_column, lines_column)
    )


def explode_line_hashes(docs: DataFrame, site_column: str) -> DataFrame:
    """Return ``document``, ``site``, ``line_no`` and ``line_hash`` for each non-blank line."""
    keyed_docs = docs.select(
        document_key(), F.col(site_column).cast("string").alias("site"), "text"
    )
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    line = F.btrim("line", F.lit(_WHITE_SPACE))
    return (
        keyed_docs.select("document", "site", exploded_lines)
        .filter(line != "")
        .select("document", "site", "line_no", F.xxhash64(line).alias("line_hash"))
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` from ``explode_line_hashes`` found on at least ``min_sites`` sites.

    Distinct sites per line are estimated with a HyperLogLog sketch of ``2 ** sketch_bits``
    registers. Sketches are merged map-side, so even a line on a million sites shuffles only one
    small row per task. Exact counts are computed only for estimates near the threshold.
    """
    line_sites = lines.filter(F.col("site").isNotNull()).select("line_hash", "site")
    # Hash the site because the sketch skips empty strings, which are valid sites.
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    error_factor = 1 + _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = stage_and_release_shuffles(
        line_sites.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(sketch).alias("sites"))
        .filter(F.col("sites") >= math.floor(min_sites / error_factor))
    )
    is_above_margin = F.col("sites") > math.ceil(min_sites * error_factor)
    borderline = estimates.filter(~is_above_margin).select("line_hash")
    confirmed = (
        lookup_join(line_sites, borderline, ["line_hash"], "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return stage_and_release_shuffles(
        estimates.filter(is_above_margin).union(confirmed).select("line_hash")
    )
