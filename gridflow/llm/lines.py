"""Line deduplication by per-host frequency, using only built-in functions.

A line that appears on many pages of a host is treated as boilerplate for that host only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from gridflow.llm.frames import with_lookup
from gridflow.llm.text import WORD_PATTERN, let, lines
from gridflow.operators.joins import broadcast_if_small, lookup_join, semi_join
from gridflow.operators.ordering import top_n_per_key
from gridflow.session import reliable_checkpoint


def extract_url_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def drop_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    ratio: float = 0.02,
    min_pages: int = 3,
    count_copies: bool = True,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the host's pages.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. A line must also appear on at
    least ``min_pages`` pages, so that small hosts do not lose all their content. Lines are trimmed
    before comparison and counted once per page. Blank lines are always kept.

    If ``count_copies`` is false, identical pages of a host count once, so that mirrored text is not
    mistaken for boilerplate. Passing ``groups`` from :func:`gridflow.llm.mirrors.mirror_groups`
    extends this to near-duplicates: a host's pages in the same group count as a single page with
    the union of their lines.

    Each row is a page regardless of its id, and pages with a null host are grouped as one host.
    Null text stays null and has no lines. A page that contains only boilerplate becomes empty.

    Lines are hashed and partially aggregated before the shuffle, so large hosts and common lines do
    not cause skew. The text is shuffled once, to join it with the line positions to remove.
    """
    host = col(host) if isinstance(host, str) else host
    text = col("text")
    page_key = struct(
        col("doc_id").alias("doc_id"), xxhash64(host, text).alias("content")
    )
    line_hashes = transform(lines(text), _hash_line)
    columns = page_key.alias("key"), host.alias("host"), line_hashes.alias("lines")
    if groups is None:
        pages = reliable_checkpoint(docs.select(*columns))
        pages_to_count = (
            pages
            if count_copies
            else top_n_per_key(pages, ["key.content"], ["key.doc_id"], 1)
        )
        page_count = count("*")
    else:
        pages = reliable_checkpoint(
            docs.select(*columns, xxhash64(text).alias("text_hash"))
        )
        pages_to_count = lookup_join(pages, broadcast_if_small(groups), ["text_hash"])
        page_count = count_distinct(coalesce("group", "text_hash"))
    exploded_lines = pages.select(
        "key", "host", posexplode("lines").alias("at", "line")
    )
    boilerplate_positions = (
        semi_join(
            exploded_lines.filter(col("line").isNotNull()),
            _find_frequent_lines(pages_to_count, page_count, ratio, min_pages),
            ["host", "line"],
        )
        .groupBy("key")
        .agg(collect_set("at").alias("positions"))
    )
    return with_lookup(
        docs,
        page_key,
        boilerplate_positions,
        lambda match: {
            "text": when(match.isNull(), text).otherwise(
                _remove_lines(text, match.positions)
            ),
            "n_lines": when(text.isNull(), 0).otherwise(size(lines(text))).cast("long"),
            "n_dropped": coalesce(array_size(match.positions), lit(0)).cast("long"),
        },
    )


def _hash_line(line: Column) -> Column:
    return when(line.rlike(WORD_PATTERN), xxhash64(btrim(line, lit(" \t\v\f\r"))))


def _find_frequent_lines(
    pages: DataFrame, page_count: Column, ratio: float, min_pages: int
) -> DataFrame:
    host_totals = pages.groupBy("host").agg(page_count.alias("host_pages"))
    line_counts = (
        pages.withColumn("line", explode(array_distinct(array_compact("lines"))))
        .groupBy("host", "line")
        .agg(page_count.alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    return lookup_join(line_counts, host_totals, ["host"]).filter(
        col("pages") / col("host_pages") > ratio
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(page_lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(page_lines) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda pos: get(page_lines, pos)), "\n"
        )

    return let(lines(text), join_remaining_lines)
