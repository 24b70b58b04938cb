"""License detection using an exact set-similarity join of text blocks and license templates.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (2008), adapted to containment. Text is processed only with built-in functions, and the
scan never shuffles it. The size of collected and broadcast data is bounded by the templates.
"""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_union,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    exists,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gridflow.llm.frames import unique_column_name, with_lookup
from gridflow.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from gridflow.llm.text import count_matches, let, matches

# Every non-alphanumeric ASCII character is a token separator. Negated character classes with
# multiple ranges are slow in Java regex, so both patterns list their characters explicitly.
SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
TOKEN_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.9,
    block_delimiter: str = "\n",
) -> DataFrame:
    """Label each document with the licenses it declares.

    Adds the following columns:

    - ``n_words``: the token count.
    - ``phrases``: the start position and label of each phrase match, as ``(word, label)``.
    - ``notices``: a ``(block, label, containment)`` for each match from :func:`match_templates` or
      :func:`match_multiblock_templates`.
    - ``labels``: the sorted labels of all matches.
    - ``score``: the highest containment, which is 1 for a phrase match and 0 if nothing matches.

    A notice is dropped if another notice in one of its blocks matches a strict superset of its
    tokens, so that "CC BY-NC" is not also labeled "CC BY".

    Rows are evaluated independently, even with null or duplicate ids. Null text counts as empty.
    """
    text = col("text")
    single_block = match_templates(docs, templates, threshold, block_delimiter)
    multiblock = match_multiblock_templates(docs, templates, threshold, block_delimiter)
    notices = _keep_most_specific_matches(
        single_block.withColumn("last_block", col("block")).unionByName(multiblock)
    )
    # Compute text-derived columns before the join so Spark can prune the text if it is unused.
    key_col = unique_column_name(docs, "document")
    scanned = docs.withColumns(
        {
            key_col: _document_key(),
            "n_words": count_matches(text, TOKEN_PATTERN),
            "phrases": find_phrase_positions(text, phrases),
        }
    )
    scanned = with_lookup(
        scanned,
        col(key_col),
        notices,
        lambda match: {"notices": coalesce(match.notices, array())},
    ).drop(key_col)
    phrase_score = (size("phrases") > 0).cast("double")
    return scanned.withColumns(
        {
            "labels": sort_array(array_union("phrases.label", "notices.label")),
            "score": greatest(array_max("notices.containment"), phrase_score),
        }
    )


def find_phrase_positions(text: Column, phrases: Mapping[str, str]) -> Column:
    """Return the token position and label of each lowercase phrase match, ignoring ASCII case."""
    phrase_labels = {tuple(phrase.split()): label for phrase, label in phrases.items()}
    phrase_pattern = "|".join(
        f"[{SEPARATOR_CHARS}]+".join(map(re.escape, phrase)) for phrase in phrase_labels
    )
    empty_array = array().cast("array<struct<word:bigint,label:string>>")

    def locate_phrase(tokens: Column, phrase: tuple[str, ...]) -> Column:
        starts = F.filter(
            sequence(lit(0), size(tokens)),
            lambda pos: F.slice(tokens, pos + 1, len(phrase)) == lit(list(phrase)),
        )
        label = lit(phrase_labels[phrase]).alias("label")
        return transform(
            starts, lambda pos: struct(pos.cast("long").alias("word"), label)
        )

    lowercase_text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    positions = let(
        matches(lowercase_text, TOKEN_PATTERN),
        lambda tokens: concat(
            empty_array, *(locate_phrase(tokens, phrase) for phrase in phrase_labels)
        ),
    )
    return when(text.rlike(f"(?i){phrase_pattern}"), sort_array(positions)).otherwise(
        empty_array
    )


def match_templates(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
    block_delimiter: str = "\n",
) -> DataFrame:
    """Find the blocks that contain at least a ``threshold`` fraction of a template's tokens.

    Text is split into blocks on the ``block_delimiter`` regex, and blocks are numbered from 0.
    Tokens are lowercased and compared as sets. The result has the columns ``document`` (id and text
    hash), ``block``, ``template``, ``label``, ``shared`` (the overlapping tokens) and
    ``containment`` (the fraction of the template's tokens that overlap).

    Uses prefix filtering: with tokens sorted by ascending corpus frequency, a block and a template
    that share ``needed`` tokens must share one before the last ``needed - 1`` of either. Only these
    prefixes are joined, and only pairs that pass the length and positional filters are intersected.
    """
    template_df = _build_template_table(docs.sparkSession, templates, threshold)
    vocabulary = sorted(
        {token for row in template_df.collect() for token in row.wanted}
    )
    blocks = docs.select(
        _document_key().alias("document"),
        posexplode(split("text", block_delimiter)).alias("block", "content"),
    ).select(
        "document",
        "block",
        _distinct_tokens(col("content"), vocabulary).alias("tokens"),
    )
    token_order = _sort_tokens_by_frequency(blocks, vocabulary)

    def get_prefix(tokens_col: str, min_overlap: Column) -> Column:
        return F.slice(
            array_intersect(token_order, tokens_col),
            1,
            size(tokens_col) - min_overlap + 1,
        )

    prefix_index = template_df.select(
        "*", posexplode(get_prefix("wanted", col("needed"))).alias("at", "token")
    )
    entries = prefix_index.select("token", "needed").collect()
    overlap_lower_bound = lit(min((entry.needed for entry in entries), default=1))
    indexed_tokens = sorted({entry.token for entry in entries})
    is_candidate = (size("tokens") >= overlap_lower_bound) & exists(
        "tokens", lambda t: t.isin(indexed_tokens)
    )
    probes = blocks.select(
        "*",
        posexplode(when(is_candidate, get_prefix("tokens", overlap_lower_bound))).alias(
            "place", "token"
        ),
    )
    remaining_tokens = least(size("tokens") - col("place"), size("wanted") - col("at"))
    return (
        probes.join(broadcast(prefix_index), "token")
        .filter((size("tokens") >= col("needed")) & (remaining_tokens >= col("needed")))
        .withColumn(
            "shared", array_intersect(token_order, array_intersect("wanted", "tokens"))
        )
        # The join emits a pair once per shared prefix token. Deduplicate by keeping the rarest.
        .filter((size("shared") >= col("needed")) & (get("shared", 0) == col("token")))
        .withColumn("containment", size("shared") / size("wanted"))
        .select("document", "block", "template", "label", "shared", "containment")
    )


def match_multiblock_templates(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
    block_delimiter: str = "\n",
) -> DataFrame:
    """Like :func:`match_templates`, for notices that span ``block`` to a later ``last_block``.

    A notice may span any number of blocks. Its tokens must fall within a sliding window no longer
    than the template length divided by ``threshold``, so that scattered words in adjacent blocks
    do not cause false positives. Only documents whose full text has enough of a template's tokens
    are searched.
    """
    template_df = _build_template_table(docs.sparkSession, templates, threshold)
    vocabulary = sorted(
        {token for row in template_df.collect() for token in row.wanted}
    )

    def has_min_overlap(tokens: Column) -> Column:
        return size(array_intersect("wanted", tokens)) >= col("needed")

    def tokenize_block(content: Column, block: Column) -> Column:
        return transform(
            _tokenize(content),
            lambda token: struct(token.alias("token"), block.alias("block")),
        )

    def find_matching_windows(tagged_tokens: Column) -> Column:
        def match_window_at(tagged_token: Column, pos: Column) -> Column:
            window = F.slice(tagged_tokens, pos + 1, col("reach"))
            return when(
                array_contains("wanted", tagged_token.token)
                & has_min_overlap(window.token),
                window,
            )

        return array_compact(transform(tagged_tokens, match_window_at))

    doc_tokens = _distinct_tokens(col("text"), vocabulary).alias("present")
    tagged_tokens = flatten(transform(split("text", block_delimiter), tokenize_block))
    tokens = col("run.token")
    blocks = col("run.block")
    end = array_max(
        transform("shared", lambda token: array_position(tokens, token))
    ).cast("int")
    return (
        docs.select(_document_key().alias("document"), "text", doc_tokens)
        .join(broadcast(template_df), has_min_overlap(col("present")))
        .withColumn("run", explode(let(tagged_tokens, find_matching_windows)))
        .withColumn("shared", array_intersect("wanted", tokens))
        .withColumns({"block": get(blocks, 0), "last_block": get(blocks, end - 1)})
        .filter(col("last_block") > col("block"))
        # Skip matches whose first token repeats, since a later window finds the same match.
        .filter(~array_contains(F.slice(tokens, 2, end - 1), get(tokens, 0)))
        .withColumn("containment", size("shared") / size("wanted"))
        .select(
            "document",
            "block",
            "last_block",
            "template",
            "label",
            "shared",
            "containment",
        )
    )


def _document_key() -> Column:
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _tokenize(text: Column) -> Column:
    return matches(lower(text), TOKEN_PATTERN)


def _distinct_tokens(text: Column, vocabulary: list[str] | None = None) -> Column:
    """Return the distinct tokens, dropping any outside ``vocabulary`` since they cannot match."""
    tokens = _tokenize(text)
    if vocabulary is not None:
        tokens = F.filter(tokens, lambda token: token.isin(vocabulary))
    return array_distinct(tokens)


def _build_template_table(
    spark: SparkSession, templates: Mapping[str, str], threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    labels = create_map(*(lit(part) for pair in templates.items() for part in pair))
    decimal_threshold = lit(threshold).cast("decimal(10,9)")
    min_overlap = ceil(size("wanted") * decimal_threshold).cast("int")
    window_size = floor(size(_tokenize(col("template"))) / decimal_threshold).cast(
        "int"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(explode(labels).alias("template", "label"))
        .withColumn("wanted", _distinct_tokens(col("template")))
        .withColumns({"needed": min_overlap, "reach": window_size})
    )


def _sort_tokens_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> Column:
    counts = dict(
        blocks.select(explode_outer("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return lit(sorted(vocabulary, key=lambda token: counts.get(token, 0))).cast(
        "array<string>"
    )


def _keep_most_specific_matches(matches_df: DataFrame) -> DataFrame:
    """Collect ``notices`` per document, dropping matches subsumed by another in the same block."""

    def is_strict_superset(other: Column, match: Column) -> Column:
        uncovered_tokens = array_except(match.shared, other.shared)
        return (size(other.shared) > size(match.shared)) & (size(uncovered_tokens) == 0)

    match = struct("block", "last_block", "label", "containment", "shared")
    is_subsumed = exists(
        "rivals", lambda other: is_strict_superset(other, col("match"))
    )
    return (
        matches_df.withColumn("touched", explode(sequence("block", "last_block")))
        .groupBy("document", "touched")
        .agg(collect_set(match).alias("rivals"))
        .withColumn("match", explode("rivals"))
        .groupBy("document", "match")
        .agg(bool_or(is_subsumed).alias("outdone"))
        .filter(~col("outdone"))
        .select(col("document").alias("key"), "match.*")
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("block", "label", "containment"))).alias(
                "notices"
            )
        )
    )
