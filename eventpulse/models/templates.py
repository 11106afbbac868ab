"""Template mining for error messages and stack traces.

Tokens containing a digit are always variable. Any other token is variable when several lines
differ only in that token. Generalized lines may then match further lines, so this step repeats
until convergence. Only distinct lines are compared, and they are grouped on a leave-one-out hash
to avoid pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpulse.operators.joins import join_lookup
from eventpulse.session import materialize
from eventpulse.sources.recorded import EventStore, read_events
from eventpulse.sources.topics import ERRORS

NUMBER_PLACEHOLDER = "<num>"
NAME_PLACEHOLDER = "<name>"

_WORD_CHAR = r"[\p{L}\p{M}\p{N}_]"
_WORD = f"{_WORD_CHAR}+"
_WORD_WITH_DIGIT = rf"(?<!{_WORD_CHAR})[\p{{L}}\p{{M}}_]*+\p{{N}}{_WORD_CHAR}*+"


def normalize_message(message: Column) -> Column:
    """Lowercase a message and replace tokens containing a digit with 0; null becomes empty."""
    return F.regexp_replace(
        F.lower(F.coalesce(message, F.lit(""))), _WORD_WITH_DIGIT, "0"
    )


def assign_templates(errors: DataFrame, min_variants: int = 3) -> DataFrame:
    """Add ``template``, ``template_id`` and ``parameters`` columns to each error.

    A token becomes a name placeholder if at least ``min_variants`` lines differ only in that token.
    Consecutive lines with the same template, such as stack frames, are collapsed into one. A null
    message gets the empty template. ``parameters`` holds the variable tokens of the whole message,
    separated by spaces.
    """
    normalized_message = normalize_message(F.col("error_message"))
    normalized_df = errors.withColumn("shape", normalized_message).withColumn(
        "shape_id", F.md5("shape")
    )
    lines = materialize(
        normalized_df.select("shape_id", "shape")
        .distinct()
        .select(
            "shape_id", F.posexplode(F.split("shape", "\n")).alias("line_no", "line")
        )
        .withColumn("line", F.trim(F.regexp_replace("line", r"\s+", " ")))
    )
    templates = _build_message_templates(
        join_lookup(lines, _build_line_templates(lines, min_variants), ["line"])
    )
    parameters = F.filter(
        _tokenize("error_message"), lambda _, index: F.get("is_variable", index)
    )
    return join_lookup(normalized_df, templates, ["shape_id"]).select(
        *errors.columns,
        F.substring(F.md5("template"), 1, 16).alias("template_id"),
        "template",
        F.concat_ws(" ", parameters).alias("parameters"),
    )


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_WORD), 0)


def _build_line_templates(lines: DataFrame, min_variants: int) -> DataFrame:
    """Return the template ``text`` and per-token ``is_variable`` flags of each distinct ``line``."""
    tokens = F.transform(
        _tokenize("line"),
        lambda token: F.when(token == "0", NUMBER_PLACEHOLDER).otherwise(token),
    )
    distinct_lines = lines.select("line").distinct()
    patterns = distinct_lines.withColumns(
        {"gaps": F.split("line", _WORD), "words": tokens}
    )
    while True:
        patterns = materialize(_generalize_patterns(patterns, min_variants))
        if patterns.filter("changed").isEmpty():
            break
    segments = F.zip_with(
        "gaps", "words", lambda separator, token: F.concat_ws("", separator, token)
    )
    return patterns.select(
        "line",
        F.concat_ws("", segments).alias("text"),
        F.transform(
            "words", lambda token: token.isin(NUMBER_PLACEHOLDER, NAME_PLACEHOLDER)
        ).alias("is_variable"),
    )


def _generalize_patterns(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Replace the eligible token with the most variants in each line with the name placeholder.

    A line keeps at least as many literal tokens as name placeholders; otherwise all short lines
    would merge into one template.
    """
    # Combine hashes with XOR so that any single token can be removed in constant time.
    token_hashes = F.transform("words", lambda token, index: F.xxhash64(index, token))
    fingerprint = F.aggregate(
        token_hashes, F.xxhash64("gaps"), lambda acc, x: acc.bitwiseXOR(x)
    )
    fingerprinted_df = patterns.select(
        "line", "gaps", "words", fingerprint.alias("fingerprint")
    )

    name_count = F.size(F.filter("words", lambda token: token == NAME_PLACEHOLDER))
    literal_count = F.size(
        F.filter(
            "words", lambda token: ~token.isin(NUMBER_PLACEHOLDER, NAME_PLACEHOLDER)
        )
    )
    token_contexts = (
        fingerprinted_df.withColumn("has_room", literal_count - 1 >= name_count + 1)
        .select("fingerprint", "has_room", F.posexplode("words").alias("place", "word"))
        .select(
            "fingerprint",
            "place",
            F.col("fingerprint")
            .bitwiseXOR(F.xxhash64("place", "word"))
            .alias("context"),
            (F.col("has_room") & (F.col("word") != NAME_PLACEHOLDER)).alias("is_open"),
        )
        .distinct()
    )
    variable_contexts = (
        token_contexts.groupBy("context").count().filter(F.col("count") >= min_variants)
    )
    selected_positions = (
        join_lookup(token_contexts.filter("is_open"), variable_contexts, ["context"])
        .groupBy("fingerprint")
        .agg(F.max_by("place", F.struct("count", "place")).alias("chosen"))
    )
    generalized_tokens = F.transform(
        "words",
        lambda token, index: F.when(
            index == F.col("chosen"), NAME_PLACEHOLDER
        ).otherwise(token),
    )
    return join_lookup(
        fingerprinted_df, selected_positions, ["fingerprint"], "left"
    ).select(
        "line",
        "gaps",
        generalized_tokens.alias("words"),
        F.isnotnull("chosen").alias("changed"),
    )


def _build_message_templates(lines: DataFrame) -> DataFrame:
    """Reassemble line templates into one template per distinct message."""
    deduplicated_lines = F.filter(
        "texts",
        lambda text, index: (text != "") & ~text.eqNullSafe(F.get("texts", index - 1)),
    )
    line = F.struct("line_no", "text", "is_variable")
    return (
        lines.groupBy("shape_id")
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
        .withColumn("texts", F.col("lines.text"))
        .select(
            "shape_id",
            F.flatten("lines.is_variable").alias("is_variable"),
            F.concat_ws("\n", deduplicated_lines).alias("template"),
        )
    )


def error_template_mining(spark: SparkSession, data: EventStore) -> DataFrame:
    """Return every stored error with its message template and parameter values.

    Unlike a signature, a template also masks variable names, such as those of hosts and queues.
    """
    return assign_templates(read_events(spark, data, ERRORS))
