"""Detect license statements with ordered regex rules, using only Spark SQL expressions.

Text is normalized and split into words, so matching ignores case, punctuation and line breaks.
Each rule's regex runs only on texts that contain its keyword. Matches are word spans. A match is
suppressed if it overlaps a higher-priority match or is contained in one of equal priority. If two
matches have the same span and priority, the earlier rule takes precedence.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    desc,
    flatten,
    from_json,
    inline_outer,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.corpus import select_texts
from shelfcast.llm.license_rules import CONFIDENCE, RULES, Rule

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_license_matches(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each match's `doc_id`, `label`, `priority`, word span and `suppressed` flag.

    Spans are half-open: [`start`, `end`). Matches of `base` rules are never suppressed and never
    suppress other matches.
    """
    matches = _mark_suppressed(_match_rules(documents, rules), rules).where(
        col("start").isNotNull()
    )
    return matches.select(
        "doc_id", "label", "priority", "base", "start", "end", "suppressed"
    )


def scan(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per document summarizing the detected licenses.

    `n_base`, `first_word`, `last_word` and `base_labels` summarize the base rule matches.
    `labels` covers all unsuppressed matches, and `score` is their highest confidence, or 0 if
    there are none. Labels are sorted and comma-separated.

    Texts are never truncated, and null text is treated as empty. Rows are deduplicated by ID and
    text, with null treated as a valid ID. Empty input returns no rows.
    """

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    is_unsuppressed = col("start").isNotNull() & ~col("suppressed")
    base_start = when(col("base"), col("start"))
    confidence = create_map(*(lit(x) for pair in CONFIDENCE.items() for x in pair))
    return (
        _mark_suppressed(_match_rules(documents, rules), rules)
        .groupBy("doc_id", "version", "n_words")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            collect_labels(base_start.isNotNull()).alias("base_labels"),
            collect_labels(is_unsuppressed).alias("labels"),
            F.max(
                when(is_unsuppressed, confidence[col("priority")]).otherwise(0.0)
            ).alias("score"),
        )
        .drop("version")
    )


def _match_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, or a row with a null `start` for a document with no matches.

    Offsets are computed from the word counts before and within each match to avoid shuffling text.
    """
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized_docs = select_texts(documents).select(
        "doc_id",
        xxhash64("text").alias("version"),
        regexp_extract_all(lowercase_text, lit(WORD), 0).alias("words"),
    )
    keywords = _literal(sorted({rule.keyword for rule in rules}), "array<string>")
    # Every word is prefixed with a space and matches start at one, so space count equals word count.
    normalized_text = concat(lit(" "), array_join("words", " "))
    candidates = tokenized_docs.withColumn(
        "keywords", array_intersect("words", keywords)
    ).select(
        "doc_id",
        "version",
        size("words").cast("long").alias("n_words"),
        when(size("keywords") > 0, normalized_text).alias("line"),
        flatten(
            transform("keywords", lambda word: _rules_by_keyword(rules)[word])
        ).alias("rules"),
    )

    def count_words(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(" ")))

    def extract_matches(rule: Column) -> Column:
        lengths = transform(regexp_extract_all("line", rule.pattern, 0), count_words)
        gaps = transform(split(col("line"), rule.pattern), count_words)
        rule_fields = (
            rule[name].alias(name) for name in ("number", "label", "priority", "base")
        )
        pairs = zip_with(
            gaps, lengths, lambda gap, n: struct(gap.alias("gap"), n.alias("n"))
        )
        return struct(
            *rule_fields,
            F.filter(pairs, lambda pair: pair.n.isNotNull()).alias("pairs"),
        )

    matching_rules = F.filter("rules", lambda rule: regexp_like("line", rule.pattern))
    doc_keys = ["doc_id", "version", "n_words"]
    cumulative_window = Window.partitionBy(*doc_keys, "number").orderBy("pos")
    return (
        candidates.select(
            *doc_keys, transform(matching_rules, extract_matches).alias("rules")
        )
        .select(*doc_keys, inline_outer("rules"))
        .select("*", posexplode_outer("pairs"))
        .drop("pairs")
        .repartition(*doc_keys)
        .distinct()
        .withColumn("end", F.sum(col("col.gap") + col("col.n")).over(cumulative_window))
        .withColumn("start", col("end") - col("col.n"))
        .drop("pos", "col")
    )


def _mark_suppressed(matches: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `suppressed` flag using a forward and a backward pass over each document's matches."""
    preceding_window = Window.partitionBy("doc_id", "version", "n_words").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_window.orderBy("start", desc("end"), "number")
    backward_window = preceding_window.orderBy(desc("start"), "end", desc("number"))
    priority = when(~col("base"), col("priority"))
    is_suppressed = lit(False)
    for level in sorted({rule.priority for rule in rules}):
        is_contained = F.max(when(priority == level, col("end"))).over(
            forward_window
        ) >= col("end")
        overlaps_left = F.max(when(priority > level, col("end"))).over(
            forward_window
        ) > col("start")
        overlaps_right = F.min(when(priority > level, col("start"))).over(
            backward_window
        ) < col("end")
        is_suppressed |= (priority == level) & (
            is_contained | overlaps_left | overlaps_right
        )
    return matches.withColumn("suppressed", coalesce(is_suppressed, lit(False)))


def _rules_by_keyword(rules: Sequence[Rule]) -> Column:
    lookup: dict[str, list[dict]] = {}
    for rule_index, rule in enumerate(rules):
        whole_word_pattern = f" (?:{rule.pattern})(?![^ ])"
        entry = rule._asdict() | {"number": rule_index, "pattern": whole_word_pattern}
        lookup.setdefault(rule.keyword, []).append(entry)
    rule_schema = (
        "number: int, label: string, priority: int, base: boolean, pattern: string"
    )
    return _literal(lookup, f"map<string, array<struct<{rule_schema}>>>")


def _literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses once by constant folding."""
    return from_json(lit(json.dumps(value)), data_type)
