"""Test licence rules on synthetic notices and overlap resolution against a pairwise reference."""

import random
import re
import string

from shelfcast.llm import licenses, queries
from shelfcast.llm.license_rules import RULES, Rule
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text

# Synthetic notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public\nLicence v2.1 or later": "lgpl-2.1-or-later",
    "GNU Affero General Public License": "agpl,gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "CC BY-NC-SA, parts CC BY": "cc-by,cc-by-nc-sa",
    "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa-3.0",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "see creativecommons.org/publicdomain/zero/1.0/": "cc0-1.0",
    "Copyright (c) 2031 Nobody. Tous droits réservés.": "all-rights-reserved,copyright-notice",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted if: Redistributions in binary form keep this; no name is used to endorse or "
    "promote products.": "bsd-3-clause",
    "Wir gehen mit; permit license; an apache helicopter; émit license": "",
}


def tokenize(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(licenses.WORD, lowered)


def find_all_matches(text, rules):
    """Return (start, end, rule index) for every match, without the keyword prefilter."""
    line = " ".join(tokenize(text))
    return [
        (
            line.count(" ", 0, match.start()),
            line.count(" ", 0, match.end()) + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", line)
    ]


def generate_notice(rule, seed):
    """Generate a notice matching the rule's pattern, choosing regex alternatives at random."""
    choose = random.Random(seed).choice
    text = re.sub(r"\{0,\d+\}", "", f"(?:{rule.pattern})")
    text = text.replace("[^ ]++", "word").replace("[0-9]{2}", "31")
    text = re.sub(r"\[(\w+)\]", lambda char_class: choose(char_class[1]), text)
    text = re.sub(r"([\w ])\?", r"(?:\1)?", text)
    innermost = re.compile(r"\(\?:([^()]*)\)(\??)")
    while "(" in text:
        text = innermost.sub(
            lambda group: choose(group[1].split("|") + [""] * len(group[2])), text
        )
    return text


def test_generated_notices_pass_prefilter_and_get_rule_label(spark):
    notices = sorted(
        {
            (generate_notice(rule, seed), rule.label)
            for rule in RULES
            for seed in range(12)
        }
    )
    rows = licenses.scan(
        make_documents(spark, enumerate(text for text, _ in notices))
    ).collect()
    actual = {
        (notices[row.doc_id][0], label)
        for row in rows
        for label in row.labels.split(",")
    }
    assert set(notices) - actual == set()


def test_scan_labels_notices_with_most_specific_rule(spark):
    rows = sorted(licenses.scan(make_documents(spark, enumerate(NOTICES))).collect())
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert [rows[i].score for i in (0, 1, 8, -1)] == [0.7, 0.9, 1.0, 0.0]


def test_keyword_prefilter_preserves_all_matches(spark):
    assert len(RULES) > 300
    assert [rule for rule in RULES if rule.keyword not in rule.pattern] == []
    text = "\n".join(NOTICES)
    actual = licenses.find_license_matches(make_documents(spark, [(1, text)])).collect()
    expected = [
        (start, end, RULES[n].label) for start, end, n in find_all_matches(text, RULES)
    ]
    assert sorted((row.start, row.end, row.label) for row in actual) == sorted(expected)


def test_suppression_matches_pairwise_reference(spark):
    rng = random.Random(0)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(12)]
    rules = [
        Rule(str(n), rng.randint(1, 3), p[0], p) for n, p in enumerate(phrases * 2)
    ]
    text = " ".join(rng.choices("abcd", k=300))
    matches = find_all_matches(text, rules)

    def suppresses(other, match):
        if rules[other[2]].priority != rules[match[2]].priority:
            overlaps = other[0] < match[1] and match[0] < other[1]
            return overlaps and rules[other[2]].priority > rules[match[2]].priority
        contains = other[0] <= match[0] and match[1] <= other[1]
        return contains and (other[:2] != match[:2] or other[2] < match[2])

    expected = {
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    }
    actual = licenses.find_license_matches(
        make_documents(spark, [(1, text)]), rules
    ).collect()
    assert {
        (row.start, row.end, int(row.label), row.suppressed) for row in actual
    } == expected


def base_summary(doc_id, text):
    matches = [
        (start, RULES[n].label) for start, _, n in find_all_matches(text, RULES[:3])
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(tokenize(text)), len(matches), *start_bounds, labels


def test_scan_detects_base_phrases_in_edge_case_rows(spark):
    long_text = f"{generate_text(1, 20_000)} {'MIT license, apache_LICENSE; ' * 2000}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "mit\tlicense")]
    rows += [(20, long_text), (21, "x"), (21, "mit license")]
    actual = licenses.scan(make_documents(spark, [*rows, *rows[-3:]])).collect()
    assert len(actual) == len(rows)
    assert {row[:6] for row in actual} == {base_summary(*row) for row in rows}
    assert licenses.scan(make_documents(spark, [])).count() == 0


def test_scans_sample_documents_without_python_udfs(spark, small_folder):
    scan_df = queries.license_scan(spark, small_folder)
    rows = queries.read_documents(spark, small_folder).collect()
    assert {row[:6] for row in scan_df.collect()} == {
        base_summary(*row[:2]) for row in rows
    }
    assert not re.search(
        "EvalPython|InArrow|InPandas", scan_df._jdf.queryExecution().toString()
    )
