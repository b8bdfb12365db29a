"""Tests for line deduplication and URL filters, using handwritten cases and reference SQL."""

import random
import re

import pytest

from hearthlog.llm import jobs
from hearthlog.llm.line_dedup import LINE_DEDUP_SQL, deduplicate_lines
from hearthlog.llm.shift_and import GlobAutomaton
from hearthlog.llm.url_filters import URL_VERDICTS_SQL, SiteRule, classify_urls
from tests.llm.support import run_reference_sql, documents, make_df
from tests.support import assert_rows_equal

PAGE_SCHEMA = "page_id bigint, url string"
GLOB_PARTS = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*": "[^/]*",
    "**": ".*",
    r"\*": r"\*",
}


@pytest.mark.parametrize(
    ("job", "statement"),
    [(jobs.kept_lines, LINE_DEDUP_SQL), (jobs.url_verdicts, URL_VERDICTS_SQL)],
    ids=["lines", "urls"],
)
def test_job_matches_reference_sql(shuffling_spark, sample_dir, job, statement):
    assert_rows_equal(
        job(shuffling_spark, sample_dir), run_reference_sql(statement, sample_dir)
    )


def test_keeps_duplicate_lines_only_in_first_document(spark):
    first_text = "Shared line\nshared line\nnine char\nÉté is not folded"
    long_text = "\n".join(f"line number {n}" for n in range(30_000))
    rows = [
        (1, first_text),
        (2, " \tSHARED LINE\r\nnine char\n\nété is not folded\nshared line"),
        (None, "shared line"),
    ]
    edge_case_rows = [
        (3, None),
        (4, ""),
        (5, "only repeated"),
        (5, "only repeated"),
        (5, "shared line\n"),
        (6, long_text),
        (7, long_text),
    ]
    assert_rows_equal(
        deduplicate_lines(documents(spark, rows + edge_case_rows)),
        [
            (1, first_text, 4, 0),
            (2, "nine char\n\nété is not folded", 5, 2),
            (None, "", 1, 1),
            (3, "", 1, 0),
            (4, "", 1, 0),
        ]
        + [(5, "only repeated", 1, 0)] * 2
        + [(5, "", 2, 1), (6, long_text, 30_000, 0), (7, "", 30_000, 30_000)],
    )
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_min_docs_counts_documents_not_line_occurrences(spark):
    rows = [(1, "a\na\na\nb"), (2, "a\nb"), (3, "b")]
    deduplicated_df = deduplicate_lines(
        documents(spark, rows), min_docs=3, min_chars=1, keep_first=False
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(1, "a\na\na"), (2, "a"), (3, "")]
    )


@pytest.mark.parametrize("n_patterns", [0, 3, 150])
def test_glob_automaton_matches_equivalent_regexes(n_patterns):
    rng = random.Random(n_patterns)
    patterns = [
        "".join(rng.choices(list(GLOB_PARTS), k=rng.randint(4, 9)))
        for _ in range(n_patterns)
    ]
    patterns += ["ab" * 70, ""]
    texts = [
        "".join(rng.choices("abé/*z", k=rng.randint(0, 10))) for _ in range(3_000)
    ] + ["ab" * 70]
    regexes = [
        re.compile(
            re.sub(r"\*+|\\.|.", lambda match: GLOB_PARTS[match[0][:2]], pattern)
        )
        for pattern in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert GlobAutomaton(patterns).first_matches(texts).tolist() == expected


def test_applies_longest_site_rule_and_falls_back_to_globs(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?a#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.net/x.com/de/://y": ("É.net", "/x.com/de/://y", None, "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://casino.com": ("casino.com", "", None, "block"),
        "http://a.net/casino": ("a.net", "/casino", None, "allow"),
        f"http://a.net/{'x' * 20_000}.mp3": (
            "a.net",
            f"/{'x' * 20_000}.mp3",
            None,
            "block",
        ),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    pages_df = make_df(
        spark,
        [(page_id, url) for url in cases for page_id in (1, 1, None)],
        PAGE_SCHEMA,
    )
    expected = [
        (page_id, *outcome) for outcome in cases.values() for page_id in (1, 1, None)
    ]
    assert_rows_equal(classify_urls(pages_df).drop("glob"), expected)


def test_handles_empty_pages_or_rules_and_matches_site_rules_literally(spark):
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA)).isEmpty()
    pages_df = make_df(
        spark, [(1, "http://a.net/*"), (2, "http://a.net/b")], PAGE_SCHEMA
    )
    assert_rows_equal(
        classify_urls(pages_df, [], []).select("verdict"), [("allow",)] * 2
    )
    classified_df = classify_urls(pages_df, [SiteRule("block", "net", "/*")], [])
    assert_rows_equal(
        classified_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )
