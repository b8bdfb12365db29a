"""Tests for language identification: held-out accuracy and the effect of each feature."""

import numpy as np
import pytest

from hearthlog.llm import jobs
from hearthlog.llm.language import (
    extract_document_features,
    identify_languages,
    filter_by_language,
    extract_page_features,
)
from hearthlog.llm.language_model import TrigramModel
from tests.llm.support import make_df, make_words
from tests.support import assert_rows_equal, collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
EVIDENCE_SCHEMA = "id bigint, text string, declared string, host string"
SYLLABLES = {"de": "sch ung ein ach keit", "fr": "eau oi ment que ré"}


def make_language_text(language: str, seed: int, n_words: int = 60) -> str:
    return " ".join(make_words(seed, n_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark) -> TrigramModel:
    """Fit a model on two synthetic languages in which the word `taxi` is equally frequent."""
    rows = [
        (n, f"{make_language_text(lang, n, 200)[:600]} taxi", lang, None)
        for lang in SYLLABLES
        for n in range(30)
    ]
    return TrigramModel.fit(
        make_df(
            spark,
            [*rows, (1, None, "de", None), (2, "unlabelled", None, None)],
            DOCUMENT_SCHEMA,
        )
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = jobs.read_table(spark, sample_dir, "documents")
    model = TrigramModel.fit(
        docs_df.filter("pmod(xxhash64(text), 2) = 0"), rows_per_language=40
    )
    held_out_df = docs_df.filter("pmod(xxhash64(text), 2) = 1")
    labels = dict(collect_rows(held_out_df.select("doc_id", "lang")))
    predictions = identify_languages(
        extract_document_features(held_out_df), model
    ).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean([row.kept and row.language == labels[row.id] for row in predictions])
        > 0.98
    )


def test_priors_resolve_ambiguous_text_without_overriding_clear_text(spark, model):
    context_rows = [
        (100 + n, make_language_text(lang, n), None, host)
        for lang, host in (
            ("de", "www.one.com"),
            ("fr", "www.two.com"),
            ("de", "odd.two.com"),
        )
        for n in range(20 if host.startswith("odd") else 80)
    ]
    cases = {
        ("taxi", "fr-CA", "new.org"): "fr",
        ("taxi", "DE", "new.net"): "de",
        ("taxi", None, "new.fr"): "fr",
        ("taxi", "tlh", "NEW.AT"): "de",
        ("taxi", None, "www.two.com"): "fr",
        ("taxi", None, "odd.two.com"): "de",
        ("taxi", None, "unseen.two.com"): "fr",
        ("taxi", None, "unseen.one.com"): "de",
        (make_language_text("fr", 0), "de", "www.one.de"): "fr",
    }
    features_df = make_df(
        spark,
        [*context_rows, *((n, *row) for n, row in enumerate(cases))],
        EVIDENCE_SCHEMA,
    )
    assert_rows_equal(
        identify_languages(features_df, model)
        .filter("id < 100")
        .select("id", "language"),
        [*enumerate(cases.values())],
    )


def test_posterior_is_normalized_product_of_evidence(spark):
    # Text likelihoods are uniform. The declared language has weight 1 + 3 * 9 = 28, and the domain suffix 1 + 3 * 1.5 = 5.5.
    uniform_model = TrigramModel(("de", "fr", "und"), np.zeros((2**16, 3), np.float32))
    predictions_df = identify_languages(
        make_df(spark, [(1, "taxi", "de", "a.fr")], EVIDENCE_SCHEMA), uniform_model
    )
    assert_rows_equal(predictions_df, [(1, "de", 28 / (28 + 5.5 + 1), True)])


def test_filters_edge_case_documents_by_text(spark, model):
    long_text = make_language_text("fr", 1, 60_000)
    valid_rows = [(1, make_language_text("de", 1), None, None)] * 2 + [
        (None, long_text, "fr", "a"),
        (3, make_language_text("fr", 2), "de", ""),
    ]
    invalid_rows = [
        (1, None, "de", "a"),
        (5, "", "de", None),
        (6, "12 + 34", "de", "a"),
        (7, "другой язык " * 9, "de", "a"),
    ]
    assert_rows_equal(
        filter_by_language(
            make_df(spark, valid_rows + invalid_rows, DOCUMENT_SCHEMA), model
        ),
        make_df(spark, valid_rows, DOCUMENT_SCHEMA),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    assert filter_by_language(empty_df, TrigramModel.fit(empty_df)).isEmpty()


def test_extracts_visible_text_declared_language_and_host_from_pages(spark):
    html = "<HTML dir=ltr LANG='fr-CA'><script>a = '</p>'</script><!-- no --><p>un&nbsp;mot</p><style>never closed"
    pages_df = make_df(
        spark,
        [(1, "http://x@a.fr:80/b", html), (2, None, None)],
        "page_id bigint, url string, html string",
    )
    first, second = collect_rows(extract_page_features(pages_df))
    assert (first[1].split(), *first[2:]) == (["un", "mot"], "fr", "a.fr")
    assert second == (2, None, None, None)


def test_job_covers_all_documents_and_pages(spark, sample_dir):
    counts = (
        jobs.languages(spark, sample_dir)
        .selectExpr("count(doc_id)", "count(page_id)")
        .first()
    )
    assert list(counts) == [
        jobs.read_table(spark, sample_dir, name).count()
        for name in ("documents", "pages")
    ]
