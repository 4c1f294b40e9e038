"""Test the corpus queries on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import run_sql
from trunkline.llm import plain_sql, queries
from trunkline.llm.__main__ import main

SQL_STATEMENTS = plain_sql.load_statements()
QUERIES_WITHOUT_SQL = (
    "document_languages",
    "quality_scores",
    "benchmark_leaks",
    "source_mix",
    "document_licenses",
)
CORPUS_FIXTURES = ("sample_dir", "odd_corpus", "empty_corpus")


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a lookup for each query's rows and plan. Queries run concurrently because small ones leave most cores idle."""

    def run_query(name, data_dir):
        df = getattr(queries, name)(spark, data_dir)
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        (name, corpus): pool.submit(run_query, name, request.getfixturevalue(corpus))
        for name in (*SQL_STATEMENTS, *QUERIES_WITHOUT_SQL)
        for corpus in CORPUS_FIXTURES
    }
    yield lambda name, corpus="sample_dir": futures[name, corpus].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def beside_documents(results, sample_dir):
    labelled_pdf = run_sql(
        sample_dir, "FROM documents LEFT JOIN labels USING (doc_id)"
    ).to_pandas()
    return lambda name: results(name)[0].to_pandas().merge(labelled_pdf, on="doc_id")


@pytest.mark.parametrize("corpus", CORPUS_FIXTURES)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, request, name, corpus):
    assert_same_rows(
        results(name, corpus)[0],
        run_sql(request.getfixturevalue(corpus), SQL_STATEMENTS[name]),
    )


@pytest.mark.parametrize("corpus", CORPUS_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_returns_every_document_once(results, request, name, corpus):
    expected_ids = run_sql(
        request.getfixturevalue(corpus), "SELECT doc_id FROM documents"
    )
    assert_same_rows(results(name, corpus)[0].select(["doc_id"]), expected_ids)


def test_language_id_is_accurate_on_held_out_documents(beside_documents):
    held_out_pdf = beside_documents("document_languages").query("held_out")
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.97
    assert held_out_pdf.kept.mean() > 0.97


def test_quality_model_is_accurate_on_held_out_documents(beside_documents):
    held_out_pdf = beside_documents("quality_scores").query("held_out")
    assert held_out_pdf.query("quality == 1").predicted.mean() > 0.98
    assert held_out_pdf.query("quality == 0").predicted.mean() < 0.1


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    beside_documents, sample_dir
):
    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise_text(text)
        for text in run_sql(sample_dir, "FROM benchmark")["text"].to_pylist()
    ]
    leaks_pdf = beside_documents("benchmark_leaks")
    assert leaks_pdf.contaminated.any()
    assert leaks_pdf.contaminated.tolist() == [
        any(item in text for item in items)
        for text in map(normalise_text, leaks_pdf.text)
    ]


def test_detected_licenses_match_license_notices(beside_documents):
    licenses_pdf = beside_documents("document_licenses")
    markers = {
        "mit": "MIT License",
        "apache": "Apache",
        "gpl": "GNU General",
        "cc-by-nc": "BY-NC",
    }
    markers["proprietary"] = "All rights reserved"
    expected = [
        ",".join(sorted(family for family, marker in markers.items() if marker in text))
        for text in licenses_pdf.text
    ]
    assert licenses_pdf.all_licenses.tolist() == expected


@pytest.mark.parametrize(
    "name", ["line_quality", *QUERIES_WITHOUT_SQL[:3], "document_licenses"]
)
def test_document_scoring_has_no_shuffle_and_at_most_one_udf_pass(results, name):
    plan = results(name)[1].partition("== Initial Plan ==")[0]
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize("name", ["source_mix", "document_licenses"])
def test_native_operators_run_no_python(results, name):
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", results(name)[1])


def test_cli_writes_query_result(spark, results, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("trunkline.llm.__main__.build_session", lambda: spark)
    main(["line_quality", odd_corpus, str(tmp_path / "result")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        results("line_quality", "odd_corpus")[0],
    )
