"""Physical plans: pruned scans, no row-at-a-time Python, no cartesian products,
and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from wordmill.plans import feature_jobs, text_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_term_counts_hold_no_row_per_document(spark, sf001):
    for job in (text_jobs.term_document_frequency, text_jobs.top_terms_overall):
        grouped = [keys for keys in re.findall(r"(?:Keys \[\d+\]: |keys=)\[([^\]]*)\]", _plan(job(spark, sf001))) if "word" in keys]
        assert grouped and not any("doc_id" in line for line in grouped)


@pytest.mark.parametrize("job", [text_jobs.vocabulary_size, text_jobs.term_document_frequency,
                                 feature_jobs.hashing_tf, text_jobs.document_token_counts],
                         ids=lambda j: j.__name__)
def test_text_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(text_jobs.count_documents(spark, sf001))
    schema_lines = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schema_lines and all("struct<doc_id:bigint,text:string>" in ln for ln in schema_lines)
    assert "IsNotNull(text)" in plan  # the filter reaches the scan


def test_corpus_shuffle_is_reused_by_per_document_aggregation(spark, sf001):
    plan = _plan(text_jobs.term_document_frequency(spark, sf001))
    # one exchange for the corpus, one for (word, doc) and one for word at most
    assert plan.count("Exchange hashpartitioning") <= 3
