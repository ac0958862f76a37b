"""The jobs' result columns against plain readings of small tables, and every job on empty tables."""

import hashlib
import os
import zlib

import pytest

from roaskit.llm import jobs
from tests.llm import plain


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, tables_dir):
    return {r["doc_id"]: r["text"] or "" for r in jobs.read_table(spark, tables_dir, "documents").collect()}


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_text_jobs(spark, tables_dir, texts):
    prints = {r["doc_id"]: r["fingerprint"] for r in jobs.document_near_copies(spark, tables_dir).collect()}
    assert prints == {i: f"{plain.fingerprint(t):016x}" for i, t in texts.items()}
    for r in jobs.document_secrets(spark, tables_dir).collect():
        spans = sorted(plain.basic_spans(texts[r["doc_id"]]), key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")]
        assert r["base_sha256"] == _sha(",".join(written)) and set(written) <= set(r["spans"].split(",") if r["spans"] else [])
    for r in jobs.line_cleaned_documents(spark, tables_dir).collect():
        measures = plain.text_measures(texts[r["doc_id"]])
        assert {k: r[k] for k in measures} == measures
        failed = r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_mix_and_pages(spark, tables_dir, texts):
    rows = jobs.mixed_documents(spark, tables_dir).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(plain.WORD.findall(t)) for i, t in texts.items()}
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    urls = {r["page_id"]: r["url"] for r in jobs.read_table(spark, tables_dir, "pages").collect()}
    judged = {r["page_id"]: tuple(r)[1:] for r in jobs.judged_pages(spark, tables_dir).collect()}
    assert judged == {i: plain.judge(u, jobs.URL_RULES) for i, u in urls.items()}


@pytest.mark.parametrize("job,parts,fold,threshold", [(jobs.document_toxicity, 3, 1, 0.7), (jobs.document_quality, 5, 0, 0.3)])
def test_classifier_jobs(spark, tables_dir, texts, job, parts, fold, threshold):
    rows = job(spark, tables_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == fold)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= threshold)


def test_every_job_on_empty_tables(spark, tables_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        jobs.read_table(spark, tables_dir, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.document_token_counts, jobs.document_encodings, jobs.document_near_copies, jobs.document_toxicity, jobs.document_quality,
                jobs.linked_embeddings, jobs.document_secrets, jobs.mixed_documents, jobs.line_cleaned_documents, jobs.judged_pages,
                jobs.packed_documents, jobs.document_manifest, jobs.whitened_embeddings):
        assert job(spark, str(tmp_path)).collect() == []
