"""The corpus pipeline, stage by stage, over the small tables and over rows with nulls and repeats."""

import os

import pytest

import corpus_pipeline
from roaskit.llm import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_works_on_what_the_last_one_kept(spark, data_root, tmp_path, folder):
    tables_dir = os.path.join(data_root, folder)
    docs = jobs.read_table(spark, tables_dir, "documents")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, tables_dir).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    start, good, distinct, masked, mixed, encoded = counts
    assert start > good > distinct == masked < mixed == encoded
