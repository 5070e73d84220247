"""Tables between the steps of a job: removed afterwards, with the result left in place."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from matterlens.llm.storage import passing_tables, stored
from tests.conftest import SMALL


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_kept_tables_outlive_the_block(spark):
    before = stored(spark.range(3), "before")
    with passing_tables(spark):
        step = stored(before, "step")
        folder = _folder(step)
        result = stored(step.where("id > 0"), "result", keep=True)
        assert os.path.exists(folder)
    assert not os.path.exists(folder)
    assert before.count() == 3 and result.count() == 2


def test_tables_go_after_an_error_too(spark):
    with pytest.raises(RuntimeError), passing_tables(spark):
        folder = _folder(stored(spark.range(3), "step"))
        raise RuntimeError("made up for the test")
    assert not os.path.exists(folder)


def test_the_pipeline_leaves_its_result_only(spark):
    tables = os.path.dirname(_folder(stored(spark.range(1), "any")))
    earlier = set(os.listdir(tables))
    result = corpus_pipeline.run(spark, SMALL)
    assert {*os.listdir(tables)} - earlier == {os.path.basename(_folder(result))}
    assert result.where("size(token_ids) > 0").count() == result.count() > 0
