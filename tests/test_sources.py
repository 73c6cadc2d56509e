"""Readers and writers of landed files: exact round trips and the older export layout."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from goalscope.sources import landed
from goalscope.sources.tables import EXPORT_COLUMNS

from conftest import data_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="goalscope-test-")


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_json_responses_and_pages_round_trip(spark, folder):
    path = data_dir(folder)
    out = _scratch()
    responses = spark.read.parquet(f"{path}/goal_responses.parquet")
    responses.write.options(**landed.JSON_WRITE_OPTIONS).json(f"{out}/responses")
    back = landed.scan_goal_responses(spark, f"{out}/responses")
    assert back.schema == responses.schema
    assert _same(back, responses)

    pages = spark.read.parquet(f"{path}/directory_pages.parquet")
    pages.write.options(**landed.JSON_WRITE_OPTIONS).json(f"{out}/pages")
    assert _same(landed.scan_directory_pages(spark, f"{out}/pages"), pages)
