"""Stored forms of the inputs and outputs: tables as folders, and reports written as text."""

from __future__ import annotations

import os
import shutil

import pytest

from quarry.plans import streams, text
from quarry.session import table
from quarry.sources.sinks import read_text_lines
from tests.conftest import rows_of, scale_dir


def test_message_stream_reads_a_folder_of_part_files(spark, scratch):
    base = scale_dir("sf0.001")
    table(spark, base, "posts").repartition(3).write.parquet(f"{scratch}/posts.parquet")
    shutil.copy(os.path.join(base, "word_lists.parquet"), scratch)
    whole = rows_of(streams.stream_topic_filter(spark, base).collect())
    assert whole and rows_of(streams.stream_topic_filter(spark, scratch).collect()) == whole


@pytest.mark.parametrize("job", [text.sentiment_totals, text.pos_by_length])
def test_reports_are_written_once(spark, scratch, job):
    base, folder = scale_dir("sf0.001"), f"{scratch}/report"
    rows = job(spark, base, folder).collect()
    lines = sorted(r.line for r in read_text_lines(spark, folder).collect())
    want = ([f"{r.polarity}\t{r.n}" for r in rows] if job is text.sentiment_totals
            else [r.line for r in text.pos_report_lines(spark, base).collect()])
    assert lines == sorted(want)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        job(spark, base, folder)
