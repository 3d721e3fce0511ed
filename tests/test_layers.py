import threading

import pytest

from rentscope.session import together
from rentscope.sources import layers


def test_steps_run_at_the_same_time_and_keep_their_order(spark):
    meeting = threading.Barrier(2, timeout=60)  # breaks if one step waits for the other to end

    def step(name):
        meeting.wait()
        return name, spark.range(10).count()

    assert together(spark, lambda: step("first"), lambda: step("second")) == [("first", 10), ("second", 10)]


def test_a_failed_step_is_raised_after_the_others_have_ended(spark):
    ended = []

    def fail():
        raise ValueError("no such table")

    with pytest.raises(ValueError, match="no such table"):
        together(spark, fail, lambda: ended.append(spark.range(10).count()))
    assert ended == [10]


def test_many_small_rows_are_written_to_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "ROWS_PER_FILE", 1000)
    written = layers.Layers(spark, str(tmp_path)).write(spark.range(0, 3500, 1, 1), "validated", "nights")
    assert len(written.inputFiles()) == 4
    assert written.count() == 3500
