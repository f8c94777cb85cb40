"""Tests for how boosting partitions training rows across tasks."""

from __future__ import annotations

import pytest

from touchline.model.boosting import MAX_BOOSTING_ROWS_PER_TASK, boosting_tasks
from touchline.model.examples import training_tasks


@pytest.mark.parametrize("rows", [0, 1, 10**5, 10**7, 10**10])
def test_rows_per_boosting_task_do_not_exceed_limit(rows):
    assert rows / boosting_tasks(rows) <= MAX_BOOSTING_ROWS_PER_TASK


def test_boosting_task_count_is_capped_until_row_limit_is_reached():
    assert boosting_tasks(250_000) == training_tasks(250_000) == 9
    assert [boosting_tasks(millions * 10**6) for millions in (1, 8, 15)] == [16, 16, 30]
