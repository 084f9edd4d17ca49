"""Searches and validations that fit many models, on a small made-up panel."""

from __future__ import annotations

import pytest

from churnlab.operators import models as M
from churnlab.plans import common as C
from churnlab.plans import elimination_jobs as J


def node(number, left=None, right=None, n=10, gain=None):
    return {"node_id": number, "left_id": left, "right_id": right, "n": n, "gain": gain}


@pytest.fixture(scope="module")
def month(spark, planted_dir):
    rows = C.labelled_panel(spark, planted_dir, month=202102).where("clase_ternaria is not null")
    return M.assemble(rows, M.feature_columns(rows), keep=["numero_de_cliente", "foto_mes", "clase_ternaria"])


def test_a_stopped_search_goes_on_where_it_was(month, tmp_path, monkeypatch):
    trials = J.draw_trials(5)
    assert not trials.duplicated().any()
    fitted = []

    # Stands for a fit: the gain follows from the trial.
    def gains(part, group):
        if len(fitted) == 4 and not stopped:
            raise InterruptedError
        fitted.extend(group.index)
        return [(trial, 1000 - abs(trial - 3)) for trial in group.index]

    monkeypatch.setattr(J, "holdout_gains", gains)
    stopped = []
    with pytest.raises(InterruptedError):
        J.eliminate(month, trials, 3, str(tmp_path / "log"), batch=1)
    stopped.append(True)
    table = J.eliminate(month, trials, 3, str(tmp_path / "log"), batch=1)
    assert sorted(fitted) == sorted(table.trial) == [1, 2, 2, 2, 3, 3, 3, 4, 4, 5]
    assert [set(table[(table["round"] == r) & table.kept].trial) for r in (1, 2, 3)] == [{2, 3, 4}, {2, 3}, {3}]
    assert table[table.trial == 3].gain.to_list() == pytest.approx([1000 / 0.3] * 3)
