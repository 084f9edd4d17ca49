"""Trees as tables, split sizes, three labels in one tree, boosting by gain."""

from __future__ import annotations

import csv
import math
from collections import Counter
from pathlib import Path

import pytest

from churnlab.operators import models as M
from churnlab.plans import common as C
from churnlab.plans import model_jobs, scoring_jobs, selection_jobs
from churnlab.session import shared_dir

KEY = ["numero_de_cliente", "foto_mes"]


@pytest.fixture(scope="module")
def labelled(spark, planted_dir):
    """All labelled rows with features and a 0/1 target, in one table."""
    panel = M.with_target(C.labelled_panel(spark, planted_dir))
    return M.training_frame(M.assemble(panel, M.feature_columns(panel), keep=[*KEY, "clase_ternaria", "target"]))


def written(folder: str, name: str) -> list[Path]:
    """CSV files of the newest output whose folder begins with ``name``."""
    newest = max(Path(folder).glob(f"{name}-*"), key=lambda p: p.stat().st_mtime)
    return sorted(newest.rglob("*.csv"))


def test_one_flag_file_per_recipe_replicate_and_cutoff(spark, sf001):
    flags = scoring_jobs.future_top_k_flags(spark, sf001).toPandas()
    files = written(shared_dir(spark), "contact-flags")
    groups = flags.groupby(["recipe", "meta_modelo", "k"])
    assert len(files) == len({f.parent for f in files}) == len(groups)
    for file in files:
        recipe, replicate, k = (part.split("=")[1] for part in file.parts[-4:-1])
        own = groups.get_group((recipe, int(replicate), int(k)))
        lines = list(csv.reader(file.open()))
        assert lines[0] == ["numero_de_cliente", "Predicted"]
        assert {tuple(map(int, line)) for line in lines[1:]} == set(zip(own.numero_de_cliente, own.predicted))


@pytest.mark.parametrize("job", ["forest_scores", "canary_pruned_tree_scores", "out_of_bag"])
def test_learned_scores_are_probabilities_and_find_churners(spark, planted_dir, job):
    scored = getattr(model_jobs, job)(spark, planted_dir)
    rows = scored.join(C.labels(spark, planted_dir), KEY).collect()
    assert len(rows) == len({tuple(r[:2]) for r in rows}) > 0
    found = {True: [], False: []}
    for r in rows:
        if r.prob is not None and r.clase_ternaria:
            assert 0 <= r.prob <= 1
            found[r.clase_ternaria != "CONTINUA"].append(r.prob)
    assert sum(found[True]) / len(found[True]) > 3 * sum(found[False]) / len(found[False])


def test_importances_sum_to_one_and_tree_table_is_a_tree(spark, planted_dir):
    importance = model_jobs.boosted_importance(spark, planted_dir).orderBy("rank").collect()
    assert sum(r.importance for r in importance) == pytest.approx(1)
    assert importance[0].feature == "ctrx_quarter"
    assert [r.importance for r in importance] == sorted((r.importance for r in importance), reverse=True)
    nodes = model_jobs.tree_node_table(spark, planted_dir).collect()
    assert sum(r.is_leaf for r in nodes) == sum(not r.is_leaf for r in nodes) + 1
    children = Counter(r.parent_id for r in nodes if r.parent_id is not None)
    assert children == {r.node_id: 2 for r in nodes if not r.is_leaf}


def test_grid_search_resumes_and_uses_the_split_size(spark, planted_dir, monkeypatch):
    monkeypatch.setattr(selection_jobs, "TREE_GRID_DEPTH", (3,))
    monkeypatch.setattr(selection_jobs, "TREE_GRID_CP", (0.0,))
    monkeypatch.setattr(selection_jobs, "TREE_GRID_MINSPLIT", (20, 100_000))
    monkeypatch.setattr(selection_jobs, "TREE_GRID_MINBUCKET", (5,))
    calls = []
    real = selection_jobs.holdout_gain

    def stopping(*args):
        calls.append(args[-1])
        if len(calls) == 4:
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(selection_jobs, "holdout_gain", stopping)
    with pytest.raises(KeyboardInterrupt):
        selection_jobs.tree_grid_search(spark, planted_dir, batch=1)
    rows = {r.minsplit: r for r in selection_jobs.tree_grid_search(spark, planted_dir, batch=1).collect()}
    # Six trials; three were logged before the stop, and the fourth ran again.
    assert len(calls) == 7 and {r.n for r in rows.values()} == {3}
    assert rows[20].mean_gain != rows[100_000].mean_gain
