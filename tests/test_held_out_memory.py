"""Task size stays bounded when selecting the top-scoring class for held-out examples."""

from keyloom.operators.examples import DatasetProfile
from keyloom.training import consensus
from keyloom.training.consensus import Solution, TrainingSpec
from keyloom.training.settings import SvmSettings
from tests.helpers import max_shuffle_records_read


def test_predictions_for_all_costs_are_compared_per_shard(spark, monkeypatch):
    predictions_df = spark.range(12_000).selectExpr(
        "int(id % 3) AS trial",
        "id div 12 - 500 AS id",
        "1 AS label",
        "2L AS copies",
        "int(id % 4) AS prediction",
        "double(least(id % 4, 2)) AS score",
    )
    monkeypatch.setattr(Solution, "_from_tasks", lambda *_: predictions_df)
    profile = DatasetProfile((0, 1, 2, 3), n_rows=1000, n_entries=9000, max_idx=9)
    specs = [TrainingSpec(profile.labels, cost) for cost in (0.125, 1.0, 8.0)]
    problem = consensus._problem(spark, specs, profile, SvmSettings(shard_entries=1000))
    held_out_df = Solution(spark, problem, None, None, None, 1).held_out()

    assert max_shuffle_records_read(spark, held_out_df.collect) == 1200
    assert sorted(held_out_df.collect()) == [
        (i // 1000, 1, 2, 2, 2.0) for i in range(3000)
    ]
