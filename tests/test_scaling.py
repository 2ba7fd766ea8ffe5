"""Scalability tests: skew handling, bounded data transfers and shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keyloom.bounded import collect_with_limit
from keyloom.functions.tokenizers import words
from keyloom.operators.examples import compute_profile, checkpoint_with_profile
from keyloom.operators.lookup import (
    BROADCAST_LIMIT_KEY,
    lookup_join,
    measure_table_bytes,
)
from keyloom.operators.numbering import (
    add_row_numbers_with_stats,
    add_row_numbers,
    rank_within_group,
)
from keyloom.operators.scoring import Scorer
from keyloom.operators.vectors import pack_vectors, tfidf_entries
from keyloom.queries import vectors
from keyloom.queries.inputs import load_stored_model
from keyloom.session import run_concurrently
from keyloom.sources.tables import load_table
from keyloom.storage import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    check_inputs_not_overwritten,
    get_shared_dir,
)
from tests.comparison import rows
from tests.helpers import get_executed_plan


@pytest.fixture
def session(spark):
    """An isolated session with AQE disabled, so shuffle partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    facts_df = create_skewed_df(shuffling_spark)
    lookup_df = shuffling_spark.range(3000).selectExpr(
        "id % 2500 AS key", "id AS found"
    )
    assert rows(lookup_join(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_hot_keys_are_spread_across_partitions(session):
    session.conf.set(BROADCAST_LIMIT_KEY, "1000")
    joined_df = lookup_join(
        create_skewed_df(session), session.range(5000).toDF("key"), ["key"], "left"
    )
    sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 30_000
    assert max(sizes) < 30_000 / 6


def test_table_is_broadcast_only_when_measured_size_is_within_limit(session):
    lookup_df = session.range(100).selectExpr(
        "id AS key", "array(repeat('x', 1000)) AS payload"
    )
    assert 100_000 < measure_table_bytes(lookup_df) < 110_000
    for limit, expected_join in [
        (110_000, "BroadcastHashJoin [key"),
        (100_000, "SortMergeJoin [key"),
    ]:
        session.conf.set(BROADCAST_LIMIT_KEY, str(limit))
        assert expected_join in get_executed_plan(
            lookup_join(session.range(10).toDF("key"), lookup_df, ["key"])
        )


def test_row_numbers_are_consecutive_across_multiple_partitions(session):
    numbered_df = add_row_numbers(session.range(5000), [F.desc("id")], "number")
    assert rows(numbered_df) == [(number, 5000 - number) for number in range(1, 5001)]
    assert numbered_df.rdd.getNumPartitions() == 16


def test_measured_size_includes_binary_value_length(spark):
    df = spark.sql("SELECT array(binary(repeat('x', 1000000))) AS payload")
    assert 1_000_000 < measure_table_bytes(df) < 1_001_000


@pytest.mark.parametrize("condition", ["true", "label IS NULL", "id < 0 AND id > 0"])
def test_metrics_observed_during_checkpoint_match_separate_pass(
    spark, data_dir, condition
):
    examples_df = load_table(spark, data_dir, "examples").where(condition)
    assert checkpoint_with_profile(examples_df.repartition(3))[1] == compute_profile(
        examples_df
    )
    result = add_row_numbers_with_stats(examples_df, ["id"], "number")
    assert result[1:] == (examples_df.count(), measure_table_bytes(result.rows))


def test_checkpoint_with_profile_rejects_too_many_classes(spark):
    features_expr = "array(named_struct('idx', 1L, 'value', 1D)) AS features"
    with pytest.raises(ValueError, match="more than 10000 classes"):
        checkpoint_with_profile(
            spark.range(40_000).selectExpr("int(id) AS label", features_expr)
        )


def test_large_group_is_ranked_across_partitions(session):
    ranked_df = rank_within_group(
        session.range(3000).selectExpr("id", "id < 10 AS few"), "few", ["id"]
    )
    assert [rank for *_, rank in rows(ranked_df)] == [*range(1, 11), *range(1, 2991)]
    assert ranked_df.select(F.spark_partition_id()).distinct().count() == 16


def test_vectorization_shuffles_and_tokenizes_text_once(spark, data_dir):
    keywords_df = load_table(spark, data_dir, "keywords")
    dictionary_df = load_table(spark, data_dir, "term_dictionary")
    plan = get_executed_plan(
        pack_vectors(tfidf_entries(keywords_df, words("keyword"), dictionary_df))
    )
    assert plan.count("- Exchange") == plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<keyword_id:bigint,keyword:string>" in plan


def test_corpus_is_tokenized_before_counts_are_shuffled(spark, data_dir):
    plan = get_executed_plan(vectors.tfidf_documents(spark, data_dir))
    assert "regexp_extract_all" not in plan and "text#" not in plan


def test_large_model_scoring_produces_one_score_row_per_example(
    spark, shuffling_spark, data_dir
):
    def compute_scores(session):
        examples_df = load_table(session, data_dir, "examples")
        return Scorer(load_stored_model(session, data_dir)).score_arrays(examples_df)

    assert rows(compute_scores(shuffling_spark)) == rows(compute_scores(spark))
    plan = get_executed_plan(compute_scores(shuffling_spark))
    assert "sum(" not in plan and "Broadcast" not in plan
    assert "Exchange" not in plan.split("FlatMapCoGroupsInArrow")[0]


def test_collect_raises_when_limit_is_exceeded(spark):
    assert len(collect_with_limit(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_with_limit(spark.range(4), 3, "things")


def test_checkpoints_are_written_to_configured_directory(session, tmp_path):
    original_dir = get_shared_dir(session)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    try:
        assert checkpoint(session.range(5)).count() == 5
        assert list(tmp_path.glob("*/rdd-*/part-*"))
    finally:
        session.sparkContext.setCheckpointDir(original_dir)


def test_cluster_does_not_fall_back_to_local_temp_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_rejects_output_path_containing_input(spark, tmp_path):
    check_inputs_not_overwritten(spark, [f"{tmp_path}/in2", None], f"{tmp_path}/in")
    for output_path in (f"{tmp_path}/in/", f"file:{tmp_path}", f"{tmp_path}/other/.."):
        with pytest.raises(ValueError, match="would replace the input"):
            check_inputs_not_overwritten(spark, output_path, f"{tmp_path}/in")


def test_rejects_output_path_matching_input_glob(spark, tmp_path):
    (tmp_path / "in1").mkdir()
    check_inputs_not_overwritten(spark, f"{tmp_path}/out", f"{tmp_path}/in*", None)
    with pytest.raises(ValueError, match="would replace the input"):
        check_inputs_not_overwritten(spark, f"{tmp_path}/in1", f"{tmp_path}/in*")


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
