"""Sliced windows match a plain Python reference, and slice sizes stay close to the target."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, xxhash64

from ampcast.operators import slicing
from ampcast.operators.joins import lookup_join
from ampcast.operators.slicing import SLICE, slice_groups
from ampcast.runtime.session import create_small_dataframe
from tests.builders import records
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def sparse_samples(monkeypatch, slice_rows):
    """Use 60-row slices with boundaries from a 10% sample, so that most rows are not sampled."""
    monkeypatch.setattr(slicing, "SAMPLES_PER_SLICE", 6)
    slice_rows(60)


def generate_skewed_rows(seed):
    """Generate (id, key, time, value) rows with a hot key, a null key and many duplicate times."""
    rng = random.Random(seed)
    keys = ["hot"] * 40 + [None] * 20 + [f"small{i}" for i in range(40)]
    ids = rng.sample(range(10**6), 2000)
    times = [
        rng.choice([None, 0, 500, *[rng.randrange(1000) for _ in range(4)]])
        for _ in ids
    ]
    return [(i, rng.choice(keys), t, rng.randrange(9)) for i, t in zip(ids, times)]


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "id bigint, key string, time int, value int"
    )


def group_sorted_rows_by_key(rows):
    sorted_rows = sorted(rows, key=lambda r: (str(r[1]), r[2] is None, r[2] or 0, r[0]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])]


@pytest.mark.parametrize("keep_last", [False, True])
@pytest.mark.parametrize(
    "before, after, min_rows", [(1, 0, 1), (3, 4, 20), (25, 40, 1)]
)
def test_lag_and_lead_match_reference(spark, keep_last, before, after, min_rows):
    rows = generate_skewed_rows(before)
    ordering = (
        {"order": ["time"], "version": "id"} if keep_last else {"order": ["time", "id"]}
    )
    sliced = slice_groups(
        table(spark, rows),
        ["key"],
        **ordering,
        before=before,
        after=after,
        min_rows=min_rows,
    )
    window = sliced.window
    result_df = sliced.with_columns(
        {
            "back": lag("id", before).over(window),
            "ahead": lead("id", after).over(window),
        }
    ).result()

    expected = []
    for group in group_sorted_rows_by_key(rows):
        ids = list({row[2] if keep_last else row[0]: row[0] for row in group}.values())
        if len(ids) >= min_rows:
            expected += zip(ids, [None] * before + ids, ids[after:] + [None] * after)
    assert sliced.was_cut is not None
    assert [
        (r["id"], r["back"], r["ahead"]) for r in records(result_df, "id")
    ] == sorted(expected)


def test_hash_collision_does_not_merge_groups(spark):
    # Spark's hash skips nulls, so the keys (7, null) and (null, 7) collide.
    df = spark.range(2000).selectExpr(
        "id", "if(id % 3 = 0, 7, null) AS a", "if(id % 3 = 0, null, 7) AS b"
    )
    sliced = slice_groups(df, ["a", "b"], ["id"], before=2)
    unsliced_window = Window.partitionBy("a", "b").orderBy("id")
    assert df.select(xxhash64("a", "b")).distinct().count() == 1
    assert_same_rows(
        sliced.with_columns({"back": lag("id", 2).over(sliced.window)}).result(),
        df.withColumn("back", lag("id", 2).over(unsliced_window)),
    )


def test_running_sums_accumulate_across_slices(spark):
    rows = generate_skewed_rows(4)
    result_df = slice_groups(table(spark, rows), ["key"], ["time", "id"]).running_sums(
        "value"
    )
    expected = {}
    for group in group_sorted_rows_by_key(rows):
        sums = list(accumulate(row[3] for row in group))
        expected.update(
            {row[0]: (running_sum, sums[-1]) for row, running_sum in zip(group, sums)}
        )
    assert {
        r["id"]: (r["value_so_far"], r["value_total"]) for r in records(result_df)
    } == expected


@pytest.mark.parametrize(
    "ordering", [{"order": ["time", "id"]}, {"order": ["time"], "version": "id"}]
)
def test_slice_size_is_bounded_with_hot_key_and_duplicates(
    spark, monkeypatch, slice_rows, ordering
):
    monkeypatch.setattr(slicing, "SAMPLES_PER_SLICE", 128)
    slice_rows(2_000)
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 < 2, -1, id % 500) AS key", "if(id % 3 = 0, 7, id) AS time"
    )
    sliced = slice_groups(df, ["key"], **ordering, before=3, after=4)
    slice_sizes_df = sliced.rows.groupBy("key", SLICE).count()
    max_slice_rows, total_rows = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_slice_rows < 4_000
    assert total_rows < 1.1 * 90_000


@pytest.mark.parametrize("extra_rows, is_cut", [(0, False), (1, True)])
def test_table_is_sliced_only_above_size_threshold(spark, extra_rows, is_cut):
    df = table(spark, generate_skewed_rows(1)[: slicing.MIN_SLICES * 60 + extra_rows])
    assert (slice_groups(df, ["key"], ["id"]).was_cut is not None) == is_cut


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("small_keys, is_salted", [(3, False), (30, True)])
def test_lookup_join_matches_regular_join(spark, capsys, how, small_keys, is_salted):
    df = table(spark, generate_skewed_rows(6))
    keys = ["hot", None, "unused", *[f"small{i}" for i in range(small_keys)]]
    lookup_df = create_small_dataframe(spark, enumerate(keys), "label int, key string")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted
    assert_same_rows(joined_df, df.join(lookup_df, ["key"], how))
