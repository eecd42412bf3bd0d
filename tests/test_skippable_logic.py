"""Check that skippable logic matches sequential results while processing hot keys in parallel."""

from datetime import timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.custom.keyed import KeyedProcess
from eventlens.custom.logic import KeyContext
from eventlens.custom.partitions import make_record_factory
from eventlens.jobs.user_activity import UnresolvedAbnormality
from eventlens.operators.cooldown import Cooldown
from eventlens.operators.slicing import SLICE
from tests.models import split_into_deliveries
from tests.support import assert_same_rows, at, create_dataframe

SCHEMA = "key string, ts timestamp_ntz"
WAIT = timedelta(seconds=10)


@pytest.mark.parametrize(
    ("logic", "pauses"),
    [
        (Cooldown(WAIT, SCHEMA), [1, 1, 2, 3, 5, 9, 10, 11]),
        (UnresolvedAbnormality(WAIT), [0, 1, 2, 5, 10, 11]),
    ],
    ids=["cooldown", "timers"],
)
@settings(max_examples=500, deadline=None, database=None)
@given(data=st.data(), stretches=st.integers(1, 12))
def test_state_after_skipping_slice_matches_sequential_state(
    logic, pauses, data, stretches
):
    event_strategy = st.tuples(
        st.sampled_from(pauses), st.sampled_from([True] * 6 + [False, None])
    )
    gaps, flags = zip(
        *data.draw(st.lists(event_strategy, min_size=12, max_size=80)), strict=True
    )
    timestamps_us = [(seconds - 10) * 1_000_000 for seconds in accumulate(gaps)]
    records = map(make_record_factory(["seq", "is_abnormal"]), enumerate(flags))

    sequential_ctx = KeyContext(())
    skip_ctx = KeyContext(())
    for slice_events in split_into_deliveries(
        list(zip(timestamps_us, records, strict=True)), stretches
    ):
        logic.skip(logic.summarize(iter(slice_events)), skip_ctx)
        for timestamp_us, record in slice_events:
            for _ in sequential_ctx.timers_before(timestamp_us):
                list(logic.on_timer(sequential_ctx))
            sequential_ctx.time = timestamp_us
            list(logic.on_record(record, sequential_ctx))
        assert skip_ctx.saved() == sequential_ctx.saved()


def test_hot_key_without_idle_gaps_is_processed_in_slices(spark, folder, as_if_large):
    process = KeyedProcess(["key"], ["ts"], Cooldown(WAIT, SCHEMA), time="ts")
    rows = [("quiet", at(0))] + [("busy", at(seconds)) for seconds in range(605)]
    state_df, output_rows = None, []
    for batch in split_into_deliveries(rows, 2):
        result = process.run(create_dataframe(spark, batch, SCHEMA), folder, state_df)
        output_rows += result.output.collect()
        state_df = spark.createDataFrame(result.states.toArrow())

    assert_same_rows(output_rows, [(key, ts, ts.second % 10 == 0) for key, ts in rows])
    assert result.rows.groupBy(SLICE).count().agg(F.max("count")).first()[0] < 30


def test_pending_timer_persists_across_slices(spark, folder, as_if_large):
    events = [(seq, at(seq / 20), "busy", seq != 450) for seq in range(600)]
    process = KeyedProcess(
        ["user_id"], ["ts", "seq"], UnresolvedAbnormality(WAIT), time="ts"
    )
    result = process.run(create_dataframe(spark, events, "user_events"), folder)
    assert_same_rows(
        result.output, [(0, "busy", at(10), 201), (451, "busy", at(32.55), 149)]
    )
    assert result.rows.select(SLICE).distinct().count() > 30


def test_cooldown_rejects_zero_duration():
    with pytest.raises(ValueError, match="longer"):
        Cooldown(timedelta(0), SCHEMA)
