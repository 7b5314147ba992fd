"""Record history and the delivery report on small rows, whatever the size of the slices."""

import datetime
import itertools
import random

import pytest

from aidledger.operators import history, keyed
from aidledger.operators import messages as msg
from aidledger.plans import comparisons, messages
from aidledger.sources.tables import MESSAGE_SCHEMA, RECORD_SCHEMA

ACCEPTED = RECORD_SCHEMA + ", msg_ts timestamp, topic string, topic_partition int, msg_offset bigint"
NAN = float("nan")


def moment(second):
    return datetime.datetime(2026, 3, 2, 10, 0, 0) + datetime.timedelta(seconds=second)


@pytest.fixture(scope="module")
def states():
    """Made-up records and messages; few different fields, so that many states repeat."""
    rng = random.Random(4)
    fields = lambda: (rng.choice(["Ay", None]), rng.choice([1.0, NAN, None]), rng.choice(["Bea", ""]))
    records = [(key, *fields()) for key in "abc"]
    messages = [(rng.choice("aaaabcd"), *fields(), moment(rng.randrange(400)), rng.choice("tu"), 0, at) for at in range(300)]
    return records, messages


def plain_history(records, messages):
    rows = []
    ordered = [(*row, None) for row in records] + [row[:5] for row in sorted(messages, key=lambda row: row[4:])]
    for key, group in itertools.groupby(sorted(ordered, key=lambda row: row[0]), key=lambda row: row[0]):
        kept = []
        for state in group:
            if not kept or repr(kept[-1][1:4]) != repr(state[1:4]):
                kept.append(state)
        for version, (state, after) in enumerate(zip(kept, [*kept[1:], None]), 1):
            rows.append((key, version, *state[1:4], state[4], after and after[4]))
    return sorted(map(repr, rows))


@pytest.mark.parametrize("slice_seconds", [1, 60, 10**9])
def test_history_equals_a_plain_version(spark, states, slice_seconds):
    records, messages = states
    frames = spark.createDataFrame(records, RECORD_SCHEMA), spark.createDataFrame(messages, ACCEPTED)
    found = history.record_history(*frames, slice_seconds=slice_seconds)
    assert sorted(repr(tuple(row)) for row in found.collect()) == plain_history(records, messages)
    last = found.where("valid_to IS NULL").select(*keyed.RECORD).collect()
    assert sorted(map(repr, last)) == sorted(map(repr, keyed.merge_latest(*frames).collect()))


def test_history_of_no_records_or_messages(spark, states):
    records, messages = (spark.createDataFrame(rows, schema) for rows, schema in zip(states, (RECORD_SCHEMA, ACCEPTED)))
    assert history.record_history(records, messages.where("false")).count() == 3
    assert history.record_history(records.where("false"), messages).where("version = 1").count() == 4
    assert history.record_history(records.where("false"), messages.where("false")).count() == 0


@pytest.mark.parametrize("slice_offsets", [1, 7, 10**6])
def test_delivery_report_equals_a_plain_version(spark, slice_offsets):
    rng = random.Random(9)
    places = rng.sample([(topic, part, offset) for topic in "tu" for part in (0, 1) for offset in range(5, 60)], 150)
    rows = [(*place, moment(rng.randrange(90)), None, rng.choice(["", "x", None, str(rng.random())])) for place in places]
    expected = []
    for (topic, part), group in itertools.groupby(sorted(rows), key=lambda row: row[:2]):
        group = list(group)
        order = lambda row: (row[3], *row[:3])
        offsets = [row[2] for row in group]
        resent = sum(row[5] is not None and any(o[5] == row[5] and order(o) < order(row) for o in rows) for row in group)
        late = sum(any(o[2] < row[2] and o[3] > row[3] for o in group) for row in group)
        missing = len(set(range(min(offsets), max(offsets))) - set(offsets))
        expected.append((topic, part, len(group), min(offsets), max(offsets), missing, resent, late))
    frame = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert sorted(map(tuple, history.delivery_report(frame, slice_offsets).collect())) == expected
    assert history.delivery_report(frame.where("false")).count() == 0


def test_no_key_or_partition_fills_one_task(spark, states):
    records, messages = (spark.createDataFrame(rows, schema) for rows, schema in zip(states, (RECORD_SCHEMA, ACCEPTED)))
    plan = history.record_history(records, messages)._jdf.queryExecution().executedPlan().toString()
    # Only the one row per slice is gathered by key alone.
    by_key = [line for line in plan.splitlines() if "hashpartitioning(key#" in line and "slice#" not in line.split("ENSURE")[0]]
    assert len(by_key) <= 1 and "hashpartitioning(key#" in plan


def test_repaired_messages(spark):
    cases = {  # made-up messages
        "k:Ay:1,5:B:c": ("k", "Ay", 1.5, "B:c", True), "k: Ay: .5 :B": ("k", " Ay", 0.5, "B", False), "k_2_Ay_B_c": ("k", "Ay", 2.0, "B_c", True),
        "k:2_3_Ay:4:B_c": ("k", "2_3_Ay", 4.0, "B_c", False), "k_x_Ay_B": None, ":Ay:1:B": None, "k:Ay:1": None, "k:Ay:1.2,3:B": None, None: None,
    }
    frame = spark.createDataFrame([(value,) for value in cases], "value string")
    found = {r.value: r.record and tuple(r.record) for r in msg.repaired_messages(frame).collect()}
    assert found == cases


def test_replay_without_repaired_messages_is_the_merge(spark, tables_dir):
    replayed = comparisons.rejected_message_replay(spark, tables_dir).collect()
    merged = {r.key: repr(tuple(r)) for r in messages.keyed_batch_upsert(spark, tables_dir).collect()}
    repaired = [r for r in replayed if r.repaired]
    assert repaired and len(repaired) < len(replayed)
    assert all(merged[r.key] == repr(tuple(r)[:4]) for r in replayed if not r.repaired)
    assert merged.keys() <= {r.key for r in replayed}
