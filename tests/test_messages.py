"""Test message encoding and decoding. The malformed messages are synthetic."""

import json
import math

import pytest

from backboard import schemas
from backboard.operators import bronze, messages
from backboard.queries import sending
from backboard.queries.definitions import definition
from backboard.sources.topic import KafkaTopic, from_kafka_records, to_kafka_records
from tests.helpers import (
    NOW,
    connect_duckdb,
    make_df,
    marker_json,
    make_message_rows,
    settings,
    shot,
    shot_json,
    collect_sorted,
)

# Wire format: the ordered keys of each message type, and the source columns renamed during serialization.
SHOT_KEYS = (
    "type event_id run_id game_id player_id result x y shot_type period time score_after_shot "
    "score_diff_before score_diff_after emitted_at"
).split()
MARKER_KEYS = "type run_id game_id shots_sent emitted_at".split()
SERIALIZED_FIELD_NAMES = {
    "id": "event_id",
    "score_differential_before_shot": "score_diff_before",
    "score_differential_after_shot": "score_diff_after",
}

ID_FIELDS_JSON = '"run_id": 1, "game_id": 2'


def decode(spark, payloads):
    return messages.decode_events(
        make_df(spark, schemas.MESSAGES, make_message_rows(payloads))
    )


def test_decode_assigns_expected_routes(spark):
    routes = {
        f'{{"type": "SHOT", {ID_FIELDS_JSON}}}': "shot",
        f"  {{{ID_FIELDS_JSON}}} ": "shot",
        f'{{"x": "NaN", "note": "a \\"+INF\\": Infinity", {ID_FIELDS_JSON}}}': "shot",
        f'{{"review": {{"type": "RUN_END"}}, {ID_FIELDS_JSON}}}': "shot",
        f'{{"type": "other", "type": "SHOT", {ID_FIELDS_JSON}}}': "shot",
        f'{{"result": "1", "x": [1], {ID_FIELDS_JSON}}}': "shot",
        f'{{"type": "RUN_END", {ID_FIELDS_JSON}}}': "marker",
        f'{{"type": null, {ID_FIELDS_JSON}}}': "ignored",
        f'{{"type": "shot", {ID_FIELDS_JSON}}}': "ignored",
        '{"type": "HEARTBEAT"}': "ignored",
        '{"type": "SHOT", "run_id": "1", "game_id": 2}': "bad",
        '{"type": "RUN_END", "run_id": 1.5, "game_id": 2}': "bad",
        f'{{"x": NaN, {ID_FIELDS_JSON}}}': "bad",
        f'{{"x": +INF, {ID_FIELDS_JSON}}}': "bad",
        f'{{"other": [-Infinity], {ID_FIELDS_JSON}}}': "bad",
        '{"run_id":1,"game_id":2},{"_end_of_line":true}]} junk': "bad",
        f"{{{ID_FIELDS_JSON}}} tail": "bad",
        f"{{{ID_FIELDS_JSON}}}{{{ID_FIELDS_JSON}}}": "bad",
        f"{{{ID_FIELDS_JSON}}},{{{ID_FIELDS_JSON}}}]}}": "bad",
        f"[{{{ID_FIELDS_JSON}}}]": "bad",
        f"{{{ID_FIELDS_JSON},}}": "bad",
        f"{{\n{ID_FIELDS_JSON}}}": "bad",
        f'{{{ID_FIELDS_JSON}, "time": "\\u12"}}': "bad",
        f"{{{ID_FIELDS_JSON}, 'time': 1}}": "bad",
        "{}": "bad",
        None: "bad",
    }
    assert (
        dict(
            zip(
                routes,
                (
                    route
                    for _, route in collect_sorted(
                        decode(spark, routes), "msg_offset", "route"
                    )
                ),
            )
        )
        == routes
    )


def test_type_mismatch_nulls_only_affected_fields(spark):
    payload = f'{{"result": true, "period": 2.5, "event_id": {2**63}, "x": "14,8", "y": 3, "time": [1], {ID_FIELDS_JSON}}}'
    fields = ("result", "period", "event_id", "x", "y", "time", "game_id")
    assert collect_sorted(decode(spark, [payload]), *fields) == [
        (None, None, None, None, 3.0, "[1]", 2)
    ]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    lines_df = make_df(
        spark,
        schemas.BRONZE_LINES,
        [("file", 1, '{"x": 1, "X": [], "x": "1", "": {"y": null}}')],
    )
    profile = collect_sorted(
        bronze.bronze_field_profile(lines_df), "field_name", "value_kind", "in_schema"
    )
    assert profile == [
        ("", "object", False),
        ("X", "array", False),
        ("x", "string", True),
    ]


def test_field_profile_reports_only_top_level_types(spark):
    payloads = [
        '{"a":{"b":1,"b":2},"k1":1}',
        '{"a":"{\\"","k1":1e999,"t":false,"n":null,"s":"null"}',
        '{"k1":NaN}',
    ]
    lines_df = make_df(
        spark, schemas.BRONZE_LINES, [("file", *line) for line in enumerate(payloads)]
    )
    assert collect_sorted(
        bronze.bronze_field_profile(lines_df), "field_name", "value_kind", "line_count"
    ) == [
        ("a", "object", 1),
        ("a", "string", 1),
        ("k1", "number", 2),
        ("n", "null", 1),
        ("s", "string", 1),
        ("t", "boolean", 1),
    ]


def test_bronze_accepts_only_supported_non_finite_literals(spark):
    cases = {
        "NaN": ("nan", 2),
        '"Infinity"': ("inf", 2),
        "-Infinity": ("-inf", 2),
        '"+INF"': ("None", 2),
        "+INF": ("None", None),
        "+Infinity": ("None", None),
    }
    lines = [
        (f"game_id=1/run_id=1/{i}", 1, f'{{"x": {literal}, {ID_FIELDS_JSON}}}')
        for i, literal in enumerate(cases)
    ]
    events = collect_sorted(
        bronze.scan_bronze_lines(make_df(spark, schemas.BRONZE_LINES, lines)),
        "object_path",
        "x",
        "game_id",
    )
    assert [(str(x), game_id) for _, x, game_id in events] == list(cases.values())


def test_heavily_replayed_game_is_distributed_across_partitions(spark):
    runs_df = spark.range(10_000, numPartitions=1).selectExpr(
        "1L AS game_id", "id AS run_id"
    )
    events_df = messages.run_events(
        runs_df, make_df(spark, schemas.SHOTS, map(shot, range(20)))
    ).filter("type = 'SHOT'")
    partition_sizes = [
        count
        for _, count in collect_sorted(
            events_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 60_000


def test_strict_mode_raises_only_for_interleaved_runs(spark):
    sequential = [
        shot_json(1),
        marker_json(),
        marker_json(run_id=5),
        shot_json(1, run_id=18),
    ]
    assert messages.find_interleaved_messages(
        decode(spark, sequential), strict=True
    ).isEmpty()
    with pytest.raises(
        messages.MixedRunsError, match="Message 5 of run 17 arrived while run 18"
    ):
        messages.find_interleaved_messages(
            decode(spark, [*sequential, shot_json(2)]), strict=True
        )


def expected_messages(data_dir, runs_sql):
    """Return each run's expected messages in publish order, as lists of (key, value) pairs."""
    conn = connect_duckdb(data_dir)
    shots_by_game = {}
    for row in (
        conn.sql(definition("ordered_shots")).order("seq").to_arrow_table().to_pylist()
    ):
        shots_by_game.setdefault(row["game_id"], []).append(
            {SERIALIZED_FIELD_NAMES.get(k, k): v for k, v in row.items()}
        )
    expected = {}
    for game_id, run_id in conn.sql(runs_sql).select("game_id", "run_id").fetchall():
        shots = shots_by_game.get(game_id, [])
        metadata = {
            "type": "SHOT",
            "run_id": run_id,
            "game_id": game_id,
            "emitted_at": "2024-02-01T00:00:00+00:00",
        }
        marker = {**metadata, "type": "RUN_END", "shots_sent": len(shots)}
        expected[run_id] = [
            *(
                [(key, to_json_value((row | metadata)[key])) for key in SHOT_KEYS]
                for row in shots
            ),
            [(key, marker[key]) for key in MARKER_KEYS],
        ]
    return expected


def to_json_value(value):
    """Convert NaN and infinity to strings, since JSON cannot represent them as numbers."""
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def parse_messages_by_run(rows):
    messages_by_run = {}
    for row in rows:
        fields = json.loads(row.msg_value)
        assert "\n" not in row.msg_value and row.msg_key == str(row.run_id)
        assert all(
            row[name] == fields.get(name)
            for name in ("type", "run_id", "game_id", "event_id")
        )
        messages_by_run.setdefault(row.run_id, []).append(list(fields.items()))
    return messages_by_run


def test_encoded_messages_round_trip(spark, data_dir):
    expected = expected_messages(
        data_dir, "FROM load_runs WHERE status = 'SUCCESS' AND game_id IS NOT NULL"
    )
    actual = parse_messages_by_run(sending.event_encode(spark, data_dir).collect())
    assert {run: sorted(payloads, key=str) for run, payloads in actual.items()} == {
        run: sorted(payloads, key=str) for run, payloads in expected.items()
    }


def test_runs_are_published_in_play_order_with_end_marker_last(spark, data_dir):
    rows = (
        sending.publish_pending_games(spark, data_dir)
        .orderBy("run_id", "seq")
        .collect()
    )
    expected = expected_messages(data_dir, definition("new_runs"))
    assert parse_messages_by_run(rows) == expected
    assert [row.seq for row in rows] == [
        seq + 1 for run in sorted(expected) for seq in range(len(expected[run]))
    ]


def test_kafka_records_round_trip_with_unique_offsets(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records = [
        (b"17", "é".encode(), 1, 1, NOW),
        (b"17", b"{}", 1, 0, NOW),
        (None, b"\xff", 0, 0, NOW),
    ]
    received_df = from_kafka_records(make_df(spark, schema, records))
    assert received_df.schema.simpleString() == schemas.MESSAGES.simpleString()
    sent = to_kafka_records(received_df.selectExpr("*", "1 AS seq")).collect()
    assert [row[:2] for row in sent] == [(None, None), ("17", "{}"), ("17", "é")]
    with pytest.raises(ValueError, match="bootstrap servers"):
        KafkaTopic(spark, "", "shots")


def test_kafka_output_splits_only_oversized_runs_and_preserves_order_within_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("backboard.sources.topic.MESSAGES_PER_STRETCH", 50)
    key_seq_pairs = [
        (str(run), seq)
        for run, size in enumerate([50, 7, 1000, 33, 49])
        for seq in range(1, size + 1)
    ]
    schema = "msg_offset long, msg_key string, seq long, msg_value string"
    outgoing_df = make_df(
        spark,
        schema,
        [(offset, *pair, "") for offset, pair in enumerate(key_seq_pairs)][::-1],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        records = (
            to_kafka_records(outgoing_df)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    tasks_by_run = {}
    for row in records:
        tasks_by_run.setdefault(row.key, {}).setdefault(row.task, []).append(
            int(dict(row.headers)["seq"])
        )
    assert {run for run, tasks in tasks_by_run.items() if len(tasks) > 1} == {"2"}
    assert all(
        seqs == sorted(seqs)
        for tasks in tasks_by_run.values()
        for seqs in tasks.values()
    )
