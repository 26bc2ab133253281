"""Explicit schemas for every dataset that is read or written. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

RUN_KEY = ["game_id", "run_id"]
EVENT_KEY = ["game_id", "run_id", "event_id"]


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by one nullable field per keyword argument."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RUNS = schema(game_id=LONG, run_id=LONG)

GAMES = schema(id=LONG)

SHOTS = schema(
    id=LONG,
    game_id=LONG,
    player_id=LONG,
    result=LONG,
    x=DOUBLE,
    y=DOUBLE,
    shot_type=STRING,
    period=LONG,
    time=STRING,
    score_after_shot=STRING,
    score_differential_after_shot=LONG,
    score_differential_before_shot=LONG,
)

LOAD_STATE = schema(id=LONG, last_processed_game_id=LONG)

LOAD_RUNS = schema(
    run_id=LONG,
    game_id=LONG,
    status=STRING,
    finished_at=TIMESTAMP,
    error_message=STRING,
)

MESSAGES = schema(
    msg_offset=LONG, msg_key=STRING, msg_value=STRING, received_at=TIMESTAMP
)

EVENT = schema(
    type=STRING,
    run_id=LONG,
    event_id=LONG,
    game_id=LONG,
    period=LONG,
    player_id=LONG,
    result=LONG,
    score_after_shot=STRING,
    score_diff_after=LONG,
    score_diff_before=LONG,
    shot_type=STRING,
    time=STRING,
    x=DOUBLE,
    y=DOUBLE,
    emitted_at=STRING,
)

LANDED_EVENTS = schema(EVENT, date=DATE)

BRONZE_LINES = schema(object_path=STRING, line_no=LONG, line_text=STRING)

CHART_REQUESTS = schema(
    request_id=LONG,
    game_id=LONG,
    run_id=LONG,
    player_id=LONG,
    made_only=BOOLEAN,
    missed_only=BOOLEAN,
    peak_height=INT,
)

SILVER = schema(
    LANDED_EVENTS,
    shot_distance=DOUBLE,
    is_three_pointer=INT,
    shot_angle_degrees=DOUBLE,
    shot_made=INT,
    shot_value=INT,
    points_scored=INT,
    processing_timestamp=TIMESTAMP,
    shot_zone=STRING,
    quarter=LONG,
    is_valid_coordinates=BOOLEAN,
    is_valid_shot_type=BOOLEAN,
)

_PLAYER_RUN = schema(player_id=LONG, game_id=LONG, run_id=LONG)

GOLD = {
    "player_stats": schema(
        _PLAYER_RUN,
        total_shots=LONG,
        made_shots=LONG,
        field_goal_percentage=DOUBLE,
        total_points=LONG,
        avg_shot_distance=DOUBLE,
        min_shot_distance=DOUBLE,
        max_shot_distance=DOUBLE,
        three_point_attempts=LONG,
        three_point_made=LONG,
        two_point_attempts=LONG,
        two_point_made=LONG,
        shots_in_paint=LONG,
        shots_mid_range=LONG,
        shots_beyond_arc=LONG,
        last_updated=TIMESTAMP,
        missed_shots=LONG,
        three_point_percentage=DOUBLE,
        two_point_percentage=DOUBLE,
        effective_fg_percentage=DOUBLE,
    ),
    "game_stats": schema(
        RUNS,
        total_shots=LONG,
        total_made=LONG,
        total_points=LONG,
        overall_shooting_percentage=DOUBLE,
        avg_shot_distance=DOUBLE,
        unique_players=LONG,
        periods_played=LONG,
        three_point_attempts=LONG,
        two_point_attempts=LONG,
        pace=LONG,
        last_updated=TIMESTAMP,
        shots_per_player=DOUBLE,
        three_point_rate=DOUBLE,
    ),
    "shot_chart_data": schema(
        _PLAYER_RUN,
        period=LONG,
        x=DOUBLE,
        y=DOUBLE,
        shot_distance=DOUBLE,
        shot_angle_degrees=DOUBLE,
        shot_zone=STRING,
        shot_made=INT,
        shot_type=STRING,
        points_scored=INT,
        time=STRING,
        event_id=LONG,
        shot_outcome=STRING,
    ),
    "temporal_trends": schema(
        RUNS,
        period=LONG,
        shots_count=LONG,
        shooting_percentage=DOUBLE,
        avg_distance=DOUBLE,
        total_points=LONG,
        three_point_attempts=LONG,
    ),
    "shot_zone_analysis": schema(
        _PLAYER_RUN,
        shot_zone=STRING,
        attempts=LONG,
        made=LONG,
        percentage=DOUBLE,
        points=LONG,
        avg_distance=DOUBLE,
        missed=LONG,
    ),
    "player_performance_summary": schema(
        _PLAYER_RUN,
        games_played=INT,
        career_shots=LONG,
        career_made=LONG,
        career_fg_pct=DOUBLE,
        career_points=LONG,
        avg_career_distance=DOUBLE,
        best_single_shot_value=INT,
        last_updated=TIMESTAMP,
        shots_per_game=DOUBLE,
        points_per_game=DOUBLE,
    ),
}
