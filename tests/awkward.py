"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed JSON. It covers nulls in every
nullable column, ties, duplicates, boundary values for ids and numeric types, NaN and infinity.
"""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from backboard.sources.database import EXPORTED_TABLES, export_path
from tests.helpers import NOW, arrow_table

MAX_LONG = 2**63 - 1
GAME_IDS = [-3, 0, 1, 2, 3, 5, 20_000, 40_000, 2**40, MAX_LONG]
PLAYER_IDS = [-MAX_LONG - 1, 0, 7, 8, 9, 99, 99, 99, 2**40, MAX_LONG]
STATUSES = ["SUCCESS", "SUCCESS", "SUCCESS", "ERROR", "STARTED", "SKIPPED", "success"]
EDGE_CASE_SCORES = ["3-2", " 1:0", "1:0\n", "1234567890:1", "٣:٢", "007:5"]
DATE_FOLDERS = ["date=2024-01-05/", "date=2024-01-06/", "date=2024-02-31/", ""]
MALFORMED_PAYLOADS = [
    "",
    "   ",
    "null",
    "42",
    "ping",
    "{}",
    "[]",
    '[{"type": "SHOT"}]',
    '{"type": "HEARTBEAT"}',
    '{"type": 5}',
]


def write_empty_tables(folder: Path) -> str:
    return _write_exports(folder, dict.fromkeys(EXPORTED_TABLES, []))


def write_tables(folder: Path, **tables: list) -> str:
    return _write_exports(folder, dict.fromkeys(EXPORTED_TABLES, []) | tables)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    return _write_exports(folder, _EdgeCaseGenerator(seed).tables())


def _write_exports(folder: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(EXPORTED_TABLES[name], rows), export_path(str(folder), name)
        )
    return str(folder)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        runs = [
            (self.choice(GAME_IDS), run_id)
            for run_id in [*range(1, 26), 2**33, 2**33 + 1]
        ]
        shots = [self.shot(shot_id) for shot_id in [*range(-5, 700), 2**35, MAX_LONG]]
        events = [row for run in runs[:20] for row in self.run_events(run, shots)]
        return {
            "games": [(game_id,) for game_id in [*GAME_IDS[:-2], 4, MAX_LONG]],
            "shots": shots,
            "load_state": [(1, 2), (2, 40_000)],
            "load_runs": [self.ledger_row(*run) for run in runs],
            "shot_events": [
                {**row, "date": date(2024, 1, self.randint(1, 20))} for row in events
            ],
            "bronze_lines": self.bronze_lines(runs[14:], shots),
            "shot_messages": self.messages(runs[10:], shots),
            "chart_requests": [
                self.request(request_id, self.choice(events))
                for request_id in range(60)
            ],
        }

    def mostly(self, default, *edge_cases, share=0.12):
        """Return null or one of ``edge_cases`` with probability ``share``, otherwise ``default``."""
        return self.choice([None, *edge_cases]) if self.random() < share else default

    def shot(self, shot_id: int) -> dict:
        diff_before = self.randint(-4, 4)
        diff_after = diff_before + self.choice([0, 2, 3, 3, 3, -2])
        clock = f"0:0{self.randint(3, 6)}:0{self.randint(0, 3)}"
        edge_case_coords = [
            0.0,
            -0.0,
            25.0,
            50.0,
            94.0,
            100.0,
            -1.0,
            12.25,
            1e9,
            math.nan,
            math.inf,
        ]
        return {
            "id": shot_id,
            "game_id": self.mostly(self.choice([*GAME_IDS, 3, 3, 3]), share=0.03),
            "player_id": self.mostly(
                self.choice(PLAYER_IDS), *range(100, 130), share=0.3
            ),
            "result": self.mostly(self.randint(0, 1), -1, 2, 2**30, 2**40),
            "x": self.mostly(round(self.gauss(25, 6), 2), *edge_case_coords),
            "y": self.mostly(round(abs(self.gauss(5, 9)), 2), *edge_case_coords),
            "shot_type": self.mostly(
                self.choice(["2pt", "3pt"]),
                "ft",
                "3PT",
                " 2pt",
                "",
                "３pt",
                "🏀",
                'a"\\\n',
            ),
            "period": self.mostly(self.randint(1, 5), 0, 11, -1),
            "time": self.mostly(clock, "0:9:7", "None", "", "0:06:00\n", "é"),
            "score_after_shot": self.mostly(f"{20 + diff_after}:20", *EDGE_CASE_SCORES),
            "score_differential_after_shot": self.mostly(
                diff_after, MAX_LONG, -MAX_LONG, share=0.04
            ),
            "score_differential_before_shot": self.mostly(
                diff_before, -MAX_LONG - 1, share=0.04
            ),
        }

    def ledger_row(self, game_id: int, run_id: int) -> tuple:
        finished_at = self.mostly(NOW - timedelta(hours=self.randint(1, 99)))
        return (
            run_id,
            self.mostly(game_id),
            self.choice(STATUSES),
            finished_at,
            self.choice([None, "", "two\nlines"]),
        )

    def run_events(self, run: tuple[int, int], shots: list[dict]) -> list[dict]:
        game_id, run_id = run
        events = []
        for source in (shot for shot in shots if shot["game_id"] == game_id):
            for _ in range(self.choice([0, 1, 1, 1, 2, 3])):
                version = source if self.random() < 0.8 else self.shot(source["id"])
                copied_fields = (
                    "player_id",
                    "result",
                    "x",
                    "y",
                    "shot_type",
                    "period",
                    "time",
                    "score_after_shot",
                )
                events.append(
                    {
                        "type": self.mostly("SHOT", "shot", "RUN_END", share=0.03),
                        "event_id": self.mostly(source["id"], share=0.02),
                        "run_id": self.mostly(run_id, 16, share=0.04),
                        "game_id": self.mostly(game_id, share=0.02),
                        **{name: version[name] for name in copied_fields},
                        "score_diff_before": version["score_differential_before_shot"],
                        "score_diff_after": version["score_differential_after_shot"],
                        "emitted_at": self.mostly(
                            f"2024-01-01T00:00:0{self.randint(0, 1)}+00:00"
                        ),
                    }
                )
        return events

    def text(self, event: dict) -> str:
        fields = {**event, "shot_clock": self.mostly(self.randint(1, 24), "7", 2.5)}
        if self.random() < 0.05:
            del fields[self.choice(list(fields))]
        if self.random() < 0.08:
            fields[self.choice(["run_id", "period", "result", "x", "time"])] = (
                self.choice(["1", True, [1], {"a": 1}])
            )
        if self.random() < 0.03:
            fields[self.choice(["period", "player_id", "Type"])] = self.choice(
                [2.5, 2**64]
            )
        line = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        corrupted_lines = [
            line[: self.randrange(len(line))],
            f" {line} ",
            f"{line} x",
            f"{line},{line}",
            f"{line}]",
            *MALFORMED_PAYLOADS,
        ]
        return self.choice(corrupted_lines) if self.random() < 0.08 else line

    def bronze_lines(
        self, runs: list[tuple[int, int]], shots: list[dict]
    ) -> list[tuple]:
        files = {
            "bronze/uploads/stray.jsonl": [
                self.text(row) for row in self.run_events(runs[0], shots)
            ]
        }
        for index, run in enumerate(runs):
            for date_partition in self.sample(DATE_FOLDERS, self.randint(1, 2)):
                lines = (
                    MALFORMED_PAYLOADS
                    if index % 5 == 1
                    else [self.text(row) for row in self.run_events(run, shots)]
                )
                files[
                    f"bronze/a b+%/game_id={run[0]:02d}/run_id={run[1]}/{date_partition}shots.jsonl"
                ] = lines
        return [
            (path, line_number, line)
            for path, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ]

    def messages(self, runs: list[tuple[int, int]], shots: list[dict]) -> list[tuple]:
        arrivals = [
            (self.uniform(0, len(runs)), payload)
            for payload in (None, '{"run_id": 1,\n"game_id": 1}')
        ]
        for index, run in enumerate(runs):
            payloads = [
                self.text(row)
                for row in self.run_events(run, shots)
                if row["type"] != "RUN_END"
            ]
            arrivals += [
                (index + self.random() * self.choice([1, 1, 1, 1, 5]), payload)
                for payload in payloads
            ]
            for _ in range(self.choice([0, 1, 1, 2])):
                shots_sent = self.choice([len(payloads), 0, 5000, None, "3"])
                marker = {
                    "type": "RUN_END",
                    "run_id": run[1],
                    "game_id": run[0],
                    "shots_sent": shots_sent,
                    "x": 1,
                }
                arrivals.append((index + self.uniform(0, 1.5), json.dumps(marker)))
        arrivals.sort(key=lambda entry: entry[0])
        return [
            (
                offset * 1000 - 5000,
                None,
                payload,
                NOW
                + timedelta(
                    minutes=int(arrival_time * 12) + self.choice([0, 0, 0, -1])
                ),
            )
            for offset, (arrival_time, payload) in enumerate(arrivals)
        ]

    def request(self, request_id: int, event: dict) -> tuple:
        filters = (self.choice([None, True, False, False]) for _ in range(2))
        peak = self.choice([None, 9, 10, 14, 20, 21])
        return (
            request_id,
            event["game_id"],
            event["run_id"],
            event["player_id"],
            *filters,
            peak,
        )
