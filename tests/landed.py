"""Small landed files for tests; all names, numbers and deals in them are made up."""

from __future__ import annotations

import datetime as dt
import json

from touchline.schemas import PAYLOADS_SCHEMA


def landed(spark, *files):
    """Payload rows of (landing day, file name, endpoint, body); a body that isn't text is written as JSON."""
    rows = []
    for day, name, endpoint, body in files:
        text = body if isinstance(body, str) else json.dumps(body, ensure_ascii=False)
        rows.append((f"landing/{day:02}/{name}", endpoint, None, None, None, dt.datetime(2024, 1, day), text))
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def match(fixture_id, home, away, goals=(None, None), date="2023-08-12T14:00:00+00:00"):
    return {
        "fixture": {"id": fixture_id, "date": date, "status": {"short": "FT"}},
        "league": {"id": 39, "season": 2023, "round": "Regular Season - 1"},
        "teams": {"home": {"id": home[0], "name": home[1]}, "away": {"id": away[0], "name": away[1]}},
        "goals": {"home": goals[0], "away": goals[1]},
    }


def move(player, date, kind, origin, destination):
    return {
        "player": {"id": player[0], "name": player[1]},
        "transfers": [{
            "date": date, "type": kind,
            "teams": {"out": {"id": origin[0], "name": origin[1]}, "in": {"id": destination[0], "name": destination[1]}},
        }],
    }


def bundle(*moves):
    return [{"team_id": 1, "payload": {"response": list(moves)}}]
