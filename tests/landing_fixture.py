"""A small hand-made landing folder: gzipped JSON lines named like hourly landing objects.

All events here are made up for the tests. They include a truncated (not JSON) line, a null
created_at, an offset time whose UTC date differs from the written date, a leap day, a year
end, an event stored in the next day's file, and an exact repeat.
"""

from __future__ import annotations

import gzip
import json
import os


def event(eid, etype, created_at, actor=1, repo=10, **payload):
    return {
        "id": str(eid), "type": etype,
        "actor": {"id": actor, "login": f"user{actor}", "display_login": f"user{actor}", "url": "u", "avatar_url": "a"},
        "repo": {"id": repo, "name": f"org/r{repo}", "url": "r"},
        "payload": payload or {"action": "started"},
        "public": True, "created_at": created_at, "org": None,
    }


FILES = {
    "2024-02-28-0.json.gz": [
        event(1, "PushEvent", "2024-02-28T00:10:00Z", size=2),
        event(2, "WatchEvent", "2024-02-27T23:59:00Z"),
        "{\"id\":\"3\",\"type\":\"PushEv",
    ],
    "2024-02-28-1.json.gz": [
        event(4, "WatchEvent", "2024-02-28T01:00:00-05:00"),
        event(5, "WatchEvent", None),
        event(5, "WatchEvent", None),
    ],
    "2024-02-29-0.json.gz": [
        event(6, "ForkEvent", "2024-02-29T00:00:01Z", forkee_id=11),
        event(7, "WatchEvent", "2024-02-28T23:30:00Z"),
    ],
    "2024-02-29-1-r1.json.gz": [event(6, "ForkEvent", "2024-02-29T00:00:01Z", forkee_id=11)],
    "2023-12-31-23.json.gz": [event(8, "PushEvent", "2023-12-31T23:59:59.5Z", size=1)],
}


def write_landing(folder: str, files: dict | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, lines in (files or FILES).items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
            for line in lines:
                f.write((line if isinstance(line, str) else json.dumps(line)) + "\n")
    return folder


def n_lines(files: dict | None = None, prefix: str = "") -> int:
    return sum(len(v) for k, v in (files or FILES).items() if k.startswith(prefix))
