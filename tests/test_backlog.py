import datetime as dt

import pytest
from tidemark.operators.backlog import group_backlog


def test_backlog_with_gaps_and_copies(spark):
    at = [dt.datetime(2026, 5, 4, 8, m) for m in range(60)]
    offsets = [0, 1, 1, 2, 9, 10, 31, 32, 55]  # whole blocks are missing, one message is stored twice
    log = spark.createDataFrame([("t", 0, o, at[59 - o]) for o in offsets], "topic string, partition int, offset bigint, timestamp timestamp")
    positions = {"start": 0, "copy": 1, "gap": 3, "far gap": 12, "last": 55, "end": 56, "beyond": 57, "below": -1}
    commits = spark.createDataFrame([(i, g, "t", 0, o, at[0]) for i, (g, o) in enumerate(positions.items())] + [(99, "x", "gone", 0, 1, at[0])],
                                    "commit_id bigint, group_id string, topic string, partition int, next_offset bigint, committed_at timestamp")
    found = {r.group_id: (r.start_offset, r.backlog, r.oldest_unread) for r in group_backlog(log, commits, block=5).collect()}
    assert found == {"start": (0, 8, at[4]), "copy": (1, 7, at[4]), "gap": (3, 5, at[4]), "far gap": (12, 3, at[4]), "last": (55, 1, at[4]),
                     **dict.fromkeys(["end", "beyond", "below"], (56, 0, None))}
