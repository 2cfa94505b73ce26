"""The live level board: equal to its SQL however the log is cut, and over restarts."""

import os

from tests.helpers import assert_same, duck, odd_dir
from tests.test_streaming import _chunks
from tidewater.session import scratch_path
from tidewater.sources import tables
from tidewater.streaming import board
from tidewater.streaming.runner import stream_path


def test_board_matches_sql(spark, data_dir):
    for folder in (data_dir, odd_dir()):
        assert_same(board.streaming_level_board(spark, folder), duck(folder), board.STREAMING_LEVEL_BOARD_SQL)


def test_board_over_restarts(spark, data_dir, tmp_path):
    files = _chunks(f"{data_dir}/topic_log.parquet", tmp_path / "all", 5, "offset")
    (tmp_path / "log").mkdir()
    out = scratch_path(spark, "board")
    for turn in (files[:2], files[2:], []):
        for file in turn:
            os.link(file, tmp_path / "log" / os.path.basename(file))
        log = stream_path(spark, str(tmp_path / "log"), tables.TOPIC_LOG_SCHEMA, 1)
        levels, rejected = board.level_board(spark, log, tables.registry(spark, data_dir), out)
    con = duck(data_dir)
    assert_same(levels, con, board.STREAMING_LEVEL_BOARD_SQL)
    # every committed line is either counted or kept as rejected
    total = con.sql(f"SELECT count(*) FROM ({board.CONSUME_COMMITTED_ONLY_SQL})").fetchall()[0][0]
    assert levels.agg({"readings": "sum"}).first()[0] + rejected.count() == total
