import pytest

from tests.helpers import assert_same, duck, odd_dir
from tidewater.plans import stations, words
from tidewater.session import scratch_path


@pytest.mark.parametrize("job, sql", [
    (stations.station_hourly_levels, stations.STATION_HOURLY_LEVELS_SQL),
    (stations.level_incidents, stations.LEVEL_INCIDENTS_SQL)])
def test_reports_match_sql(spark, data_dir, job, sql):
    for folder in (data_dir, odd_dir()):
        assert_same(job(spark, folder), duck(folder), sql)


def test_every_line_is_reported_or_rejected(spark, data_dir):
    report, rejected = stations.station_report(spark, data_dir, scratch_path(spark, "report"))
    total = duck(data_dir).sql('SELECT count(DISTINCT "offset") FROM sensor_feed').fetchall()[0][0]
    assert report.agg({"n": "sum"}).first()[0] + rejected.count() == total


def test_words_of_text_files(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"red  Red \r\n\r   \nred")
    (tmp_path / "two.txt").write_bytes(b"red\tfox\n")
    got = {r.word: (r.n, r.files) for r in words.count_text_files(spark, str(tmp_path)).collect()}
    assert got == {"red": (2, 1), "": (2, 1), "Red": (1, 1), "red\tfox": (1, 1)}
