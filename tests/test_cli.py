import json
from pathlib import Path

import pytest

from starload import catalog, cli
from starload.datasets import API_PAGES, FACILITY_FEED, GENERATOR, GENERATOR_FEED
from starload.sources.page_files import land_page_files
from starload.streaming.arrivals import UNMATCHED_UNITS
from tests.building import answer, delivery, make_df, page_body, record
from tests.fake_service import URL, fake_service


@pytest.fixture
def starload(spark, monkeypatch, capsys):
    """Provide a CLI runner that checks the exit code and returns the output lines."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: object, code: int = 0) -> list[str]:
        assert cli.main([str(arg) for arg in args]) == code
        captured = capsys.readouterr()
        return (captured.err if code == 2 else captured.out).splitlines()

    return run_cli


def column(lines: list[str], name: str) -> list:
    return [json.loads(line)[name] for line in lines]


def test_refresh_and_query(spark, starload, warehouse, tmp_path, monkeypatch):
    root = warehouse.root
    pages_dir = f"{tmp_path}/pages"
    starload("init", root)
    assert starload("query", root) == []

    land_page_files(
        make_df(spark, API_PAGES, [answer(page_body([record(2), record(1)], 2))]),
        pages_dir,
    )
    assert column(starload("refresh", root, "--pages", pages_dir), "outcome") == [
        "loaded"
    ]
    assert column(starload("query", root, "--facility-id", "p2"), "outage") == [2.0]

    monkeypatch.setattr(cli, "HttpService", lambda *_, **__: fake_service(total=3))
    starload("refresh", root, "--url", URL)
    assert column(starload("query", root, "--offset", 1), "facility_id") == ["1", "2"]
    assert column(starload("facilities", root), "facility_id") == [
        "p1",
        "p2",
        "0",
        "1",
        "2",
    ]


def test_partial_refresh_is_rejected_by_default(starload, warehouse, monkeypatch):
    def make_failing_service(*_, page_length: int, **__):
        return fake_service(9, {5: [404]}, page_length)

    monkeypatch.setattr(cli, "HttpService", make_failing_service)
    lines = starload(
        "refresh", warehouse.root, "--url", URL, "--page-length", 5, code=1
    )
    assert (column(lines, "outcome"), column(lines, "reason")) == (
        ["rejected"],
        ["error"],
    )


def test_follow_upserts_stream_into_serving_tables(
    spark, starload, warehouse, tmp_path
):
    feed_df = make_df(spark, GENERATOR_FEED, [delivery(1, outage="7")])
    feed_df.write.parquet(f"{tmp_path}/{GENERATOR_FEED.name}/monday")
    starload("follow", "upsert_star", tmp_path, warehouse.root)
    assert column(
        starload("query", warehouse.root, "--dataset", GENERATOR.name), "outage"
    ) == [7.0]


def test_unmatched_records_are_written_when_stream_ends(
    spark, starload, warehouse, tmp_path
):
    for spec, records in ((GENERATOR_FEED, [delivery(1)]), (FACILITY_FEED, [])):
        make_df(spark, spec, records).write.parquet(f"{tmp_path}/{spec.name}")
    starload("follow", "match_feeds", tmp_path, warehouse.root)
    assert warehouse.report(UNMATCHED_UNITS).read().count() == 1


def test_lists_and_runs_jobs(spark, starload, small_dir, tmp_path):
    assert [line.split()[0] for line in starload("jobs")] == list(catalog.jobs())
    starload(
        "run", "latest_facility_outages", small_dir, "--output", tmp_path / "result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 100


def test_jobs_doc_is_up_to_date():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    for name, job in catalog.jobs().items():
        assert f"[`{name}`]" in jobs_doc and catalog.summary(job) in jobs_doc


def test_usage_errors_exit_with_message(starload, warehouse, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    assert (
        "unknown dataset"
        in starload("query", warehouse.root, "--dataset", "x", code=2)[0]
    )
    assert "unknown job" in starload("run", "nothing", "nowhere", code=2)[0]
    assert "no warehouse" in starload("query", warehouse.root, code=2)[0]
    assert (
        "does not exist"
        in starload("run", "outage_episodes", warehouse.root, code=2)[-1]
    )
    assert "access key" in starload("refresh", warehouse.root, "--url", URL, code=2)[0]
