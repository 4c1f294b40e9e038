import pytest

from tests.builders import (
    at,
    write_stream_input,
    make_raw_line,
    make_message,
    to_sorted_tuples,
)
from trunkline import cli
from trunkline.streaming.monitors import MONITORS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "records.txt").write_text(
        f"{make_raw_line()}\n{make_raw_line(call_status='F')}\n".replace(";", "|")
    )
    return tmp_path / "files"


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "cannot read the settings file"),
        ("state_folder", "cannot read the settings file"),
        ("", "missing setting: state_folder"),
        ("state_foldr = 's'", "unknown setting: state_foldr"),
        ("state_folder = 's'", "missing setting: dimension_folder or database_url"),
        (
            "state_folder = 's'\ndatabase_url = 'd'",
            "missing setting: topic_folder or kafka_servers",
        ),
        (
            "state_folder = 's'\ndatabase_url = 'd'\nkafka_servers = 'k'",
            "missing setting: kafka_topic",
        ),
        (
            "state_folder = 's'\ndatabase_url = 'd'\ntopic_folder = 't'\nkept_fields = ['dn']",
            "kept_fields must",
        ),
        ("state_folder = 's'\nwrite_batch_rows = 0", "write_batch_rows must be"),
        ("state_folder = 's'\nclock = 'sundial'", "clock must be one of"),
    ],
)
def test_load_exits_with_error_on_invalid_settings(tmp_path, content, complaint):
    if content is not None:
        (tmp_path / "settings.toml").write_text(content)
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["load", str(tmp_path / "settings.toml")])


@pytest.mark.parametrize("job", MONITORS)
def test_monitor_consumes_topic_and_writes_output(run, dimension_dir, tmp_path, job):
    write_stream_input(
        tmp_path / "topic",
        "cdr_messages",
        [make_message(1), make_message(2, at(minutes=90))],
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f"state_folder = '{tmp_path}/state'\ntopic_folder = '{tmp_path}/topic'\ndimension_folder = '{dimension_dir}'"
    )
    run("monitor", settings_path, tmp_path / "output", "--job", job, "--drain")
    assert any((tmp_path / "output").rglob("*.parquet"))


def test_queries_can_be_listed_and_run(spark, run, sample_dir, tmp_path, capsys):
    run("list-queries")
    assert "route_depth: " in capsys.readouterr().out
    run("query", "route_depth", sample_dir, "--output", tmp_path / "result")
    assert "cumulative_share" in spark.read.parquet(str(tmp_path / "result")).columns
