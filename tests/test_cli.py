import pytest

from earmark.cli import main
from earmark.registry import all_queries
from tests.comparison import rows_of
from tests.samples import TINY_MARTS


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_queries())


def test_query_prints_or_saves_results(spark, tiny_dir, tmp_path, capsys):
    assert main(["query", "geo_report", tiny_dir]) == 0
    assert "8.8333" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "content_mart",
                tiny_dir,
                "--output-root",
                str(tmp_path),
                "--save",
                f"{tmp_path}/copy",
            ]
        )
        == 0
    )
    for output_dir in ("content_mart.parquet", "copy"):
        assert (
            rows_of(spark.read.parquet(str(tmp_path / output_dir)))
            == TINY_MARTS["content_mart"]
        )


def test_invalid_arguments_fail_with_error_message(tiny_dir, tmp_path, caplog):
    assert (
        main(
            [
                "publish",
                "--sessions",
                "unread",
                "--titles",
                "unread",
                "--from",
                "31.01.2025",
            ]
        )
        == 1
    )
    assert main(["query", "geo_report", tiny_dir, "--output-root", str(tmp_path)]) == 1
    assert "yyyy-MM-dd" in caplog.text and "stores no tables" in caplog.text


def test_misencoded_geo_argument_is_rejected(capsys):
    # Synthetic value simulating a Cyrillic label corrupted by a JVM without a UTF-8 locale.
    with pytest.raises(SystemExit):
        main(
            [
                "publish",
                "--sessions",
                "unread",
                "--titles",
                "unread",
                "--geo",
                "????, ??",
            ]
        )
    assert "UTF-8 locale" in capsys.readouterr().err
