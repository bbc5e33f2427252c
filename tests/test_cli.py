import pytest

from matinee.cli import main
from matinee.jobs import JOBS
from matinee.session import create_small_df
from tests.compare import assert_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_prints_job_result(spark, awkward, capsys):
    main(["popular_movies", awkward, "--threshold", "99", "--show", "200"])
    assert "500|100|" in capsys.readouterr().out


def test_accepts_literal_and_table_options_and_saves_result(spark, awkward, tmp_path):
    create_small_df(spark, [[203]], "user_id bigint").write.parquet(
        str(tmp_path / "chosen")
    )
    options = [
        "--audience",
        f"@{tmp_path}/chosen",
        "--length",
        "1",
        "--highest-first",
        "True",
    ]
    main(["user_preferences", awkward, *options, "--save", str(tmp_path / "result")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")), [(203, 1, 500, 5, None, None)]
    )


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["resolve_descriptions", "anywhere"])
    assert "--resolver" in capsys.readouterr().err


def test_find_movie_reads_from_connector(spark, tmp_path, capsys):
    (tmp_path / "movies").write_text("7,Seven,A|B\n8,Eight,C\n")
    main(
        [
            "find_movie",
            "-",
            "--format",
            "csv",
            "--read-option",
            f"path={tmp_path}/{{name}}",
            "--movie-id",
            "8",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Eight" in stdout and "Seven" not in stdout
