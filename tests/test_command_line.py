import pytest

from gessolake.__main__ import main
from gessolake.commands import discover_commands
from gessolake.jobs.cleaning import dedupe_subject
from tests.support import to_multiset, expected_rows_from_sql, stored


def test_list_prints_all_commands_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_commands())


def test_run_prints_and_writes_query_result(spark, tiny_dataset, target, capsys):
    main(["run", "top_museums", tiny_dataset, "--option", "k=2", "--target", target])
    assert "no_of_paintings" in capsys.readouterr().out
    assert spark.read.parquet(target).count() == 2


def test_run_writes_job_output_to_target(spark, tiny_dataset, target):
    main(["run", "dedupe_subject", tiny_dataset, "--target", target])
    assert to_multiset(stored(target, "work_subject")) == expected_rows_from_sql(
        dedupe_subject, tiny_dataset
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "paint", "data"], "unknown name"),
        (["run", "top_museums", "data", "--option", "colour=red"], "colour"),
        (["run", "top_museums", "data", "--option", "k"], "NAME=VALUE"),
        (["run", "top_museums", "no-such-folder"], "has no table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
