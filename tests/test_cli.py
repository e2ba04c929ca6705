"""Tests for the command-line interface."""

import pytest

from muster.cli import main
from muster.plans.batches.merging import INCOMPLETE_ROWS
from muster.plans.batches.rows import MERGED_ROWS
from muster.store.tables import open_tables
from muster.store.versions import Store
from tests.support import assert_same_rows, make_hire, rows, sent, write_table

pytestmark = pytest.mark.usefixtures("spark")


def load(location, input_paths) -> int:
    return main(
        [
            "load",
            location,
            *[f"--{name}={path}" for name, path in input_paths._asdict().items()],
        ]
    )


def test_job_parameters_are_exposed_as_cli_options(make_source, capsys):
    source = make_source(staged_hires=[(1, 1, "1", "nobody", "03/04/2021", "1", "1")])
    main(["run", "parse_free_form_dates", source, "--day-first"])
    assert "dmy" in capsys.readouterr().out
    main(["run", "clean_missing_values", source, "--tokens", "nobody", "?"])
    assert "nobody" not in capsys.readouterr().out


def test_follow_initializes_store_and_compact_preserves_rows(
    spark, tmp_path, location, capsys
):
    for id in (1, 2):
        batch = [sent(2 * id, make_hire(id)), sent(2 * id + 1, make_hire(None))]
        write_table(tmp_path / "landing" / f"{id}.parquet", "hire_batches", batch)
        main(["follow", "hires", str(tmp_path / "landing"), location])
    main(["compact", location])
    main(["folders", location])
    table_names = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert table_names == ["hired_employees", INCOMPLETE_ROWS, MERGED_ROWS]
    assert_same_rows(
        rows(open_tables(spark, location).hires), [make_hire(1), make_hire(2)]
    )
    assert Store(spark, location).snapshot().read(INCOMPLETE_ROWS).count() == 2
