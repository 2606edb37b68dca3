from datetime import date

from tillhouse.cli import build_parser, main
from tillhouse.jobs import JOBS
from tillhouse.sources.warehouse import Warehouse


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    command = (
        "load_warehouse feed --as-of 2023-05-06 --seed 7 --max-orders NULL --strict"
    )
    options = build_parser().parse_args(command.split())
    assert (options.as_of, options.seed, options.max_orders, options.strict) == (
        date(2023, 5, 6),
        7,
        None,
        True,
    )
    assert (options.source, options.target, options.max_customers) == ("feed", None, 20)


def test_run_date_defaults_to_today():
    assert build_parser().parse_args(["load_warehouse", "feed"]).as_of == date.today()


def test_main_runs_job_and_saves_result(spark, make_source, target, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "update_by_key",
            make_source(),
            "--target",
            target,
            "--new-value",
            "NULL",
            "--save",
            output_path,
        ]
    )
    assert Warehouse(spark, target)["order"].where("ship_date IS NOT NULL").isEmpty()
    assert spark.read.parquet(output_path).first().status.startswith("Success")
