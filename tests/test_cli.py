"""Test the command-line interface."""

import inspect

import pytest

from musterbook import cli
from tests.support import Warehouse, values


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_parsed_options_match_job_signature(name, tmp_path):
    def make_file_option(option, content):
        (tmp_path / option).write_text(content)
        return [f"--{option}", str(tmp_path / option)]

    # The user and the secret are dummy test values.
    connection_args = make_file_option("connection", '{"user": "reader"}')
    required_args = {
        "reconcile_publications": ["--earlier", "old"],
        "fetch_dated_extracts": [
            *connection_args,
            *make_file_option("areas", '{"2018": ["HR_20181025", "ORG_201810"]}'),
        ],
        "export_census_year": [
            *connection_args,
            "--destination",
            "jdbc:example",
            "--years",
            "2018",
            "--set-aside",
        ],
        "repair_publication": ["--target", "census"],
        "audit_delivery": ["--destination", "folder"],
        "publish_from_calendar": make_file_option(
            "calendar", "cyear,as_of,org_cyear\n2018,2018-10-15,2017\n"
        ),
        "research_release": [*make_file_option("secret", "a secret\n"), "--k", "10"],
    }.get(name, [])
    options = vars(cli.build_parser().parse_args([name, "folder", *required_args]))
    job = options.pop("job")
    _ = options.pop("parquet")
    _ = options.pop("csv")
    inspect.signature(job).bind(spark=None, **options)


def test_day_option_is_parsed_as_month_and_day():
    options = cli.build_parser().parse_args(
        ["publish_as_of", "folder", "--day", "11-01", "--detailed"]
    )
    assert (options.day, options.detailed) == ((11, 1), True)


def test_job_writes_target_table_and_csv_result(spark, tmp_path):
    source = (
        Warehouse()
        .appoint(1, "a", cyear=2017)
        .appoint(1, "a", emp_cat_cd="SZ")
        .write(tmp_path / "source")
    )
    output_args = ["--target", f"{tmp_path}/target", "--csv", f"{tmp_path}/result"]
    cli.main(["employee_category_decode", source, "--years", "2018", *output_args])
    result_df = spark.read.csv(f"{tmp_path}/result", header=True)
    assert values(result_df, "cyear", "emp_cat_code_name_12") == {
        ("2018", "Off Campus Supervisory"): 1
    }
    assert (tmp_path / "target/employee_category_decode/cyear=2018").is_dir()
