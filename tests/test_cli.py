import pytest

from tallyhouse.cli import _resolve_options, build_parser, main
from tallyhouse.plans.funding.prepare import Thresholds
from tallyhouse.plans.talks.prepare import Selection
from tallyhouse.sources.tables import read_table, table_path


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    """Return a helper that runs a CLI command and collects one of its output tables.

    DATA, OUT and INBOX in the command are placeholders for the test directories.
    """

    def run_command(command, output_table):
        paths = {
            "DATA": sample_dir,
            "OUT": str(tmp_path),
            "INBOX": str(tmp_path / "inbox"),
        }
        main([paths.get(arg, arg) for arg in command.split()])
        return spark.read.parquet(table_path(tmp_path, output_table)).collect()

    return run_command


def test_report_applies_period_and_days_options(run):
    command = "report delivery_dau DATA OUT --period 2021-06-01 2021-06-30 --days 2"
    days = [str(row.log_date) for row in run(command, "delivery_dau")]
    assert days == ["2021-06-01", "2021-06-02"]


def test_top_n_report_accepts_top_and_years_options(run):
    command = "report games_top_platforms DATA OUT --top 2 --years 1990 1999"
    assert [row.place for row in run(command, "games_top_platforms")] == [1, 2]


def test_job_applies_years_option(run):
    games = run(
        "job games_market_study DATA OUT --years 1995 1996", "games_scored_slice"
    )
    assert {game.year_of_release for game in games} == {1995, 1996}


def test_dashboard_job_applies_tag_filter(run):
    tags = run(
        "job talks_dashboard_build DATA OUT --tags science design", "talks_top_tags"
    )
    assert {tag.main_tag for tag in tags} == {"science", "design"}


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("item_popularity", {}),
        ("item_popularity --order-by share_users", {"order_by": "share_users"}),
        ("race_purchase_activity --paid-only", {"paid_only": True}),
        ("games_scored_slice --no-include-top", {"include_top": False}),
        (
            "listing_activity_segments --no-share-within-region",
            {"share_within_region": False},
        ),
        (
            "talks_top_tags --countries North",
            {"selection": Selection(countries=["North"])},
        ),
        (
            "funding_growing_markets --no-placeholder-market --dated-by last_funding_at",
            {
                "placeholder_market": False,
                "thresholds": Thresholds(dated_by="last_funding_at"),
            },
        ),
    ],
)
def test_flags_resolve_to_report_options(spark, command, options):
    name, *flags = command.split()
    arguments = build_parser().parse_args(["report", name, "in", "out", *flags])
    assert _resolve_options(spark, arguments) == options


def test_funding_study_applies_threshold_options(run):
    command = "job funding_market_study DATA OUT --mid-market 1 99999 --fence-reach 1e9"
    [segment] = run(command, "funding_outlier_top_markets")
    assert (segment.segment, segment.outliers) == ("mid", 0)


def test_stream_processes_available_data_and_terminates(
    spark, sample_dir, tmp_path, run
):
    purchases = read_table(spark, sample_dir, "purchases")
    purchases.write.parquet(str(tmp_path / "inbox"))
    items = run("stream item_sales INBOX OUT --data-dir DATA", "live_item_sales")
    assert (
        sum(item.zero_purchases for item in items)
        == purchases.filter("amount = 0").count()
    )


def test_refresh_writes_daily_metrics(run):
    assert run("refresh first DATA OUT", "delivery_daily_metrics")


def test_rejects_option_from_another_command():
    with pytest.raises(SystemExit):
        main(["report", "payer_share", "in", "out", "--years", "2000", "2001"])
