"""Test the command-line interface."""

from shelflift.cli import main
from shelflift.plans.catalog import LAYERS, TABLE_LAYERS
from tests.compare import values
from tests.inputs import delivery, make_sale, write_inputs


def test_query_accepts_settings_and_parameters_and_saves_result(store, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        marketing_performance_raw=[delivery(1, "3", attribution_window="1d_click")],
        retail_pos_weekly_raw=[make_sale("1", 0), make_sale("1", 2)],
    )
    common_args = ["--input", input_dir, "--output", store.root, "--save-as", "result"]
    assert (
        main(
            [
                "query",
                "weekly_campaign_spend",
                "--attribution-window=1d_click",
                *common_args,
            ]
        )
        == 0
    )
    assert values(store.read("result"), "weekly_spend") == [(3,)]
    assert (
        main(["query", "retailer_dropouts", "--param", "min_weeks=1", *common_args])
        == 0
    )
    assert values(store.read("result"), "dark_weeks") == [(1,)]


def test_empty_inputs_build_layer_by_layer_and_pass_data_tests(store, tmp_path, capsys):
    path_args = ["--input", write_inputs(tmp_path), "--output", store.root]
    assert main(["build", "--layer", "marts", *path_args]) == 2
    assert "First build" in capsys.readouterr().err
    for layer in LAYERS:
        assert main(["build", "--layer", layer, *path_args]) == 0
    assert all(store.has(name) for name in TABLE_LAYERS)
    assert main(["test", *path_args]) == 0


def test_sql_uses_starter_event_mappings(store, tmp_path, capsys):
    events = [{"platform": "Meta", "raw_event_name": "Landing_Page_View"}]
    input_dir = write_inputs(tmp_path, platform_funnel_events_raw=events)
    assert main(["starter-events", "--output", store.root]) == 0
    capsys.readouterr()
    statement = "SELECT canonical_event_type FROM int_funnel_event_mapping"
    assert main(["sql", statement, "--input", input_dir, "--output", store.root]) == 0
    assert "page_view" in capsys.readouterr().out


def test_sql_saves_all_rows_regardless_of_display_limit(store, tmp_path):
    path_args = ["--input", write_inputs(tmp_path), "--output", store.root]
    assert main(["sql", "SELECT * FROM dim_date", "--save-as", "days", *path_args]) == 0
    assert store.read("days").count() == 1461
