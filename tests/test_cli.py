"""CLI tests, run in-process using the shared test Spark session."""

import json
import re
from pathlib import Path

import pytest

from lakewright.cli import main
from lakewright.plans.retail.sales import class_revenue_share
from lakewright.plans.models.registry import RegisteredModel
from lakewright.sources.commits import CommittedTable, read_committed_table
from lakewright.sources.files import unique_name
from lakewright.sources.schemas import RETAIL_SCHEMAS
from lakewright.sources.tables import load_table
from tests import brute_force
from tests.support import assert_rows, read_records, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def lakewright(*args, **options) -> int:
    return main(
        [*map(str, args), *(f"--{name}={value}" for name, value in options.items())]
    )


def test_listed_jobs_match_documentation(capsys):
    assert lakewright("list") == 0
    listed_jobs = {
        tuple(line.split(maxsplit=1)) for line in capsys.readouterr().out.splitlines()
    }
    documentation = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert listed_jobs and listed_jobs <= set(
        re.findall(r"^\| \[`(\w+)`\]\S+ \| (.*) \|$", documentation, re.MULTILINE)
    )


def test_run_parses_and_validates_job_parameters(spark, tiny, tmp_path):
    overrides = ["--set=period=1999-02-22,1999-03-24", "--set=categories=Books"]
    assert (
        lakewright("run", "class_revenue_share", *overrides, source=tiny, save=tmp_path)
        == 0
    )
    assert_rows(
        read_committed_table(spark, str(tmp_path)),
        class_revenue_share(spark, tiny, categories=["Books"]),
    )
    with pytest.raises(SystemExit, match="no parameter colour"):
        lakewright("run", "brand_sales", "--set=colour=red", source=tiny)


def test_run_reads_buckets_from_objects_source(tmp_path, capsys):
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "first.csv").write_text("header\n1,0,64,0.25,1,3\n")
    assert lakewright("run", "training_run_metrics", source=f"objects:{tmp_path}/") == 0
    assert "first" in capsys.readouterr().out


def test_reports_and_copy_return_exit_codes(tiny, tmp_path, namespace):
    assert (
        lakewright("reports", source=tiny, output=tmp_path / "a", only="stock_rollup")
        == 0
    )
    assert (
        lakewright(
            "reports", source=tmp_path, output=tmp_path / "b", only="stock_rollup"
        )
        == 1
    )
    assert (
        lakewright(
            "copy",
            "--tables",
            "nowhere",
            "outlets",
            source=tiny,
            namespace=namespace.name,
        )
        == 1
    )
    assert namespace.tables() == ["outlets"]


def test_reports_runs_custom_sql_against_source(spark, tmp_path):
    source = write_tables(tmp_path / "tables", labels=[{"doc_id": 4}, {"doc_id": 5}])
    (tmp_path / "ids.sql").write_text("SELECT sum(doc_id) AS ids FROM labels;")
    assert lakewright("reports", source=source, output=tmp_path, sql=tmp_path) == 0
    assert_rows(read_committed_table(spark, f"{tmp_path}/reports/ids"), [(9,)])


def test_warehouse_runs_phases_in_argument_order(namespace, capsys):
    assert (
        lakewright(
            "warehouse", "drop", "create", "list", "drop", namespace=namespace.name
        )
        == 0
    )
    assert "channel_sales" in capsys.readouterr().out and namespace.tables() == []


def test_warehouse_optimize_query_and_drop_target_same_tables(
    spark, tiny, tmp_path, namespace
):
    for table in ("stock_levels", "stock_levels", "item_dim", "date_dim"):
        namespace.create(table, RETAIL_SCHEMAS[table])
        namespace.append(table, load_table(spark, tiny, table))
    report_options = {"output": tmp_path, "only": "stock_rollup"}
    assert (
        lakewright(
            "warehouse", "optimize", "query", namespace=namespace.name, **report_options
        )
        == 0
    )
    assert len(namespace.read("stock_levels").inputFiles()) == 1
    report_path = tmp_path / "reports" / "stock_rollup"
    assert (
        lakewright(
            "register", output=report_path, namespace=namespace.name, table="report"
        )
        == 0
    )
    assert lakewright("optimize", namespace=namespace.name, table="report") == 0
    assert lakewright("warehouse", "drop", namespace=namespace.name) == 0
    assert namespace.tables() == ["report"] and namespace.read("report").count() > 0


def test_audit_accepts_rules_and_as_of_date(spark, tmp_path):
    (tmp_path / "buckets" / "logs").mkdir(parents=True)
    (tmp_path / "buckets" / "logs" / "a").write_text("")
    (tmp_path / "rules.json").write_text('[{"days": 1}]')
    options = {
        "location": tmp_path / "buckets",
        "output": tmp_path,
        "rules": tmp_path / "rules.json",
    }
    assert lakewright("audit", "--as-of=2999-01-01", **options) == 0
    assert_rows(
        read_committed_table(spark, str(tmp_path)).select(
            "object_name", "action", "deletable"
        ),
        [("a", "expire", True)],
    )


def test_retrieval_uses_prebuilt_index(spark, tmp_path):
    documents_source = write_tables(
        tmp_path / "a", documents=[{"doc_id": 1, "text": "red boats"}]
    )
    questions_source = write_tables(
        tmp_path / "b", benchmark=[{"item_id": 2, "text": "boats"}]
    )
    assert lakewright("index", source=documents_source, output=tmp_path) == 0
    overrides = [f"--set=output={tmp_path}", "--set=breadth=inf"]
    assert (
        lakewright("run", "indexed_retrieval", *overrides, source=questions_source) == 0
    )
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/prompts").select("item_id", "context"),
        [(2, "red boats")],
    )


def test_convert_and_compact(spark, tmp_path):
    (tmp_path / "t.dat").write_text("1|\n")
    (tmp_path / "layouts.json").write_text(
        json.dumps({"t": {"columns": ["id"], "trailing_separator": True}})
    )
    assert (
        lakewright(
            "convert",
            folder=tmp_path,
            output=tmp_path,
            layouts=tmp_path / "layouts.json",
        )
        == 0
    )
    table = CommittedTable(spark, f"{tmp_path}/t")
    table.append(table.read())
    assert lakewright("compact", table=table.root) == 0
    assert (
        table.read().columns,
        table.read().count(),
        len(table.read().inputFiles()),
    ) == (["id"], 2, 1)


def test_weather_ingests_archives_from_folder(tmp_path, namespace):
    (tmp_path / "in" / "2020").mkdir(parents=True)
    (tmp_path / "in" / "2020" / "a.tar.gz").write_bytes(
        brute_force.build_tar_archive({"a.csv": b"h\n01" + b"," * 27})
    )
    assert (
        lakewright(
            "weather", folder=tmp_path / "in", namespace=namespace.name, table="obs"
        )
        == 0
    )
    assert_rows(
        namespace.read("obs").select("station", "archive"), [("01", "2020/a.tar.gz")]
    )


def test_layout_quarantines_unreadable_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.pdf").write_text("made up for the test, and no PDF")
    assert lakewright("layout", folder=tmp_path / "in", output=tmp_path) == 0
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/quarantine").select("object_name"),
        [("a.pdf",)],
    )


def test_unused_lists_only_superseded_versions(spark, tmp_path, capsys):
    (tmp_path / "load_tests").mkdir()
    superseded_commit, _ = (
        CommittedTable(spark, str(tmp_path)).replace(spark.range(1)) for _ in range(2)
    )
    assert lakewright("unused", output=tmp_path) == 0
    assert capsys.readouterr().out.splitlines() == [superseded_commit.folder]


def test_digits_trains_and_evaluates_from_folder(tiny, tmp_path, capsys):
    for record in read_records(tiny, "bucket_objects", bucket="digits", is_dir=False):
        path = tmp_path / "images" / record["object_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(record["content"])
    assert (
        lakewright(
            "digits", "train", folder=tmp_path / "images", registry=tmp_path, epochs=2
        )
        == 0
    )
    assert (
        lakewright(
            "digits", "test", folder=tmp_path / "images", registry=tmp_path, version=1
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["total"] > 0


def test_streaming_commands_write_to_sinks(spark, tiny, tmp_path, namespace):
    def run_stream_once(command, sink, **options):
        checkpoint = tmp_path / unique_name("checkpoint")
        assert (
            lakewright(command, "--once", sink=sink, checkpoint=checkpoint, **options)
            == 0
        )

    run_stream_once("stream-trips", tmp_path / "trips", source=tiny)
    run_stream_once("stream-trips", namespace.source, source=tiny)
    assert lakewright("optimize", namespace=namespace.name, table="trips") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/trips/trips").count()
        == namespace.read("trips").count()
        > 0
    )

    run_stream_once("stream-events", tmp_path / "files", source=tiny, to="latest")
    assert read_committed_table(spark, f"{tmp_path}/files/latest").count() > 0

    (tmp_path / "5.avsc").write_text(
        json.dumps({"fields": [{"name": "fare", "type": "long"}]})
    )
    topic_source = write_tables(
        tmp_path,
        trip_topic=[
            {"msg_value": brute_force.encode_avro_message(5, {"fare": "long"}, [12])}
        ],
    )
    run_stream_once(
        "stream-trips",
        f"{namespace.name}.fares",
        source=topic_source,
        to="table",
        schema=f"5={tmp_path}/5.avsc",
    )
    assert_rows(namespace.read("fares").select("schema_id", "fare"), [(5, 12)])

    run_stream_once("stream-events", f"{namespace.name}.log", source=tiny)
    assert namespace.read("log").count() > 0

    run_stream_once(
        "stream-uploads", tmp_path / "uploads", source=tiny, bucket="frames", to="boxes"
    )
    assert (
        read_committed_table(spark, f"{tmp_path}/uploads/results")
        .filter("status = 'ok'")
        .count()
        > 0
    )

    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "a.csv").write_text("h\n1,2")
    run_stream_once(
        "stream-csv",
        f"{namespace.name}.landed",
        source=tmp_path / "drops",
        columns="a,b",
    )
    assert_rows(namespace.read("landed"), [("a.csv", "1", "2")])
    run_stream_once(
        "stream-csv",
        f"{namespace.name}.typed",
        source=tmp_path / "drops",
        schema="a int, b double",
    )
    assert_rows(namespace.read("typed"), [(1, 2.0)])


@pytest.mark.parametrize("kind", ["linear", "vectors"])
def test_fit_list_and_score_model_by_name(spark, tiny, tmp_path, capsys, kind):
    model_options = {"registry": tmp_path, "model": "paid"}
    table_path = f"{tiny}/channel_sales.parquet"
    column_options = {
        "target": "net_paid",
        "numbers": "ext_sales_price",
        "categories": "channel",
    }
    assert (
        lakewright(
            "fit", kind, table=table_path, epochs=1, **column_options, **model_options
        )
        == 0
    )
    assert lakewright("versions", **model_options) == 0
    assert "[ext_sales_price, channel]" in capsys.readouterr().out
    assert (
        lakewright(
            "score",
            table=table_path,
            output=tmp_path / "scored",
            version=1,
            **model_options,
        )
        == 0
    )
    assert (
        read_committed_table(spark, f"{tmp_path}/scored")
        .dropna(subset="actual")
        .corr("actual", "predicted")
        > 0.9
    )


def test_diff_and_lifecycle_accept_committed_and_catalog_tables(
    spark, tiny, tmp_path, namespace
):
    rules_df = spark.sql(
        "SELECT 'frames' AS bucket, '' AS prefix, 'expire' AS action, 0 AS days"
    )
    CommittedTable(spark, f"{tmp_path}/rules").replace(rules_df)
    namespace.replace("rules", rules_df.withColumn("days", rules_df.days + 1))
    versions = {"old": tmp_path / "rules", "new": f"{namespace.source}.rules"}
    assert lakewright("diff", keys="bucket", output=tmp_path / "diff", **versions) == 0
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/diff").select(
            "change", "old_days", "new_days"
        ),
        [("changed", 0, 1)],
    )
    assert (
        lakewright(
            "lifecycle",
            "--as-of=2999-01-01",
            source=tiny,
            rules=versions["old"],
            output=tmp_path,
        )
        == 0
    )
    assert_rows(
        read_committed_table(spark, str(tmp_path))
        .filter("action = 'expire'")
        .select("bucket")
        .distinct(),
        [("frames",)],
    )


def test_pictures_loads_images_from_arbitrary_folder(spark, tiny, tmp_path):
    frames = read_records(tiny, "bucket_objects", bucket="frames")
    (tmp_path / "in" / "label").mkdir(parents=True)
    for index, frame in enumerate(frames):
        (tmp_path / "in" / "label" / f"{index}.png").write_bytes(
            frame["content"] or b""
        )
    assert lakewright("pictures", folder=tmp_path / "in", output=tmp_path) == 0
    loaded_count = (
        read_committed_table(spark, f"{tmp_path}/tensors").filter("NOT refused").count()
    )
    assert loaded_count and loaded_count + read_committed_table(
        spark, f"{tmp_path}/quarantine"
    ).count() == len(frames)


def test_fit_vectors_uses_splits_from_saved_panel(spark, tiny, tmp_path):
    assert (
        lakewright("run", "county_panel_features", source=tiny, save=tmp_path / "panel")
        == 0
    )
    options = {
        "table": tmp_path / "panel",
        "registry": tmp_path,
        "model": "density",
        "epochs": 1,
    }
    assert (
        lakewright("fit", "vectors", target="density", categories="cfips", **options)
        == 0
    )
    (epoch_metrics,) = (
        RegisteredModel(spark, str(tmp_path), "density").versions.get().facts["history"]
    )
    assert epoch_metrics["validation_mae"] > 0
