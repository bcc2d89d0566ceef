"""Lakehouse loading, reporting, streaming and ML data jobs for PySpark."""

import argparse
import ast
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.encoders import DEFAULT_ENCODER, Encoder
from lakewright.operators.factorization import Training
from lakewright.operators.table_diff import diff_tables
from lakewright.plans.datasets.pictures import load_images
from lakewright.plans.discovery import discover_all_jobs
from lakewright.plans.documents.layout import write_layout_chunks
from lakewright.plans.governance import objects
from lakewright.plans.governance.rule_table import evaluate_lifecycle_rules
from lakewright.plans.lakehouse import warehouse
from lakewright.plans.lakehouse.compaction import (
    compact,
    get_file_statistics,
    optimize,
    get_table_statistics,
)
from lakewright.plans.lakehouse.copying import copy_tables
from lakewright.plans.lakehouse.dumps import DumpLayout, convert_dumps
from lakewright.plans.lakehouse.weather import load_archives
from lakewright.plans.models import category_vectors, digits, pipelines
from lakewright.plans.models.registry import RegisteredModel
from lakewright.plans.retail.suite import REPORTS, run_reports, load_sql_reports
from lakewright.plans.vectors.corpus_index import ChunkIndex
from lakewright.session import batched_listing, build_session
from lakewright.sources import avro, files
from lakewright.sources.catalog import Namespace
from lakewright.sources.commits import CommitLog, CommittedTable, store
from lakewright.sources.csv_files import CsvFormat
from lakewright.sources.delimited import CsvLayout
from lakewright.sources.images import GREY_PNG, ImageFormat
from lakewright.sources.objects import read_objects
from lakewright.sources.schemas import RETAIL_SCHEMAS
from lakewright.sources.tables import (
    CATALOG_PREFIX,
    load_table,
    stream_table,
    use_source,
)
from lakewright.streaming import events, trips, uploads
from lakewright.streaming.file_drops import start_csv_load, start_typed_csv_load
from lakewright.streaming.sinks import StreamRun, await_queries
from lakewright.streaming.topics import publish_to_kafka, stream_kafka

Arguments = argparse.Namespace

SOURCE_HELP = "a folder of NAME.parquet tables, catalog:NAMESPACE, or objects:PREFIX for real buckets"
NAMESPACE_HELP = "a catalog namespace, as NAME or NAME=LOCATION"
TABLE_HELP = "a stored result, a Parquet file or folder, or catalog:NAMESPACE.TABLE"

# The state of a streaming aggregate then lies on the executors' disks, and need not fit in their memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def _parse_namespace(spark: SparkSession, text: str) -> Namespace:
    name, _, location = text.partition("=")
    return Namespace(spark, name, location or None)


def _read_table(spark: SparkSession, text: str) -> DataFrame:
    if text.startswith(CATALOG_PREFIX):
        return spark.table(text.removeprefix(CATALOG_PREFIX))
    stored = CommittedTable(spark, text)
    return stored.read() if stored.exists() else spark.read.parquet(text)


def _coerce_to_default_type(default: object, text: str) -> object:
    """Command-line text as a value of the same kind as a parameter's default."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, ImageFormat):
        return pkgutil.resolve_name(text)
    if isinstance(default, (Decimal, float, str)):
        return type(default)(text)
    if isinstance(default, Encoder):
        return Encoder(*text.split("@"))
    if isinstance(default, tuple) and not text.startswith(("(", "[")):
        return tuple(
            _coerce_to_default_type(default[0] if default else "", part)
            for part in text.split(",")
        )
    return text if default is None else ast.literal_eval(text)


def _parse_job_parameters(
    spark: SparkSession, job: Callable, settings: Sequence[str]
) -> dict:
    declared = inspect.signature(job).parameters.values()
    parameters = {
        each.name: each for each in declared if each.kind is each.KEYWORD_ONLY
    }
    values = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(parameters) or 'none'}"
            )
        is_namespace = Namespace in get_args(parameters[name].annotation)
        values[name] = (
            _parse_namespace(spark, text)
            if is_namespace
            else _coerce_to_default_type(parameters[name].default, text)
        )
    return values


def _exit_code_from_report(report: DataFrame, column: str) -> int:
    report.show(report.count(), truncate=60)
    return int(not report.filter(report[column] == "failed").isEmpty())


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run one job by name, and show or store its result."""
    job = discover_all_jobs()[arguments.job]
    result = job(
        spark, arguments.source, **_parse_job_parameters(spark, job, arguments.set)
    )
    (store(result, arguments.save) if arguments.save else result).show(truncate=60)


def _reports(spark: SparkSession, arguments: Arguments) -> int:
    """Run the retail reports that are not yet finished in an output folder."""
    reports = REPORTS
    if arguments.sql:
        use_source(spark, arguments.source)
        reports = load_sql_reports(spark, arguments.sql)
    if unknown := sorted(set(arguments.only) - set(reports)):
        raise SystemExit(f"there are no reports named {', '.join(unknown)}")
    chosen = {name: reports[name] for name in arguments.only or reports}
    return _exit_code_from_report(
        run_reports(
            spark, arguments.source, arguments.output, chosen, arguments.at_once
        ),
        "status",
    )


def _warehouse(spark: SparkSession, arguments: Arguments) -> int:
    """Run phases of the retail warehouse in the order given, up to the first that fails."""
    namespace = _parse_namespace(spark, arguments.namespace)
    for phase, option in (("load", "source"), ("query", "output")):
        if phase in arguments.phases and not getattr(arguments, option):
            raise SystemExit(f"the {phase} phase needs --{option}")
    phases = {
        "create": lambda: warehouse.create_tables(namespace),
        "load": lambda: warehouse.load_tables(namespace, arguments.source),
        "optimize": lambda: warehouse.optimize_tables(
            namespace, arguments.megabytes * 2**20
        ),
        "list": lambda: print(*namespace.tables(), sep="\n"),
        "drop": lambda: warehouse.drop_tables(namespace),
    }
    for phase in arguments.phases:
        if phase != "query":
            phases[phase]()
        elif _reports(
            spark, Arguments(**vars(arguments) | {"source": namespace.source})
        ):
            return 1
    return 0


def _copy(spark: SparkSession, arguments: Arguments) -> int:
    """Copy tables into a namespace, skipping those that are complete."""
    return _exit_code_from_report(
        copy_tables(
            arguments.source,
            _parse_namespace(spark, arguments.namespace),
            arguments.tables,
        ),
        "action",
    )


def _convert(spark: SparkSession, arguments: Arguments) -> None:
    """Convert a folder of pipe-delimited .dat dumps to Parquet."""
    declared = (
        json.loads(files.read_text(spark, arguments.layouts))
        if arguments.layouts
        else {}
    )
    layouts = {name: DumpLayout(**layout) for name, layout in declared.items()}
    convert_dumps(spark, arguments.folder, arguments.output, layouts)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the small files of a stored table."""
    table = CommittedTable(spark, arguments.table)
    compact(table, arguments.megabytes * 2**20)
    get_file_statistics(table).show()


def _optimize(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the small files of a catalog table, also of one that a stopped stream appends to."""
    namespace = _parse_namespace(spark, arguments.namespace)
    optimize(namespace, arguments.table, arguments.megabytes * 2**20)
    get_table_statistics(namespace, arguments.table).show()


def _diff(spark: SparkSession, arguments: Arguments) -> None:
    """Store the added, removed and changed rows between two versions of a table."""
    changes = diff_tables(
        _read_table(spark, arguments.old),
        _read_table(spark, arguments.new),
        arguments.keys,
    )
    store(changes, arguments.output).groupBy("change").count().show()


def _lifecycle(spark: SparkSession, arguments: Arguments) -> None:
    """Judge a source's objects by a table of rules with bucket, prefix, action and days."""
    listing = objects.list_bucket_objects(spark, arguments.source, arguments.buckets)
    judged = evaluate_lifecycle_rules(
        listing, _read_table(spark, arguments.rules), arguments.as_of
    )
    store(judged, arguments.output).groupBy("action").count().show()


def _pictures(spark: SparkSession, arguments: Arguments) -> None:
    """Store a folder of labelled PNG and JPEG pictures as normalised tensors."""
    load_images(spark, arguments.folder, arguments.output).groupBy(
        "label"
    ).count().show()


def _fit(spark: SparkSession, arguments: Arguments) -> None:
    """Fit a regression model to a table's rows, and register it as the next version of its name."""
    rows = _read_table(spark, arguments.table)
    registered = RegisteredModel(spark, arguments.registry, arguments.model)
    recipe = pipelines.Recipe(arguments.target, arguments.numbers, arguments.categories)
    rows = rows.withColumn(
        "split",
        F.expr(arguments.split or ("split" if "split" in rows.columns else "'train'")),
    )
    if arguments.kind == "linear":
        fitted = pipelines.fit_pipeline(rows.filter(F.col("split") == "train"), recipe)
        print("version", pipelines.register_pipeline(registered, fitted, recipe))
    else:
        training = Training(
            arguments.epochs, arguments.learning_rate, arguments.vector_size
        )
        print(
            "version",
            category_vectors.train_embedding_model(rows, recipe, registered, training),
        )


def _versions(spark: SparkSession, arguments: Arguments) -> None:
    """List the versions of a model with the columns that they need."""
    versions = pipelines.list_versions(
        RegisteredModel(spark, arguments.registry, arguments.model)
    )
    versions.show(versions.count(), truncate=False)


def _score(spark: SparkSession, arguments: Arguments) -> None:
    """Store a table's rows with the predictions of a registered version."""
    rows = _read_table(spark, arguments.table)
    registered = RegisteredModel(spark, arguments.registry, arguments.model)
    has_vectors = "categories" in registered.versions.get(arguments.version).facts
    load = (
        category_vectors.load_vector_model if has_vectors else pipelines.load_pipeline
    )
    store(
        pipelines.score_rows(rows, registered, arguments.version, load),
        arguments.output,
    )


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Make the present version of a stored result a catalog table that other tools can read."""
    _parse_namespace(spark, arguments.namespace).register(
        arguments.table, CommittedTable(spark, arguments.output)
    )


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """Publish an inventory in each real bucket, and store its files' lifecycle actions and retention."""
    given = (
        json.loads(files.read_text(spark, arguments.rules)) if arguments.rules else None
    )
    rules = (
        objects.LIFECYCLE_RULES
        if given is None
        else [objects.LifecycleRule(**rule) for rule in given]
    )
    options = rules, arguments.retention_days, arguments.as_of, arguments.buckets
    store(objects.audit_buckets(spark, arguments.location, *options), arguments.output)


def _index(spark: SparkSession, arguments: Arguments) -> None:
    """Chunk, embed and index a source's documents, for the job indexed_retrieval with the same output."""
    encoder = _coerce_to_default_type(DEFAULT_ENCODER, arguments.encoder)
    ChunkIndex(spark, f"{arguments.output}/index").build(
        load_table(spark, arguments.source, "documents"), encoder
    )


def _unused(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders of an output that only replaced or unfinished versions use."""
    for folder in CommitLog(spark, arguments.output).unused_folders(arguments.keep):
        print(folder)


def _weather(spark: SparkSession, arguments: Arguments) -> None:
    """Load a folder of weather archives into a table."""
    archives = read_objects(spark, arguments.folder, "*.tar.gz")
    load_archives(
        archives, _parse_namespace(spark, arguments.namespace), arguments.table
    )


def _layout(spark: SparkSession, arguments: Arguments) -> None:
    """Chunk a folder of PDF and DOCX documents by their layout."""
    write_layout_chunks(read_objects(spark, arguments.folder), arguments.output)


def _digits(spark: SparkSession, arguments: Arguments) -> None:
    """Train the digit network on a folder of images, or test a registered version."""
    image_format = (
        pkgutil.resolve_name(arguments.format) if arguments.format else GREY_PNG
    )
    images = read_objects(spark, arguments.folder, f"*{image_format.extension}")
    registered = RegisteredModel(spark, arguments.registry, digits.MODEL_NAME)
    if arguments.step == "train":
        parameters = digits.NetworkParameters(epochs=arguments.epochs)
        print(
            "version",
            digits.train_network(images, registered, parameters, image_format),
        )
    else:
        digits.evaluate_network(images, registered, arguments.version, image_format)
        print(json.dumps(registered.evaluations()[-1]))


def _publish_trips(spark: SparkSession, arguments: Arguments) -> None:
    """Send the trips in a folder of CSV files to a Kafka topic, and store the lines that are no trips."""
    rejected = store(
        trips.get_rejected_trip_lines(spark, arguments.folder), arguments.quarantine
    )
    print(f"{rejected.count()} lines are rejected; see {arguments.quarantine}")
    publish_to_kafka(
        trips.encode_trip_folder(spark, arguments.folder),
        arguments.kafka,
        arguments.topic,
    )


def _build_stream_run(arguments: Arguments) -> StreamRun:
    return StreamRun(arguments.checkpoint, None if arguments.once else arguments.every)


def _resolve_table_sink(
    spark: SparkSession, arguments: Arguments
) -> tuple[Namespace, str]:
    namespace, _, table = arguments.sink.rpartition(".")
    return Namespace(spark, namespace, arguments.location), table


def _stream_trips(spark: SparkSession, arguments: Arguments) -> None:
    """Land a topic of trips as Parquet files, in a table, as an archive or as a revenue summary.

    For the files and the archive, the sink catalog:NAMESPACE makes them tables, which can be optimized between runs.
    """
    if arguments.kafka:
        messages = stream_kafka(spark, arguments.kafka, arguments.source)
    else:
        messages = stream_table(spark, arguments.source, "trip_topic")
    if arguments.to == "table":
        given = (entry.partition("=") for entry in arguments.schema)
        schemas = {
            int(number): avro.parse_record_schema(files.read_text(spark, path))
            for number, _, path in given
        }
        target = _resolve_table_sink(spark, arguments)
        await_queries(
            trips.start_trips_to_table(
                messages,
                *target,
                _build_stream_run(arguments),
                schemas or trips.TRIP_SCHEMAS,
            )
        )
        return
    starts = {
        "parquet": trips.start_trips_to_parquet,
        "archive": trips.start_topic_archive,
        "revenue": trips.start_daily_revenue,
    }
    sink = arguments.sink
    if sink.startswith(CATALOG_PREFIX) and arguments.to != "revenue":
        sink = Namespace(spark, sink.removeprefix(CATALOG_PREFIX), arguments.location)
    await_queries(starts[arguments.to](messages, sink, _build_stream_run(arguments)))


def _stream_events(spark: SparkSession, arguments: Arguments) -> None:
    """Append object-store events to a log table, or keep the latest event per file."""
    deliveries = stream_table(spark, arguments.source, "bucket_events")
    if arguments.to == "log":
        await_queries(
            events.start_event_log(
                deliveries,
                *_resolve_table_sink(spark, arguments),
                _build_stream_run(arguments),
            )
        )
    else:
        await_queries(
            events.start_latest_events(
                deliveries, arguments.sink, _build_stream_run(arguments)
            )
        )


def _stream_uploads(spark: SparkSession, arguments: Arguments) -> None:
    """Extract text from, or detect objects in, each upload to a bucket."""
    deliveries = stream_table(spark, arguments.source, "bucket_events")
    process = (
        uploads.describe_documents
        if arguments.to == "text"
        else uploads.describe_pictures
    )
    stored_in = arguments.objects or arguments.source
    run = _build_stream_run(arguments)
    await_queries(
        uploads.start_upload_processing(
            deliveries, stored_in, arguments.bucket, process, arguments.sink, run
        )
    )


def _stream_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Load the CSV files that are dropped into a folder into a table."""
    target = *_resolve_table_sink(spark, arguments), _build_stream_run(arguments)
    if arguments.schema:
        csv_format = CsvFormat(
            arguments.schema, arguments.separator, line_breaks=arguments.line_breaks
        )
        await_queries(start_typed_csv_load(arguments.source, csv_format, *target))
    else:
        layout = CsvLayout(dict.fromkeys(arguments.columns.split(","), "string"))
        await_queries(start_csv_load(arguments.source, layout, *target))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakewright", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser(
        "list", help="List the jobs that can be run by name."
    ).set_defaults(action=None)

    def command(action: Callable, **required: str) -> argparse.ArgumentParser:
        each = commands.add_parser(
            action.__name__.strip("_").replace("_", "-"), help=action.__doc__
        )
        each.set_defaults(action=action)
        for name, meaning in required.items():
            each.add_argument(f"--{name}", required=True, help=meaning)
        return each

    def stream_command(action: Callable, source: str) -> argparse.ArgumentParser:
        each = command(
            action,
            source=source,
            sink="a folder, or NAMESPACE.TABLE",
            checkpoint="a shared folder",
        )
        each.add_argument("--location", help="where a new namespace keeps its tables")
        each.add_argument(
            "--every",
            default=StreamRun.every,
            help="the trigger interval (default: %(default)s)",
        )
        each.add_argument(
            "--once", action="store_true", help="take what has arrived, then stop"
        )
        return each

    each = command(_run, source=SOURCE_HELP)
    each.add_argument("job", choices=discover_all_jobs(), metavar="JOB")
    each.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    each.add_argument("--save", help="a folder in which to store the result")
    reports = command(
        _reports, source=SOURCE_HELP, output="the folder of the results and the run log"
    )
    phases = command(_warehouse, namespace=NAMESPACE_HELP)
    phases.add_argument(
        "phases",
        nargs="+",
        choices=["create", "load", "optimize", "query", "list", "drop"],
    )
    phases.add_argument("--source", help=SOURCE_HELP)
    phases.add_argument("--output", help="the folder of the query phase's results")
    for each in (reports, phases):
        each.add_argument("--only", nargs="+", default=[], metavar="REPORT")
        each.add_argument(
            "--sql",
            metavar="FOLDER",
            help="run these .sql files instead of the built-in reports",
        )
        each.add_argument(
            "--at-once", type=int, default=8, help="how many reports run side by side"
        )
    each = command(_copy, source=SOURCE_HELP, namespace=NAMESPACE_HELP)
    each.add_argument("--tables", nargs="+", default=list(RETAIL_SCHEMAS))
    each = command(
        _convert,
        folder="the folder of dumps",
        output="the folder of the converted tables",
    )
    each.add_argument(
        "--layouts",
        help='a JSON file such as {"NAME": {"columns": ["a"], "trailing_separator": true}}',
    )
    for each in (
        phases,
        command(_compact, table="the folder of a stored table"),
        command(_optimize, namespace=NAMESPACE_HELP, table="the table's name"),
    ):
        each.add_argument(
            "--megabytes",
            type=int,
            default=128,
            help="the size below which files are merged",
        )
    command(
        _register,
        output="the folder of a stored table",
        namespace=NAMESPACE_HELP,
        table="the name to give it",
    )
    each = command(
        _audit,
        location="the folder or prefix that holds the buckets",
        output="the folder of the result",
    )
    each.add_argument(
        "--buckets",
        nargs="+",
        default=[],
        help="the buckets to audit (default: every folder there)",
    )
    each.add_argument(
        "--rules", help='a JSON file such as [{"days": 90, "storage_class": "COLD"}]'
    )
    each.add_argument("--retention-days", type=int, default=objects.RETENTION_DAYS)
    each.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="the UTC time at which to judge",
    )
    each = command(
        _lifecycle,
        source=SOURCE_HELP,
        rules=TABLE_HELP,
        output="the folder of the result",
    )
    each.add_argument(
        "--buckets", nargs="+", default=[], help="the buckets to judge (default: all)"
    )
    each.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="the UTC time at which to judge",
    )
    each = command(
        _diff, old=TABLE_HELP, new=TABLE_HELP, output="the folder of the changes"
    )
    each.add_argument("--keys", nargs="+", required=True, metavar="COLUMN")
    command(
        _pictures,
        folder="the folder that holds LABEL/NAME",
        output="the folder of the tensors and the quarantine",
    )
    model = {"registry": "the folder of models", "model": "the model's name"}
    each = command(_fit, table=TABLE_HELP, target="the column to predict", **model)
    each.add_argument(
        "kind",
        choices=["linear", "vectors"],
        help="least squares, or a factorisation machine",
    )
    each.add_argument("--numbers", nargs="+", default=[], metavar="COLUMN")
    each.add_argument("--categories", nargs="+", default=[], metavar="COLUMN")
    each.add_argument(
        "--split",
        help="SQL for a row's split, such as train (default: the column split, or else train)",
    )
    each.add_argument("--epochs", type=int, default=Training.epochs)
    each.add_argument("--learning-rate", type=float, default=Training.learning_rate)
    each.add_argument("--vector-size", type=int, default=Training.vector_size)
    command(_versions, **model)
    each = command(
        _score, table=TABLE_HELP, output="the folder of the predictions", **model
    )
    each.add_argument("--version", type=int, help="default: the latest")
    each = command(
        _index, source=SOURCE_HELP, output="the folder of the index, hits and prompts"
    )
    each.add_argument(
        "--encoder", default=DEFAULT_ENCODER.name, metavar="MODULE:FUNCTION@REVISION"
    )
    each = command(_unused, output="the folder of a stored table, export or model")
    each.add_argument(
        "--keep",
        type=int,
        default=1,
        help="how many of the latest versions must stay readable",
    )
    command(
        _weather,
        folder="the folder of archives",
        namespace=NAMESPACE_HELP,
        table="the table to append to",
    )
    command(
        _layout, folder="the folder of documents", output="the folder of the chunks"
    )
    each = command(
        _digits,
        folder="the folder that holds SPLIT/LABEL/NAME.png",
        registry="the folder of models",
    )
    each.add_argument("step", choices=["train", "test"])
    each.add_argument("--epochs", type=int, default=digits.DEFAULT_PARAMETERS.epochs)
    each.add_argument(
        "--version", type=int, help="the version to test (default: the latest)"
    )
    each.add_argument(
        "--format",
        metavar="MODULE:NAME",
        help="an ImageFormat to use in place of grey PNG",
    )
    each = command(
        _publish_trips,
        folder="the folder of trip files",
        kafka="the bootstrap servers",
        topic="the topic",
    )
    each.add_argument(
        "--quarantine",
        required=True,
        help="the folder in which to store the rejected lines",
    )
    each = stream_command(
        _stream_trips, "a source with a trip_topic table, or with --kafka a topic"
    )
    each.add_argument(
        "--to", choices=["parquet", "table", "archive", "revenue"], default="parquet"
    )
    each.add_argument("--kafka", metavar="SERVERS")
    each.add_argument(
        "--schema",
        action="append",
        default=[],
        metavar="ID=FILE",
        help="a writer's Avro schema",
    )
    each = stream_command(_stream_events, "a source with a bucket_events table")
    each.add_argument("--to", choices=["log", "latest"], default="log")
    each = stream_command(_stream_uploads, "a source with a bucket_events table")
    each.add_argument("--to", choices=["text", "boxes"], default="text")
    each.add_argument("--bucket", required=True)
    each.add_argument(
        "--objects", help="the source of the objects, if it is not that of the events"
    )
    each = stream_command(_stream_csv, "the folder to watch")
    columns = each.add_mutually_exclusive_group(required=True)
    columns.add_argument(
        "--schema",
        help="the typed columns of quoted files, such as 'id bigint, note string'",
    )
    columns.add_argument(
        "--columns",
        help="the names, separated by commas, of unquoted columns to land as text",
    )
    each.add_argument(
        "--separator", default=",", help="with --schema, the character between fields"
    )
    each.add_argument(
        "--line-breaks",
        action="store_true",
        help="with --schema, quoted fields may span lines",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        for name, job in sorted(discover_all_jobs().items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakewright").setLevel(logging.INFO)
    spark = build_session(
        settings=STATE_SETTINGS
        | dict(setting.split("=", 1) for setting in arguments.conf)
    )
    with batched_listing(spark):
        return arguments.action(spark, arguments) or 0
