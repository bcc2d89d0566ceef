"""Store Python models in a catalog table and call them by name from SQL.

    models = ModelTable(namespace)
    models.store("churn", model)
    models.register_function("predict", "customer_sk bigint, risk double, model_revision int")
    spark.sql("INSERT INTO risks SELECT * FROM predict(TABLE(SELECT * FROM customers), 'churn')")

A model is any picklable ``table_functions.BatchTransform``: it takes an Arrow batch and returns columns by name. Each
worker loads it directly from the table's files once per revision, so weights are not serialized with the tasks.
Unpickling a model can execute arbitrary code, so only trusted users should have write access to the table.
"""

import hashlib
import pickle
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.model_cache import get_or_load_model
from lakewright.operators.table_functions import BATCH_ROWS, BatchTransform, make_udtf
from lakewright.session import create_small_df
from lakewright.sources import files
from lakewright.sources.catalog import Namespace, identifier
from lakewright.sources.objects import ObjectFolder

PART_BYTES = 16 * 2**20

_MODEL_TABLE_SCHEMA = (
    "part int, content binary, sha256 string, name string, revision int"
)
_COMMITTED_FILE_PATTERN = re.compile(r"/revision=(\d+)/part-[^/]*\.parquet\Z")


def _resolve_revision(
    folder: ObjectFolder, name: str, revision: int | None
) -> tuple[int, tuple[str, ...]]:
    """Return the number and file paths of a revision, defaulting to the latest."""
    selector = pyarrow.fs.FileSelector(
        f"{folder.root}/name={identifier(name)}", allow_not_found=True, recursive=True
    )
    matches = (
        _COMMITTED_FILE_PATTERN.search(info.path)
        for info in folder.system.get_file_info(selector)
    )
    revision_by_path = {match.string: int(match[1]) for match in matches if match}
    target_revision = (
        max(revision_by_path.values(), default=None) if revision is None else revision
    )
    if target_revision not in revision_by_path.values():
        raise LookupError(
            f"there is no model {name}"
            + ("" if revision is None else f" with revision {revision}")
        )
    return target_revision, tuple(
        sorted(path for path, rev in revision_by_path.items() if rev == target_revision)
    )


def _unpickle_model(folder: ObjectFolder, paths: Sequence[str]) -> BatchTransform:
    parts = pa.concat_tables(
        pq.ParquetFile(path, filesystem=folder.system).read() for path in paths
    ).sort_by("part")
    pickled = b"".join(parts["content"].to_pylist())
    if hashlib.sha256(pickled).hexdigest() != parts["sha256"][0].as_py():
        raise OSError(f"the model in {paths[0]} is incomplete or damaged")
    return pickle.loads(pickled)


class ModelTable:
    """A table of models keyed by name and revision.

    Revisions are immutable and numbered from 1. Concurrent writes to the same model name are not supported.
    """

    def __init__(self, namespace: Namespace, table: str = "models"):
        self.namespace, self.table = namespace, table
        namespace.create(table, _MODEL_TABLE_SCHEMA, ["name", "revision"])
        self._uri = files.as_uri(namespace.spark, namespace.details(table)["location"])

    def revisions(self) -> DataFrame:
        """Return one row per ``name`` and ``revision``, with the model's ``sha256`` checksum."""
        return (
            self.namespace.read(self.table)
            .filter(F.col("part") == 0)
            .select("name", "revision", "sha256")
        )

    def store(self, name: str, model: BatchTransform) -> int:
        """Store a model as the next revision of ``name`` and return the revision number."""
        (latest_revision,) = (
            self.revisions()
            .filter(F.col("name") == identifier(name))
            .agg(F.max("revision"))
            .first()
        )
        revision = (latest_revision or 0) + 1
        pickled = cloudpickle.dumps(model)
        metadata = hashlib.sha256(pickled).hexdigest(), name, revision
        parts = [
            (i // PART_BYTES, pickled[i : i + PART_BYTES], *metadata)
            for i in range(0, len(pickled), PART_BYTES)
        ]
        self.namespace.append(
            self.table,
            create_small_df(self.namespace.spark, parts, _MODEL_TABLE_SCHEMA),
        )
        return revision

    def load(self, name: str, revision: int | None = None) -> BatchTransform:
        """Load a stored model, defaulting to its latest revision."""
        folder = ObjectFolder(self._uri)
        return _unpickle_model(folder, _resolve_revision(folder, name, revision)[1])

    def register_function(
        self, function_name: str, return_schema: str, batch_rows: int = BATCH_ROWS
    ) -> None:
        """Register the session-scoped UDTF ``function_name(TABLE(query), name [, revision])``.

        Columns in ``return_schema`` come from the model output, falling back to the input query. ``model_revision``
        identifies the revision that scored each row. If no revision is given, each task resolves the latest, so the
        next statement picks up a new one. Pin the revision if a new one may be stored while the statement is running.
        """
        uri = self._uri

        def create_scorer(name: str, revision: int | None = None) -> BatchTransform:
            folder = ObjectFolder(uri)
            revision, paths = _resolve_revision(folder, name, revision)
            model = get_or_load_model(
                (uri, name), paths, lambda: _unpickle_model(folder, paths)
            )

            def score_batch(batch: pa.RecordBatch) -> Mapping[str, Sequence]:
                return {"model_revision": np.full(len(batch), revision), **model(batch)}

            return score_batch

        self.namespace.spark.udtf.register(
            identifier(function_name),
            make_udtf(create_scorer, return_schema, batch_rows),
        )
